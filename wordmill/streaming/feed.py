"""Streaming jobs over the line feed ``(event_id, file_name, written_at, arrived_at, text)``.

Events may be redelivered or arrive arbitrarily late and must still be counted exactly once, so
only the rolling report sets a watermark. Streaming state holds the seen event ids and the running
counts; each micro-batch emits only the rows it updated.

If a feed has a known bound on out-of-order delivery, pass it with a watermark on ``arrived_at``.
Spark then evicts ids from state and drops events that are older than the watermark.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.analysis.search import normalize_watch_terms
from wordmill.functions.periods import is_later_by, time_bucket_start, to_utc_date
from wordmill.operators.counts import count_words
from wordmill.operators.joins import MAX_HOT_KEYS, broadcast_if_small, skew_join
from wordmill.operators.ranking import REPORT_LENGTH, top_terms, top_terms_by
from wordmill.plans.reports import CORPUS_REPORT_FILE, ReportOptions
from wordmill.sinks.reports import write_report
from wordmill.storage.scratch import materialize
from wordmill.storage.store import Store
from wordmill.streaming.jobs import StreamJob
from wordmill.tokenizer import Tokenizer

# Deduplication key: a redelivered event keeps its id and original arrival time.
EVENT = ["event_id", "arrived_at"]


def _deduplicate_events(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(EVENT)


def keep_word_counts(
    job: StreamJob, feed: DataFrame, tokenizer: Tokenizer
) -> StreamJob:
    """Maintain ``word_counts``: the occurrence count and line count of each word."""
    job.require("word counts", tokenizer)
    word_arrays = tokenizer.word_arrays(_deduplicate_events(feed))
    # Append each line's distinct words to its word array so one aggregation computes both counts.
    exploded = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "index", "word"
    )
    is_occurrence = F.col("index") < F.size("words")
    counts = (
        word_arrays.select("words", exploded)
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("cnt"),
            F.count_if(~is_occurrence).alias("n_lines"),
        )
    )
    return job.maintain(
        counts, lambda store, batch: store.upsert("word_counts", batch, ["word"])
    )


def _update_rankings(
    store: Store, updates: DataFrame, key: str, k: int, **write_options
) -> None:
    """Recompute ``rankings`` for the groups that have new running counts in ``updates``.

    Counts never decrease, so a word can enter the top ``k`` only when its own count changes.
    """
    counts = updates
    if "rankings" in store:
        existing = store.rows_for("rankings", updates.select(key)).drop("rank")
        counts = (
            updates.unionByName(existing)
            .groupBy(key, "word")
            .agg(F.max("cnt").alias("cnt"))
        )
    store.upsert("rankings", top_terms_by(counts, key, k=k), [key], **write_options)


def keep_document_reports(
    job: StreamJob, feed: DataFrame, tokenizer: Tokenizer, k: int = REPORT_LENGTH
) -> StreamJob:
    """Maintain ``rankings``, the top words per document; quarantine lines with no file name."""
    job.require("document reports", tokenizer, k)
    counts = count_words(
        _deduplicate_events(feed.dropna(subset="file_name")), tokenizer, "file_name"
    )
    job.maintain(
        counts, lambda store, updates: _update_rankings(store, updates, "file_name", k)
    )
    rejected = _deduplicate_events(feed.filter(F.col("file_name").isNull()))
    return job.quarantine(rejected.withColumn("reason", F.lit("no file name")))


def keep_daily_top_words(
    job: StreamJob,
    feed: DataFrame,
    tokenizer: Tokenizer,
    k: int = REPORT_LENGTH,
    allowed_delay: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Maintain ``rankings`` by UTC date of ``written_at``; quarantine late and undated lines.

    Lateness compares a line's ``arrived_at`` with its ``written_at``. Using a watermark would make
    the result depend on micro-batch boundaries.
    """
    job.require("daily top words", tokenizer, k, allowed_delay)
    is_late = is_later_by(F.col("arrived_at"), F.col("written_at"), allowed_delay)
    reason = F.when(F.col("written_at").isNull(), "undated").when(is_late, "late")
    flagged = feed.withColumn("reason", reason)
    on_time = _deduplicate_events(flagged.filter(reason.isNull())).withColumn(
        "day", to_utc_date(F.col("written_at"))
    )
    job.maintain(
        count_words(on_time, tokenizer, "day"),
        lambda store, updates: _update_rankings(
            store, updates, "day", k, partition_by=["day"]
        ),
    )
    return job.quarantine(_deduplicate_events(flagged.dropna(subset="reason")))


def keep_new_words(
    job: StreamJob, feed: DataFrame, corpus: DataFrame, tokenizer: Tokenizer
) -> StreamJob:
    """Maintain ``new_words``: words absent from ``corpus``, each with its first occurrence.

    Known words never enter streaming state. A broadcast anti join drops the most frequent ones
    before the shuffle by word.
    """
    job.require("new words", tokenizer)
    store = Store(job.spark, job.out)
    if "known_words" not in store:
        with store.transaction():
            known_words = store.overwrite("known_words", count_words(corpus, tokenizer))
            store.overwrite("common_words", top_terms(known_words, MAX_HOT_KEYS))

    source_cols = ["written_at", "event_id", "file_name"]
    new_words = (
        tokenizer.words(
            _deduplicate_events(feed.dropna(subset="written_at")), *source_cols
        )
        .join(F.broadcast(store.read("common_words")), "word", "left_anti")
        .join(store.read("known_words"), "word", "left_anti")
        .groupBy("word")
        .agg(F.count("*").alias("cnt"), F.min(F.struct(*source_cols)).alias("at"))
        .select("word", "cnt", "at.*")
        .toDF("word", "cnt", "first_written_at", "first_event_id", "first_file")
    )
    return job.maintain(
        new_words, lambda store, batch: store.upsert("new_words", batch, ["word"])
    )


def keep_rolling_report(
    job: StreamJob,
    feed: DataFrame,
    tokenizer: Tokenizer,
    days: int = 7,
    options: ReportOptions = ReportOptions(),
) -> StreamJob:
    """Maintain ``ranking`` and the report file over the latest ``days`` UTC days by arrival time.

    Words are counted in sliding windows, and only the top words of the current and future windows
    are stored. The watermark lags the latest event by one window length, so Spark evicts expired
    ids and windows but never drops a line that belongs to an active window.
    """
    job.require("rolling report", tokenizer, days, options)
    lines = tokenizer.word_arrays(
        _deduplicate_events(feed.withWatermark("arrived_at", f"{days} days")), *EVENT
    )
    # Add an empty-string sentinel to each line so a day with no words still advances the window.
    words = lines.select(
        "arrived_at", F.explode(F.array_append("words", "")).alias("word")
    )
    window = F.window("arrived_at", f"{days} days", "1 day")
    running_counts = words.groupBy(window, "word").agg(F.count("*").alias("cnt"))

    def publish_report(store: Store, updates: DataFrame) -> None:
        counts = updates.union(store.read("leaders")) if "leaders" in store else updates
        last_day = F.lit(counts.agg(F.max("first_day")).first()[0]).cast("date")
        age = F.date_diff(last_day, "first_day")
        active = (
            counts.filter(age < days)
            .groupBy("first_day", "word")
            .agg(F.max("cnt").alias("cnt"))
        )
        top_words = top_terms_by(active, "first_day", k=options.k + 1).drop("rank")
        current = (
            store.overwrite("leaders", top_words)
            .filter(age == days - 1)
            .filter("word != ''")
        )
        report = options.report(current).withColumn("last_day", last_day)
        ranking = store.overwrite("ranking", report)
        write_report(
            ranking,
            f"{job.out}/{CORPUS_REPORT_FILE}",
            options.compression,
            replace=True,
        )

    first_day = to_utc_date(F.col("window.start")).alias("first_day")
    return job.maintain(running_counts.select(first_day, "word", "cnt"), publish_report)


def keep_trending_words(
    job: StreamJob,
    feed: DataFrame,
    tokenizer: Tokenizer,
    min_count: int = 5,
    min_lift: float = 3.0,
) -> StreamJob:
    """Maintain ``trending``: words whose relative frequency rises sharply from the previous day.

    A new line changes its day's total, so lift is recomputed for that day and the next.
    """
    job.require("trending words", tokenizer, min_count, min_lift)
    dated = _deduplicate_events(feed.dropna(subset="written_at")).withColumn(
        "day", to_utc_date(F.col("written_at"))
    )

    def update_trending(store: Store, updates: DataFrame) -> None:
        store.upsert("daily_counts", updates, ["day", "word"])
        updated_days = updates.select("day").distinct()
        counts = materialize(
            store.rows_for("daily_counts", _expand_day_range(updated_days, -1, 1))
        )
        stale_days = _expand_day_range(updated_days, 0, 1)
        lifts = _compute_daily_lift(counts, min_count).join(
            stale_days, "day", "left_semi"
        )
        store.replace("trending", lifts.filter(lifts.lift >= min_lift), stale_days)

    return job.maintain(count_words(dated, tokenizer, "day"), update_trending)


def _expand_day_range(days: DataFrame, first: int, last: int) -> DataFrame:
    shifted_days = [F.date_add("day", offset) for offset in range(first, last + 1)]
    return days.select(F.explode(F.array(*shifted_days)).alias("day"))


def _compute_daily_lift(counts: DataFrame, min_count: int) -> DataFrame:
    next_day = F.date_add("day", 1).alias("day")
    totals = counts.groupBy("day").agg(F.sum("cnt").cast("double").alias("total"))
    paired_totals = totals.join(
        totals.select(next_day, F.col("total").alias("prev_total")), "day"
    )
    prev_counts = counts.select(next_day, "word", F.col("cnt").alias("prev_cnt"))
    frequent = skew_join(
        counts.filter(counts.cnt >= min_count), materialize(paired_totals), "day"
    )
    lift = (
        F.col("cnt") * F.col("prev_total") / ((F.col("prev_cnt") + 1) * F.col("total"))
    )
    return (
        frequent.join(prev_counts, ["day", "word"], "left")
        .fillna({"prev_cnt": 0})
        .select("day", "word", "cnt", "prev_cnt", lift.alias("lift"))
    )


def keep_watch_list_windows(
    job: StreamJob,
    feed: DataFrame,
    watch_terms: DataFrame,
    tokenizer: Tokenizer,
    length: str = "6 hours",
    slide: str = "1 hour",
) -> StreamJob:
    """Maintain ``windows``: hit count, line count and matched ``terms`` per watch list and window.

    Deduplication runs after matching, so lines with no hits are neither shuffled nor kept in state.
    """
    normalized_terms = normalize_watch_terms(watch_terms)
    (digest,) = normalized_terms.agg(F.bit_xor(F.xxhash64("list_id", "word"))).first()
    job.require("watch list windows", tokenizer, digest, length, slide)
    lines = tokenizer.word_arrays(
        feed.dropna(subset="written_at"), *EVENT, "written_at"
    )
    words = lines.select(
        *EVENT, "written_at", F.posexplode_outer("words").alias("at", "word")
    )
    matches = words.join(broadcast_if_small(normalized_terms), "word")
    key_cols = ["list_id", "window_start", "window_end"]

    def upsert_window_totals(store: Store, hits: DataFrame) -> None:
        windows = hits.groupBy("list_id", F.window("written_at", length, slide)).agg(
            F.count("*").alias("n_hits"),
            F.count_distinct("event_id").alias("n_lines"),
            F.collect_set("word").alias("terms"),
        )
        totals = windows.select("list_id", "window.*", "n_hits", "n_lines", "terms")
        totals = totals.withColumnsRenamed(
            {"start": "window_start", "end": "window_end"}
        )
        if "windows" in store:
            deltas = materialize(totals)
            combined = deltas.unionByName(
                store.rows_for("windows", deltas.select(*key_cols))
            )
            totals = combined.groupBy(*key_cols).agg(
                F.sum("n_hits").alias("n_hits"),
                F.sum("n_lines").alias("n_lines"),
                F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"),
            )
        store.upsert("windows", totals, key_cols)

    return job.maintain(
        matches.dropDuplicates([*EVENT, "at", "list_id"]), upsert_window_totals
    )


def watch_list_windows(store: Store) -> DataFrame:
    """Return the stored windows with ``terms`` replaced by the distinct term count ``n_terms``."""
    return (
        store.read("windows")
        .withColumn("n_terms", F.size("terms").cast("long"))
        .drop("terms")
    )


def keep_writing_sessions(
    job: StreamJob,
    feed: DataFrame,
    tokenizer: Tokenizer,
    gap: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Maintain ``sittings``: sessions per document, split by inactivity longer than ``gap``.

    Lines in the same time bucket of length ``gap`` always share a session, so each micro-batch is
    pre-aggregated by bucket. It is then merged with only the stored sessions that fall within
    ``gap`` of the batch's time range for that document.
    """
    job.require("writing sessions", tokenizer, gap)
    event_cols = [*EVENT, "file_name", "written_at"]
    lines = tokenizer.word_arrays(feed.dropna(subset=event_cols), *event_cols)

    def update_sessions(store: Store, batch: DataFrame) -> None:
        span_cols = {
            "started_at": batch.written_at,
            "ended_at": batch.written_at,
            "n_lines": F.lit(1),
        }
        spans = materialize(
            _aggregate_spans(
                batch.withColumns(span_cols), time_bucket_start(batch.written_at, gap)
            )
        )
        affected = spans.limit(0)
        if "sittings" in store:
            batch_bounds = spans.groupBy("file_name").agg(
                F.min("started_at").alias("first"), F.max("ended_at").alias("last")
            )
            document_sessions = store.rows_for("sittings", spans.select("file_name"))
            candidates = skew_join(document_sessions, batch_bounds, "file_name")
            is_before = is_later_by(F.col("first"), F.col("ended_at"), gap)
            is_after = is_later_by(F.col("started_at"), F.col("last"), gap)
            affected = materialize(
                candidates.filter(~is_before & ~is_after).select(*spans.columns)
            )
        merged = _merge_sessions(spans.union(affected), gap)
        store.replace("sittings", merged, affected.select("file_name", "started_at"))

    return job.maintain(
        _deduplicate_events(
            lines.select(*event_cols, F.size("words").alias("n_words"))
        ),
        update_sessions,
    )


def _merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("file_name").orderBy("started_at")
    latest_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_pause", is_later_by(F.col("started_at"), latest_end, gap)
    )
    sessionized = flagged.withColumn("sitting", F.count_if("after_pause").over(window))
    return _aggregate_spans(sessionized, F.col("sitting"))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    totals = spans.groupBy("file_name", group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_words").alias("n_words"),
    )
    return totals.drop("group")
