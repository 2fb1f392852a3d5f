"""Measure the impact of cleaning rules on a corpus and suggest missing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import (
    MAX_NESTED_RULES,
    count_matches,
    fold_case,
    scrub_patterns,
)
from wordmill.operators.counts import (
    count_files,
    count_listed_words,
    count_words,
    aggregate_word_totals,
)
from wordmill.operators.joins import scalar_aggregate
from wordmill.operators.ranking import REPORT_LENGTH, compare_top_terms, top_terms_by
from wordmill.sources.rules import collect_ordered_rules
from wordmill.storage.scratch import materialize
from wordmill.tokenizer import Tokenizer


def token_funnel(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each file's tokens removed by the stop word and length filters, and those retained."""
    arrays = tokenizer.unfiltered().word_arrays(lines, "file_name")
    tokens = arrays.select(
        "file_name", F.posexplode_outer("words").alias("place", "token")
    )
    is_stop = tokenizer.is_stop_word(F.col("token"))
    funnel = tokens.groupBy("file_name").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_lines"),
        F.count("token").alias("n_tokens"),
        F.count_if(is_stop).alias("n_stop"),
        F.count_if((F.length("token") < tokenizer.min_length) & ~is_stop).alias(
            "n_short"
        ),
    )
    return funnel.withColumn(
        "input_words", funnel.n_tokens - funnel.n_stop - funnel.n_short
    )


def count_pattern_matches(lines: DataFrame, rule_lines: DataFrame) -> DataFrame:
    """Apply regex rules in order and count each rule's matches, affected lines and files."""
    rules = collect_ordered_rules(rule_lines)
    text = F.col("text")
    df = lines.select("file_name", fold_case(text).alias("text"))
    count_cols = [f"matches_{i}" for i in range(len(rules))]
    for i, (count_col, rule) in enumerate(zip(count_cols, rules), start=1):
        scrubbed = F.when(
            F.col(count_col) > 0, scrub_patterns(text, [rule.rule])
        ).otherwise(text)
        df = df.withColumn(count_col, count_matches(text, rule.rule))
        df = df.withColumn("text", scrubbed)
        if i % MAX_NESTED_RULES == 0:
            df = materialize(df)

    matches = F.posexplode_outer(F.array(*count_cols).cast("array<int>")).alias(
        "number", "matches"
    )
    per_file = (
        df.select("file_name", matches)
        .filter(F.col("matches") > 0)
        .groupBy("number", "file_name")
        .agg(F.sum("matches").alias("matches"), F.count("*").alias("lines"))
    )
    per_rule = per_file.groupBy("number").agg(
        F.sum("matches").alias("n_matches"),
        F.sum("lines").alias("n_lines"),
        F.count("*").alias("n_files"),
    )
    rule_metadata = lines.sparkSession.createDataFrame(
        [(i, rule.rule_file, rule.line_no, rule.rule) for i, rule in enumerate(rules)],
        "number int, rule_file string, line_no long, regex string",
    )
    return rule_metadata.join(per_rule, "number", "left").drop("number").fillna(0)


def rule_change_impact(
    lines: DataFrame, current: Tokenizer, proposed: Tokenizer, k: int = REPORT_LENGTH
) -> DataFrame:
    """Find words that would enter, leave or change rank in the corpus report under ``proposed``."""
    before, after = (
        materialize(count_words(lines, tokenizer)) for tokenizer in (current, proposed)
    )
    return compare_top_terms(before, after, k)


def stop_list_usage(
    lines: DataFrame, stop_lists: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count exact token matches per ``(rule_file, word)`` entry; zero means the entry is unused."""
    entries = (
        stop_lists.filter(F.col("word") != "").select("rule_file", "word").distinct()
    )
    usage = materialize(
        aggregate_word_totals(
            count_listed_words(lines, tokenizer.unfiltered(), entries)
        )
    )
    shares = usage.withColumn(
        "token_share", F.col("cnt") / scalar_aggregate(usage, F.sum("cnt"))
    )
    return (
        entries.join(shares, "word", "left")
        .select("rule_file", "word", "cnt", "n_files", "token_share")
        .fillna(0)
    )


def stop_word_candidates(
    document_counts: DataFrame, min_file_share: float = 0.5, k: int = REPORT_LENGTH
) -> DataFrame:
    """Find words with high document frequency and count the top-``k`` lists each appears in."""
    file_share = F.try_divide("n_files", F.lit(count_files(document_counts)))
    totals = aggregate_word_totals(document_counts).withColumn("file_share", file_share)
    top_word_groups = top_terms_by(document_counts, "file_name", k=k).groupBy("word")
    report_counts = top_word_groups.agg(F.count("*").alias("n_reports"))
    return (
        totals.filter(totals.file_share >= min_file_share)
        .join(report_counts, "word", "left")
        .fillna(0)
    )


def case_variants(lines: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the variant count and most common form of each word affected by case folding."""
    raw_tokenizer = Tokenizer(
        case_sensitive=True, min_length=1, separators=tokenizer.separators
    )
    forms = count_words(lines, raw_tokenizer).select(
        F.col("word").alias("form"), fold_case(F.col("word")).alias("word"), "cnt"
    )
    forms_by_word = forms.filter(tokenizer.is_word(forms.word)).groupBy("word")
    variants = forms_by_word.agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("n_forms"),
        F.sum(F.when(forms.form == forms.word, forms.cnt).otherwise(0)).alias(
            "lower_cnt"
        ),
        F.min_by("form", F.struct(-forms.cnt, "form")).alias("usual_form"),
        F.max("cnt").alias("usual_cnt"),
    )
    return variants.filter(variants.lower_cnt < variants.cnt)
