"""Shared SQL fragments for the DuckDB reference queries."""

from __future__ import annotations

STANDARD_STOP_LIST = (
    "(SELECT word FROM stop_words WHERE rule_file = 'standard' AND word <> '')"
)
SPACED_LINE = "rank || ': ' || word || ', ' || cnt"
LABEL = r"replace(regexp_replace(file_name, '\.[^.]*$', ''), '-', '')"
CATALOGUED_LINES = "(FROM corpus_lines LEFT JOIN corpus_files USING (file_name))"
DATED_LINES = f"""(
    SELECT *, (floor(year_written / 10) * 10)::INT AS decade FROM {CATALOGUED_LINES}
    WHERE year_written IS NOT NULL)"""
VALID_SUBTOTALS = """(
    FROM archive_counts WHERE file_name IS NOT NULL AND word IS NOT NULL AND cnt > 0)"""
WATCHED_WORDS = "(SELECT DISTINCT list_id, lower(term) AS word FROM watch_terms)"
CHANGED_CORPUS = """(
    WITH latest AS (
        FROM file_changes WHERE change_kind IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT file_name, text FROM corpus_lines ANTI JOIN latest USING (file_name)
    UNION ALL SELECT file_name, text FROM latest WHERE change_kind = 'put')"""


def pieces(text: str) -> str:
    """Build an expression that splits ``text`` on ASCII punctuation, digits and whitespace."""
    return rf"regexp_extract_all({text}, '[^[:punct:]0-9 \t\n\r\f]+')"


def is_word(token: str) -> str:
    """Build a predicate that ``token`` meets the minimum length and is not a standard stop word."""
    return f"(length({token}) >= 3 AND {token} NOT IN {STANDARD_STOP_LIST})"


def tokens(lines: str = "corpus_lines") -> str:
    """Build a subquery that explodes ``lines`` into tokens (``word``) and positions (``place``)."""
    return f"""(
    SELECT * EXCLUDE (text, cut), unnest(cut) AS word, generate_subscripts(cut, 1) AS place
    FROM (SELECT *, {pieces("lower(text)")} AS cut FROM {lines}))"""


def words(lines: str = "corpus_lines") -> str:
    """Build a subquery that filters :func:`tokens` to those the standard tokenizer retains."""
    return f"(FROM {tokens(lines)} WHERE {is_word('word')})"


def counts(*keys: str, of: str = words()) -> str:
    """Build a subquery that aggregates the occurrences in ``of`` to ``(keys..., word, cnt)``."""
    return (
        f"(SELECT {', '.join([*keys, 'word'])}, count(*) AS cnt FROM {of} GROUP BY ALL)"
    )


def top_k(
    table: str, *keys: str, k: int | None = 100, order: str = "cnt DESC, word"
) -> str:
    """Build a subquery for the top ``k`` rows per group of ``table``, with their ``rank``."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    qualify = f"QUALIFY rank <= {k}" if k else ""
    return f"(SELECT *, row_number() OVER ({partition_by} ORDER BY {order}) AS rank FROM {table} {qualify})"


def report(table: str, *keys: str) -> str:
    """Build a query for top-100 rankings with report lines formatted in the spaced style."""
    return f"SELECT *, {SPACED_LINE} AS report_line FROM {top_k(table, *keys)}"


def scoped_rankings(occurrences: str) -> str:
    """Build a subquery for the corpus and per-document top 100 words, labelled by ``scope``."""
    scoped_words = f"""(
    SELECT unnest(['corpus', 'document']) AS scope, unnest(['', file_name]) AS file_name, word
    FROM {occurrences})"""
    return top_k(counts("scope", "file_name", of=scoped_words), "scope", "file_name")


def rank_changes(before: str, after: str) -> str:
    """Build a query that compares the top 100 words of two occurrence tables."""
    return f"""
SELECT word, CASE WHEN earlier.rank <= 100 THEN earlier.rank END AS old_rank,
       CASE WHEN later.rank <= 100 THEN later.rank END AS new_rank,
       coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt
FROM {top_k(counts(of=before), k=None)} AS earlier
FULL JOIN {top_k(counts(of=after), k=None)} AS later USING (word)
WHERE earlier.rank <= 100 OR later.rank <= 100"""


def ordered_patterns(rule_files: list[str]) -> str:
    """Build a subquery of distinct regexes in ``rule_files``, with execution order as ``step``."""
    return f"""(
    SELECT *, row_number() OVER (ORDER BY list_position({rule_files}, rule_file), line_no) AS step
    FROM (SELECT rule_file, regex, min(line_no) AS line_no FROM skip_patterns
          WHERE list_contains({rule_files}, rule_file) AND regex <> '' GROUP BY ALL))"""


def apply_patterns(text: str) -> str:
    """Build an expression that applies the ``regexes`` from :func:`with_patterns` to ``text``."""
    return f"""list_reduce(
        list_prepend({text}, regexes), lambda line, regex: regexp_replace(line, regex, ' ', 'g'))"""


def with_patterns(table: str, rule_files: list[str]) -> str:
    """Build a subquery that adds a ``regexes`` list column from ``rule_files`` to ``table``."""
    regexes = f"(SELECT list(regex ORDER BY step) FROM {ordered_patterns(rule_files)})"
    return f"(SELECT *, {regexes} AS regexes FROM {table})"


def mark_boundaries(text: str) -> str:
    """Build an expression that marks word boundaries in ``text``: U+0001 (start), U+0002 (end).

    DuckDB regexes lack lookarounds, so markers are added to both the text and stop list entries.
    """
    return rf"""chr(1)
        || regexp_replace({text}, '[^\p{{L}}\p{{Nd}}_]', chr(2) || '\0' || chr(1), 'g') || chr(2)"""


def stop_regex(stop_files: list[str]) -> str:
    """Build SQL for a regex matching ``stop_files`` entries in :func:`mark_boundaries` output."""
    return f"""(
    SELECT string_agg(regexp_escape({mark_boundaries("word")}), '|' ORDER BY length(word) DESC)
    FROM stop_words WHERE list_contains({stop_files}, rule_file) AND word <> '')"""


def blank_stop_words(text: str, stop_files: list[str]) -> str:
    """Build an expression replacing whole-word ``stop_files`` entries in ``text`` with spaces."""
    replaced = (
        f"regexp_replace({mark_boundaries(text)}, {stop_regex(stop_files)}, ' ', 'g')"
    )
    return f"translate({replaced}, chr(1) || chr(2), '')"


def words_after_rules(
    lines: str = "corpus_lines",
    text: str = "lower(text)",
    pattern_files: tuple[str, ...] = ("marks",),
    stop_files: tuple[str, ...] = ("standard",),
) -> str:
    """Build a subquery of ``(file_name, word)`` occurrences after applying regexes and stop lists.

    Multi-word stop phrases are not supported.
    """
    stop_file_list = list(stop_files)
    cleaned = apply_patterns(text)
    return rf"""(
    WITH split AS MATERIALIZED (
        SELECT file_name, unnest(regexp_extract_all({cleaned}, '[^ \t\n\r\f]+')) AS piece
        FROM {with_patterns(lines, list(pattern_files))}),
    remains AS (
        SELECT piece, unnest(string_split(CASE
            WHEN regexp_matches(piece, '[^\p{{L}}\p{{Nd}}_]') THEN {blank_stop_words("piece", stop_file_list)}
            WHEN piece IN (SELECT word FROM stop_words WHERE list_contains({stop_file_list}, rule_file))
            THEN '' ELSE piece END, ' ')) AS word
        FROM (SELECT DISTINCT piece FROM split))
    SELECT file_name, word FROM split JOIN remains USING (piece) WHERE length(word) >= 3)"""
