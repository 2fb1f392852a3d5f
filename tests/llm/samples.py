"""Synthetic test documents, including edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu né ra sö ti vu wen zor".split()
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row key node size shard slot words fingerprint label labels leaks found kept n_words score "
    "clean_text n_tokens length offset sequence_id first before host rule verdict tie grade _block"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate random text with 12 words per sentence and 60 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 5]) for i in range(0, len(sentences), 5)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two words",
    "  ÉCOLE İstanbul ΣΑΣ e\u0301 \u0301 no\u00a0 break\u2003 em \u3000 漢字 😀 ▁ a▁ b\x00c\x1f d  ",
    "it 's  they'll <|endoftext|> <s> </s>x\r\n\r\n 1234 .\n\n",
    "z" * 5_000,
    "la " * 3_000,
    generate_text(1, 25_000),
]
# Null ids, a duplicate row, one id with two texts, and one text with two ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2)),
    (None, None),
    (20, generate_text(3)),
    (20, generate_text(3)),
    (21, generate_text(4)),
    (21, generate_text(5)),
    (22, generate_text(4)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``tests.compare.rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
