"""Small library datasets for tests. All text, including the corrupt data, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordmill.sources.library import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START = datetime(2024, 3, 1, tzinfo=UTC)

COMMON_WORDS = [
    "the",
    "king",
    "of",
    "queen",
    "and",
    "castle",
    "Crown",
    "it",
    "élan",
    "𐐨𐐩𐐪",
]
RARE_WORDS = list(
    map("".join, product("bdfgk", ["ar", "el", "on"], "mnst", ["a", "ie", "o"]))
)
EDGE_CASE_LINES = [
    None,
    "",
    " \t ",
    "... 1603 !!",
    "The KING's men, and the king!",
    "it’s 𐐪the the𐐪 theé the—end «the» ｋｉｎｇ 𐐀𐐁𐐂",
    "no\u00a0break vertical\x0btab form\x0cfeed zero\u200bwidth line\u2028separator e\u0301lan",
    "== ACT ONE ==",
    "==no heading",
    "KING\tthe old king of the old castle",
    "QUEEN\t[aside] la la la la",
    "K\tnot a speaker",
    "\t[Exit the king]",
    "of the of the old of  the",
    "castle castel castle cast1e castles castle castles castlesh",
    "long" * 40,
    "long" * 40 + " " + "long" * 39 + "lung",
]
PHRASES = ["of the", "of the old", "the old king", "la la", "king ", "(of)"]
EDGE_CASE_FILE_NAMES = [
    "a-b.txt",
    "ab.txt",
    "-.txt",
    "a+b c%20é#=.v2.txt",
    "no extension",
    "𐐨.txt",
    "ｋ.txt",
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the given library table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_library(library_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every library table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            library_dir / f"{name}.parquet",
        )
    return str(library_dir)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def _generate_line(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_LINES)
    vocabularies = rng.choices(
        [COMMON_WORDS, RARE_WORDS], k=rng.choice([1, 1, 2, 7, 12])
    )
    return " ".join(rng.choice(words) for words in vocabularies)


def _generate_corpus_rows(rng: random.Random, file_names: list[str]) -> list[tuple]:
    rows = [("edition.txt", line_no, _generate_line(rng)) for line_no in range(1, 301)]
    for name in file_names:
        line_numbers = rng.sample([*range(-5, 40), 2**40, 2**62], rng.randint(1, 35))
        rows += [(name, line_no, _generate_line(rng)) for line_no in line_numbers]
    for copy_name in ("copy-1.txt", "copy-2.txt"):
        rows += [
            (copy_name, line_no, text)
            for name, line_no, text in rows
            if name == "work-1.txt"
        ]
    rows += [("wordless.txt", 1, None), ("wordless.txt", 2, "of 42")]
    return rng.sample(rows, len(rows))


def _generate_catalogue_rows(rng: random.Random, file_names: list[str]) -> list[tuple]:
    column_choices = [
        ["main", "main", "main", "007", "a/b=c%", "", "unshelved", None],
        ["Ann", "Bo", "bo", None],
        ["drama", "verse", "tale", None],
        [-15, 1599, 1600, 1600, 1611, 1650, None],
    ]
    rows = [
        (name, *map(rng.choice, column_choices))
        for name in [*file_names[3:], "absent.txt"]
    ]
    same_metadata_files = ["edition.txt", "work-1.txt", "copy-1.txt", "copy-2.txt"]
    return rows + [(name, "main", "Ann", "drama", 1605) for name in same_metadata_files]


def _generate_feed_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id in range(300):
        event_time = at(days=rng.choice([0, 1, 2, 4]), minutes=30 * rng.randint(-1, 25))
        event_time += timedelta(seconds=rng.choice([0, 0, 1]))
        delay = timedelta(seconds=rng.choice([-5, 10, 10, 3600, 3601, 200_000]))
        text = _generate_line(rng)
        if event_time.day == 2 and event_id % 4 == 0:
            text = f"comet comet {text or ''}"
        work = rng.choice(["daybook", "daybook", "draft a", "draft b", None])
        rows.append(
            (
                event_id,
                work,
                event_time if event_id % 17 else None,
                event_time + delay,
                text,
            )
        )
    rows += rng.sample(rows, 40)
    return rng.sample(rows, len(rows))


def _make_numbered_rows(key: object, values: list) -> list[tuple]:
    return [(key, line_no, value) for line_no, value in enumerate(values, start=1)]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate nulls, duplicates, ties, gaps, name collisions, tricky Unicode and file skew."""
    rng = random.Random(7)
    file_names = [f"work-{i}.txt" for i in range(20)] + EDGE_CASE_FILE_NAMES
    count_lines = [
        *_make_numbered_rows(
            1, ["king\t2000000000", "king\t007", " King \t1", '"q"\t9', "word\tcnt"]
        ),
        *_make_numbered_rows(
            2, ["king\t2000000000", None, "", "\t4", "a\tb\t4", "a\t0", "a\t-1"]
        ),
        *_make_numbered_rows(
            3, ["a\t+1", "a\t1.0", "a\t 1", "a\t12345678901", "a\t1\n", "a\t１"]
        ),
    ]
    archive_counts = [
        *[
            (1, name, word, 3)
            for name in EDGE_CASE_FILE_NAMES
            for word in ("king", "King", "of", "gone")
        ],
        *[(2, "big.txt", word, rng.randint(1, 4)) for word in RARE_WORDS],
        *[
            (3, None, "king", 1),
            (3, "x", None, 1),
            (3, "x", "king", None),
            (4, "x", "king", 0),
        ],
    ]
    content_by_path = {
        "one/play-1.txt": b"\xef\xbb\xbfThe king\r\nand the queen\rof the castle\n\nking",
        "two/play-1.txt": b"king king\n",
        "one/a-b.txt": b"crown\r",
        "two/ab.txt": b"queen\r\n\r\n",
        "one/-.txt": b"castle",
        "x=1/a+b c%20é#.txt": b"caf\xe9 \xe2\x82 \xed\xa0\x80 \xf0\x90\x90 a\x0cb\xe2\x80\xa8c",
        "one/_hidden=1.txt": b"secret",
        "one/.swap": None,
        "one/unreadable.txt": None,
        "one/empty.txt": b"",
        "one/only-bom.txt": b"\xef\xbb\xbf",
        "one/blank": b"\n",
        "two/long.txt": "\n".join(
            _generate_line(rng) or "" for _ in range(200)
        ).encode(),
    }
    inbox = [(path, START, content) for path, content in content_by_path.items()]
    changes = [
        (1, "work-2.txt", at(hours=5), "put", "fresh words\r\nfor the king"),
        (2, "work-3.txt", at(hours=5), "delete", "ignored text"),
        (3, "work-4.txt", at(hours=5), "delete", None),
        (4, "new.txt", at(hours=1), "put", "fleeting " * 60),
        (5, "work-5.txt", at(hours=9), "PUT", "unknown kind"),
        (6, "work-2.txt", at(hours=1), "put", "stale words"),
        (7, "work-3.txt", at(hours=1), "put", "revived words"),
        (8, "work-4.txt", at(hours=5), "put", "same instant " * 50),
        (9, "never.txt", at(hours=1), "delete", None),
        (10, "work-6.txt", at(hours=1), None, "no kind"),
        (11, "work-7.txt", at(hours=1), "put", None),
        (12, "new.txt", at(hours=2), "delete", None),
        (13, "edition.txt", at(hours=2), "put", "abridged"),
    ]
    return {
        "corpus_lines": _generate_corpus_rows(rng, file_names),
        "corpus_files": _generate_catalogue_rows(rng, file_names),
        "inbox_files": inbox + inbox[:2],
        "file_changes": changes + changes[:5],
        "line_feed": _generate_feed_rows(rng),
        "count_lines": count_lines + count_lines[:7],
        "archive_counts": archive_counts + archive_counts[:6],
        "skip_patterns": [
            *_make_numbered_rows(
                "marks", ["[.,!']", "", "-", r"[=\[\]_]", "-", None, "[0-9]+"]
            ),
            *_make_numbered_rows(
                "markup",
                [r"^[A-Za-z]{2,}\t", r"\[[^\]]*\]", "ing", "ki", "never", "ing"],
            ),
            *_make_numbered_rows("draft", ["(open", "two\nlines", " ", "[a-"]),
        ],
        "stop_words": [
            *_make_numbered_rows(
                "standard", ["the", "and", None, "it", "", "the", "Crown", 'odd"', "of"]
            ),
            *_make_numbered_rows("archaic", ["the", "it’s", "queen"]),
            *_make_numbered_rows("phrases", PHRASES),
        ],
        "watch_terms": [
            *[
                (1, term)
                for term in (
                    "king",
                    "KING",
                    " king",
                    None,
                    "",
                    "the",
                    "nowhere",
                    "comet",
                )
            ],
            *[
                (2, term)
                for term in ("king", "queen", "la la", "old king of the old castle")
            ],
            *[(3, term) for term in ("...", "𐐀𐐁𐐂")],
        ],
        "documents": [
            (
                doc_id,
                rng.choice([None, f"{_generate_line(rng)}\n{_generate_line(rng)}"]),
                source,
            )
            for doc_id, source in enumerate(["web", "corpus", "", None] * 20)
        ],
    }
