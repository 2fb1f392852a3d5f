"""Tests for the report jobs, including the exact bytes of their output files."""

import gzip
import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import fetch_rows, rows
from tests.libraries import make_dataframe
from wordmill import (
    ReportOptions,
    Tokenizer,
    corpus_report,
    document_report,
    full_report,
    text_column_report,
)
from wordmill.operators.counts import count_words
from wordmill.plans import stages
from wordmill.plans.reports import write_shelf_reports
from wordmill.queries import steps
from wordmill.sinks.reports import write_report
from wordmill.storage.task_files import write_file

PLAYS = {
    "play-one-1.txt": [
        "The king, the KING and the queen.",
        "Queen-mother's crown 1603",
    ],
    "play-two-2.txt": ["Crown the fool; fool the king!", "", "A fool is it"],
}
TOKENIZER = Tokenizer.standard(["the", "and", "it", "is"])
CORPUS_REPORT = b"1: fool, 3\n2: king, 3\n3: crown, 2\n4: queen, 2\n5: mother, 1\n"


def read_files_by_key(directory):
    """Return each file's decompressed contents, keyed by its name up to ``.txt``."""
    contents = {}
    for file in directory.iterdir():
        decompress = gzip.decompress if file.suffix == ".gz" else bytes
        contents[file.name.rpartition(".txt")[0]] = decompress(file.read_bytes())
    return contents


@pytest.fixture
def job_files(tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in PLAYS.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    (tmp_path / "marks").write_text("\\p{Punct}\n[0-9]+")
    (tmp_path / "stop").write_text("the\nand\nit\nis")
    return [str(tmp_path / name) for name in ("in", "out", "marks", "stop")]


def test_duplicate_and_empty_labels_skip_report_file_but_keep_rows(
    spark, job_files, tmp_path
):
    input_dir, output_dir, patterns_path, stop_words_path = job_files
    for name in ("playone1.md", "-.txt"):
        (tmp_path / "in" / name).write_text("castle")
    result = full_report(
        spark,
        input_dir,
        output_dir,
        [patterns_path],
        [stop_words_path],
        ReportOptions(k=2),
    )

    reports = read_files_by_key(tmp_path / "out/document_reports")
    assert reports == {"playtwo2": b"1: fool, 3\n2: crown, 1\n"}
    assert rows(spark.read.parquet(f"{output_dir}/label_errors")) == [
        ("-.txt", "", "empty label"),
        ("play-one-1.txt", "playone1", "shared label"),
        ("playone1.md", "playone1", "shared label"),
    ]
    assert ("document", "playone1.md", 1, "castle", 1, "1: castle, 1") in rows(
        result.rows
    )


def test_corpus_report_total_includes_words_outside_top_k(corpus, tmp_path):
    options = ReportOptions(k=3, style="compact", separator="%s", compression="gzip")
    assert (
        corpus_report(corpus(PLAYS), str(tmp_path), TOKENIZER, options).words_counted
        == 11
    )
    (file,) = (path for path in tmp_path.iterdir() if path.name != "corpus_ranking")
    assert file.name == "corpus_report.txt.gz"
    assert gzip.decompress(file.read_bytes()) == b"1:fool%s3\n2:king%s3\n3:crown%s2\n"


def test_existing_report_is_not_overwritten_by_default(corpus, tmp_path):
    assert corpus_report(corpus({"blank": [None]}), str(tmp_path)).words_counted == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_report(corpus(PLAYS), str(tmp_path))
    ranking = ReportOptions().report(count_words(corpus(PLAYS), TOKENIZER))
    with pytest.raises(FileExistsError):
        write_report(ranking, str(tmp_path / "corpus_report.txt"))
    assert (tmp_path / "corpus_report.txt").read_bytes() == b""


def test_row_limit_drops_lowest_counts_first(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "table")
    result = document_report(
        corpus(PLAYS), output_dir, TOKENIZER, ReportOptions(k=2, max_rows=3)
    )
    assert result.words_counted == 11
    assert rows(spark.read.parquet(output_dir).select("file_name", "report_line")) == [
        ("play-one-1.txt", "1: king, 2"),
        ("play-one-1.txt", "2: queen, 2"),
        ("play-two-2.txt", "1: fool, 3"),
    ]


def test_each_shelf_has_one_compressed_file_in_rank_order(spark, corpus, tmp_path):
    words = [letter * 3 for letter in "abcdefghijkl"]
    lines = corpus({**PLAYS, "long.txt": [" ".join(words[:n]) for n in range(1, 13)]})
    catalogue = make_dataframe(spark, "corpus_files", [("long.txt", "a/b")])
    options = ReportOptions(compression="gzip")
    write_shelf_reports(lines, catalogue, str(tmp_path / "out"), TOKENIZER, options)
    long_report = "".join(
        f"{n}: {word}, {13 - n}\n" for n, word in enumerate(words, 1)
    ).encode()
    sanitized_name = f"a_b-{hashlib.sha256(b'a/b').hexdigest()}"
    assert read_files_by_key(tmp_path / "out") == {
        "unshelved": CORPUS_REPORT,
        sanitized_name: long_report,
    }
    assert len(list(tmp_path.glob("out/*.txt.gz"))) == 2


def test_reports_support_long_file_names_and_special_characters(spark, tmp_path):
    names = ["n" * 255, "n" * 254 + "m", "#" * 90, "100% a=b:c.txt"]
    (tmp_path / "in").mkdir()
    for count, name in enumerate(names, start=1):
        (tmp_path / "in" / name).write_text("king " * count)
    full_report(spark, str(tmp_path / "in"), str(tmp_path / "out[1]"))
    mapping = pq.read_table(tmp_path / "out[1]/report_files").to_pydict()
    report_file_by_name = dict(zip(mapping["file_name"], mapping["report_file"]))
    assert [report_file_by_name[name] for name in names[2:]] == [
        "#" * 90 + ".txt",
        names[3],
    ]
    reports = [
        (tmp_path / "out[1]/document_reports" / report_file_by_name[name]).read_text()
        for name in names
    ]
    assert reports == [f"1: king, {count}\n" for count in range(1, 5)]


def test_write_file_is_idempotent(tmp_path):
    for _ in range(2):
        write_file(f"file:{tmp_path}/report.txt", CORPUS_REPORT)
    assert read_files_by_key(tmp_path) == {"report": CORPUS_REPORT}


def test_each_document_has_one_file_in_rank_order(
    spark, odd_library, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "scratch_path", lambda *args: str(tmp_path / "out"))
    steps.sink_ranked_by_doc(spark, odd_library)
    sql = f"""SELECT file_name, encode(string_agg(report_line || chr(10), '' ORDER BY rank))
              FROM ({steps.SINK_RANKED_BY_DOC_SQL}) GROUP BY ALL"""
    assert read_files_by_key(tmp_path / "out") == dict(fetch_rows(odd_library, sql))


def test_vocabulary_is_sorted_by_frequency(spark, sample_library):
    counts = steps.sort_by_frequency(spark, sample_library).collect()
    assert len(counts) > 1_000 and counts == sorted(
        counts, key=lambda row: (-row.cnt, row.word)
    )


def test_document_counts_are_stored_with_expected_schema(spark, corpus, tmp_path):
    result = stages.store_document_counts(
        corpus(PLAYS), str(tmp_path / "out"), TOKENIZER
    )
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert stored_df.dtypes == [
        ("file_name", "string"),
        ("word", "string"),
        ("cnt", "bigint"),
    ]
    assert ("play-two-2.txt", "fool", 3) in rows(
        stored_df
    ) and result.words_counted == 11


def test_regex_anchors_match_each_line_of_text_column(spark):
    df = spark.createDataFrame([(7, "xone\nxtwo")], "id int, body string")
    report = text_column_report(df, "body", "id", Tokenizer(("^x",)))
    assert rows(report.filter("scope = 'id'")) == [
        ("id", 7, 1, "one", 1),
        ("id", 7, 2, "two", 1),
    ]


def test_count_files_contain_one_unescaped_line_per_word(corpus, tmp_path):
    lines = corpus({"file": ['"quoted" a,b a,b back\\slash']})
    result = stages.store_corpus_counts(lines, str(tmp_path / "out"), Tokenizer())
    contents = b"".join(file.read_bytes() for file in tmp_path.glob("out/part-*"))
    assert sorted(contents.splitlines()) == [
        b'"quoted"\t1',
        b"a,b\t2",
        b"back\\slash\t1",
    ]
    assert rows(result.rows) == [('"quoted"', 1), ("a,b", 2), ("back\\slash", 1)]
    assert result.words_counted == 4


def test_malformed_count_lines_are_quarantined_once(spark, tmp_path):
    # Synthetic count files with a header, a null line and duplicate records.
    large_count_line = "big\t2000000000"
    raw_rows = [
        (1, 1, "word\tcount"),
        (1, 2, large_count_line),
        (2, 1, large_count_line),
        (2, 2, None),
    ]
    stages.rank_count_lines(
        make_dataframe(spark, "count_lines", raw_rows * 2), str(tmp_path)
    )
    assert (tmp_path / "corpus_report.txt").read_text() == "1: big, 4000000000\n"
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == [
        raw_rows[0],
        raw_rows[3],
    ]


def test_identical_subtotals_are_summed_and_invalid_rows_are_quarantined(
    spark, tmp_path
):
    invalid_rows = [
        (1, "a-1.txt", "king", -5),
        (1, "a-1.txt", "king", None),
        (1, None, "king", 1),
    ]
    subtotals = make_dataframe(
        spark, "archive_counts", [(1, "a-1.txt", "king", 2)] * 2 + invalid_rows
    )
    stages.rank_subtotals(subtotals, str(tmp_path))
    assert read_files_by_key(tmp_path / "document_reports") == {"a1": b"1: king, 4\n"}
    assert rows(spark.read.parquet(str(tmp_path / "rejected"))) == invalid_rows
