"""Test reading text folders and rule files. The corrupt bytes and invalid regexes are synthetic."""

import bz2
import gzip
import io
import os
import zipfile

import pytest
from pyspark.errors import PythonException

from tests.compare import rows
from tests.conftest import settings
from wordmill import Library, Tokenizer, read_documents, read_tokenizer
from wordmill.plans import deliveries, ingest
from wordmill.plans.ingest import ingest_folder, ingest_rules, read_ingested_lines
from wordmill.session import WHOLE_FILE_BYTES
from wordmill.sources import listing, rules
from wordmill.streaming.files import stream_documents
from wordmill.streaming.jobs import StreamJob

FILES = {
    "one/ends.txt": (
        b"red red\r\nblue\rgreen\n\nlast",
        ["red red", "blue", "green", "", "last"],
    ),
    "one/bom.txt": (
        b"\xef\xbb\xbffirst word of the file\n",
        ["first word of the file"],
    ),
    "one/only-bom.txt": (b"\xef\xbb\xbf", []),
    "one/empty.txt": (b"", []),
    "one/blank": (b"\n", [""]),
    "k=v/a+b c%20é#.txt": (
        b"caf\xe9 \xe2\x80\xa8 \x0c and more",
        ["caf\ufffd \u2028 \x0c and more"],
    ),
    "two/notes 12:30 [draft].txt": (b"timed", ["timed"]),
    "two/ends.txt": (b"same name", ["same name"]),
    "two/notes.gz": (b"not\npacked", ["not", "packed"]),
    "_drafts/b.txt": (b"draft", ["draft"]),
    ".old/c.txt": (b"old", ["old"]),
    "one/d.txt._COPYING_": (b"copied", ["copied"]),
    "two/_hidden=1.txt": (b"skipped", []),
    "two/.hidden": (b"skipped", []),
}
LINES = sorted(
    (path, line_no, path.split("/")[1], text)
    for path, (_, lines) in FILES.items()
    for line_no, text in enumerate(lines, start=1)
)


def write(folder, path, content):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(content)
    return str(folder / path)


@pytest.fixture
def inbox(tmp_path):
    for path, (content, _) in FILES.items():
        write(tmp_path / "my texts[1]", path, content)
    write(tmp_path / "my texts1", "sibling.txt", b"wrong folder")
    return tmp_path / "my texts[1]"


def test_reads_each_line_once_with_file_basename(spark, inbox):
    docs_df = read_documents(spark, [str(inbox), f"{inbox}/", f"{inbox}/one"])
    assert rows(docs_df) == sorted((name, text) for _, _, name, text in LINES)


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_documents(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError, match="md"):
        read_documents(spark, [str(tmp_path), f"{tmp_path}/*.md"])


def test_accepts_glob_patterns_and_file_paths(spark, inbox):
    paths = [
        f"{inbox}/*/{{b,c}}.txt",
        f"{inbox}/k?v",
        f"{inbox}/two/notes 12:30 [draft].txt",
    ]
    names = rows(read_documents(spark, paths).select("file_name"))
    assert names == [
        ("a+b c%20é#.txt",),
        ("b.txt",),
        ("c.txt",),
        ("notes 12:30 [draft].txt",),
    ]


def test_lists_wide_directory_tree_in_multiple_rounds(spark, tmp_path):
    write(tmp_path, "deep/er/file", b"found")
    for i in range(listing.ENTRIES_PER_TASK):
        os.link(tmp_path / "deep/er/file", tmp_path / str(i))
    files = listing.list_files(spark, str(tmp_path))
    assert files.count() == listing.ENTRIES_PER_TASK + 1
    assert rows(files.filter("file_path LIKE '%/%'").drop("path")) == [
        ("deep/er/file", 5)
    ]


def test_streaming_read_matches_batch_read(spark, inbox, tmp_path):
    job = StreamJob(spark, str(tmp_path / "out[1]"))
    job.maintain(
        stream_documents(job, str(inbox)), lambda store, df: store.append("lines", df)
    )
    assert rows(job.wait().read("lines")) == sorted(
        (name, text) for _, _, name, text in LINES
    )


def test_pattern_reports_record_unmatched_patterns(spark, inbox, tmp_path):
    inputs = {"ends": ["*/ends.txt", "two/e*", "*.txt"], "none": ["ONE"]}
    reports_df = deliveries.write_pattern_reports(
        spark, str(inbox), inputs, str(tmp_path / "out")
    )
    assert rows(reports_df)[0] == ("ends", 1, "red", 2, 2, 7)
    assert (
        (tmp_path / "out/reports/ends.txt")
        .read_text()
        .startswith("1: red, 2\n2: blue, 1\n")
    )
    errors_df = spark.read.parquet(str(tmp_path / "out/pattern_errors"))
    assert rows(errors_df) == [("ends", "*.txt"), ("none", "ONE")]


def test_counts_match_across_compression_formats(spark, tmp_path):
    text = b"\xef\xbb\xbf" + b"king fool\r\nking\r\rqueen\n" * 9 + b"end"
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in {
            "in/": b"",
            "in/d": text,
            "empty": b"",
            ".hidden": text,
        }.items():
            zip_file.writestr(name, content)
    files = {"a": text, "b.gz": gzip.compress(text), "c.bz2": bz2.compress(text)}
    for name, content in (files | {"all.zip": archive.getvalue()}).items():
        write(tmp_path / "in", name, content)
    with settings(spark, {WHOLE_FILE_BYTES.key: "13"}):
        result = deliveries.count_compressed_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    file_codecs = zip("abcd", ["plain", "gzip", "bzip2", "zip"])
    expected = [(name, codec, 37, 37, 4, "king") for name, codec in file_codecs]
    assert rows(result.rows) == [*expected, ("empty", "zip", 0, 0, 0, None)]
    assert result.words_counted == 4 * 37

    write(tmp_path / "in", "cut.gz", files["b.gz"][:-9])
    with pytest.raises(PythonException, match="cut.gz"):
        deliveries.count_compressed_folder(
            spark, f"{tmp_path}/in", f"{tmp_path}/again", Tokenizer()
        )


def test_ingest_adds_only_new_files_and_retries_unreadable_ones(spark, inbox, tmp_path):
    output_path = str(tmp_path / "lines")
    expected = spark.createDataFrame(
        [("one/late.txt",), ("one/_late.tmp",)], "file_path string"
    )
    for _ in range(2):
        store = ingest_folder(spark, str(inbox), output_path, expected)
        assert rows(read_ingested_lines(store)) == LINES
        assert rows(store.read("unreadable")) == [("one/late.txt",)]

    os.utime(write(inbox, "one/late.txt", b"at last"), (1_000, 1_000))
    store = ingest_folder(spark, str(inbox), output_path, expected)
    late_row = ("one/late.txt", 1, "late.txt", "at last")
    assert rows(read_ingested_lines(store)) == sorted([*LINES, late_row])
    assert store.read("unreadable").isEmpty()


def test_ingest_records_unreadable_files_separately(
    spark, inbox, tmp_path, monkeypatch
):
    files = listing.list_files(spark, str(inbox))
    monkeypatch.setattr(ingest, "list_files", lambda *args: files)
    (inbox / "two/ends.txt").unlink()
    store = ingest_folder(spark, str(inbox), str(tmp_path / "lines"))
    assert rows(read_ingested_lines(store)) == [
        line for line in LINES if line[0] != "two/ends.txt"
    ]
    assert rows(store.read("unreadable")) == [("two/ends.txt",)]


def test_line_numbers_are_consecutive_across_file_splits(
    spark, inbox, tmp_path, tight_limits
):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 600)]
    write(inbox, "one/large.txt", "".join(f"{text}\r\n" for text in texts).encode())
    store = ingest_folder(spark, str(inbox), str(tmp_path / "lines"))
    large_file_rows = [
        ("one/large.txt", n, "large.txt", text) for n, text in enumerate(texts, 1)
    ]
    assert rows(read_ingested_lines(store)) == sorted(LINES + large_file_rows)


def test_reads_rules_verbatim_and_drops_blanks_and_duplicates(spark, tmp_path):
    stop_path = write(tmp_path, "stop.txt", b'the\r\nand\r\n\r\nthe\r\nodd"\r\n is')
    first = write(tmp_path, "z[1].txt", b"bc\nab\nbc\n")
    second = write(tmp_path, "a.txt", b"\\d+")
    tokenizer = read_tokenizer(
        spark, [first, second, write(tmp_path, "empty", b"")], [stop_path]
    )
    assert tokenizer.patterns == ("bc", "ab", r"\d+")
    assert tokenizer.stop_words == ("the", "and", 'odd"', " is")


def test_presets_work_without_rule_files(spark, corpus):
    tokenizer = read_tokenizer(spark, strip_marks=True, language="english")
    lines = corpus({"file": ["The King's crown, which they took in 1603."]})
    assert rows(tokenizer.words(lines)) == [("crown",), ("king",), ("took",)]


def test_validates_regexes_against_java_syntax(spark, tmp_path):
    rules_path = write(
        tmp_path, "draft", b"\\p{Punct}\n(?P<python>x)\n(open\n\\p{Punct}"
    )
    assert rows(ingest_rules(spark, [rules_path], [], str(tmp_path / "table"))) == [
        ("pattern", "draft", 1, r"\p{Punct}", 2, True),
        ("pattern", "draft", 2, "(?P<python>x)", 1, False),
        ("pattern", "draft", 3, "(open", 1, False),
    ]
    with pytest.raises(ValueError, match="draft, line 2"):
        read_tokenizer(spark, [rules_path])


def test_rejects_missing_hidden_and_oversized_rule_files(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        read_tokenizer(spark, stop_word_files=[str(tmp_path / "absent")])
    with pytest.raises(ValueError, match="hidden"):
        read_tokenizer(spark, stop_word_files=[write(tmp_path, ".stop", b"the")])
    monkeypatch.setattr(rules, "MAX_RULE_LINES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        read_tokenizer(spark, stop_word_files=[write(tmp_path, "long", b"a\nb\nc")])


def test_logs_rule_file_with_no_rules(spark, odd_library, caplog):
    assert Library(spark, odd_library).rules(stop_words=["standrad"]) == []
    assert "standrad" in caplog.text
