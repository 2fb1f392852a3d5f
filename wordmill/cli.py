"""Command-line interface for ``python -m wordmill`` and ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wordmill.functions.formats import STYLE_PADDING
from wordmill.plans.ingest import ingest_folder
from wordmill.plans.reports import ReportOptions, full_report
from wordmill.plans.stages import rank_count_folder
from wordmill.queries import all_queries
from wordmill.session import build_session
from wordmill.sinks.reports import CODECS
from wordmill.sinks.tables import write_table
from wordmill.sources.rules import read_tokenizer
from wordmill.streaming.files import maintain_corpus_report, stream_documents
from wordmill.streaming.jobs import StreamJob
from wordmill.tokenizer import Tokenizer


def _get_tokenizer_options(args: argparse.Namespace) -> dict:
    return {
        "pattern_files": args.patterns,
        "stop_word_files": args.stop_words,
        "strip_marks": args.strip_marks,
        "language": args.language,
        "case_sensitive": args.case_sensitive,
        "min_length": args.min_length,
    }


def _get_report_options(args: argparse.Namespace) -> ReportOptions:
    return ReportOptions(
        args.top, args.max_rows, args.style, args.separator, args.compression
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the corpus report and one report per document."""
    settings = {
        "options": _get_report_options(args),
        "unpack": args.unpack,
        **_get_tokenizer_options(args),
    }
    result = full_report(spark, args.input, args.out, **settings)
    print(f"{result.words_counted} words counted; the reports are in {args.out}")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the corpus report up to date with the files that are new in a folder."""
    tokenizer = read_tokenizer(spark, **_get_tokenizer_options(args))
    job = StreamJob(spark, args.out, args.every)
    lines = stream_documents(job, args.input, args.unpack)
    maintain_corpus_report(job, lines, tokenizer, _get_report_options(args)).wait()


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, sum and rank a folder of count files into one corpus report."""
    rank_count_folder(spark, args.input, args.out, _get_report_options(args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files that are new in a folder into a table of numbered lines."""
    store = ingest_folder(spark, args.input, args.out)
    n_loaded = store.read("loaded").count()
    n_unreadable = store.read("unreadable").count()
    print(f"{n_loaded} files loaded so far, {n_unreadable} unreadable")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a library folder and store its result as Parquet."""
    write_table(all_queries()[args.name].run(spark, args.input), args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordmill")
    subparsers = parser.add_subparsers(required=True)
    for handler in (_report, _watch, _rank, _ingest, _query):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is _query:
            subparser.add_argument(
                "name", choices=sorted(all_queries()), metavar="name"
            )
        subparser.add_argument(
            "input", help="the folder to read, or a pattern of text files"
        )
        subparser.add_argument("out", help="the folder to write")
        if handler in (_report, _watch):
            _add_counting_arguments(subparser)
        if handler in (_report, _watch, _rank):
            _add_report_arguments(subparser)
        if handler is _watch:
            subparser.add_argument(
                "--every", help="keep running at an interval like '1 minute'"
            )
    return parser


def _add_counting_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--patterns",
        action="append",
        default=[],
        metavar="FILE",
        help="Java regexes to blank",
    )
    add(
        "--stop-words",
        action="append",
        default=[],
        metavar="FILE",
        help="words to leave out",
    )
    add("--strip-marks", action="store_true", help="blank ASCII punctuation and digits")
    add("--language", help="add the built-in stop list of a language, such as english")
    add("--case-sensitive", action="store_true", help="count capitalised forms apart")
    add(
        "--min-length",
        type=int,
        default=Tokenizer.min_length,
        help="the shortest word to count",
    )
    add("--unpack", action="store_true", help="open .gz, .bz2 and .zip files")


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--top", type=int, default=ReportOptions.k, help="the length of each report")
    add("--max-rows", type=int, help="a limit on all document reports together")
    add("--style", choices=STYLE_PADDING, default=ReportOptions.style)
    add(
        "--separator",
        default=ReportOptions.separator,
        help="what stands between word and count",
    )
    add(
        "--compression",
        choices=list(filter(None, CODECS)),
        help="a codec for the report files",
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)
