"""Word-frequency reports and corpus statistics on Apache Spark."""

from wordmill.plans.reports import (
    ReportOptions,
    corpus_report,
    document_report,
    full_report,
    text_column_report,
)
from wordmill.session import build_session
from wordmill.sources.library import Library
from wordmill.sources.rules import read_tokenizer
from wordmill.sources.text_files import read_documents
from wordmill.tokenizer import Tokenizer

__all__ = [
    "Library",
    "ReportOptions",
    "Tokenizer",
    "build_session",
    "corpus_report",
    "document_report",
    "full_report",
    "read_documents",
    "read_tokenizer",
    "text_column_report",
]
