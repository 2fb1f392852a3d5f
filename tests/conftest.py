from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import libraries
from wordmill import session

# Thresholds low enough for a few hundred rows to trigger the code paths for large and skewed data,
# plus a time zone whose UTC offset is not a whole number of hours.
TIGHT_LIMITS = {
    session.BROADCAST_BYTES.key: "0",
    session.MAX_ROWS_PER_KEY.key: "20",
    session.BLOCK_LINES.key: "4",
    session.WHOLE_FILE_BYTES.key: "16",
    session.CLUSTER_BYTES.key: "0",
    session.TILE_VECTORS.key: "4",
    session.VECTOR_ENTRIES.key: "60",
    session.TILE_ENTRIES.key: "300",
    session.BAND_ENTRIES.key: "400",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, on which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = session.build_session("local[*]", conf)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(scope="session")
def sample_library() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_library(tmp_path_factory) -> str:
    return libraries.write_library(
        tmp_path_factory.mktemp("odd"), libraries.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_library(tmp_path_factory) -> str:
    return libraries.write_library(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def corpus(spark):
    """Return a factory for ``(file_name, line_no, text)`` DataFrames, given each file's lines."""

    def make_corpus(lines_by_file: dict[str, list[str | None]]):
        rows = [
            (file_name, line_no, text)
            for file_name, lines in lines_by_file.items()
            for line_no, text in enumerate(lines, start=1)
        ]
        return libraries.make_dataframe(spark, "corpus_lines", rows)

    return make_corpus
