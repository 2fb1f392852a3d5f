"""End-to-end pipeline tests on a synthetic corpus with rows for every filter stage to drop."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import rows
from tests.llm.samples import CLASHING_COLUMNS, EDGE_CASE_ROWS, generate_text
from wordmill.llm import corpus
from wordmill.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(500, 30)
GOOD_DOCUMENTS = [(100 + n, generate_text(100 + n)) for n in range(40)]
# The insult is synthetic test data.
TOXIC_DOCUMENTS = [
    (200 + n, generate_text(200 + n).replace(".", " you blockhead.")) for n in range(20)
]
LONG_TEXT = generate_text(600, 2_000)
INJECTED_DOCUMENTS = [
    (300, f"Home | News | Sport\n{LONG_TEXT}"),
    (301, f"{LONG_TEXT} Fin."),
    (302, f"{generate_text(302)} {BENCHMARK_ITEM}"),
]


def write_corpus(spark, corpus_dir, documents, labels, benchmark_items):
    rows_by_table = {
        "documents": [
            (i, text, None, None, text and len(text) or None) for i, text in documents
        ],
        "labels": labels,
        "benchmark": benchmark_items,
    }
    for name, table_rows in rows_by_table.items():
        table: pa.Table = spark.createDataFrame(
            table_rows, corpus.SCHEMAS[name]
        ).toArrow()
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = (
        [(i, 1, 0) for i, _ in GOOD_DOCUMENTS]
        + [(i, 1, 1) for i, _ in TOXIC_DOCUMENTS[:15]]
        + [(0, None, None)]
    )
    documents = EDGE_CASE_ROWS + GOOD_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents,
        labels,
        [(0, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_documents(spark, folder):
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    docs, dropped_ids = (
        corpus.read_table(spark, folder, "documents").withColumns(extra_columns),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            [
                i
                for (i,) in rows(
                    docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
                )
            ]
        )
        docs = filtered_df
    assert dropped_ids == [
        [*range(9), None],
        [i for i, _ in TOXIC_DOCUMENTS],
        [20, 22, 301],
        [302],
    ]
    assert rows(docs.filter("doc_id = 300").select("text", "n_chars")) == [
        (LONG_TEXT, len(LONG_TEXT))
    ]

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert rows(pieces_df.filter("piece = 0").select("doc_id")) == rows(
        docs.select("doc_id")
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
