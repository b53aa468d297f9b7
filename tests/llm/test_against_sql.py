"""Compare queries that have a SQL equivalent against DuckDB on sample, edge-case and empty corpora."""

import duckdb
import pytest
from pyspark.sql.types import StructType

from fleetlens.llm import queries, sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_records,
)
from tests.support import write_parquet


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, spark, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed % 5, 60 + seed, 7) + "#" * seed for seed in range(30)),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": [None, "en"][doc_id % 2]}
        for doc_id, text in enumerate(texts)
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        rows * (request.param == "odd"),
        StructType.fromDDL(DOCUMENT_SCHEMA),
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, sql.QUALITY_VERDICTS),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES),
    ],
    ids=["quality_verdicts", "deduplicated_lines"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = (
            connection.sql(statement).order("doc_id").to_arrow_table().to_pylist()
        )
    assert collect_sorted_records(query(spark, corpus_dir)) == expected
