"""Test the five corpus pipeline stages, end to end and individually."""

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import write_parquet

BENCHMARK_ITEM = generate_text(1000, 30, words_per_line=10)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    benchmark_schema = StructType.fromDDL("item_id bigint, text string")
    write_parquet(
        tmp_path / "benchmark.parquet",
        [{"item_id": 1, "text": BENCHMARK_ITEM}],
        benchmark_schema,
    )
    return tmp_path


def test_each_stage_filters_previous_stage_output(spark, corpus_dir, library_ids):
    clean_texts = {
        doc_id: generate_text(doc_id, 90, words_per_line=30) for doc_id in range(20)
    }
    dirty_texts = {
        20: "too short",
        21: generate_text(21, 90).replace(" ", "### "),
        22: f"{generate_text(22, 90)}\n{clean_texts[0].splitlines()[1]}!",
        23: clean_texts[1].replace("\n", " "),
        24: f"{generate_text(24, 40)} {BENCHMARK_ITEM} {generate_text(240, 40)}",
        25: f"{generate_text(25, 40)} {BENCHMARK_ITEM} {generate_text(250, 40)}",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    write_parquet(
        corpus_dir / "documents.parquet", rows, StructType.fromDDL(DOCUMENT_SCHEMA)
    )

    chunks = collect_sorted_records(
        corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "out"))
    )

    stage_outputs = {
        name: collect_sorted_records(spark.read.parquet(f"{corpus_dir}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in stage_outputs.items()
    } == {
        "quality_rules": [*clean_texts, 22, 23, 24, 25],
        "line_dedup": [*clean_texts, 22, 23, 24, 25],
        "near_dedup": [*clean_texts, 22, 24, 25],
        "decontamination": [*clean_texts, 22],
    }
    expected_texts = clean_texts | {22: generate_text(22, 90)}
    assert [
        (row["text"], row["n_chars"]) for row in stage_outputs["decontamination"]
    ] == [(t, len(t)) for t in expected_texts.values()]
    assert sum(chunk["length"] for chunk in chunks) == sum(
        len(library_ids(text)) + 1 for text in expected_texts.values()
    )


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [50, 50, 51, None]),
        ("line_dedup", [*range(8), 50, 50, 51, None]),
        ("near_dedup", [0, 4, 5, 6, 7, 50, 51, None]),
        ("decontamination", [*range(8), 50, 50, None]),
        ("packing", [*range(8), 50, 50, 51, None]),
    ],
)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, corpus_dir, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        generate_text(1, 60),
        f"{generate_text(2, 50_000)} {BENCHMARK_ITEM}",
        generate_text(3, 60),
    ]
    edge_case_df = make_documents(
        spark, texts, [*range(8), 50, 50, 51, None], lang=None, source=None
    )
    docs_df = with_clashing_columns(
        edge_case_df, "kept", "n_lines", "given", "fingerprint", "matches", "ids"
    )
    result_df = stage(spark, docs_df, str(corpus_dir))

    assert [
        row["doc_id"]
        for row in collect_sorted_records(result_df)
        if not row.get("start")
    ] == kept_ids
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    empty_df = stage(spark, docs_df.limit(0), str(corpus_dir))
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)
