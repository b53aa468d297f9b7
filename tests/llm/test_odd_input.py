"""Test the operators' shared contract for nulls, duplicate rows, column name collisions and empty input."""

import pytest

from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.line_dedup import dedup_lines
from fleetlens.llm.near_dedup import group_near_duplicates
from fleetlens.llm.pseudonyms import pseudonymise
from fleetlens.llm.quality import assess
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.substring_dedup import dedup_substrings
from fleetlens.llm.token_counts import count_tokens
from fleetlens.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    INTERNAL_COLUMN_NAMES,
    make_documents,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)

# One output column per operator.
RESULT_COLUMNS = (
    "contaminated",
    "n_tokens",
    "n_replaced",
    "kept_bytes",
    "shard",
    "kept",
    "removed_lines",
    "fingerprint",
)


@pytest.fixture
def operator(spark, vocabulary, tmp_path, result):
    benchmark_df = literal_table(
        spark, [(1, generate_text(1, 20))], "item_id bigint, text string"
    )
    return {
        "contaminated": lambda docs_df: find_contamination(
            docs_df, with_clashing_columns(benchmark_df, "item", "words")
        ),
        "n_tokens": lambda docs_df: count_tokens(docs_df, vocabulary, str(tmp_path)),
        "n_replaced": lambda docs_df: pseudonymise(docs_df, "made up for the test"),
        "kept_bytes": dedup_substrings,
        "shard": assign_shards,
        "kept": assess,
        "removed_lines": dedup_lines,
        "fingerprint": group_near_duplicates,
    }[result]


@pytest.mark.parametrize("result", RESULT_COLUMNS)
def test_preserves_input_rows_and_columns_and_handles_empty_input(
    spark, operator, result
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        generate_text(3, 60),
        generate_text(4, 60),
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, None]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, ids, lang=None, source=None), result.upper()
    )
    result_df = operator(docs_df)
    rows = collect_sorted_records(result_df)

    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, zip(ids, texts))
    )
    assert all(
        row[name] == f"my {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    assert result.upper() not in result_df.columns
    assert all(row[result] is not None for row in rows)
    first_copy, second_copy = (
        row for row in rows if row["text"] == generate_text(1, 60)
    )
    assert first_copy == second_copy

    empty_df = operator(docs_df.limit(0))
    assert empty_df.dtypes == result_df.dtypes
    assert collect_sorted_records(empty_df) == []
