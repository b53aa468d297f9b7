"""Test quality filtering with adaptive thresholds."""

import numpy as np
import pytest

from fleetlens.llm import quality, queries
from tests.llm.corpus import (
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import read_rows, rows_of


def marked_up(seed):
    """Generate symbol-heavy synthetic text with an asterisk before every space."""
    return generate_text(seed, 80).replace(" ", "* ")


def test_counts_match_manual_calculation(spark):
    text = "a b c a b c É#\n\n \nX <y>\nX <y>\n \nX <y> "
    (row,) = collect_sorted_records(quality.assess(make_documents(spark, [text])))
    assert [row[name] for name in quality.COUNTS] == [13, 20, 7, 1, 12, 4, 3]


def test_base_filter_handles_boundary_values_and_long_text(spark):
    borderline_text = f"{generate_text(1, 25)} {generate_text(2, 25)} {generate_text(1, 25)} {generate_text(3, 25)}"
    texts = [
        None,
        generate_text(1, 49),
        generate_text(1, 50),
        borderline_text,
        borderline_text.rpartition(" ")[0],
        f"{generate_text(4, 90_000)} {generate_text(4, 90_000)}",
    ]
    assert column(quality.assess(make_documents(spark, texts)), "base_failed") == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]


def test_uses_source_thresholds_with_language_fallback_for_small_sources(
    spark, as_if_huge
):
    def make_source_documents(lang, source, baseline_texts, first_id):
        texts = [marked_up(0), *baseline_texts]
        return make_documents(
            spark, texts, range(first_id, first_id + len(texts)), lang, source
        )

    docs_df = (
        make_source_documents(
            "en", "books", [generate_text(seed, 80) for seed in range(200)], 0
        )
        .union(make_source_documents("en", "wiki", map(marked_up, range(20)), 1000))
        .union(make_source_documents("de", None, map(marked_up, range(20)), 2000))
        .union(make_source_documents("en", "small", [], 3000))
        .union(make_source_documents("de", "small", [], 4000))
        .union(make_source_documents(None, "small", [], 5000))
    )
    rejected = [
        row
        for row in collect_sorted_records(quality.assess(docs_df, min_docs=10))
        if not row["kept"]
    ]
    assert {row["doc_id"]: row["broken_rules"] for row in rejected} == dict.fromkeys(
        [0, 3000, 5000], ["symbols"]
    )


def test_merged_sketches_give_full_dataset_thresholds_within_one_percent(spark):
    texts = [generate_text(seed, 100) + "#" * seed for seed in range(1, 201)]
    sketches = [
        quality.build_sketches(quality.measure(make_documents(spark, batch)))
        for batch in (texts, texts[:70], texts[70:])
    ]
    full_thresholds = rows_of(quality.compute_thresholds(sketches[0], reach=0))
    assert (
        rows_of(quality.compute_thresholds(sketches[1].union(sketches[2]), reach=0))
        == full_thresholds
    )
    assert full_thresholds[0][2]["symbols"]["upper"] == pytest.approx(1.5, rel=0.01)


def test_predictions_match_held_out_labels(spark, sample_dir):
    predictions = {
        row["doc_id"]: row
        for row in collect_sorted_records(queries.quality_verdicts(spark, sample_dir))
    }
    labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if not predictions[row["doc_id"]]["base_failed"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]]["kept"] == label
                    for row in labels
                    if row["quality"] == label
                ]
            )
            >= 0.99
        )
