"""Language identification. The pages and their addresses are made up for the test."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetlens.llm import queries, tables, trigram_model
from fleetlens.llm.language_id import identify_languages
from fleetlens.sources.tables import literal_table
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    collect_sorted_records,
    with_clashing_columns,
)

ENGLISH = "the weather was rather nice and they thought that the children should walk through the town "
GERMAN = "das wetter war ziemlich schön und sie dachten dass die kinder durch die stadt gehen sollten "


def make_pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return literal_table(
        spark, rows_with_ids, "page_id bigint, url string, html string"
    )


def train_model(spark, rows):
    return trigram_model.train(literal_table(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark,
        [
            ("en", ENGLISH),
            ("de", GERMAN),
            (None, "unlabelled"),
            ("fr", None),
            ("de", "42"),
        ],
    )


def test_classifies_held_out_documents_from_text_alone(spark, sample_dir):
    docs_df = tables.read_documents(spark, sample_dir)
    is_held_out = col("doc_id") % 4 == 0
    text_only_df = docs_df.filter(is_held_out).selectExpr(
        "lang AS truth", "'' AS url", "text AS html"
    )
    rows = collect_sorted_records(
        identify_languages(
            text_only_df, trigram_model.train(docs_df.filter(~is_held_out)), ["truth"]
        ),
        "truth",
    )
    assert np.mean([row["lang"] == row["truth"] for row in rows]) >= 0.97


def test_sample_predictions_match_declared_languages(spark, sample_dir):
    rows = collect_sorted_records(queries.page_languages(spark, sample_dir), "page_id")
    combined_accuracy, text_accuracy = (
        np.mean([row[name] == row["declared_lang"] for row in rows])
        for name in ("lang", "text_lang")
    )
    assert combined_accuracy >= max(text_accuracy, 0.98)


def test_blank_page_falls_back_to_host_then_domain_then_suffix(
    spark, as_if_huge, model
):
    expected_by_url = {
        "https://user@EN.shop.example:8080/x": "en",
        "http://new.shop.example": "de",
        "http://unseen.example./": "de",
        "//unseen.test?x": "en",
        "not an address": "en",
    }
    sites = [
        ("en.shop.example", ENGLISH, 12),
        ("www.shop.example", GERMAN, 30),
        ("news.test", ENGLISH, 40),
    ]
    pages_with_text = [
        (f"http://{host}/{page}", text)
        for host, text, n_pages in sites
        for page in range(n_pages)
    ]
    rows = collect_sorted_records(
        identify_languages(
            make_pages(
                spark, [*((url, None) for url in expected_by_url), *pages_with_text]
            ),
            model,
        ),
        "page_id",
    )
    assert [
        (row["lang"], row["text_lang"]) for row in rows[: len(expected_by_url)]
    ] == [(lang, None) for lang in expected_by_url.values()]


def test_declared_language_applies_to_blank_pages_but_does_not_override_visible_text(
    spark, model
):
    boilerplate = (
        f"<script>{GERMAN * 9}</script><!-- {GERMAN * 9} --><nav>{GERMAN * 9}</nav>"
    )
    html_pages = [
        '<html lang="de-AT"><p>42</p>',
        "<META content='de' http-equiv=Content-Language>",
        f"<html lang=de>{boilerplate}<p>{ENGLISH}",
        "<" * 100_000 + ENGLISH + GERMAN * 10_000,
        *[f"<html lang=en>{ENGLISH}"] * 3,
        *[f"<html lang=de>{GERMAN}"] * 3,
    ]
    rows = collect_sorted_records(
        identify_languages(
            make_pages(spark, [(None, html) for html in html_pages]), model
        ),
        "page_id",
    )
    assert [row["declared_lang"] for row in rows[:4]] == ["de", "de", "de", None]
    assert [row["lang"] for row in rows[:4]] == ["de", "de", "en", "de"]


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        ("http://a.example", "<html lang=en>"),
        ("http://a.example", f"<html lang=en>{GERMAN * 5}"),
    ]
    blank_page, _ = collect_sorted_records(
        identify_languages(make_pages(spark, rows), model, smoothing=1), "page_id"
    )
    # The German page halves the English prior at each of the four levels. It also incorrectly declares English.
    english_score = 1 / 32 * 0.9
    german_score = 31 / 32 * (1 + 0.05) / 2
    assert (blank_page["lang"], blank_page["confidence"]) == (
        "de",
        pytest.approx(german_score / (english_score + german_score)),
    )


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark, model):
    edge_case_df = with_clashing_columns(
        make_pages(spark, [(None, None), ("", "")]), "vote", "Host", "lang"
    )
    result_df = identify_languages(edge_case_df.union(edge_case_df), model)
    rows = collect_sorted_records(result_df, "page_id")
    assert [(row["lang"], row["confidence"], row["host"]) for row in rows] == [
        ("de", 0.5, None)
    ] * 4
    assert all(
        row[name] == f"my {name}"
        for row in rows
        for name in (*INTERNAL_COLUMN_NAMES, "vote")
    )

    empty_df = identify_languages(edge_case_df.limit(0), model)
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)
    assert [
        row["lang"]
        for row in collect_sorted_records(
            identify_languages(edge_case_df, train_model(spark, [])), "page_id"
        )
    ] == ["und", "und"]
