"""Test benchmark decontamination against a brute-force scan of every window for every item."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

from fleetlens.llm import queries
from fleetlens.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
    with_fragments,
)
from fleetlens.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import assert_same_rows, read_rows


def make_benchmark(spark, texts, ids=None):
    return literal_table(
        spark, zip(ids or range(len(texts)), texts), "item_id bigint, text string"
    )


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def brute_force_matches(texts, items, config):
    """For each text, yield a mapping from matched item ID to its highest similarity."""

    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(config.shingle_words))))

    def compute_simhash(words):
        hashes = [f"{xxhash.xxh64_intdigest(word.encode(), 42):064b}" for word in words]
        return int(
            "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)), 2
        )

    def sum_weights(shingle_counts):
        return sum(
            n / (1 + math.log(item_frequency[shingle] or 1))
            for shingle, n in shingle_counts.items()
        )

    def score_windows(words, item):
        for start in range(len(words) - len(item) + 1):
            window = words[start : start + len(item)]
            item_shingles = count_shingles(item)
            window_shingles = count_shingles(window)
            if (
                item_shingles & window_shingles
                and (compute_simhash(window) ^ compute_simhash(item)).bit_count()
                <= config.radius
            ):
                yield sum_weights(item_shingles & window_shingles) / (
                    sum_weights(item_shingles)
                    + (window_shingles - item_shingles).total()
                )

    items = [words_of(item) for item in items]
    item_frequency = Counter(
        shingle for item in items for shingle in count_shingles(item)
    )
    for words in map(words_of, texts):
        best_scores = {
            item_id: max(score_windows(words, item), default=0)
            for item_id, item in enumerate(items)
        }
        yield {
            item_id: pytest.approx(score)
            for item_id, score in best_scores.items()
            if score >= config.min_similarity
        }


@pytest.mark.parametrize(
    "matching, index_words",
    [(MatchConfig(), 1_000_000), (MatchConfig(3, 0.55, 5), 200)],
)
def test_fuzzy_matches_agree_with_brute_force(spark, matching, index_words):
    rng = random.Random(1)
    items = [
        f"{generate_text(0, 8 * (seed % 2))} {generate_text(seed, 6 * seed)}"
        for seed in range(1, 12)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(100, 160):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts.append(
            " ".join(
                [
                    generate_text(seed, seed % 7),
                    *words,
                    generate_text(2 * seed, seed % 5),
                ]
            )
        )

    flagged_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        matching,
        index_words,
    )
    actual = column(flagged_df, "matches")
    expected = list(brute_force_matches(texts, items, matching))
    assert [
        {match["item_id"]: match["similarity"] for match in matches}
        for matches in actual
    ] == expected
    assert sum(match["similarity"] < 1 for matches in actual for match in matches) >= 5


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = [
        " ".join(words_of(row["text"])) for row in read_rows(sample_dir, "benchmark")
    ]
    contains_item = [
        any(item in text for item in items)
        for text in (" ".join(words_of(text)) for text in sample_texts)
    ]
    assert any(contains_item)
    assert (
        column(queries.benchmark_contamination(spark, sample_dir), "contaminated")
        == contains_item
    )


@pytest.mark.parametrize("words_before", [4080, 200_000])
def test_finds_item_in_long_text_ignoring_case_and_punctuation(spark, words_before):
    item = generate_text(1, 30)
    text = (
        f"{generate_text(2, words_before)} «{item.upper().replace(' ', ',\n')}» {item}"
    )
    (row,) = collect_sorted_records(
        find_contamination(make_documents(spark, [text]), make_benchmark(spark, [item]))
    )
    assert row["matches"] == [
        {"item_id": 0, "start_word": words_before, "distance": 0, "similarity": 1.0}
    ]


def test_shared_item_template_is_not_contamination(spark):
    template = generate_text(0, 60)
    items = [f"{template} {generate_text(seed, 6)}" for seed in range(1, 40)]
    clean_df = decontaminate(
        make_documents(spark, [f"{template} {generate_text(99, 6)}", items[3], None]),
        make_benchmark(spark, items),
    )
    assert column(clean_df, "doc_id") == [0, 2]


def test_fragments_use_long_lines_and_first_and_last_lines_unique_to_an_item(spark):
    template = generate_text(0, 20)
    first = generate_text(1, 7)
    middle = generate_text(2, 13)
    last = generate_text(3, 6)
    items = [
        None,
        f"{first}\n{middle}\n{last}",
        f"one\n{template}\ntwo",
        f"three\n{template}\nfour",
    ]
    expected = [*enumerate(items), (1, middle), (1, f"{first}\n{last}")]
    assert_same_rows(with_fragments(make_benchmark(spark, items)), expected)


def test_handles_edge_case_items_and_empty_benchmark(spark):
    docs_df = make_documents(
        spark, ["yes or no", generate_text(1, 9), generate_text(2, 9)]
    )
    benchmark_df = make_benchmark(
        spark,
        [
            None,
            "",
            "yes or no",
            generate_text(1, 9),
            generate_text(1, 9),
            generate_text(2, 9),
        ],
        [1, 2, 3, 4, 4, None],
    )
    actual = column(find_contamination(docs_df, benchmark_df), "matches")
    assert [[match["item_id"] for match in matches] for matches in actual] == [
        [],
        [4],
        [None],
    ]
    assert (
        column(find_contamination(docs_df, benchmark_df.limit(0)), "contaminated")
        == [False] * 3
    )
