"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from functools import cache

import pytest

from fleetlens.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)


@cache
def within(one, other, edits):
    if not edits or not one or not other:
        return one == other or len(one + other) <= edits
    if one[0] == other[0]:
        return within(one[1:], other[1:], edits)
    return any(
        within(*suffixes, edits - 1)
        for suffixes in ((one[1:], other), (one, other[1:]), (one[1:], other[1:]))
    )


def brute_force_line_dedup(texts, max_edits):
    seen_lines = set()
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            is_blank = not line.encode().strip()
            if is_blank or not any(
                within(line, seen_line, max_edits) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            if not is_blank:
                seen_lines.add(line)
        yield None if text is None else "\n".join(retained_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_short_lines_from_small_alphabet_match_brute_force(
    spark, as_if_huge, max_edits
):
    rng = random.Random(max_edits)

    def generate_line():
        return "".join(rng.choices("ab😀 ", k=rng.randint(0, 7 + 2 * max_edits)))

    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(generate_line() for _ in range(6)) for _ in range(70)),
    ]
    assert column(dedup_lines(make_documents(spark, texts), max_edits), "text") == list(
        brute_force_line_dedup(texts, max_edits)
    )


def test_matches_one_edit_at_any_position_but_not_two(spark):
    originals = []
    one_edit_lines = []
    two_edit_lines = []
    for position in range(30):
        for edit_index, (inserted, n_deleted) in enumerate(
            [("#", 0), ("", 1), ("#", 1)]
        ):
            line = generate_text(3 * position + edit_index, 10)[: 29 + n_deleted]
            originals.append(line)
            one_edit_lines.append(
                line[:position] + inserted + line[position + n_deleted :]
            )
            two_edit_lines.append(line[:position] + "%%" + line[position:])
    texts = ["\n".join(lines) for lines in (originals, one_edit_lines, two_edit_lines)]
    assert column(dedup_lines(make_documents(spark, texts)), "text") == [
        texts[0],
        "",
        texts[2],
    ]


def test_templated_lines_match_brute_force(spark, as_if_huge):
    numbers = random.Random(0).sample(range(10_000), 400)
    texts = [
        f"{generate_text(number, 6)}\nThank you for reading our letter number {number}"
        for number in numbers
    ]
    assert column(dedup_lines(make_documents(spark, texts)), "text") == list(
        brute_force_line_dedup(texts, 1)
    )


def test_deduplicates_against_removed_lines_and_preserves_blank_lines(spark):
    rows = collect_sorted_records(
        dedup_lines(
            make_documents(spark, ["cold\n\ncold", "cord\n \nocld", "card\n\n"])
        )
    )
    assert [(row["text"], row["n_lines"], row["removed_lines"]) for row in rows] == [
        ("cold\n", 3, [2]),
        (" \nocld", 3, [0]),
        ("\n", 3, [0]),
    ]


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = generate_text(1, 20_000)
    multiline_text = generate_text(2, 100_000, words_per_line=5)
    texts = [
        long_line,
        long_line[:100_000] + "#" + long_line[100_001:],
        long_line + "##",
        multiline_text,
        multiline_text + "\nthe end",
        "same\n" * 20_000,
    ]
    assert column(dedup_lines(make_documents(spark, texts)), "text") == [
        long_line,
        "",
        long_line + "##",
        multiline_text,
        "the end",
        "same\n",
    ]
