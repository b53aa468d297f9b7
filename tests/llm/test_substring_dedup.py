"""Test substring deduplication against a brute-force reference that stores every byte window in a set."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm.substring_dedup import dedup_substrings
from fleetlens.llm.suffix_buckets import bucket_pointers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import rows_of


def brute_force_substring_dedup(texts, min_bytes):
    """Yield the removed spans and retained bytes for each text."""
    seen = set()
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window not in seen:
                seen.add(window)
            elif spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = start + min_bytes
            else:
                spans.append({"start": start, "end": start + min_bytes})
        retained_bytes = bytearray(data)
        for span in reversed(spans):
            del retained_bytes[span["start"] : span["end"]]
        yield spans, bytes(retained_bytes)


def assert_matches_brute_force(spark, texts, min_bytes, **options):
    rows = collect_sorted_records(
        dedup_substrings(make_documents(spark, texts), min_bytes, **options)
    )
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == list(
        brute_force_substring_dedup(texts, min_bytes)
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1).map(bytes),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_bucket_pointers_order_suffixes_by_fixed_length_prefix(pattern, repeats, depth):
    data = pattern * repeats + pattern[::-1] + pattern
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)
    pairs = {
        (data[start : start + depth], pointers[start])
        for start in range(len(data) - depth + 1)
    }
    assert len(pairs) == len(dict(pairs))
    assert [pointer for _, pointer in sorted(pairs)] == sorted(
        set(dict(pairs).values())
    )


def test_sample_deduplication_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (text, (spans, retained_bytes)) in enumerate(
            zip(sample_texts, brute_force_substring_dedup(sample_texts, 100))
        )
    ]
    assert sorted(rows_of(queries.repeated_substrings(spark, sample_dir))) == expected


@pytest.mark.parametrize("min_bytes, runs_per_anchor", [(2, 4096), (12, 4096), (12, 3)])
def test_texts_from_small_alphabet_match_brute_force(
    spark, as_if_huge, min_bytes, runs_per_anchor
):
    rng = random.Random(min_bytes)
    texts = ["".join(rng.choices("aaabé", k=rng.randint(0, 150))) for _ in range(200)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *texts], min_bytes, runs_per_anchor=runs_per_anchor
    )


def test_long_periodic_and_heavily_duplicated_texts_match_brute_force(spark):
    passage = generate_text(0, 30)
    texts_with_passage = [
        f"{generate_text(seed, 9)} {passage} {generate_text(-seed, 9)}"
        for seed in range(2, 200)
    ]
    texts = [
        "a" * 20_000,
        "xyz" * 5000,
        generate_text(1, 100_000) + passage,
        *texts_with_passage,
        *[generate_text(500, 50)] * 100,
    ]
    assert_matches_brute_force(spark, texts, 100, runs_per_anchor=50)


def test_applies_100_byte_threshold_and_drops_partial_utf8_characters(spark):
    digits = "".join(f"{number:02}" for number in range(50))
    deduplicated_df = dedup_substrings(
        make_documents(
            spark, [f"{digits}é", f"<{digits[:99]}>", f"[{digits}]", f"({digits}è)"]
        )
    )
    assert column(deduplicated_df, "text") == [
        f"{digits}é",
        f"<{digits[:99]}>",
        "[]",
        "()",
    ]
    assert column(deduplicated_df, "kept_bytes")[3] == b"(\xa8)"
