"""Test sharding against a reference implementation that splits hash buckets recursively."""

import random
from collections import Counter

import pytest

from fleetlens.llm import queries
from fleetlens.llm.sharding import assign_shards, build_bucket_directory, write_shards
from fleetlens.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    generate_text,
    collect_sorted_records,
)
from tests.support import rows_of


def split(rows, max_bytes, depth=0, prefix=0):
    total_bytes = sum(n_bytes for _, n_bytes in rows)
    if total_bytes > max_bytes and len(dict(rows)) > 1:
        for child_prefix in (2 * prefix, 2 * prefix + 1):
            yield from split(
                [row for row in rows if row[0] >> (62 - depth) == child_prefix],
                max_bytes,
                depth + 1,
                child_prefix,
            )
    elif rows:
        yield depth, prefix, total_bytes, len(rows)


def shard_bytes(rows):
    return sum((Counter({row["shard"]: row["n_bytes"]}) for row in rows), Counter())


@pytest.mark.parametrize(
    "neighbours",
    [[], [(4, 400), (5, 400), (2**63 - 1, 900)]],
    ids=["uniform", "to the last bit"],
)
def test_only_oversized_buckets_are_split(spark, neighbours):
    rng = random.Random(1)
    rows = [
        (rng.getrandbits(63), rng.randint(0, 100)) for _ in range(3000)
    ] + neighbours
    buckets_df = build_bucket_directory(
        literal_table(spark, rows, "hash bigint, n_bytes bigint"), 500
    )
    assert sorted(rows_of(buckets_df)) == sorted(split(rows, 500))


def test_only_oversized_document_exceeds_shard_limit_despite_duplicates(
    spark, as_if_huge
):
    texts = [generate_text(1, 50_000), *EDGE_CASE_TEXTS, *[generate_text(2, 20)] * 200]
    rows = collect_sorted_records(
        assign_shards(
            make_documents(spark, texts, [*range(len(texts) - 100), *[999] * 100]), 1000
        )
    )
    assert [row["text"] for row in rows] == texts
    assert [shard for shard, size in shard_bytes(rows).items() if size > 1000] == [
        rows[0]["shard"]
    ]
    assert shard_bytes(rows)[rows[0]["shard"]] == len(texts[0].encode())


def test_corpus_growth_only_moves_documents_to_descendant_shards(spark):
    texts = [generate_text(seed, 10) for seed in range(300)]
    before, after = (
        column(assign_shards(make_documents(spark, corpus), 1500), "shard")
        for corpus in (texts[:250], texts)
    )
    assert all(new.startswith(old) for old, new in zip(before, after))
    assert 0 < sum(new != old for old, new in zip(before, after)) < 250


def test_writes_one_file_and_manifest_entry_per_shard(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 10) for seed in range(100))]
    shards_df, manifest_df = write_shards(
        make_documents(spark, texts), str(tmp_path), 1000
    )
    assert column(shards_df, "text") == texts
    manifest_sizes = {
        row["shard"]: row["shard_bytes"]
        for row in collect_sorted_records(manifest_df, "shard")
    }
    assert Counter(manifest_sizes) == shard_bytes(collect_sorted_records(shards_df))
    assert sorted(file.parent.name for file in tmp_path.glob("shards/*/*.parquet")) == [
        f"by_shard={s}" for s in manifest_sizes
    ]


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    texts = [
        *(generate_text(seed, 10) for seed in range(3000)),
        *[generate_text(-1, 10)] * 500,
    ]
    shards_df, _ = write_shards(
        make_documents(spark, texts, [*range(3000), *[3000] * 500]), str(tmp_path), 5000
    )
    assert column(shards_df, "text") == texts
    assert max(shard_bytes(collect_sorted_records(shards_df)).values()) <= 5000

    files = list(tmp_path.glob("shards/*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 50
    assert max(Counter(file.name.split("-")[1] for file in files).values()) <= 8


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert [
        df.count() for df in write_shards(make_documents(spark, []), str(tmp_path))
    ] == [0, 0]


def test_reports_sizes_for_all_sample_documents_and_shards(
    spark, sample_dir, sample_texts
):
    rows = collect_sorted_records(queries.document_shards(spark, sample_dir))
    assert [row["n_bytes"] for row in rows] == [
        len(text.encode()) for text in sample_texts
    ]
    assert {row["shard"]: row["shard_bytes"] for row in rows} == shard_bytes(rows)
