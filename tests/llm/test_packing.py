"""Test sequence packing by reconstructing the original token stream."""

import struct
import zlib

import pytest

from fleetlens.llm import queries
from fleetlens.llm.packing import pack_documents, assemble_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    collect_sorted_records,
    with_clashing_columns,
)
from tests.support import rows_of

END, PAD = 2, 0


def test_packs_sample_into_contiguous_token_stream(
    spark, sample_dir, sample_texts, library_ids
):
    expected, position = [], 0
    for doc_id, text in enumerate(sample_texts):
        token_ids, start = [*library_ids(text), END], 0
        while start < len(token_ids):
            chunk = token_ids[start : start + 4096 - position % 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    checksum,
                    len(token_ids),
                    *divmod(position, 4096),
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    assert sorted(rows_of(queries.packed_pieces(spark, sample_dir))) == expected


@pytest.mark.parametrize("length", [7, 4096])
def test_sequences_contain_all_tokens_in_document_order(
    spark, as_if_huge, vocabulary, library_ids, length
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 10_000),
        *["again and again"] * 20,
        "no id",
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) + 1), *[77] * 20, None]
    docs_df = with_clashing_columns(
        make_documents(spark, texts, doc_ids), "ids", "offset", "origin"
    )
    rows = collect_sorted_records(
        assemble_sequences(
            pack_documents(docs_df, vocabulary, END, length), PAD, length
        ),
        "sequence_id",
    )

    token_stream = [token for text in texts for token in (*library_ids(text), END)]
    assert [token for row in rows for token in row["input_ids"]] == token_stream + [
        PAD
    ] * (-len(token_stream) % length)
    assert [row["sequence_id"] for row in rows] == list(range(len(rows)))
    assert all(
        sum(chunk["length"] for chunk in row["boundaries"]) == row["n_tokens"]
        for row in rows
    )
    assert [
        chunk["doc_id"]
        for row in rows
        for chunk in row["boundaries"]
        if chunk["start"] == 0
    ] == doc_ids


def test_document_ending_at_sequence_boundary_produces_no_empty_chunk(
    spark, vocabulary
):
    chunks_df = pack_documents(
        make_documents(spark, ["a b c", None]), vocabulary, END, 4
    )
    assert sorted(rows_of(chunks_df.drop("ids"))) == [
        (0, 0, 4, 4, 0, 0),
        (1, 0, 1, 1, 1, 0),
    ]


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert (
        rows_of(
            assemble_sequences(
                pack_documents(make_documents(spark, []), vocabulary, END), PAD
            )
        )
        == []
    )
