"""Test that packing matches best-fit decreasing and includes every token ID exactly once."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import jobs
from tagtide.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from tests.llm.corpus import ids_of, make_edge_case_rows, rows_of
from tests.rows import make_df


def best_fit_fills(lengths, capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def contiguous_fills(placements) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous and return sorted fill levels."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return sorted(fills.values())


def assert_best_fit(packed_df, capacity: int) -> None:
    placements = list(rows_of(packed_df, "sequence_id", "offset", "length").elements())
    assert contiguous_fills(placements) == best_fit_fills(
        [row[2] for row in placements], capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    slots = [
        (run, rank, *divmod(rank - run.first_rank, run.each))
        for run in plan_slots(histogram, 30)
        for rank in range(run.first_rank, run.end_rank)
    ]
    ranks = sorted((run.length, rank) for run, rank, _, _ in slots)
    assert ranks == [
        (length, n) for length in sorted(histogram) for n in range(histogram[length])
    ]
    placements = [
        (
            run.first_sequence + sequence_idx,
            run.first_offset + slot_idx * run.length,
            run.length,
        )
        for run, _, sequence_idx, slot_idx in slots
    ]
    assert contiguous_fills(placements) == best_fit_fills(
        Counter(histogram).elements(), 30
    )


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(plan_slots({length: 10**13 // length for length in range(1, 4097)}, 4096))
        < 30_000
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(n % 850, 7 if n % 2 else 1 + n % 50, "old", "kept") for n in range(900)]
    pieces_df = make_df(
        spark, "doc_id long, length int, offset string, rank string", rows
    )
    packed_df, repartitioned_df = (
        pack_pieces(df, 50) for df in (pieces_df, pieces_df.repartition(3))
    )
    assert_best_fit(packed_df, 50)
    assert rows_of(packed_df, "*") == rows_of(repartitioned_df, "*")
    assert rows_of(packed_df, "rank") == {("kept",): 900}


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(make_df(spark, "length int", [(length,)]), 50)


def test_sequences_contain_every_piece_of_edge_case_rows(
    odd_docs, tokenizer_file, library_ids
):
    packed_df = pack_pieces(tokenize_into_pieces(odd_docs, tokenizer_file, 1, 700), 700)
    assert_best_fit(packed_df, 700)
    actual = Counter(
        (
            piece.doc_id,
            piece.piece,
            ids_of(sequence.ids)[piece.offset :][: piece.length],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    )
    encoded = [(row[0], (*library_ids(row[1]), 1)) for row in make_edge_case_rows()]
    assert actual == Counter(
        (doc_id, start // 700, ids[start : start + 700])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 700)
    )


def test_packing_job_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, library_ids
):
    expected = Counter()
    for doc_id, text in sample_texts.items():
        id_bytes = b"".join(
            token_id.to_bytes(4, "little") for token_id in (*library_ids(text), 1)
        )
        for piece, start in enumerate(range(0, len(id_bytes), 4 * 4096)):
            chunk = id_bytes[start : start + 4 * 4096]
            expected[doc_id, piece, start // 4, len(chunk) // 4, zlib.crc32(chunk)] += 1
    packed_df = jobs.packed_pieces(spark, sample_dir)
    assert (
        rows_of(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert_best_fit(packed_df, 4096)
