import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.jobs import packed_sequences
from foldspar.llm.packing import PackingPlan, assemble_sequences, pack_documents
from tests.helpers import assert_same_rows
from tests.llm.texts import edge_case_documents, sample_documents


def reference_bin_sizes(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(candidate_lengths[-1])
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            bin_items for bin_items in bins if sum(bin_items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def expected_pieces(rows, encode, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*encode(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            )


def assert_well_packed(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths.values()) == reference_bin_sizes(
        [piece.length for piece in pieces], capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_sequential_bin_packing(lengths):
    plan = PackingPlan(Counter(lengths), 24)
    sorted_lengths = sorted(lengths)
    sequence_lengths = [0] * plan.sequences
    placed_indices = []
    for placement in plan.placements:
        for i in range(placement.pieces):
            assert sorted_lengths[placement.first + i] == placement.length
            sequence_lengths[
                placement.first_sequence + i // placement.per_sequence
            ] += placement.length
            placed_indices.append(placement.first + i)
    assert sorted(placed_indices) == list(range(len(lengths)))
    assert sorted(sequence_lengths) == reference_bin_sizes(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(1).integers(1, 10**9, 2048).tolist()
    assert len(PackingPlan(dict(enumerate(counts, 1)), 2048).placements) < 20_000


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="length"):
        PackingPlan({25: 1}, 24)


def test_sample_documents_match_reference_packing(spark, small_dir, encode):
    pieces = packed_sequences(spark, small_dir).collect()
    expected = expected_pieces(sample_documents(small_dir), encode, 2048)
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert_well_packed(pieces, 2048)


def test_packs_and_assembles_edge_case_documents(
    documents, tokenizer_path, encode, large_plans
):
    packed_df = pack_documents(
        documents(edge_case_documents()), tokenizer_path, 300, with_ids=True
    )
    pieces = packed_df.collect()
    assert_same_rows(
        [piece[:5] for piece in pieces],
        expected_pieces(edge_case_documents(), encode, 300),
    )
    assert_well_packed(pieces, 300)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        for p in pieces
    )


def test_empty_input(documents, tokenizer_path):
    assert pack_documents(documents([]), tokenizer_path).collect() == []
