import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm import range_coder, tokens
from foldspar.llm.jobs import token_file_contents
from foldspar.llm.range_coder import decode_block, encode_block
from foldspar.llm.token_files import read_token_files, write_token_files
from tests.helpers import assert_same_rows
from tests.llm.texts import edge_case_documents, generate_text, sample_documents

_TEXT_FRAGMENTS = [
    *"aZéÉßÿ×÷%İΣ東😀.,'!7 \t\n \u0085\u001ć\0",
    "'s",
    "<|endoftext|>",
    "the" * 4,
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return tokens.TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


def expected_contents(rows, encode):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        ids = [*encode(text), 1]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        offset += len(ids)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_cached_encoding_matches_tokenizer(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert tokens.to_id_lists(ids, offsets).to_pylist() == [
        encode(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer_path, encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 30)
    encoder = tokens.TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    for seed in range(5):
        assert encoder.encode(pa.array([generate_text(seed)]))[0].tolist() == encode(
            generate_text(seed)
        )


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, (1 << 19) - 1), max_size=60),
    st.integers(1, 80),
)
def test_blocks_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, np.int64)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(1), 200_000

    def bits_per_id(ids):
        block = encode_block(np.array(ids))
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    first, second = rng.integers(0, 64, (2, count))
    assert bits_per_id(first * 500) < 6.3
    assert bits_per_id(np.column_stack([first, 64 + first]).ravel()) < 4
    assert (
        bits_per_id(
            np.column_stack([first, 64 + second, 128 + (first ^ second)]).ravel()
        )
        < 5.8
    )


@pytest.mark.parametrize("change", [150, 300])
def test_coder_adapts_to_ids_first_seen_late_in_block(change):
    lanes = np.random.default_rng(1).integers(0, 256, (200, 500))
    lanes[:, change:] += 256
    block = encode_block(lanes.ravel())
    assert np.array_equal(decode_block(block), lanes.ravel())
    # An ID already in the frequency counts costs about 9 bits; any other ID costs 20.
    assert 8 * len(block) / lanes.size < 11.5


def test_decoder_is_backward_compatible_with_v1_blocks(monkeypatch):
    ids = np.random.default_rng(1).integers(0, 256, 5000)
    with monkeypatch.context() as patch:
        patch.setattr(range_coder, "_MAGIC", b"FRC1")
        block = encode_block(ids)
    assert block.startswith(b"FRC1") and np.array_equal(decode_block(block), ids)


@pytest.mark.parametrize("place", [0, 9, 40, -1])
def test_rejects_corrupt_block(place):
    # Simulate corruption by flipping one bit.
    block = bytearray(encode_block(np.arange(500)))
    block[place] ^= 4
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(block))


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="Token ids"):
        encode_block(np.array([1 << 19]))


def test_token_files_match_reference_on_sample_documents(spark, small_dir, encode):
    expected = [
        row[:4] for row in expected_contents(sample_documents(small_dir), encode)
    ]
    assert_same_rows(token_file_contents(spark, small_dir), expected)


def test_edge_case_documents_round_trip_across_multiple_blocks(
    spark, documents, tokenizer_path, encode, out_dir, large_plans
):
    write_token_files(
        documents(edge_case_documents()), out_dir, tokenizer_path, block_ids=400
    )
    expected = list(expected_contents(edge_case_documents(), encode))
    assert spark.read.parquet(out_dir).count() > 4
    assert_same_rows(read_token_files(spark, out_dir), expected)
    expected_in_range = [row for row in expected if row[0] in (-11, 1, 2, 3, 4)]
    assert_same_rows(
        read_token_files(spark, out_dir, between=(-11, 4)), expected_in_range
    )


def test_empty_input_round_trips(spark, documents, tokenizer_path, out_dir):
    write_token_files(documents([]), out_dir, tokenizer_path)
    assert read_token_files(spark, out_dir).collect() == []
