import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.expressions import DOC_KEY_COLUMNS, build_doc_key
from foldspar.llm.jobs import repeated_passages
from foldspar.llm.repeats import remove_repeats
from foldspar.llm.suffix_sort import sort_suffixes
from tests.helpers import assert_same_rows
from tests.llm.texts import edge_case_documents, generate_text, sample_documents


def brute_force_remove_repeats(ordered_rows, length):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id, text] = doc_id, len(content), spans, deduplicated
    return [results[row] for row in ordered_rows]


def assert_matches_brute_force(docs, length, **options):
    ordered_rows = (
        docs.select(*build_doc_key("text"), "doc_id", "text")
        .orderBy(*DOC_KEY_COLUMNS)
        .collect()
    )
    expected = brute_force_remove_repeats(
        [(row.doc_id, row.text) for row in ordered_rows], length
    )
    assert_same_rows(remove_repeats(docs, length, **options), expected)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"abcabcabcabc", b"a" * 30]), max_size=40
    ),
    st.integers(1, 60),
    st.sampled_from([0, 8, 32]),
    st.integers(0, 50),
)
def test_suffixes_are_sorted_stably_within_buckets(
    fragments, length, shallow_depth, split_index
):
    data = b"".join(fragments)
    starts = list(range(len(data) - length + 1))
    buckets = [
        bucket for bucket in (starts[:split_index], starts[split_index:]) if bucket
    ]
    sorted_keys = sorted(
        (n, data[s : s + length], s) for n, bucket in enumerate(buckets) for s in bucket
    )
    bucket_sizes = np.array([len(bucket) for bucket in buckets], np.int64)
    array = np.frombuffer(data, np.uint8)
    suffixes, is_repeat = sort_suffixes(
        array, np.array(starts, np.int64), bucket_sizes, length, shallow_depth
    )
    assert suffixes.tolist() == [start for _, _, start in sorted_keys]
    assert is_repeat.tolist() == [
        key[:2] == prev_key[:2]
        for key, prev_key in zip(sorted_keys, [(), *sorted_keys])
    ]


def test_sample_documents_match_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_remove_repeats(
            sorted(sample_documents(medium_dir)), 100
        )
    ]
    assert_same_rows(repeated_passages(spark, medium_dir), expected)


@pytest.mark.parametrize("length", [8, 100])
def test_edge_case_documents_match_brute_force(documents, large_plans, length):
    text = generate_text(20, 60)
    extra_rows = [
        (20, text[:100]),
        (21, text[100:]),
        (22, text),
        (23, "xy" * 50),
        (24, "xy" * 51),
    ]
    assert_matches_brute_force(documents(edge_case_documents() + extra_rows), length)


def test_splitting_skewed_buckets_preserves_results(documents, large_plans):
    rng = random.Random(1)
    shared_line = generate_text(1, 12)[:70]
    affixes = [generate_text(seed, 10) for seed in range(100, 140)]
    rows = [
        (n, rng.choice(affixes) + shared_line + rng.choice(affixes)) for n in range(400)
    ]
    assert_matches_brute_force(documents(rows), 100, bucket_limit=16)


def test_empty_input(documents):
    assert remove_repeats(documents([])).collect() == []
