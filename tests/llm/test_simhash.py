import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from foldspar.llm.bit_slices import find_hamming_pairs
from foldspar.llm.components import connected_components
from foldspar.llm.jobs import near_duplicates
from foldspar.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_clusters,
    table_masks,
)
from tests.helpers import assert_same_rows
from tests.llm.texts import edge_case_documents, sample_documents

_UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def near_duplicate_components(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) & _UINT64_MASK).bit_count() <= radius]
    return reference_components(fingerprints, edges)


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_components([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def clustered_fingerprints(count):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def labels_to_components(labels):
    return {
        frozenset(node for node, label in labels if label == component_id)
        for _, component_id in labels
    }


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8, 30])
def test_hamming_pairs_match_brute_force(radius):
    values = np.tile(clustered_fingerprints(150), 2)
    bounds = np.random.default_rng(1).integers(0, len(values) + 1, (2, len(values)))
    starts, stops = np.sort(bounds, axis=0)
    actual = [
        pair
        for batch in find_hamming_pairs(values, starts, stops, radius)
        for pair in zip(*batch)
    ]
    candidates = [
        (i, j) for i in range(len(values)) for j in range(starts[i], stops[i])
    ]
    assert actual == [
        (i, j) for i, j in candidates if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("distinct", "tables"), [(10, 5), (10**9, 15), (10**11, 35)])
def test_at_least_one_table_mask_excludes_any_four_flipped_bits(distinct, tables):
    masks = table_masks(distinct, 4)
    rng = random.Random(1)
    assert len(masks) == tables
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_tiling_large_buckets_preserves_clusters(table, large_plans):
    fingerprints = clustered_fingerprints(500).view(np.int64).tolist()
    fingerprints_df = table("fingerprint bigint", [(value,) for value in fingerprints])
    actual = labels_to_components(
        cluster_fingerprints(fingerprints_df, 4, tile_size=4).collect()
    )
    assert actual == {
        members
        for members in near_duplicate_components(fingerprints, 4).values()
        if len(members) > 1
    }


def test_connected_components_on_chain_and_star_graphs(table):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(n, 999) for n in range(200, 400)]
        + [(500, 501)]
    )
    actual = labels_to_components(
        connected_components(table("a bigint, b bigint", edges)).collect()
    )
    assert actual == set(
        reference_components({node for edge in edges for node in edge}, edges).values()
    )


def test_near_duplicates_match_reference_on_sample_documents(spark, small_dir):
    rows = expected_rows(sample_documents(small_dir))
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in rows
    ]
    assert_same_rows(near_duplicates(spark, small_dir), expected)


def test_clusters_and_deduplicates_edge_case_documents(documents, large_plans):
    rows = edge_case_documents()
    rows.append((12, dict(rows)[7] + " And a few more words."))
    actual = find_near_duplicate_clusters(documents(rows)).collect()
    assert_same_rows(
        [(i, value & _UINT64_MASK, c) for i, value, c in actual], expected_rows(rows)
    )
    deduplicated_df = drop_near_duplicates(documents(rows))
    assert deduplicated_df.columns == documents(rows).columns
    expected = {row for row in rows if row[0] not in (2, 3, 10, 12)}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_clusters(documents):
    assert find_near_duplicate_clusters(documents([])).collect() == []
