"""Near-duplicate clustering with SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints within Hamming distance `radius` differ in at most `radius` of their bit fields, so
they share a bucket in at least one of the hash tables keyed by those fields. Distinct fingerprints
are compared within buckets, tasks emit only spanning tree edges, and Spark merges those edges into
connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldspar.functions.names import quote
from foldspar.llm.bit_slices import find_hamming_pairs
from foldspar.llm.components import connected_components
from foldspar.llm.expressions import DOC_KEY_COLUMNS, build_doc_key
from foldspar.llm.tasks import Batches, annotate, map_batches, stored
from foldspar.operators.joins import lookup

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
# Up to this mean bucket size, pairwise comparison is cheaper than shuffling more hash tables.
_MEAN_BUCKET_SIZE = 1024
_CELL_COLUMNS = ["table", "key", "low_tile", "high_tile"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def table_masks(num_distinct: int, radius: int) -> list[int]:
    """Return the key bitmask of each hash table, using the fewest tables that keep buckets small."""
    num_fields = radius + 1
    while num_distinct >> 64 * (num_fields - radius) // num_fields > _MEAN_BUCKET_SIZE:
        num_fields += 1
    masks = [
        sum(1 << bit for bit in range(field, 64, num_fields))
        for field in range(num_fields)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(masks, num_fields - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_cells(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Assign fingerprints to cells of bounded size so that every pair in a bucket shares a cell.

    Buckets larger than `tile_size` are hash-partitioned into tiles, with one cell per tile pair.
    """
    masks = ", ".join(
        f"bigint('{mask}')" for mask in table_masks(distinct_df.count(), radius)
    )
    keyed_df = distinct_df.selectExpr(
        "fingerprint", f"posexplode(array({masks})) AS (table, mask)"
    )
    keyed_df = keyed_df.selectExpr("fingerprint", "table", "fingerprint & mask AS key")
    sizes_df = keyed_df.groupBy("table", "key").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_df = lookup(
        keyed_df, stored(sizes_df.filter("tiles > 1")), ["table", "key"]
    ).fillna({"tiles": 1})
    tile_pairs_df = tiled_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    return tile_pairs_df.selectExpr(
        "table",
        "key",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
        "tile",
        "fingerprint",
    )


def _find_run_ends(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """Return, for each row of a sorted batch, the exclusive end of its run of equal `columns`."""
    is_boundary = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in columns], axis=0
    )
    run_ends = np.append(np.flatnonzero(is_boundary) + 1, batch.num_rows)
    return np.repeat(run_ends, np.diff(run_ends, prepend=0))


def _rebatch_by_cell(batches: Batches) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = int(
            np.searchsorted(_find_run_ends(rows, _CELL_COLUMNS), rows.num_rows)
        )
        if last_cell_start:
            yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _find_component_roots(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for src, dst in edges:
        while (is_unmerged := roots[src] != roots[dst]).any():
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _find_spanning_edges(batches: Batches, radius: int) -> Iterator[list]:
    for batch in _rebatch_by_cell(batches):
        values, low_tile, high_tile = (
            batch[name].to_numpy() for name in ("fingerprint", *_CELL_COLUMNS[2:])
        )
        next_row = np.arange(1, len(values) + 1)
        next_tile = _find_run_ends(batch, [*_CELL_COLUMNS, "tile"])
        starts = np.where(low_tile == high_tile, next_row, next_tile)
        stops = _find_run_ends(batch, _CELL_COLUMNS)
        nodes, node_ids = np.unique(values, return_inverse=True)
        pairs = find_hamming_pairs(values.view(np.uint64), starts, stops, radius)
        roots = _find_component_roots(
            len(nodes), ((node_ids[src], node_ids[dst]) for src, dst in pairs)
        )
        is_non_root = roots != np.arange(len(nodes))
        yield [nodes[roots[is_non_root]], nodes[is_non_root]]


def cluster_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = 4096
) -> DataFrame:
    """Return each `fingerprint` that has a neighbour within `radius` bits, with its cluster `label`."""
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63.")
    cells_df = _assign_cells(distinct_df, radius, tile_size).repartition(*_CELL_COLUMNS)
    sorted_df = cells_df.sortWithinPartitions(*_CELL_COLUMNS, "tile", "fingerprint")
    edges_df = map_batches(
        sorted_df, partial(_find_spanning_edges, radius=radius), "a bigint, b bigint"
    )
    return connected_components(edges_df).toDF("fingerprint", "label")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their cluster's `leader`."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    keyed_df = docs.select(*build_doc_key("text"), "doc_id", "text")
    hashed_df = stored(
        annotate(
            keyed_df,
            compute_fingerprints,
            "fingerprint bigint",
            [*DOC_KEY_COLUMNS, "doc_id"],
        )
    )
    min_doc_key = F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    distinct_df = stored(hashed_df.groupBy("fingerprint").agg(min_doc_key))
    labels_df = cluster_fingerprints(distinct_df.select("fingerprint"), radius)
    members_df = labels_df.join(distinct_df, "fingerprint")
    leaders_df = stored(members_df.groupBy("label").agg(F.min("first").alias("leader")))
    clusters_df = distinct_df.join(
        lookup(labels_df, leaders_df, ["label"]), "fingerprint", "left"
    )
    return hashed_df, stored(
        clusters_df.selectExpr("fingerprint", "coalesce(leader, first) AS leader")
    )


def find_near_duplicate_clusters(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's doc_id, 64-bit `fingerprint` and `component_id` (its cluster's min doc_id).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    `shingle_words` forms a single shingle. A null or blank text has fingerprint 0 and is clustered
    like any other. Rows are compared by text, even if ids are duplicated. `component_id` is null
    only if every id in the cluster is null. Empty input returns no rows.
    """
    hashed_df, clusters_df = _cluster_documents(docs, shingle_words, radius)
    components_df = clusters_df.selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return lookup(
        hashed_df.select("doc_id", "fingerprint"), components_df, ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest doc_id in each cluster unchanged.

    Clusters are defined as in `find_near_duplicate_clusters`. Exactly one row per cluster is kept,
    even if ids are null or rows are duplicated.
    """
    _, clusters_df = _cluster_documents(docs, shingle_words, radius)
    leaders_df = clusters_df.select(
        *[f"leader.{name}" for name in DOC_KEY_COLUMNS]
    ).distinct()
    keyed_df = docs.select(
        *build_doc_key("text"), F.struct(*map(quote, docs.columns)).alias("row")
    )
    return (
        keyed_df.dropDuplicates(DOC_KEY_COLUMNS)
        .join(leaders_df, DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )
