"""Read and write a tokenised corpus as shards of range-coded blocks, sorted by ascending doc_id.

Each shard is a Parquet file with one row per block, so Spark's commit protocol protects writes on
any file system, and readers can skip irrelevant blocks. Each row stores the `shard`, the block's
token offset within the shard (`block_start`), `n_ids`, its first and last doc_id, the `doc_ids` and
`lengths` of its documents, and the encoded `block` in the format defined by `range_coder`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.llm.arrays import sizes_to_offsets, iter_chunk_slices
from foldspar.llm.range_coder import decode_block, encode_block
from foldspar.llm.tasks import Batches, map_batches, iter_text_slices
from foldspar.llm.tokens import (
    SLICE_BYTES,
    SharedTokenizer,
    compute_checksums,
    to_id_lists,
)
from foldspar.runtime import collect_bounded

BLOCKS_SCHEMA = """shard int, block_start bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, lengths array<bigint>, block binary"""

_MAX_SHARDS = 1 << 24
# Blocks are large and already compressed, so check the row group size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _rebatch_into_blocks(batches: Iterable[pa.RecordBatch], block_ids: int) -> Batches:
    """Rebatch documents so that each batch holds as many as fit within `block_ids` tokens."""
    pending, pending_tokens = [], 0
    for batch in batches:
        pending.append(batch)
        pending_tokens += len(batch["ids"].values)
        if pending_tokens > block_ids:
            rows = pa.concat_batches(pending)
            offsets = sizes_to_offsets(rows["ids"].value_lengths().to_numpy())
            *full_blocks, remainder = (
                rows[span] for span in iter_chunk_slices(offsets, block_ids)
            )
            yield from full_blocks
            pending = [remainder]
            pending_tokens = len(remainder["ids"].flatten())
    if pending:
        yield pa.concat_batches(pending)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 1,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenise each text, append `eos_id`, and write the token ids to a new directory at `path`.

    Each block holds whole documents totalling at most `block_ids` tokens; a longer document gets
    its own block. A null or empty text is written as just `eos_id`. No rows are dropped: null
    doc_ids sort first, and duplicate doc_ids are ordered by text. Empty input produces no blocks.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def tokenise(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            ids = to_id_lists(*tokenizer.encode(texts, eos_id))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def encode_partition(batches: Batches) -> Iterator[list]:
        shard, block_start = TaskContext.get().partitionId(), 0
        for batch in _rebatch_into_blocks(tokenise(batches), block_ids):
            ids, doc_ids = (
                batch["ids"].flatten().to_numpy(),
                batch["doc_id"].to_pylist(),
            )
            metadata = (
                doc_ids[0],
                doc_ids[-1],
                doc_ids,
                batch["ids"].value_lengths().to_pylist(),
            )
            yield [
                [value]
                for value in (
                    shard,
                    block_start,
                    len(ids),
                    *metadata,
                    encode_block(ids),
                )
            ]
            block_start += len(ids)

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(sorted_df, encode_partition, BLOCKS_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Decode the documents in `path`, optionally filtered to the inclusive doc_id range `between`.

    Returns doc_id, start (the document's global token offset), n_tokens, ids_crc32 and, if
    `with_ids` is true, the token ids. A corrupt block fails the job.
    """
    blocks_df = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    shard_sizes = sorted(
        collect_bounded(blocks_df.groupBy("shard").sum("n_ids"), "shards", _MAX_SHARDS)
    )
    cumulative_sizes = accumulate((size for _, size in shard_sizes), initial=0)
    shard_starts = {
        shard: start for (shard, _), start in zip(shard_sizes, cumulative_sizes)
    }

    def decode_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                ids = decode_block(row["block"])
                offsets = sizes_to_offsets(np.array(row["lengths"]))
                if offsets[-1] != len(ids):
                    raise ValueError(
                        "A block of token ids does not match its list of documents."
                    )
                starts = shard_starts[row["shard"]] + row["block_start"] + offsets[:-1]
                metadata = [
                    row["doc_ids"],
                    starts,
                    row["lengths"],
                    compute_checksums(ids, offsets),
                ]
                yield [*metadata, *([to_id_lists(ids, offsets)] if with_ids else [])]

    ddl = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    ddl += ", ids array<int>" if with_ids else ""
    if between is None:
        return map_batches(blocks_df, decode_partition, ddl)
    min_id, max_id = between
    within_upper_bound = F.isnull("first_doc_id") | (F.col("first_doc_id") <= max_id)
    pruned_df = blocks_df.filter(within_upper_bound & (F.col("last_doc_id") >= min_id))
    return map_batches(pruned_df, decode_partition, ddl).filter(
        F.col("doc_id").between(min_id, max_id)
    )
