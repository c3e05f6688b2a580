"""Incremental token counts that avoid re-tokenizing whole documents after edits.

Each text is split into leaves at pre-token boundaries, so its token count is the sum of its leaves'
counts. Segment trees over the leaves hold character and token sums. An edit locates the affected
leaves by character offset, re-tokenizes only those leaves, and updates their ancestors. The counts
are exact for any tokenizer whose pre-tokens end where whitespace follows a non-whitespace character.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.tasks import Batches, map_batches, iter_text_slices
from foldspar.llm.tokens import SLICE_BYTES, SharedTokenizer

INDEX_SCHEMA = """doc_id bigint, text string, n_tokens bigint, encoded_chars bigint,
    char_sums array<int>, token_sums array<int>"""

_BOUNDARY = re.compile(r"(?<=\S)[ \n]")
# Rebuild the tree with more leaves once edited leaves exceed this multiple of the target size.
_MAX_GROWTH = 4


def _split_into_leaves(text: str, target_size: int) -> list[str]:
    """Split `text` at the first pre-token boundary after every `target_size` characters."""
    leaves, start = [], 0
    while boundary := _BOUNDARY.search(text, start + target_size):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_segment_tree(leaves: list[int]) -> list[int]:
    """Build a list-backed segment tree: node 1 is the root, and `n` sums `2n` and `2n + 1`."""
    width = 1 << (len(leaves) - 1).bit_length()
    tree = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _update_leaf(tree: list[int], leaf: int, value: int) -> None:
    node = len(tree) // 2 + leaf
    delta = value - tree[node]
    while node:
        tree[node] += delta
        node //= 2


class TokenTree:
    """A text with character and token segment trees. `stale` holds leaf texts to re-tokenize."""

    def __init__(
        self, text: str, chars: Sequence[int] = (0, 0), tokens: Sequence[int] = (0, 0)
    ):
        self.text = text
        self.chars = list(chars)
        self.tokens = list(tokens)
        self.stale: dict[int, str] = {}

    def _leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at `position`, clamped to the text."""
        position = min(max(position, 0), len(self.text) - 1)
        width, node, start = len(self.chars) // 2, 1, 0
        while node < width:
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node - width, start, start + self.chars[node]

    def edit(self, start: int, end: int, replacement: str, leaf_chars: int) -> None:
        """Replace the characters in `[start, end)`, clamping both offsets to the text."""
        start = min(max(start, 0), len(self.text))
        end = min(max(end, start), len(self.text))
        # A boundary depends on the characters on both sides, so include those next to the edit.
        (first, low, _), (last, _, high) = self._leaf_at(start - 1), self._leaf_at(end)
        region = self.text[low:start] + replacement + self.text[end:high]
        self.text = self.text[:low] + region + self.text[high:]
        n_slots = last - first + 1
        if len(region) > _MAX_GROWTH * leaf_chars * n_slots:
            self._rebuild(first, last + 1, _split_into_leaves(region, leaf_chars))
            return
        leaves = _split_into_leaves(region, len(region) // n_slots + 1)
        for leaf, text in enumerate(leaves + [""] * (n_slots - len(leaves)), first):
            _update_leaf(self.chars, leaf, len(text))
            self.stale[leaf] = text

    def _rebuild(self, start: int, stop: int, texts: list[str]) -> None:
        """Replace leaves `[start, stop)` with `texts`. Other non-empty leaves keep their counts."""
        width = len(self.chars) // 2
        stale_texts = map(self.stale.get, range(width))
        leaves = list(zip(self.chars[width:], self.tokens[width:], stale_texts))
        leaves[start:stop] = [(len(text), 0, text) for text in texts]
        chars, tokens, stale = map(list, zip(*(leaf for leaf in leaves if leaf[0])))
        self.chars, self.tokens = _build_segment_tree(chars), _build_segment_tree(
            tokens
        )
        self.stale = {leaf: text for leaf, text in enumerate(stale) if text}


Document = tuple[int | None, TokenTree]


def _encode_stale(documents: list[Document], tokenizer: SharedTokenizer) -> list:
    stale_texts = [text for _, tree in documents for text in tree.stale.values()]
    counts = iter(
        np.diff(tokenizer.encode(pa.array(stale_texts, pa.large_string()))[1]).tolist()
    )
    rows = []
    for doc_id, tree in documents:
        for leaf, count in zip(tree.stale, islice(counts, len(tree.stale))):
            _update_leaf(tree.tokens, leaf, count)
        encoded_chars = sum(map(len, tree.stale.values()))
        rows.append(
            (doc_id, tree.text, tree.tokens[1], encoded_chars, tree.chars, tree.tokens)
        )
    return list(map(list, zip(*rows)))


def _refresh_index(
    documents: Iterable[Document], tokenizer: SharedTokenizer
) -> Iterator[list]:
    """Yield batches of `INDEX_SCHEMA` columns, tokenizing each batch's stale leaves in one call."""
    batch, batch_size = [], 0
    for doc_id, tree in documents:
        batch.append((doc_id, tree))
        batch_size += len(tree.text) + len(tree.chars)
        if batch_size >= SLICE_BYTES:
            yield _encode_stale(batch, tokenizer)
            batch, batch_size = [], 0
    if batch:
        yield _encode_stale(batch, tokenizer)


def _rows(batches: Batches) -> Iterator[dict]:
    for batch, _ in iter_text_slices(batches, SLICE_BYTES):
        yield from batch.to_pylist()


def _build_trees(batches: Batches, leaf_chars: int) -> Iterator[Document]:
    for row in _rows(batches):
        tree = TokenTree("")
        tree.edit(0, 0, row["text"] or "", leaf_chars)
        yield row["doc_id"], tree


def _apply_tree_edits(batches: Batches, leaf_chars: int) -> Iterator[Document]:
    """Apply edits to the trees. Each document's index rows must precede its sorted edit rows."""
    for (_, doc_id), rows in groupby(_rows(batches), itemgetter("key", "doc_id")):
        trees = []
        for edit, group in groupby(rows, itemgetter("edit")):
            if edit is None:
                trees = [
                    TokenTree(r["text"], r["char_sums"], r["token_sums"]) for r in group
                ]
            else:
                for tree in trees:
                    tree.edit(
                        edit["start"], edit["end"], edit["replacement"], leaf_chars
                    )
        yield from ((doc_id, tree) for tree in trees)


def index_tokens(
    docs: DataFrame, tokenizer_path: str, leaf_chars: int = 256
) -> DataFrame:
    """Build an `INDEX_SCHEMA` table of token counts and the state for incremental updates.

    Null text is treated as empty. Every row is indexed, including rows with null or duplicate
    ids. Empty input returns no rows.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return map_batches(
        texts,
        lambda batches: _refresh_index(_build_trees(batches, leaf_chars), tokenizer),
        INDEX_SCHEMA,
    )


def apply_edits(
    index: DataFrame, edits: DataFrame, tokenizer_path: str, leaf_chars: int = 256
) -> DataFrame:
    """Apply `edits` to the index, counting re-tokenized characters in `encoded_chars`.

    `edits` has doc_id, `step`, `start`, exclusive `end` and `replacement`. A document's edits are
    applied in step order. Offsets count code points in the text after all preceding edits.

    Out-of-range offsets are clamped to the text. A null replacement deletes and a null end
    inserts. Edits with a null id, a null start or no matching document are ignored. Ties on step
    are broken by start, end and replacement, and duplicate edits are applied once. An edit applies
    to every index row with its doc_id.
    """
    tokenizer = SharedTokenizer(index.sparkSession, tokenizer_path)
    edit_expr = """struct(step, start, coalesce(end, start) AS end,
        make_valid_utf8(coalesce(replacement, '')) AS replacement) AS edit"""
    edit_rows = edits.dropna(subset=["doc_id", "start"]).selectExpr("doc_id", edit_expr)
    index_rows = index.select("doc_id", "text", "char_sums", "token_sums")
    rows = index_rows.unionByName(edit_rows, allowMissingColumns=True)
    keyed = rows.withColumn(
        "key", F.coalesce("doc_id", F.xxhash64("text"))
    ).repartition("key")
    return map_batches(
        keyed.sortWithinPartitions("key", "doc_id", "edit"),
        lambda batches: _refresh_index(
            _apply_tree_edits(batches, leaf_chars), tokenizer
        ),
        INDEX_SCHEMA,
    )
