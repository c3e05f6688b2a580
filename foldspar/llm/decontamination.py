"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is projected into a latent space and compared with the benchmark passages
by cosine similarity. Candidates are then verified at word level, using the longest common
subsequence (LCS) with the item and whether its answer appears nearby. Paraphrasing can reduce the
similarity to zero, so exact searches add all other positions that could pass verification. The
corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldspar.llm.anchors import NgramMatcher, RareWordMatcher
from foldspar.llm.expressions import passthrough_columns
from foldspar.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    SvdSettings,
    count_passage_frequencies,
    split_passages,
    fit_latent_space,
)
from foldspar.llm.tasks import annotate, stored
from foldspar.llm.words import Words

MATCHES_SCHEMA = """array<struct<item_id: bigint, start: int, end: int, cosine: double, overlap: double,
    has_answer: boolean>>"""

_ITEM_PASSAGE_WORDS = 2 * PASSAGE_WORDS
_QUERY_BATCH_SIZE = 1024
_STRIDE = PASSAGE_WORDS // 2
# Number of leading words used as an answer's lookup key. Hits are checked against the full answer.
_ANSWER_KEY_WORDS = 3


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for candidate retrieval and match verification.

    `min_cosine` is lowered for items shorter than a passage. It selects which passages are
    verified first, and does not determine whether a text matches. Overlap is the fraction of the
    item's words in its longest common subsequence with the text around the passage. A match
    requires either `copy_overlap`, or `paraphrase_overlap` plus the item's answer. If an item has
    no answer, its last `closing_words` words are used instead, as in a completion task.

    Excerpts also match, regardless of overall overlap: `run_words` consecutive words of the item
    (13 as in Brown et al., 2020), or `copy_overlap` of one of the item's passages.
    """

    min_cosine: float = 0.35
    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    closing_words: int = 3
    run_words: int = 13


def common_subsequence_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Compute the longest common subsequence length using Hyyrö's bit-parallel recurrence."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(pattern)) - 1
    for match_mask in filter(None, map(position_masks.get, text)):
        matched_bits = row & match_mask
        row = (row + matched_bits | row - matched_bits) & full_mask
    return len(pattern) - row.bit_count()


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = Words.of(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


class BenchmarkIndex:
    """Search index of benchmark items, their latent passage vectors and the match rules.

    Every item must contain at least one word.
    """

    def __init__(
        self,
        items: pa.Table,
        corpus: DataFrame,
        frequencies: np.ndarray,
        rules: MatchRules,
        svd: SvdSettings,
    ):
        words = Words.of(items["text"].combine_chunks())
        hashes = words.hashes()
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        self.item_words = np.split(hashes, words.bounds[1:-1])
        self.answers = [
            answer if len(answer) else item_words[-rules.closing_words :]
            for answer, item_words in zip(
                _hash_words_per_text(items["answer"].combine_chunks()), self.item_words
            )
        ]
        passage_batches = split_passages(hashes, words.bounds, _ITEM_PASSAGE_WORDS)
        self.item_of, passage_starts, terms = map(np.concatenate, zip(*passage_batches))
        self.offsets = passage_starts - words.bounds[self.item_of]
        self.space = fit_latent_space(corpus, frequencies, terms, svd)
        self.queries = self.space.fold_in(terms)
        norm_ratios = self.space.weights.norms(terms) / self.space.weights.typical_norm
        self.floors = (rules.min_cosine * np.minimum(norm_ratios, 1)).astype(np.float32)
        lengths = [
            2 * len(item_words) + len(answer)
            for item_words, answer in zip(self.item_words, self.answers)
        ]
        self.widths = PASSAGE_WORDS + np.array(lengths)
        self.searches = list(self._exact_searches())

    def _exact_searches(self) -> Iterator[NgramMatcher | RareWordMatcher]:
        """Yield matchers covering every rule: answer prefixes, item n-grams and rare words."""
        answer_prefixes = [answer[:_ANSWER_KEY_WORDS] for answer in self.answers]
        sizes = np.array([len(prefix) for prefix in answer_prefixes])
        for size in np.unique(sizes):
            items = np.flatnonzero(sizes == size)
            yield NgramMatcher([answer_prefixes[item] for item in items], items, size)
        items = np.arange(len(self.item_words))
        yield NgramMatcher(self.item_words, items, self.rules.run_words)
        excerpt_queries = np.flatnonzero(np.bincount(self.item_of)[self.item_of] > 1)
        items = np.append(items, self.item_of[excerpt_queries])
        word_sequences = [*self.item_words, *map(self._query_words, excerpt_queries)]
        patterns = [self.space.weights.rarest_first(words) for words in word_sequences]
        yield RareWordMatcher(
            patterns, items, self.widths[items], self.rules.copy_overlap
        )

    def _query_words(self, query: int) -> np.ndarray:
        offset = self.offsets[query]
        return self.item_words[self.item_of[query]][
            offset : offset + _ITEM_PASSAGE_WORDS
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, passage start, query, cosine) where the query's threshold is met."""
        vectors = self.space.project(passages.terms)
        for start in range(0, len(self.queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            cosines = vectors @ self.queries[batch].T
            hits = np.flatnonzero(cosines >= self.floors[batch])
            row, query = np.divmod(hits, cosines.shape[1])
            columns = (
                passages.text[row],
                passages.first[row],
                start + query,
                cosines.take(hits),
            )
            yield from zip(*(column.tolist() for column in columns))

    def _stretches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Group nearby exact-search hits into (text index, item, first word, last word) spans."""
        items, positions = map(
            np.concatenate, zip(*(matcher.find(hashes) for matcher in self.searches))
        )
        items, positions = np.divmod(np.sort(items << 32 | positions), 1 << 32)
        text_indices = offsets.searchsorted(positions, "right") - 1
        positions -= offsets[text_indices]
        is_start = np.ones(len(positions), bool)
        exceeds_width = np.diff(positions) > self.widths[items[1:]]
        is_start[1:] = (
            (np.diff(items) != 0) | (np.diff(text_indices) != 0) | exceeds_width
        )
        columns = (
            text_indices[is_start],
            items[is_start],
            positions[is_start],
            positions[np.roll(is_start, -1)],
        )
        return zip(*(column.tolist() for column in columns))

    def _check(self, query: int, window: np.ndarray) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if `window` matches the query's item, otherwise None."""
        item = self.item_of[query]
        item_words = self.item_words[item]
        lcs_length = common_subsequence_length(item_words.tolist(), window.tolist())
        overlap = lcs_length / len(item_words)
        has_answer = self.answers[item].tobytes() in window.tobytes()
        min_overlap = (
            self.rules.paraphrase_overlap if has_answer else self.rules.copy_overlap
        )
        is_match = overlap >= min_overlap or self._has_excerpt(
            query, window, lcs_length
        )
        return (overlap, has_answer) if is_match else None

    def _has_excerpt(self, query: int, window: np.ndarray, lcs_length: int) -> bool:
        """Check whether `window` contains an item n-gram or enough of the query passage.

        `lcs_length` is the LCS length between `window` and the whole item.
        """
        item_words = self.item_words[self.item_of[query]]
        query_words = self._query_words(query)
        size = self.rules.run_words
        min_shared = self.rules.copy_overlap * len(query_words)
        if lcs_length >= size:
            window_bytes = window.tobytes()
            if any(
                item_words[n : n + size].tobytes() in window_bytes
                for n in range(len(item_words) - size + 1)
            ):
                return True
        if lcs_length < min_shared:
            return False
        return (
            common_subsequence_length(query_words.tolist(), window.tolist())
            >= min_shared
        )

    def _match(
        self,
        text: np.ndarray,
        passage_start: int,
        query: int,
        cosine: float | None = None,
    ) -> tuple | None:
        """Verify the window around the passage at `passage_start`.

        Returns (overlap, has_answer, cosine, first word, last word), or None if there is no match.
        """
        item = self.item_of[query]
        offset = self.offsets[query]
        item_length = len(self.item_words[item])
        answer_length = len(self.answers[item])
        start = max(passage_start - min(item_length, offset + _ITEM_PASSAGE_WORDS), 0)
        stop = min(
            passage_start + PASSAGE_WORDS + item_length - offset + answer_length,
            len(text),
        )
        if not (result := self._check(query, text[start:stop])):
            return None
        if cosine is None:
            passage_words = text[passage_start : passage_start + PASSAGE_WORDS]
            (passage,) = split_passages(
                passage_words, np.array([0, len(passage_words)]), PASSAGE_WORDS
            )
            cosine = float(self.space.project(passage.terms)[0] @ self.queries[query])
        return *result, cosine, start, stop - 1

    def _match_near(
        self, text: np.ndarray, item: int, low: int, high: int
    ) -> tuple | None:
        """Find a match for `item` around words `low` to `high`, ignoring the cosine threshold."""
        start = max(low - self.widths[item], 0)
        stop = high + self.widths[item]
        passage_starts = range(
            start - start % _STRIDE, min(stop, max(len(text) - _STRIDE, 1)), _STRIDE
        )
        for query in range(*self.item_of.searchsorted([item, item + 1])):
            # If the whole span fails verification, no window within it can pass.
            if self._check(query, text[start:stop]):
                matches = [
                    match
                    for position in passage_starts
                    if (match := self._match(text, position, query))
                ]
                if matches:
                    return max(matches)
        return None

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best match found for every matching benchmark item."""
        words = Words.of(texts)
        hashes = words.hashes()
        offsets = words.bounds.tolist()
        text_words = np.split(hashes, offsets[1:-1])
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for passages in split_passages(hashes, words.bounds, PASSAGE_WORDS):
            for text_idx, passage_start, query, cosine in self._candidates(passages):
                if match := self._match(
                    text_words[text_idx],
                    passage_start - offsets[text_idx],
                    query,
                    cosine,
                ):
                    item = self.item_of[query]
                    best[text_idx][item] = max(match, best[text_idx].get(item, match))
        for text_idx, item, low, high in self._stretches(hashes, words.bounds):
            if item in best[text_idx]:
                continue
            if match := self._match_near(text_words[text_idx], item, low, high):
                best[text_idx][item] = match
        return [
            self._report(matches, words, text_idx) if matches else []
            for text_idx, matches in enumerate(best)
        ]

    def _report(
        self, matches: dict[int, tuple], words: Words, text_idx: int
    ) -> list[tuple]:
        starts, ends = words.places(text_idx)
        return [
            (
                self.item_ids[item],
                starts[first],
                ends[last],
                round(cosine, 3),
                overlap,
                has_answer,
            )
            for item, (overlap, has_answer, cosine, first, last) in matches.items()
        ]


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield hash partitions small enough to collect and broadcast, skipping items with no words."""
    answer_sql = "string(answer)" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id",
        "make_valid_utf8(coalesce(text, '')) AS text",
        f"make_valid_utf8(coalesce({answer_sql}, '')) AS answer",
    ).distinct()
    total_bytes = (
        items.selectExpr("sum(octet_length(text) + octet_length(answer))").first()[0]
        or 0
    )
    num_partitions = -(-total_bytes // part_bytes)
    for partition_id in range(num_partitions):
        table = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_partitions)) == partition_id
        ).toArrow()
        table = table.filter(
            np.diff(Words.of(table["text"].combine_chunks()).bounds) > 0
        )
        if table.num_rows:
            yield table.sort_by([(name, "ascending") for name in items.columns])


def _add_matches(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = df.sparkSession.sparkContext.broadcast(index)
    ddl = f"_new_matches {MATCHES_SCHEMA}"
    annotated_df = annotate(
        df, lambda texts: [broadcast_index.value.matches(texts)], ddl, df.columns
    )
    merged_matches = F.sort_array(F.concat("matches", "_new_matches"))
    return annotated_df.withColumn("matches", merged_matches).drop("_new_matches")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: MatchRules = MatchRules(),
    svd: SvdSettings = SvdSettings(),
    carry: Sequence[str] = ("doc_id",),
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the `carry` columns, a `contaminated` flag and per-item `matches` for each document.

    `benchmark` has `item_id`, `text` and optionally `answer`. Each match reports the verified span,
    in code points, and the metrics used by `MatchRules`. A benchmark larger than `part_bytes` is
    split into partitions of about that size, each with its own latent space and corpus scan.

    Words are case-insensitive runs of letters and digits. Null or empty texts are never flagged,
    and items with no words never match. Each row is evaluated on its text alone, so IDs may be null
    or duplicated. An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    passthrough_cols = passthrough_columns(carry, ["contaminated", "matches"])
    corpus = docs.select(F.make_valid_utf8("text").alias("text"))
    frequencies = count_passage_frequencies(corpus)
    df = docs.select(*passthrough_columns(carry, ["text"]), "text")
    df = df.withColumn("matches", F.array().cast(MATCHES_SCHEMA))
    for partition_idx, items in enumerate(_split_benchmark(benchmark, part_bytes)):
        index = BenchmarkIndex(items, corpus, frequencies, rules, svd)
        df = _add_matches(stored(df) if partition_idx else df, index)
    return df.select(
        *passthrough_cols, (F.size("matches") > 0).alias("contaminated"), "matches"
    )
