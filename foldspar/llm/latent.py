"""Latent semantic analysis of passages using hashed TF-IDF and a distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldspar import DEFAULT_SEED
from foldspar.llm.arrays import segment_ids, concat_ranges
from foldspar.llm.tasks import Batches, sum_vectors, iter_text_slices
from foldspar.llm.words import Words

PASSAGE_WORDS = 32

_TERM_BITS = 18
# Zero-weight term used to pad short passages.
_PADDING_TERM = 1 << _TERM_BITS
_SLICE_BYTES = 1 << 20
_PASSAGE_BATCH_SIZE = 4096
_VECTOR_BATCH_SIZE = 1024
_WARMUP_ITERATIONS = 2


class Passages(NamedTuple):
    """A batch of word windows, each with its `text` index, `first` word and sorted `terms`."""

    text: np.ndarray
    first: np.ndarray
    terms: np.ndarray


def split_passages(
    hashes: np.ndarray, bounds: np.ndarray, size: int, sort: bool = True
) -> Iterator[Passages]:
    """Split each text into sliding windows of `size` words with 50% overlap, yielded in batches.

    If `sort` is false, each passage's terms stay in word order.
    """
    stride, lengths = size // 2, np.diff(bounds)
    counts = np.maximum(-(-lengths // stride) - 1, lengths > 0)
    texts = segment_ids(counts)
    offsets = bounds[texts] + stride * concat_ranges(0, counts)
    terms = np.append(hashes >> 64 - _TERM_BITS, np.zeros(size, np.uint64)).astype(
        np.int32
    )
    windows = np.lib.stride_tricks.sliding_window_view(terms, size)
    for start in range(0, len(texts), _PASSAGE_BATCH_SIZE):
        text, first = (
            values[start : start + _PASSAGE_BATCH_SIZE] for values in (texts, offsets)
        )
        rows = windows[first]
        rows[np.arange(size) >= (bounds[text + 1] - first)[:, None]] = _PADDING_TERM
        yield Passages(text, first, np.sort(rows) if sort else rows)


def _iter_passage_terms(batches: Batches, sort: bool = True) -> Iterator[np.ndarray]:
    for _, texts in iter_text_slices(batches, _SLICE_BYTES):
        words = Words.of(texts)
        for passages in split_passages(
            words.hashes(), words.bounds, PASSAGE_WORDS, sort
        ):
            yield passages.terms


def _find_distinct_terms(terms: np.ndarray) -> np.ndarray:
    """Return the flat index of the first occurrence of each term in each sorted passage."""
    is_first = np.ones(terms.shape, bool)
    np.not_equal(terms[:, 1:], terms[:, :-1], out=is_first[:, 1:])
    return np.flatnonzero(is_first)


def _sum_member_vectors(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of `indices`."""
    ones = np.ones(indices.shape[1], np.float32)
    step = -(-_VECTOR_BATCH_SIZE // indices.shape[1])
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    for start in range(0, len(indices), step):
        rows = slice(start, start + step)
        np.matmul(ones, vectors.take(indices[rows], axis=0), out=sums[rows])
    return sums


@dataclass(frozen=True)
class TermWeights:
    """Each term's IDF and TF-IDF matrix column. Out-of-vocabulary terms map to the last column."""

    idf: np.ndarray
    columns: np.ndarray
    width: int
    typical_norm: float

    def rarest_first(self, hashes: np.ndarray) -> np.ndarray:
        """Sort word hashes by descending IDF."""
        return hashes[np.argsort(-self.idf[hashes >> 64 - _TERM_BITS], kind="stable")]

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, including out-of-vocabulary terms."""
        run_starts = _find_distinct_terms(terms)
        tfidf = self.idf.take(terms.take(run_starts)) * np.diff(
            run_starts, append=terms.size
        )
        return np.sqrt(np.bincount(run_starts // terms.shape[1], tfidf * tfidf))


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model. Term vectors are IDF-weighted rows of the right singular vectors."""

    weights: TermWeights
    term_vectors: np.ndarray
    singular_values: np.ndarray
    query_weight: float

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors onto the singular vectors."""
        sums = _sum_member_vectors(self.term_vectors, self.weights.columns.take(terms))
        return sums / self.weights.norms(terms).astype(np.float32)[:, None]

    def fold_in(self, terms: np.ndarray) -> np.ndarray:
        """Build query vectors whose dot product with a projected passage estimates their cosine.

        Components that outweigh several queries are common to all text, so they are damped.
        Each query is scaled to a self-similarity of 1 to compensate for SVD truncation.
        """
        vectors = self.project(terms)
        queries = vectors / np.maximum(self.singular_values**2, 4 * self.query_weight)
        self_similarity = np.maximum(
            (queries * vectors).sum(axis=1, keepdims=True), 1e-12
        )
        return (queries / self_similarity).astype(np.float32)


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term. The last element is the total passage count."""

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        counts = np.zeros(_PADDING_TERM + 2)
        for terms in _iter_passage_terms(batches):
            np.add.at(counts, terms.take(_find_distinct_terms(terms)), 1.0)
            counts[-1] += len(terms)
        yield counts

    return np.delete(
        sum_vectors(texts, count_partition, _PADDING_TERM + 2), _PADDING_TERM
    )


def _compute_term_weights(
    counts: np.ndarray, query_terms: np.ndarray, corpus_terms: int
) -> TermWeights:
    freqs, n_passages = counts[:-1], counts[-1]
    idf = 1 + np.log((1 + n_passages) / (1 + freqs))
    top_terms = np.argsort(-freqs, kind="stable")[:corpus_terms]
    vocab = np.union1d(
        top_terms[freqs[top_terms] > 0], query_terms[query_terms != _PADDING_TERM]
    )
    columns = np.full(_PADDING_TERM + 1, len(vocab), np.int32)
    columns[vocab] = np.arange(len(vocab))
    typical_norm = np.sqrt(PASSAGE_WORDS * (freqs @ idf**2 + 1) / (freqs.sum() + 1))
    return TermWeights(
        np.append(idf, 0).astype(np.float32), columns, len(vocab) + 1, typical_norm
    )


def _add_to_columns(
    totals: np.ndarray, columns: np.ndarray, vectors: np.ndarray
) -> None:
    """Scatter-add each passage's vector into `totals` at its in-vocabulary `columns`."""
    positions = np.flatnonzero(columns < len(totals) - 1)
    column_ids = columns.take(positions)
    freqs = np.bincount(column_ids)
    # Group columns by frequency so that each group can be summed as one matrix.
    by_freq = np.argsort(freqs, kind="stable")
    ranks = np.argsort(by_freq).astype(np.min_scalar_type(len(totals)))
    passages = (
        positions[np.argsort(ranks[column_ids], kind="stable")] // columns.shape[1]
    )
    for freq, n_columns in zip(*np.unique(freqs, return_counts=True)):
        if freq:
            indices = passages[: freq * n_columns].reshape(n_columns, freq)
            totals[by_freq[:n_columns]] += _sum_member_vectors(vectors, indices)
        by_freq = by_freq[n_columns:]
        passages = passages[freq * n_columns :]


def _gram_product(
    passages: Iterable[np.ndarray], weights: TermWeights, vectors: np.ndarray
) -> np.ndarray:
    """Compute `C' C vectors`, where `C` is each passage's term counts divided by its TF-IDF norm.

    A half-window shared by consecutive passages is multiplied only once.
    """
    product = np.zeros_like(vectors)
    for terms in passages:
        heads, tails = np.hsplit(weights.columns.take(terms), 2)
        count = len(terms)
        is_unshared = np.append((tails[:-1] != heads[1:]).any(axis=1), True)
        halves = np.concatenate([heads, tails[is_unshared]])
        tail_idx = np.where(
            is_unshared, count - 1 + np.cumsum(is_unshared), np.arange(1, count + 1)
        )
        sums = _sum_member_vectors(vectors, halves)
        projected = sums[:count] + sums[tail_idx]
        projected /= (weights.norms(np.sort(terms)) ** 2).astype(np.float32)[:, None]
        sums[:count], sums[count:] = projected, 0
        sums[tail_idx] += projected
        _add_to_columns(product, halves, sums)
    return product


def _expected_gram_product(
    counts: np.ndarray, weights: TermWeights, vectors: np.ndarray
) -> np.ndarray:
    """Approximate the corpus `_gram_product` from `counts`, assuming independent terms."""
    freqs = np.append(counts[weights.columns < weights.width - 1], 0)
    probs = freqs[:, None] / max(counts[-1], 1)
    product = probs * (freqs @ vectors) + freqs[:, None] * (1 - probs) * vectors
    return product / weights.typical_norm**2


def _corpus_gram_product(
    texts: DataFrame, weights: TermWeights, vectors: np.ndarray
) -> np.ndarray:
    """Compute `_gram_product` over all passages of `texts` in a single pass."""
    broadcast = texts.sparkSession.sparkContext.broadcast((weights, vectors))

    def multiply_partition(batches: Batches) -> Iterator[np.ndarray]:
        yield _gram_product(
            _iter_passage_terms(batches, sort=False), *broadcast.value
        ).ravel()

    product = sum_vectors(texts, multiply_partition, vectors.size)
    broadcast.destroy()
    return product.reshape(vectors.shape)


@dataclass(frozen=True)
class SvdSettings:
    """Randomised SVD parameters. Fitting scans the corpus once per power iteration.

    The matrix has one row per passage, and one column for each query term and each of the
    `corpus_terms` most frequent terms.
    """

    rank: int = 128
    oversampling: int = 16
    power_iterations: int = 1
    corpus_terms: int = 8192
    seed: int = DEFAULT_SEED


def fit_latent_space(
    texts: DataFrame,
    counts: np.ndarray,
    queries: np.ndarray,
    svd: SvdSettings = SvdSettings(),
) -> LatentSpace:
    """Fit a truncated SVD to all corpus passages and `queries` (Halko et al., 2011).

    `counts` comes from `count_passage_frequencies`. The queries have the same total weight as the
    corpus. Spark multiplies by the passage matrix without materialising it; only thin matrices with
    one row per term are orthogonalised on the driver. The iteration is warm-started by assuming
    that terms occur independently, which needs only `counts` and no corpus scan.
    """
    weights = _compute_term_weights(counts, queries, svd.corpus_terms)
    query_weight = max(float(counts[-1]) / len(queries), 1.0)
    idf = np.append(weights.idf[weights.columns < weights.width - 1], 0)[:, None]
    shape = weights.width, min(svd.rank + svd.oversampling, weights.width)
    product = np.random.default_rng(svd.seed).standard_normal(shape)
    expected = partial(_expected_gram_product, counts)
    actual = partial(_corpus_gram_product, texts)
    for multiply_corpus in [expected] * _WARMUP_ITERATIONS + [actual] * max(
        svd.power_iterations, 1
    ):
        basis = np.linalg.qr(product).Q
        vectors = (idf * basis).astype(np.float32, "C")
        query_product = query_weight * _gram_product([queries], weights, vectors)
        product = idf * (multiply_corpus(weights, vectors) + query_product)
    # The Nystrom method recovers the singular values from the last product without another pass.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    gram_factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(
        gram_factor, full_matrices=False
    )
    term_vectors = (idf * singular_vectors[:, : svd.rank]).astype(np.float32, "C")
    return LatentSpace(weights, term_vectors, singular_values[: svd.rank], query_weight)
