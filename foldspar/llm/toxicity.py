"""Detect toxic passages as maximal-scoring segments of token log-odds.

Each token is scored by the log-odds of its word or stem in toxic versus clean documents, under a
Dirichlet prior. Uninformative tokens are pooled and share one negative score. The algorithm of
Ruzzo and Tompa (1999) finds all maximal segments in linear time. By Karlin and Altschul (1990),
clean text of `n` tokens has about `K n exp(-lambda s)` segments that score `s` or more. This
E-value determines which passages are significant and is aggregated into a document-level
evidence score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.arrays import ODD_MULTIPLIER, sizes_to_offsets, mix_hash, segment_ids
from foldspar.llm.tasks import Batches, annotate, map_batches, stored, iter_text_slices
from foldspar.llm.words import Words
from foldspar.operators.joins import lookup, prefilter_by_key
from foldspar.runtime import collect_bounded

_STEM_BYTES = (4, 5, 6, 7, 8)
# Words whose odds reach this multiple of the minimum odds are excluded from stem counts.
_STANDALONE_THRESHOLD = 2
# Minimum Jaccard similarity of four-word shingles for near-duplicates. For texts of equal length,
# this means sharing half of their shingles.
_DUPLICATE_SIMILARITY = 1 / 3
_SKETCH_SIZE = 32
_BUCKETS_PER_TEXT = 4
_ROW_KEY_COLUMNS = ["doc_id", "digest"]
_SLICE_BYTES = 2 << 20
_SEGMENTS_SCHEMA = (
    "n_tokens bigint, passages array<struct<start: int, end: int, score: double>>"
)


class Segment(NamedTuple):
    """An inclusive index range `first` to `last`, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(scores: Sequence[float]) -> list[Segment]:
    """Return all maximal-scoring segments in order, using the Ruzzo-Tompa algorithm."""
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one with a lower starting total. These
    # links keep the scan linear.
    predecessors: list[int] = []
    total = 0.0
    for index, score in enumerate(scores):
        candidate = Segment(index, index, total, total + score)
        total = total + score
        if score <= 0:
            continue
        previous = len(segments) - 1
        while True:
            while previous >= 0 and segments[previous].before >= candidate.before:
                previous = predecessors[previous]
            if previous < 0 or segments[previous].after >= candidate.after:
                break
            candidate = segments[previous]._replace(last=index, after=total)
            merge_start = previous
            previous = predecessors[merge_start]
            del segments[merge_start:], predecessors[merge_start:]
        segments.append(candidate)
        predecessors.append(previous)
    return segments


def _hash_features(words: Words) -> np.ndarray:
    """Return a hash matrix with one row for whole words and one row per stem length."""
    return np.stack([words.hashes(), *map(words.stem_hashes, _STEM_BYTES)]).view(
        np.int64
    )


def _first_occurrence_mask(
    features: np.ndarray, text_ids: np.ndarray, alone: np.ndarray
) -> np.ndarray:
    """Return a mask over `_hash_features` that selects each word's first occurrence per text.

    Repeating a word adds no evidence, but each distinct word with the same stem does.
    The standalone words in `alone` are excluded from stem counts.
    """
    codes = pa.array(features[0]).dictionary_encode().indices.to_numpy()
    mask = np.zeros(features.shape, bool)
    mask[:, np.unique(text_ids << 32 | codes, return_index=True)[1]] = True
    mask[1:] &= (features[1:] != features[:-1]) & ~np.isin(features[0], alone)
    return mask


@dataclass(frozen=True)
class Lexicon:
    """Informative words and stems, with their occurrence counts in toxic and clean documents.

    The prior adds `prior_count` pseudocounts to each feature, split by each class's share of all
    occurrences.
    """

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    alone: np.ndarray
    toxic_share: float
    prior_count: float
    min_log_odds: float
    pooled_score: float

    def _scores(self, words: Words, train_labels: np.ndarray | None) -> np.ndarray:
        """Return each token's maximum log-odds over its word and stems, floored at 0."""
        features = _hash_features(words)
        text_ids = segment_ids(np.diff(words.bounds))
        matches = pc.index_in(features.ravel(), pa.array(self.features))
        rows, tokens = np.nonzero(
            np.asarray(matches.is_valid()).reshape(features.shape)
        )
        entries = matches.drop_null().to_numpy()
        toxic = self.toxic[entries]
        clean = self.clean[entries]
        if train_labels is not None:
            pairs = np.unique(text_ids[tokens] << 32 | entries, return_inverse=True)[1]
            mask = _first_occurrence_mask(features, text_ids, self.alone)[rows, tokens]
            held_out = np.bincount(pairs, mask)[pairs]
            labels = train_labels[text_ids[tokens]]
            toxic = toxic - held_out * labels
            clean = clean - held_out * (1 - labels)
        smoothed_toxic = toxic / self.toxic_share + self.prior_count
        smoothed_clean = clean / (1 - self.toxic_share) + self.prior_count
        scores = np.zeros(len(text_ids))
        np.maximum.at(scores, tokens, np.log(smoothed_toxic / smoothed_clean))
        return scores

    def segments(self, texts: pa.Array, train_labels: np.ndarray | None = None) -> list:
        """Return each text's token count and maximal segments, with offsets in code points.

        Pass `train_labels` to score training texts leave-one-out, excluding their own counts.
        """
        words = Words.of(texts)
        token_counts = np.diff(words.bounds)
        scores = self._scores(words, train_labels)
        informative = np.flatnonzero(scores >= self.min_log_odds)
        bounds = informative.searchsorted(words.bounds)
        passages = [[] for _ in token_counts]
        for text_id in np.flatnonzero(np.diff(bounds)):
            tokens = informative[bounds[text_id] : bounds[text_id + 1]]
            positions = tokens - words.bounds[text_id]
            # Collapse each run of pooled tokens into a single score for the scan.
            gap_scores = (np.diff(positions, prepend=-1) - 1) * self.pooled_score
            sequence = np.column_stack([gap_scores, scores[tokens]]).ravel().tolist()
            starts, ends = (
                offsets[positions].tolist() for offsets in words.places(text_id)
            )
            passages[text_id] = [
                (starts[first // 2], ends[last // 2], after - before)
                for first, last, before, after in find_maximal_segments(sequence)
            ]
        return [token_counts, passages]


@dataclass(frozen=True)
class SegmentNullModel:
    """Extreme-value model of segment scores in clean text.

    It expects `exp(log_rate - decay * s)` segments per token that score `s` or more.
    """

    log_rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the segment's negative log E-value, relative to clean text of the same length."""
        return self.decay * segment["score"] - self.log_rate - F.log("n_tokens")

    def evidence(self) -> Column:
        """Return `log1p` of the sum of a document's positive `surprise` values."""
        scores = F.transform(
            "passages", lambda segment: F.greatest(self.surprise(segment), F.lit(0))
        )
        return F.log1p(F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null model, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: SegmentNullModel
    intercept: float
    slope: float

    def score(
        self,
        docs: DataFrame,
        max_expected: float = 0.01,
        carry: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the `carry` columns, `n_tokens`, toxic `passages` and the probability `score`.

        Each passage has a `start` and exclusive `end` in code points, a `score` and an E-value
        (`expected`) of at most `max_expected`. Scoring uses only the text, so ids may be null or
        duplicated. A null or empty text gets no passages and the lowest score.
        """
        lexicon = docs.sparkSession.sparkContext.broadcast(self.lexicon)
        segments_df = annotate(
            docs, lambda texts: lexicon.value.segments(texts), _SEGMENTS_SCHEMA, carry
        )
        passages = F.transform(
            "passages",
            lambda p: p.withField("expected", F.exp(-self.chance.surprise(p))),
        )
        score = 1 / (1 + F.exp(-self.intercept - self.slope * self.chance.evidence()))
        significant = F.filter(passages, lambda p: p["expected"] <= max_expected)
        return segments_df.withColumns({"score": score, "passages": significant})


def _compute_minhash_sketches(texts: pa.Array) -> list:
    """Compute MinHash sketches of four-word shingles. Near-duplicates share many sketch values."""
    words = Words.of(texts)
    hashes = np.split(words.hashes(), words.bounds[1:-1])
    for width in (1, 2):
        hashes = [
            mix_hash(h[:-width]) + h[width:] if len(h) > width else h for h in hashes
        ]
    hashes = [h if len(h) else np.zeros(1, np.uint64) for h in hashes]
    shingles = np.concatenate(hashes)
    offsets = sizes_to_offsets(np.array([len(h) for h in hashes]))[:-1]
    sketches = np.empty((len(hashes), _SKETCH_SIZE), np.uint32)
    for column in sketches.T:
        column[:] = np.minimum.reduceat(shingles, offsets)
        shingles *= ODD_MULTIPLIER
    return [list(sketches.view(np.int32))]


def _cluster_near_duplicates(sketches: DataFrame) -> DataFrame:
    """Assign each labelled row a cluster id (`family`), shared by exact and most near-duplicates.

    Texts are bucketed by their first MinHash value. A single shingle may be boilerplate, so a text
    is clustered with its bucket's representative (`head`) only if their sketches are similar.
    Finer buckets find duplicates among the remaining texts.
    """
    keys = ", ".join(
        f"xxhash64(toxic, sketch[0], sketch[{n}])" for n in range(_BUCKETS_PER_TEXT)
    )
    bucketed = sketches.selectExpr("*", f"explode(array({keys})) AS bucket")
    buckets = bucketed.groupBy("bucket").agg(
        F.min("sketch").alias("head"), F.count("*").alias("size")
    )
    candidates = lookup(
        bucketed, stored(buckets.filter("size > 1").drop("size")), ["bucket"]
    )
    match_count = F.expr("size(filter(sketch, (run, n) -> run = head[n]))")
    representative = F.when(
        match_count >= _DUPLICATE_SIMILARITY * _SKETCH_SIZE, F.col("head")
    )
    cluster_id = F.xxhash64(F.min(F.coalesce(representative, "sketch")))
    return candidates.groupBy(*_ROW_KEY_COLUMNS, "toxic").agg(
        cluster_id.alias("family")
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate labelled texts to one per cluster and label, to avoid inflating the counts."""
    # Cast to a common type, since equal ids of different types hash differently.
    id_type = docs.select("doc_id").union(labels.select("doc_id")).schema[0].dataType
    doc_id = F.col("doc_id").cast(id_type).alias("doc_id")
    valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select(
        doc_id, "toxic"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.expr("int(max(toxic)) AS toxic"))
    texts = prefilter_by_key(
        docs.select(doc_id, "text"), valid_labels, "doc_id"
    ).selectExpr("doc_id", "xxhash64(text) AS digest", "make_valid_utf8(text) AS text")
    sketches = annotate(
        texts, _compute_minhash_sketches, "sketch array<int>", _ROW_KEY_COLUMNS
    ).join(doc_labels, "doc_id")
    clusters = stored(_cluster_near_duplicates(stored(sketches)))
    # The cluster table grows with the corpus. A shuffle hash join avoids sorting the texts by id.
    members = texts.join(clusters.hint("shuffle_hash"), _ROW_KEY_COLUMNS)
    return stored(members.groupBy("family", "toxic").agg(F.min("text").alias("text")))


def _count_feature_occurrences(
    batches: Batches, alone: np.ndarray | None
) -> Iterator[list]:
    """Yield per-class counts for each slice: of words if `alone` is None, otherwise of stems."""
    for rows, texts in iter_text_slices(batches, _SLICE_BYTES):
        words = Words.of(texts)
        features = _hash_features(words)
        text_ids = segment_ids(np.diff(words.bounds))
        mask = _first_occurrence_mask(
            features, text_ids, [] if alone is None else alone
        )
        mask[slice(1, None) if alone is None else 0] = False
        encoded = pa.array(features[mask]).dictionary_encode()
        labels = rows["toxic"].to_numpy()[text_ids[np.nonzero(mask)[1]]]
        bins = 2 * encoded.indices.to_numpy() + labels
        clean, toxic = (
            np.bincount(bins, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
        )
        yield [encoded.dictionary, toxic, clean]


def _select_informative_features(
    examples: DataFrame,
    alone: np.ndarray | None,
    prior: float,
    min_log_odds: float,
    top_k: int,
) -> tuple[pa.Table, np.ndarray]:
    """Return the top features by log-odds with their counts, and the toxic and clean totals."""
    ddl = "feature bigint, toxic bigint, clean bigint"
    partial_counts = map_batches(
        examples, partial(_count_feature_occurrences, alone=alone), ddl
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean")
    ]
    counts = stored(partial_counts.groupBy("feature").agg(*sums))
    totals = 1 + np.array(counts.agg(*sums).first())
    toxic_share = float(totals[0] / totals.sum())
    # Upper bound on a feature's score, reached when one clean occurrence is left out.
    adjusted_clean = F.greatest(F.col("clean") - 1, F.lit(0))
    max_score = F.log(
        (F.col("toxic") / toxic_share + prior)
        / (adjusted_clean / (1 - toxic_share) + prior)
    )
    informative = counts.withColumn("best", max_score).filter(
        F.col("best") >= min_log_odds
    )
    return informative.orderBy(F.desc("best"), "feature").limit(top_k).toArrow(), totals


def _fit_lexicon(
    examples: DataFrame, prior: float, min_log_odds: float, top_k: int
) -> Lexicon:
    words, word_totals = _select_informative_features(
        examples, None, prior, min_log_odds, top_k
    )
    standalone = words.filter(
        pc.field("best") >= min_log_odds + math.log(_STANDALONE_THRESHOLD)
    )["feature"]
    standalone = standalone.to_numpy()
    stems, stem_totals = _select_informative_features(
        examples, standalone, prior, min_log_odds, top_k
    )
    features, toxic, clean, _ = (
        c.to_numpy() for c in pa.concat_tables([words, stems]).columns
    )
    total_toxic, total_clean = (word_totals + stem_totals).tolist()
    pooled_score = math.log(
        (1 - toxic.sum() / total_toxic) / (1 - clean.sum() / total_clean)
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    return Lexicon(
        features,
        toxic,
        clean,
        standalone,
        toxic_share,
        prior,
        min_log_odds,
        pooled_score,
    )


def cluster_decay(rate: float, peak: float, pooled: float, max_decay: float) -> float:
    """Estimate the Karlin-Altschul lambda for a two-valued token score distribution.

    Tokens score `peak` with probability `rate`, and `pooled` otherwise. The grid search runs from
    1, the value for exact log-odds, up to `max_decay`.
    """
    decays = np.linspace(min(1.0, max_decay), max_decay, 1000)
    moments = np.logaddexp(
        math.log(rate) + decays * peak, math.log1p(-rate) + decays * pooled
    )
    return float(decays[moments <= 0].max(initial=decays[0]))


def _fit_null_model(segments_df: DataFrame, lexicon: Lexicon) -> SegmentNullModel:
    """Fit a peaks-over-threshold model to clean text: exceedance rate and mean exponential excess.

    One pseudo-segment with the theoretical excess for log-odds keeps both estimates defined. A
    small sample contains only isolated peaks, so the tail decay is capped at that of random
    clusters of peaks.
    """
    totals = segments_df.filter("toxic = 0").selectExpr(
        "sum(n_tokens)",
        "sum(size(passages))",
        "sum(reduce(passages.score, 0D, (a, b) -> a + b))",
    )
    n_tokens, n_segments, total_score = (total or 0 for total in totals.first())
    threshold = lexicon.min_log_odds
    rate = (n_segments + 1) / (n_tokens + 2)
    mean_excess = (total_score - n_segments * threshold + 1) / (n_segments + 1)
    decay = cluster_decay(
        rate, threshold + mean_excess, lexicon.pooled_score, 1 / mean_excess
    )
    return SegmentNullModel(math.log(rate) + decay * threshold, decay)


def _fit_platt_scaling(
    segments_df: DataFrame, null_model: SegmentNullModel
) -> tuple[float, float]:
    """Fit a logistic regression to the evidence histogram, using Platt's smoothed labels."""
    histogram = segments_df.groupBy(F.round(null_model.evidence(), 2), "toxic").count()
    histogram = np.array(
        sorted(collect_bounded(histogram, "levels of evidence")), float
    )
    evidence, toxic, weights = histogram.reshape(-1, 3).T
    positives = weights @ toxic
    negatives = weights @ (1 - toxic)
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    coef = np.zeros(2)
    if not positives:
        return -math.inf, 0.0
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-inputs @ coef))
        hessian = inputs.T * (weights * fitted * (1 - fitted)) @ inputs + 0.01 * np.eye(
            2
        )
        coef += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - fitted)) - 0.01 * coef
        )
    return float(coef[0]), max(float(coef[1]), 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_lexicon: int = 100_000,
    prior_count: float = 5.0,
    min_log_odds: float = 1.6,
) -> ToxicityModel:
    """Fit a toxicity model on all labelled documents, counting detected duplicates once per label.

    `labels` has `doc_id` and `toxic` (0 or 1). The lexicon keeps the `max_lexicon` most informative
    words, with the same limit for stems. Calibration uses leave-one-out scores of training texts.

    Labels with a null id or value are ignored, and conflicting labels resolve to 1. If there are no
    toxic examples, as with empty tables, the model scores every text 0.
    """
    examples = _build_training_examples(docs, labels)
    lexicon = _fit_lexicon(examples, prior_count, min_log_odds, max_lexicon)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def find_segments(batches: Batches) -> Iterator[list]:
        for rows, texts in iter_text_slices(batches, _SLICE_BYTES):
            yield [
                rows["toxic"],
                *lexicon_bc.value.segments(texts, rows["toxic"].to_numpy()),
            ]

    segments_df = stored(
        map_batches(examples, find_segments, f"toxic int, {_SEGMENTS_SCHEMA}")
    )
    null_model = _fit_null_model(segments_df, lexicon)
    return ToxicityModel(
        lexicon, null_model, *_fit_platt_scaling(segments_df, null_model)
    )
