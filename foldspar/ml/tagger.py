"""A part-of-speech tagger that uses a context window around each token."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.functions.scores import argmax_label
from foldspar.ml.base import SavableModel, SimpleEstimator
from foldspar.ml.learners import with_predictions

_NEIGHBOUR_OFFSETS = {"before2": -2, "before": -1, "after": 1, "after2": 2}

# Features extracted for each token. Suffixes act as a fallback for out-of-vocabulary words.
_FEATURE_TEMPLATES = (
    "word",
    "right(word, 1)",
    "right(word, 2)",
    "right(word, 3)",
    "before",
    "after",
    "right(before, 1)",
    "right(after, 1)",
    "right(before, 2)",
    "right(after, 2)",
    "right(before2, 1), right(before, 1)",
    "right(after, 1), right(after2, 1)",
    "right(before, 1), right(word, 1)",
    "right(word, 1), right(after, 1)",
)


def tokens_in_context(sentences: DataFrame) -> DataFrame:
    """Return one row per token with its `pos`, lowercased `word`, `tag` and neighbouring words.

    Neighbours are empty strings at sentence boundaries, and never depend on the tags.
    """
    passthrough_columns = [
        quote(column) for column in sentences.columns if column != "tokens"
    ]
    neighbours = ", ".join(
        f"'{name}', coalesce(get(tokens, at + {offset}).word, '')"
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    )
    windows = (
        f"transform(tokens, (token, at) -> named_struct('token', token, {neighbours}))"
    )
    return (
        sentences.selectExpr(
            *passthrough_columns, f"posexplode({windows}) AS (pos, context)"
        )
        .filter("context.token.word IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "pos",
            "lower(context.token.word) AS word",
            "context.token.tag",
            *[f"lower(context.{name}) AS {name}" for name in _NEIGHBOUR_OFFSETS],
        )
    )


def _hash_features() -> Column:
    return F.array(
        *[
            F.expr(f"xxhash64({idx}, {sql})")
            for idx, sql in enumerate(_FEATURE_TEMPLATES)
        ]
    )


@dataclass(eq=False)
class ContextFeatures(SavableModel):
    """Adds `features` by hashing each token's context features into `size` buckets."""

    size: int

    def _transform(self, df: DataFrame) -> DataFrame:
        hasher = HashingTF(
            inputCol="_clues", outputCol="features", numFeatures=self.size
        )
        return hasher.transform(df.withColumn("_clues", _hash_features())).drop(
            "_clues"
        )


@dataclass(eq=False)
class ContextEncoder(SimpleEstimator):
    """Sizes `ContextFeatures` so that the hash collision rate stays stable as the corpus grows.

    A model stores one weight per bucket and tag, so `max_slots` caps the model size.
    """

    slots_per_clue: int = 4
    max_slots: int = 1 << 23

    def _fit(self, df: DataFrame) -> ContextFeatures:
        num_features = (
            df.select(F.explode(_hash_features()))
            .agg(F.approx_count_distinct("col"))
            .first()[0]
        )
        return ContextFeatures(
            min(self.slots_per_clue * max(num_features, 1), self.max_slots)
        )


@dataclass(eq=False)
class Tagger(SavableModel):
    """Adds `tag_scores` and `predicted_tag` to the output of `tokens_in_context`."""

    encoder: Model
    classifier: Model
    tags: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = with_predictions(
            self.encoder.transform(df), self.classifier, "tag_scores"
        )
        predicted_tag = argmax_label(F.col("tag_scores"), self.tags)
        return scored.withColumn("predicted_tag", predicted_tag).drop("features")
