"""Tokens, vocabularies, id sequences and padded batches for tagged sentences.

A sentence is a row whose `tokens` is an array of (word, tag). A vocabulary is a table of
`kind` ('word' or 'tag'), `token`, `token_id` and `occurrences`. It grows with the corpus, so it
is always joined and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.names import literal, quote
from foldspar.functions.rules import first_match
from foldspar.operators.joins import lookup
from foldspar.operators.ordering import with_group_position
from foldspar.runtime import fits_broadcast, measured, small_table

PAD_ID = 0

# Ids are assigned by frequency, and this many entries usually fit within the broadcast threshold.
COMMON_IDS = 250_000


class VocabularyRule(NamedTuple):
    """`specials` take the first ids, followed by tokens that occur at least `min_count` times."""

    specials: tuple[str, ...]
    min_count: int
    unknown_id: int


DEFAULT_RULES = {
    "word": VocabularyRule(("<pad>", "<unk>"), min_count=3, unknown_id=1),
    "tag": VocabularyRule(("<pad>",), min_count=1, unknown_id=PAD_ID),
}


def flatten_tokens(sentences: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `tokens` into rows of `pos`, lowercased `word` and `tag`.

    Empty sentences and tokens with a null word or tag are dropped by default. With `keep_empty`,
    they are kept as rows with a null `pos`, so that `collect_tokens` returns every sentence.
    """
    passthrough_cols = [
        quote(column) for column in sentences.columns if column != "tokens"
    ]
    is_complete = "token.word IS NOT NULL AND token.tag IS NOT NULL"
    tokens = sentences.selectExpr(
        *passthrough_cols, "posexplode_outer(tokens) AS (pos, token)"
    ).selectExpr(
        *passthrough_cols,
        f"if({is_complete}, pos, NULL) AS pos",
        "lower(token.word) AS word",
        "token.tag",
    )
    return tokens if keep_empty else tokens.filter("pos IS NOT NULL")


def collect_tokens(
    tokens: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Aggregate tokens into one row per sentence, with `token_count` and arrays ordered by `pos`.

    `columns` maps each output array name to its source token column.
    """
    fields = ", ".join(map(quote, columns.values()))
    sorted_tokens = (
        f"sort_array(collect_list(if(pos IS NULL, NULL, struct(pos, {fields}))))"
    )
    array_exprs = [
        f"_tokens.{quote(column)} AS {quote(name)}" for name, column in columns.items()
    ]
    sentences = tokens.groupBy(*keys).agg(F.expr(f"{sorted_tokens} AS _tokens"))
    return sentences.selectExpr(
        *map(quote, keys), "size(_tokens) AS token_count", *array_exprs
    )


def count_tokens(tokens: DataFrame) -> DataFrame:
    """Count the `occurrences` of each distinct word and tag, grouped by `kind` and `token`."""
    unpivoted = tokens.selectExpr("stack(2, 'word', word, 'tag', tag) AS (kind, token)")
    return unpivoted.groupBy("kind", "token").agg(F.expr("count(*) AS occurrences"))


def rank_tokens(counts: DataFrame) -> DataFrame:
    """Add a zero-based `position` per kind, ordered by occurrences descending and then token."""
    ranked = with_group_position(counts, ["kind"], [F.desc("occurrences"), "token"])
    return ranked.drop("group_size")


def build_vocabulary(
    tokens: DataFrame, rules: Mapping[str, VocabularyRule] = DEFAULT_RULES
) -> DataFrame:
    """Build the vocabulary for each kind in `rules`.

    A corpus token that matches a special token does not get a separate id.
    """
    kind, token = F.col("kind"), F.col("token")
    is_eligible = first_match(
        [
            (
                kind == name,
                (F.col("occurrences") >= rule.min_count) & ~token.isin(*rule.specials),
            )
            for name, rule in rules.items()
        ]
    )
    id_offset = first_match(
        [(kind == name, len(rule.specials)) for name, rule in rules.items()]
    )
    entries = rank_tokens(count_tokens(tokens).filter(is_eligible)).select(
        "kind",
        "token",
        (F.col("position") + id_offset).alias("token_id"),
        "occurrences",
    )
    specials = small_table(
        tokens.sparkSession,
        [
            (name, s, i, 0)
            for name, rule in rules.items()
            for i, s in enumerate(rule.specials)
        ],
        "kind string, token string, token_id bigint, occurrences bigint",
    )
    return specials.unionByName(entries)


def _join_vocabulary(
    tokens: DataFrame, entries: DataFrame, key: str, probe: DataFrame
) -> DataFrame:
    """Left-join vocabulary `entries`, which have a `_common` flag, on `key`.

    Word frequencies are heavily skewed. Broadcasting the common entries means that only the rare
    tokens are shuffled, regardless of vocabulary size. The tokens are materialized before being
    split into matched and unmatched rows, so that they are computed once.
    """
    if fits_broadcast(entries):
        return lookup(tokens, entries.drop("_common"), [key])
    common, rare = (
        entries.filter(cond).drop("_common") for cond in ("_common", "NOT _common")
    )
    joined = lookup(tokens, measured(common), [key], probe=probe)
    if rare.isEmpty():
        return joined
    joined, (value_col,) = measured(joined), rare.drop(key).columns
    rare_joined = lookup(
        joined.filter(F.isnull(quote(value_col))).drop(value_col), rare, [key]
    )
    return joined.dropna(subset=[value_col]).unionByName(rare_joined)


def _vocabulary_entries(vocabulary: DataFrame, kind: str, token_col: str) -> DataFrame:
    return vocabulary.filter(f"kind = {literal(kind)}").selectExpr(
        f"token AS {quote(token_col)}",
        f"token_id AS {kind}_id",
        f"token_id < {COMMON_IDS} AS _common",
    )


def encode_tokens(
    tokens: DataFrame,
    vocabulary: DataFrame,
    rules: Mapping[str, VocabularyRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add `{kind}_id` for each kind in `rules`."""
    encoded = tokens
    for kind, rule in rules.items():
        encoded = _join_vocabulary(
            encoded, _vocabulary_entries(vocabulary, kind, kind), kind, tokens
        )
        encoded = encoded.fillna({f"{kind}_id": rule.unknown_id})
    return encoded


def spelling(kind: str, rule: VocabularyRule) -> Column:
    """Return the decoded token for `{kind}_id` in `encode_tokens` output, without a second join."""
    is_unknown = F.col(f"{kind}_id") == rule.unknown_id
    return F.when(is_unknown, rule.specials[rule.unknown_id]).otherwise(F.col(kind))


def decode_tokens(
    tokens: DataFrame, vocabulary: DataFrame, kind: str, name: str
) -> DataFrame:
    """Look up `{kind}_id` in the vocabulary and add its token as column `name`."""
    return _join_vocabulary(
        tokens, _vocabulary_entries(vocabulary, kind, name), f"{kind}_id", tokens
    )


def assign_batches(
    sentences: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Replace `position` with `batch`, and repartition to colocate each batch's sentences.

    As long as the vocabulary is small enough to broadcast, encoding, aggregation and padding
    then need no further shuffle.
    """
    batched = sentences.withColumn("batch", F.expr(f"position div {size}")).drop(
        "position"
    )
    return batched.repartition(*by, "batch")


def pad_batches(
    sentences: DataFrame, batch: Sequence[str], key: str, columns: Sequence[str]
) -> DataFrame:
    """Right-pad the id arrays to the maximum sequence length in their batch.

    Also add `slot`, the zero-based index within the batch, ordered by length descending.
    """
    batch_window = Window.partitionBy(*batch).orderBy(F.desc("token_count"), key)
    ranked = sentences.withColumns(
        {
            "slot": F.row_number().over(batch_window) - 1,
            "_gap": F.first("token_count").over(batch_window) - F.col("token_count"),
        }
    )
    padded = {
        c: F.expr(f"concat({quote(c)}, array_repeat({PAD_ID}L, _gap))") for c in columns
    }
    return ranked.withColumns(padded).drop("_gap")


def unpad(batches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the aligned array `columns` into token rows, excluding padding from any metrics."""
    inline_expr = (
        f"inline(slice(arrays_zip({', '.join(map(quote, columns))}), 1, token_count))"
    )
    return batches.selectExpr(*map(quote, batches.drop(*columns).columns), inline_expr)
