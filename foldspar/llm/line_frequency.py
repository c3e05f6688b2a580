"""Quality rules based on per-document statistics and per-host boilerplate line frequency.

Uses only DataFrame operations. Lines are counted by hash with partial aggregation, so neither a
very large host nor a very common line skews the work onto a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.llm.expressions import (
    DOC_KEY_COLUMNS,
    passthrough_columns,
    build_doc_key,
    let,
)
from foldspar.llm.tasks import stored
from foldspar.operators.joins import lookup

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for base quality checks, boilerplate detection and minimum remaining text.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents, or
    in more than `max_line_share` of them and at least `min_line_documents`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 100
    max_line_share: float = 0.02
    min_line_documents: int = 4
    min_words_left: int = 25
    min_share_left: float = 0.5


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def normalise_line(line: Column) -> Column:
    """Reduce a line to lowercase letters, with 0 for each number, to ignore dates and spacing.

    A line with no letters or digits is returned unchanged.
    """
    alphanumeric = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    normalised = F.regexp_replace(alphanumeric, r"\p{N}+", "0")
    return let(normalised, lambda key: F.when(key == "", line).otherwise(key))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def count_covered_words(trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            return trigrams[index]["words"] == trigrams[index + 1]["words"]

        def get_positions(index: Column) -> Column:
            return F.array(
                *[trigrams[index + n]["place"] + k for n in range(2) for k in range(3)]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(0), F.size(trigrams) - 2), equals_next
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_indices, get_positions)))
        )

    def build_trigram(position: Column) -> Column:
        trigram = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(trigram.alias("words"), position.alias("place"))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""

    def build_counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    return let(_words(text), build_counts)


def _find_boilerplate_lines(docs: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return boilerplate line numbers in a `removed` column, for each document that has any."""
    lines = docs.select(
        *DOC_KEY_COLUMNS, "host", F.posexplode(F.split("text", "\n")).alias("n", "line")
    )
    hashed = lines.filter(F.col("line").rlike(_WORD))
    hashed = stored(
        hashed.withColumn("line", F.xxhash64(normalise_line(F.col("line"))))
    )
    doc_count = F.count_distinct(*DOC_KEY_COLUMNS)
    host_counts = stored(hashed.groupBy("host").agg(doc_count.alias("host_documents")))
    line_counts = hashed.groupBy("host", "line").agg(doc_count.alias("documents"))
    min_docs = min(limits.min_line_documents, limits.max_line_documents + 1)
    candidates = lookup(
        stored(line_counts.filter(F.col("documents") >= min_docs)),
        host_counts,
        ["host"],
    )
    share_threshold = F.col("host_documents") * limits.max_line_share
    threshold = F.least(share_threshold, F.lit(limits.max_line_documents))
    boilerplate = candidates.filter(F.col("documents") > threshold)
    matched = lookup(
        hashed, stored(boilerplate.select("host", "line")), ["host", "line"], "inner"
    )
    return stored(
        matched.groupBy(*DOC_KEY_COLUMNS).agg(F.collect_set("n").alias("removed"))
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityLimits = QualityLimits(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove each host's boilerplate lines and flag which documents to keep.

    Returns the `carry` columns, the `text_counts` of the original text, `base_failed` (too few
    words, or too many repeated), `kept`, n_removed_lines, n_removed_words, `depleted` (too little
    text remains) and `clean_text`. A document is kept unless `base_failed` or `depleted` is true.

    Null text is treated as empty and therefore fails. Null hosts are grouped as one host. Blank
    lines are preserved. Identical rows count as one document and get the same result; otherwise
    null or duplicate ids have no effect. Empty input returns no rows.
    """
    keyed = docs.select(
        *build_doc_key("text", host),
        F.struct(*map(quote, carry)).alias("row"),
        F.xxhash64(quote(host)).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # The line-number table grows with the corpus; a shuffle hash join avoids sorting the texts.
    boilerplate = _find_boilerplate_lines(keyed, limits).hint("shuffle_hash")
    joined = keyed.drop("host").join(boilerplate, DOC_KEY_COLUMNS, "left")
    text = F.col("text")
    drop_idx = F.coalesce("removed", F.array())

    def drop_lines(lines: Column) -> Column:
        keep_idx = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_idx)
        removed, retained = (
            F.transform(idx, lambda n: lines[n]) for idx in (drop_idx, keep_idx)
        )
        return F.struct(
            F.size(drop_idx).cast("bigint").alias("n_removed_lines"),
            F.size(_words(F.array_join(removed, " ")))
            .cast("bigint")
            .alias("n_removed_words"),
            F.array_join(retained, "\n").alias("clean_text"),
        )

    # The `inline` generator evaluates the structs once, however many of their fields are used.
    stats = F.struct(
        text_counts(text).alias("own"),
        let(F.split(text, "\n"), drop_lines).alias("rest"),
    )
    with_stats = joined.select("row", F.inline(F.array(stats))).select(
        "row", "own.*", "rest.*"
    )
    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    failed = (n_words < limits.min_words) | repetitive
    min_remaining = F.greatest(
        n_words * limits.min_share_left, F.lit(limits.min_words_left)
    )
    depleted = (n_removed > 0) & (n_words - n_removed < min_remaining)
    flags = {"base_failed": failed, "depleted": depleted, "kept": ~(failed | depleted)}
    result_cols = [*with_stats.columns[1:], *flags]
    passthrough_cols = [
        f"row.{name}" for name in passthrough_columns(carry, result_cols)
    ]
    return with_stats.withColumns(flags).select(*passthrough_cols, *result_cols)
