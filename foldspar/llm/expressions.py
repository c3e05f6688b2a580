"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.names import quote

DOC_KEY_COLUMNS = ["_rank", "_version"]

_MAX_RANK = (1 << 63) - 1
_BLOCK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Appending to an accumulator would copy it for every element. This scan (Hillis and Steele,
    1986) doubles its stride on each pass instead, so it needs only log2(n) passes.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            prev_index = index - F.pow(2, level).cast("int")
            return F.when(prev_index >= 0, combine(acc[prev_index], value)).otherwise(
                value
            )

        return F.transform(acc, combine_with_previous)

    def scan(items: Column) -> Column:
        max_level = F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_level), items, scan_step)

    return let(values, scan)


def split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks of code points for `substring_from_blocks`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract code points `[start, end)`. Plain `substring` would scan from the text's start."""
    first, last = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
    )
    block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def build_doc_key(*content_cols: str) -> list[Column]:
    """Build `DOC_KEY_COLUMNS`, which identify a document even when ids are null or duplicated.

    The key is never null. It sorts documents by id with nulls last, and distinguishes duplicate
    ids by a hash of `content_cols`.
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_RANK))
    return [
        rank.alias(DOC_KEY_COLUMNS[0]),
        F.xxhash64(*map(quote, content_cols)).alias(DOC_KEY_COLUMNS[1]),
    ]


def passthrough_columns(carry: Iterable[str], result_cols: Iterable[str]) -> list[str]:
    """Return the quoted names of the `carry` columns that do not collide with `result_cols`."""
    reserved = {name.lower() for name in result_cols}
    return [quote(name) for name in carry if name.lower() not in reserved]
