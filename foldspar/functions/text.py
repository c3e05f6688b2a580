"""Stop-word removal and homoglyph-insensitive text matching."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Uppercase Cyrillic letters and their Latin homoglyphs, in matching order.
CYRILLIC_HOMOGLYPHS = "АЕКМНОРСТУХВ"
LATIN_HOMOGLYPHS = "AEKMHOPCTYXB"


def normalize_homoglyphs(text: Column | str) -> Column:
    """Build a match key by uppercasing `text` and mapping Cyrillic homoglyphs to Latin."""
    return F.translate(F.upper(text), CYRILLIC_HOMOGLYPHS, LATIN_HOMOGLYPHS)


def contains_normalized(text: Column | str, substring: str) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case and homoglyphs."""
    return F.contains(
        normalize_homoglyphs(text), normalize_homoglyphs(F.lit(substring))
    )


def content_words(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Split `text` on Unicode whitespace and remove exact matches of `stop_words`."""
    words = F.split(F.coalesce(text, F.lit("")), r"\p{IsWhite_Space}+")
    excluded_words = ["", *stop_words]
    return F.filter(words, lambda word: ~word.isin(excluded_words))


def join_normalized(
    words: Column, normalize: Callable[[Column], Column] | None = None
) -> Column:
    """Join words with single spaces, applying `normalize` to each or lowercasing by default."""
    if normalize is None:
        return F.lower(F.array_join(words, " "))
    return F.array_join(F.transform(words, lambda word: normalize(word)), " ")
