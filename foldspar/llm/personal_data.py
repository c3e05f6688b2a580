"""Column expressions that detect and redact PII: emails, IP addresses, card and phone numbers.

A span is a struct of `start` and exclusive `end` in code points, its `kind`, the matched `value`
and its `replacement`.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.llm.expressions import (
    split_into_blocks,
    let,
    prefix_scan,
    substring_from_blocks,
)

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string, replacement: string>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class _PiiDetector(NamedTuple):
    """A regex, a substring that every match contains (used as a prefilter), and a validator."""

    pattern: str
    mark: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
PII_DETECTORS = {
    "email": _PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    "ip": _PiiDetector(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address
    ),
    "card": _PiiDetector(r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number),
    "phone": _PiiDetector(r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number),
}


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def find_spans(
    text: Column, pattern: str, kind: str, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Return spans for the leftmost non-overlapping matches that have a non-null replacement."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            end - F.length(value), end, F.lit(kind), value, replacement_fn(value)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches, prefix_scan(lengths.cast("array<int>"), add), build_span
        ).cast(SPANS_SCHEMA)
        valid_spans = F.filter(spans, lambda span: span["replacement"].isNotNull())
        has_replacement = F.exists(
            matches, lambda value: replacement_fn(value).isNotNull()
        )
        return F.when(has_replacement, valid_spans).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def sort_spans(*span_lists: Column) -> Column:
    """Concatenate the span arrays and sort by start offset. Ties keep their input order."""
    return F.array_sort(
        F.concat(*span_lists), lambda left, right: left["start"] - right["start"]
    )


def find_pii_spans(text: Column) -> Column:
    """Return the valid matches of all `PII_DETECTORS`, or an empty array for null text.

    Spans of different kinds may overlap.
    """

    def run_detector(kind: str, detector: _PiiDetector) -> Column:
        label = f"[{kind.upper()}]"
        spans = find_spans(
            text, detector.pattern, kind, lambda v: F.when(detector.is_valid(v), label)
        )
        return F.when(text.contains(detector.mark), spans).otherwise(empty_spans())

    pii_spans = sort_spans(
        *[run_detector(kind, detector) for kind, detector in PII_DETECTORS.items()]
    )
    return F.when(text.rlike("[0-9@]"), pii_spans).otherwise(empty_spans())


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans in `text`. Overlapping spans emit only the first replacement."""

    def apply_replacements(context: Column) -> Column:
        blocks, ends = context["blocks"], context["ends"]

        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                substring_from_blocks(blocks, ends[index], span["start"]),
                span["replacement"],
            )
            return F.when(span["start"] >= ends[index], segment)

        suffix = F.substr(F.array_join(blocks, ""), F.element_at(ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(
        F.struct(
            split_into_blocks(text).alias("blocks"),
            running_max_end(spans).alias("ends"),
        ),
        apply_replacements,
    )
