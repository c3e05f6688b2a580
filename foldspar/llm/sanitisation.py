"""Information-theoretic sanitisation (after Sánchez and Batet, 2016), in DataFrame operations.

Masking an identifier is not enough if it can be inferred from context. Every identifier in the
corpus, and every name listed in the policy, is a protected entity `c` with information content
`IC(c) = -log p(c)`. The disclosure risk of a term `t` is `PMI(c; t) / IC(c)`: 0 if they are
independent, 1 if the term never occurs without the entity. Probabilities are relative document
frequencies. A term that exceeds the disclosure threshold for an entity in its document is replaced
by a generalisation within the threshold, or otherwise redacted. Most PII appears in only one text,
so there is no minimum support: a rare term is masked even if it co-occurs by chance.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.llm.expressions import passthrough_columns, let
from foldspar.llm.personal_data import (
    find_spans,
    find_pii_spans,
    sort_spans,
    empty_spans,
    running_max_end,
    replace_spans,
)
from foldspar.llm.tasks import stored
from foldspar.operators.joins import lookup

NAME_KIND, TERM_KIND = "name", "term"
REDACTION_MARKER = "[REDACTED]"

_TERM_PATTERN = r"[\p{L}\p{M}]+"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Texts with more entities than this are treated as lists (e.g. directories). The threshold affects
# only performance, not results.
_LIST_ENTITIES = 16


def leading_letters(term: Column) -> Column:
    """Generalise a term to a prefix of up to three characters followed by a `*` wildcard."""
    return F.concat(
        F.substring(term, 1, F.least(F.length(term) - 1, F.lit(3))), F.lit("*")
    )


@dataclass(frozen=True)
class DisclosurePolicy:
    """The disclosure threshold and the replacement strategy for terms that exceed it.

    `generalise` maps a lower-cased term to a broader one (e.g. through a taxonomy) or to null.
    `protected` lists additional entities, such as people or diagnoses, which are matched
    case-insensitively as whole words.
    """

    max_disclosure: float = 0.9
    generalise: Callable[[Column], Column] = leading_letters
    protected: Sequence[str] = ()

    def __post_init__(self):
        if isinstance(self.protected, str) or not all(
            name.strip() for name in self.protected
        ):
            raise ValueError("`protected` must be a list of names, none of them blank.")

    def entity_spans(self, text: Column) -> Column:
        """Return the spans of PII and protected names in `text`, sorted by start offset."""
        if not self.protected:
            return find_pii_spans(text)
        names = "|".join(map(re.escape, sorted(self.protected, key=len, reverse=True)))
        pattern = f"(?iu)(?<!{_WORD_CHAR_PATTERN})(?:{names})(?!{_WORD_CHAR_PATTERN})"
        name_spans = find_spans(
            F.nvl(text, F.lit("")),
            pattern,
            NAME_KIND,
            lambda _: F.lit(REDACTION_MARKER),
        )
        return sort_spans(find_pii_spans(text), name_spans)

    def terms(self, text: Column) -> Column:
        """Return the distinct terms in `text` and their generalisations."""

        def add_generalisations(distinct_terms: Column) -> Column:
            generalised = F.transform(
                distinct_terms, lambda term: self.generalise(term)
            )
            return F.array_union(distinct_terms, generalised)

        words = F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
        return let(F.array_distinct(words), add_generalisations)


def _find_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return the entities mentioned in each text.

    `entity` is a hash of the set of texts that mention the entity, and `lists` is a hash of the
    subset that are lists. Within a list, entities with the same `lists` are collapsed into the
    rarest one, which has the highest disclosure risk for any term. This avoids a cross product of
    every address and every term in a directory.
    """
    is_list = (F.size("identifiers") > _LIST_ENTITIES).alias("is_list")
    identifiers = texts.select(
        "text_key", "copies", is_list, F.explode("identifiers").alias("name")
    )
    entities = identifiers.groupBy("name").agg(
        F.expr("bit_xor(xxhash64(text_key)) AS entity"),
        F.expr("bit_xor(if(is_list, xxhash64(text_key), NULL)) AS lists"),
        F.sum("copies").alias("with_entity"),
    )
    mentions = lookup(identifiers, stored(entities), ["name"], "inner")
    grouped_mentions = mentions.groupBy(
        "text_key", F.expr("if(is_list, lists, entity) AS entity"), "lists"
    )
    return stored(grouped_mentions.agg(F.min("with_entity").alias("with_entity")))


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    """Count the documents that contain each entity-term pair, as `with_both`."""
    grouped_pairs = pairs.groupBy("entity", "lists", "with_entity", "term")
    counts = stored(grouped_pairs.agg(F.sum("copies").alias("with_both")))
    list_counts = counts.filter("entity = lists").selectExpr(
        "lists", "term", "with_both AS listed"
    )
    mixed_counts = lookup(
        counts.filter("entity != lists"), list_counts, ["lists", "term"]
    )
    mixed_counts = mixed_counts.withColumn(
        "with_both", F.expr("with_both + coalesce(listed, 0)")
    )
    unmixed_counts = counts.filter("lists IS NULL OR entity = lists")
    return stored(unmixed_counts.unionByName(mixed_counts.drop("listed")))


def _build_replacement_maps(
    docs: DataFrame, flagged_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """For each flagged text, map the terms above the disclosure threshold to their replacements."""
    identifiers = F.expr("array_distinct(transform(spans, span -> lower(span.value)))")
    texts = flagged_docs.groupBy("text_key").agg(
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
        F.first(identifiers).alias("identifiers"),
    )
    texts = stored(texts)
    exploded_term = F.explode(policy.terms(F.col("text"))).alias("term")
    pairs = texts.join(_find_entity_mentions(texts), "text_key")
    pairs = stored(
        pairs.select(
            "text_key", "entity", "lists", "with_entity", "copies", exploded_term
        )
    )
    cooccurrences = _count_cooccurrences(pairs)
    term_counts = (
        docs.select(exploded_term).groupBy("term").agg(F.count("*").alias("with_term"))
    )

    information_content = F.log(docs.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    risky_pairs = lookup(cooccurrences, term_counts, ["term"], "inner")
    risky_pairs = risky_pairs.filter(pmi > policy.max_disclosure * information_content)
    risky_pairs = (
        risky_pairs.selectExpr("explode(array(entity, lists)) AS entity", "term")
        .dropna()
        .distinct()
    )
    matched_pairs = lookup(
        pairs.select("text_key", *risky_pairs.columns),
        stored(risky_pairs),
        risky_pairs.columns,
        "inner",
    )

    def get_replacement(term: Column) -> Column:
        generalised = policy.generalise(term)
        return F.when(~F.array_contains("risky", generalised), generalised).otherwise(
            REDACTION_MARKER
        )

    risky_terms_by_text = matched_pairs.groupBy("text_key").agg(
        F.collect_set("term").alias("risky")
    )
    replacements = F.map_from_arrays("risky", F.transform("risky", get_replacement))
    return stored(
        risky_terms_by_text.select("text_key", replacements.alias("replacements"))
    )


def _with_term_spans(text: Column, spans: Column, replacements: Column) -> Column:
    def drop_overlapping_terms(sorted_spans: Column, ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            next_start = F.coalesce(
                F.get(sorted_spans, index + 1)["start"], span["end"]
            )
            is_disjoint = (ends[index] <= span["start"]) & (span["end"] <= next_start)
            return is_disjoint | (span["kind"] != TERM_KIND)

        return F.filter(sorted_spans, should_keep)

    term_spans = find_spans(
        text, _TERM_PATTERN, TERM_KIND, lambda term: replacements[F.lower(term)]
    )
    combined_spans = let(
        sort_spans(spans, term_spans),
        lambda sorted_spans: let(
            running_max_end(sorted_spans),
            lambda ends: drop_overlapping_terms(sorted_spans, ends),
        ),
    )
    return F.when(replacements.isNull(), spans).otherwise(combined_spans)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Mask protected entities, and generalise or redact the terms that would disclose them.

    Returns the `carry` columns, all `spans` as defined in `personal_data`, and `sanitised_text`.
    Documents without an entity count towards corpus statistics but are not modified or shuffled.

    Null text has no spans and stays null. Results depend only on the texts, so ids may be null or
    duplicated. Each copy of a text counts as a document and gets the same result. An entity that
    appears in every document has zero information content, so no term discloses it. Empty input
    returns no rows.
    """
    passthrough = F.struct(
        *passthrough_columns(carry, ["spans", "sanitised_text"])
    ).alias("row")
    text, spans = F.col("text"), F.col("spans")
    scanned_docs = docs.select(
        passthrough, "text", policy.entity_spans(text).alias("spans")
    )
    text_key = F.unhex(F.sha2(text, 256))
    flagged_docs = stored(
        scanned_docs.filter(F.size(spans) > 0).withColumn("text_key", text_key)
    )
    annotated_docs = lookup(
        flagged_docs, _build_replacement_maps(docs, flagged_docs, policy), ["text_key"]
    )
    annotated_docs = annotated_docs.withColumn(
        "spans", _with_term_spans(text, spans, F.col("replacements"))
    )
    sanitised_docs = annotated_docs.select(
        "row.*", "spans", replace_spans(text, spans).alias("sanitised_text")
    )
    unchanged_docs = scanned_docs.filter(F.size(spans) == 0).select(
        "row.*", empty_spans(), "text"
    )
    return sanitised_docs.union(unchanged_docs)
