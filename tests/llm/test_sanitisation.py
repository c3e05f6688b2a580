"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from foldspar.llm import sanitisation
from foldspar.llm.jobs import personal_data_spans
from foldspar.llm.personal_data import find_pii_spans, replace_spans
from foldspar.llm.sanitisation import DisclosurePolicy, sanitise
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import edge_case_documents, generate_text, sample_documents


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_identifiers(text):
    spans = [
        (*match.span(), kind, match[0])
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def broader(term):
    return term[: min(len(term) - 1, 3)] + "*"


def reference_disclosures(texts):
    """Yield each text's PII spans and disclosing terms, based on corpus-wide co-occurrence counts."""
    terms_by_doc = [
        set(regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())) for text in texts
    ]
    terms_by_doc = [terms | set(map(broader, terms)) for terms in terms_by_doc]
    spans_by_doc = [reference_identifiers(text) for text in texts]
    entities_by_doc = [{span[3].lower() for span in spans} for spans in spans_by_doc]
    doc_freq = Counter(term for terms in terms_by_doc for term in terms)
    for spans, doc_entities in zip(spans_by_doc, entities_by_doc):
        disclosing_terms = set()
        for entity in doc_entities:
            doc_indices = [
                n for n, entities in enumerate(entities_by_doc) if entity in entities
            ]
            information_content = math.log(len(texts) / len(doc_indices))
            for term, joint_count in Counter(
                term for n in doc_indices for term in terms_by_doc[n]
            ).items():
                if (
                    information_content + math.log(joint_count / doc_freq[term])
                    > 0.9 * information_content
                ):
                    disclosing_terms.add(term)
        yield spans, disclosing_terms


def reference_spans(texts):
    for text, (spans, disclosing_terms) in zip(texts, reference_disclosures(texts)):
        matches = [
            m
            for m in regex.finditer(r"[\p{L}\p{M}]+", text or "")
            if m[0].lower() in disclosing_terms
        ]
        non_overlapping = [
            m
            for m in matches
            if not any(s[0] < m.end() and m.start() < s[1] for s in spans)
        ]
        yield sorted(
            spans + [(*m.span(), "term", m[0]) for m in non_overlapping],
            key=lambda span: span[0],
        )


def reference_sanitised_texts(texts):
    for text, spans, (_, disclosing_terms) in zip(
        texts, reference_spans(texts), reference_disclosures(texts)
    ):
        offset, parts = 0, []
        for start, end, kind, value in spans:
            replacement = (
                broader(value.lower()) if kind == "term" else f"[{kind.upper()}]"
            )
            if start >= offset:
                parts += [
                    text[offset:start],
                    "[REDACTED]" if replacement in disclosing_terms else replacement,
                ]
            offset = max(offset, end)
        yield text and "".join(parts) + text[offset:]


def test_pii_spans_match_reference_regexes(table):
    rng = random.Random(1)
    fragments = [
        *"ab@@..-+ ()é😀0129",
        "4111111111111111",
        "10.0.0.255",
        "256",
        "+44 20 7946",
        "x.org",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += [None, "a@b.c+d@e.f_g@h.i", "1.2.3.4.5.6.7.8", "1.2.3." + "0" * 30 + "4"]
    spans_col = find_pii_spans(F.col("text"))
    for text, spans in (
        table("text string", zip(texts)).select("text", spans_col).collect()
    ):
        assert [span[:4] for span in spans] == reference_identifiers(text)


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(table):
    texts = [
        "7" * 500_000 + ".",
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
    ]
    result = table("text string", zip(texts)).select(
        F.size(find_pii_spans(F.col("text")))
    )
    assert [size for (size,) in result.collect()] == [0, 0, 0, 1]


def test_replace_spans_matches_string_slicing(table):
    def mask_by_slicing(text):
        offset, parts = 0, []
        for start, end, kind, _ in reference_identifiers(text):
            if start >= offset:
                parts += [text[offset:start], f"[{kind.upper()}]"]
            offset = max(offset, end)
        return "".join(parts) + text[offset:]

    rng = random.Random(2)
    fragments = [
        *" \n\ré😀",
        "😀é" * 200,
        "a@b.org",
        "+1 4111 1111 1117",
        "x@10.0.0.1",
        "1.2.3.4",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += ["é" * size + "a@b.org" for size in (248, 249, 250, 255, 256, 257)]
    spans_df = table("text string", zip(texts)).withColumn(
        "spans", find_pii_spans(F.col("text"))
    )
    for text, masked_text in spans_df.select(
        "text", replace_spans(F.col("text"), F.col("spans"))
    ).collect():
        assert masked_text == mask_by_slicing(text)


def test_masks_document_with_many_email_addresses(documents):
    text = " é ".join(f"user{n}@example.org" for n in range(50_000))
    result = sanitise(documents([(1, text)])).select("sanitised_text").first()[0]
    assert result.split(" é ") == ["[EMAIL]"] * 50_000


def test_sample_documents_and_near_duplicates_match_reference(
    spark, medium_dir, documents, tmp_path
):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)

    rows = sample_documents(medium_dir)
    rows += [(-doc_id, text[40:]) for doc_id, text in rows if "@" in text]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids, texts = zip(*rows)
    expected = []
    for doc_id, spans in zip(ids, reference_spans(texts)):
        counts = [sum(span[2] == kind for span in spans) for kind in RULES]
        pii_spans = format_spans(span for span in spans if span[2] != "term")
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(pii_spans.encode()).hexdigest(),
                format_spans(spans),
            )
        )
    result = personal_data_spans(spark, str(tmp_path))
    assert_same_rows(result.drop("sanitised_text"), expected)
    assert any("term" in row[-1] for row in expected)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_default_policy_masks_terms_in_sample_documents(spark, medium_dir):
    ids, texts = zip(*sample_documents(medium_dir))
    result = personal_data_spans(spark, medium_dir).collect()
    assert any("term" in row.spans for row in result)
    expected = dict(zip(ids, reference_sanitised_texts(texts)))
    assert {row.doc_id: row.sanitised_text for row in result} == expected


def test_masks_surname_when_identifier_occurs_in_one_distinct_text(documents):
    # The surnames are synthetic.
    masked_texts = {
        "The card of Harzzyx: 4111 1111 1111 1111": "The card of har*: [CARD]",
        "The card of Qxqx: q@example.org": "The card of [REDACTED]: [EMAIL]",
    }
    unique_text, duplicate_text = masked_texts
    texts = [
        unique_text,
        *[duplicate_text] * 3,
        *[f"The harbour card of {generate_text(n, 10)}" for n in range(40)],
    ]
    result = sanitise(documents(enumerate(texts))).drop("spans")
    assert_same_rows(result, enumerate(masked_texts.get(text, text) for text in texts))


def make_person_text(person_id):
    name = "".join(chr(ord("a") + int(digit)) for digit in f"{person_id:05}")
    return f"Van{name} p{person_id}@example.org"


def test_overlapping_contact_lists_match_reference(documents, large_plans):
    rng = random.Random(3)

    def make_page(seed, num_contacts):
        contacts = [make_person_text(n) for n in rng.sample(range(70), num_contacts)]
        names_only = [make_person_text(n).split()[0] for n in rng.sample(range(70), 2)]
        return " ".join(
            [*contacts, *names_only, generate_text(seed, 10 + 10 * num_contacts)]
        )

    texts = [
        make_page(seed, size)
        for seed, size in enumerate([40, 30, 20, 17, 16, *[2, 1, 0] * 25])
    ]
    texts += texts[1:12:2]
    expected = [[span[:3] for span in spans] for spans in reference_spans(texts)]
    result = sorted(
        sanitise(documents(enumerate(texts))).select("doc_id", "spans").collect()
    )
    assert [[span[:3] for span in spans] for _, spans in result] == expected
    assert all(any(span[2] == "term" for span in spans) for spans in expected[:5])


def test_intermediate_rows_scale_linearly_for_contact_lists_and_personal_pages(
    documents, monkeypatch
):
    row_counts = []
    original_stored = sanitisation.stored

    def stored_spy(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(sanitisation, "stored", stored_spy)
    pages = [make_person_text(n) for n in range(3000)]
    texts = [" ".join(pages), " ".join(pages[::2]), *pages]
    result = dict(sanitise(documents(enumerate(texts))).drop("spans").collect())
    assert result[0] == " ".join(["van* [EMAIL]"] * len(pages))
    assert result[2] == "van* [EMAIL]"
    # Each page has 8 terms, and the contact lists add an average of 2.5 pairs per name.
    assert max(row_counts) < 11 * len(pages)


def make_disclosure_rows():
    return [
        (100, "The Harpist of Zzyzx: ann@example.org"),
        (101, "Write to ANN@example.org, the harpist of Zzyzx."),
        (102, "Call +1 4111 1111 1117 alone"),
        *[(n, f"The harbour of {generate_text(n, 10)}") for n in range(200, 240)],
    ]


def test_disclosing_terms_are_generalised_or_redacted(documents, large_plans):
    rows = make_disclosure_rows() + edge_case_documents()
    docs = documents(rows)
    masked_texts = {
        100: "The har* of [REDACTED]: [EMAIL]",
        101: "[REDACTED] [REDACTED] [EMAIL], the har* of [REDACTED].",
        102: "[REDACTED] [PHONE] [REDACTED]",
    }
    result = sanitise(docs, carry=docs.columns).select(
        "doc_id", "row", "sanitised_text"
    )
    assert_same_rows(
        result, [(doc_id, "x", masked_texts.get(doc_id, text)) for doc_id, text in rows]
    )


def test_generalises_terms_with_custom_taxonomy(documents):
    policy = DisclosurePolicy(
        generalise=lambda t: F.when(t.isin("harpist", "harbour"), "thing")
    )
    result = sanitise(documents(make_disclosure_rows()), policy).where("doc_id = 100")
    assert result.first().sanitised_text == "The thing of [REDACTED]: [EMAIL]"


def test_protected_names_are_treated_as_identifiers(documents):
    # The disease and treatment names are fictional.
    masked_texts = {
        "Blue Féver of the harbour needs Zzyzx.": "# of the harbour # #.",
        "Zzyzx cures BLUE FÉVER, see a@b.org": "# # #, # [EMAIL]",
        "Only blue féver (a+) is rarer": "# # # #",
    }
    masked_texts = {
        text: template.replace("#", "[REDACTED]")
        for text, template in masked_texts.items()
    }
    texts = [
        *masked_texts,
        "The blue févers",
        None,
        *[text for _, text in make_disclosure_rows()[3:]],
    ]
    policy = DisclosurePolicy(protected=["blue féver", "blue féver (a+)"])
    result = sanitise(documents(enumerate(texts)), policy).drop("spans")
    assert_same_rows(result, enumerate(masked_texts.get(text, text) for text in texts))


@pytest.mark.parametrize("protected", ["one name", ["a", " "]])
def test_protected_names_are_validated(protected):
    with pytest.raises(ValueError, match="list of names"):
        DisclosurePolicy(protected=protected)


def test_empty_input(documents):
    assert sanitise(documents([])).collect() == []
