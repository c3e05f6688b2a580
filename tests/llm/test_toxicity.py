"""Tests for toxicity scoring. All toxic terms in this module are synthetic."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.jobs import toxicity_scores
from foldspar.llm.toxicity import fit_toxicity, find_maximal_segments
from foldspar.llm.words import Words
from foldspar.runtime import small_table
from tests.helpers import assert_same_rows, read_frame
from tests.llm.texts import edge_case_documents, generate_text

LABELS_DDL = "doc_id bigint, toxic int"


def reference_maximal_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (i, j)
        for i in range(low, high)
        for j in range(i, high)
        if sum(scores[i : j + 1]) > 0
    ]
    if not spans:
        return []
    first, last = max(spans, key=lambda s: (sum(scores[s[0] : s[1] + 1]), s[0] - s[1]))
    left = reference_maximal_segments(scores, low, first)
    right = reference_maximal_segments(scores, last + 1, high)
    return [*left, (first, last), *right]


def get_toxic_counts(model, word):
    (feature,) = Words.of(pa.array([word])).hashes().view("int64")
    return model.lexicon.toxic[model.lexicon.features == feature].tolist()


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n):
        return (
            f"{generate_text(n)} zorgle {generate_text(-n, 9)} vexwort{n}"
            if n % 10 == 0
            else generate_text(n)
        )

    docs_df = small_table(
        spark, [(n, make_text(n)) for n in range(300)], "doc_id bigint, text string"
    )
    labels = [(n, int(n % 10 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    return fit_toxicity(docs_df, small_table(spark, labels, LABELS_DDL))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    actual = [segment[:2] for segment in find_maximal_segments(scores)]
    assert actual == reference_maximal_segments(scores, 0, len(scores))


def test_word_offsets_are_in_code_points():
    text = "«Été» — it's 東京、😀 x y"
    starts, ends = Words.of(pa.array(["before", text, "after"])).places(1)
    actual = [text[start:end] for start, end in zip(starts, ends)]
    assert actual == ["Été", "it", "s", "東", "京", "😀", "x", "y"]


def test_finds_all_toxic_passages_in_long_document(model, documents):
    passages = [
        "Zorgle zorgle, hé zorgle ZORGLE vexwortish",
        "vexworts " * 5 + "zorgle",
    ]
    text = f"{generate_text(1, 3000)} {passages[0]} {generate_text(2, 3000)} {passages[1]} {generate_text(3, 50)}"
    result = model.score(documents([(1, text)])).first()
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.score > 0.9


def test_learns_stem_from_word_variants_in_few_documents(documents, table):
    def make_text(n):
        word_forms = [f"grumbl{suffix}{n}" for suffix in "aeiouy"] + ["plonk"] * 20
        return " ".join([generate_text(n), *word_forms]) if n < 3 else generate_text(n)

    labels_df = table(LABELS_DDL, [(n, int(n < 40)) for n in range(200)])
    model = fit_toxicity(documents([(n, make_text(n)) for n in range(200)]), labels_df)
    _, (variant_segments, repeated_segments) = model.lexicon.segments(
        pa.array(["so grumblous", "so plonk"])
    )
    assert [segment[:2] for segment in variant_segments] == [
        (3, 12)
    ] and not repeated_segments


def test_fit_uses_all_labels_of_large_table(spark):
    text_expr = "concat(id, if(id % 10 = 0, ' zorgle', ' fine')) AS text"
    docs_df = spark.range(0, 120_000, 1, 4).selectExpr("id AS doc_id", text_expr)
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    assert get_toxic_counts(fit_toxicity(docs_df, labels_df), "zorgle") == [12_000]


def test_fit_drops_near_duplicates_but_keeps_documents_sharing_boilerplate(documents):
    def make_text(n):
        return f"{generate_text(-1 - n // 10, 16)} {generate_text(n, 100)} {'zorgle' if n < 400 else 'fine'}"

    # Add synthetic exact duplicates and lightly edited near-duplicates.
    duplicates = [
        text
        for n in range(0, 400, 7)
        for text in (make_text(n), f"{make_text(n).upper()} again")
    ]
    docs_df = documents(enumerate([*map(make_text, range(4000)), *duplicates]))
    labels_df = docs_df.selectExpr("doc_id", "int(text ILIKE '%zorgle%') AS toxic")
    # One of the 58 edits changes the minimum shingle hash, so that copy counts as distinct.
    assert get_toxic_counts(fit_toxicity(docs_df, labels_df), "zorgle") == [400 + 1]


def test_large_label_table_is_not_broadcast(
    documents, table, large_plans, stored_plans
):
    docs_df = documents([(n, generate_text(n)) for n in range(20)])
    fit_toxicity(docs_df, table(LABELS_DDL, [(n, n % 2) for n in range(20)]))
    joins = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "Join [doc_id" in line
    ]
    assert joins and not any("Broadcast" in join for join in joins)


@pytest.mark.parametrize("id_type", ["int", "string"])
def test_fit_accepts_labels_with_different_join_key_type(documents, id_type):
    docs_df = documents(
        [(n, f"{n} fine" if n % 10 else f"{n} zorgle") for n in range(200)]
    )
    labels_df = docs_df.selectExpr(
        f"{id_type}(doc_id) AS doc_id", "int(doc_id % 10 = 0) AS toxic"
    )
    assert get_toxic_counts(fit_toxicity(docs_df, labels_df), "zorgle") == [20]


def test_edge_case_documents_score_as_non_toxic(model, documents):
    docs_df = documents(edge_case_documents())
    scores_df = model.score(docs_df, carry=docs_df.columns)
    scores_df = scores_df.selectExpr(
        "doc_id", "text", "score BETWEEN 0 AND 0.1", "passages"
    )
    assert_same_rows(scores_df, [(*row, True, []) for row in edge_case_documents()])


def test_fit_handles_empty_training_data(documents, table):
    empty_model = fit_toxicity(documents([]), table(LABELS_DDL, []))
    assert empty_model.score(documents([])).collect() == []
    assert empty_model.score(documents([(1, "any text")])).first().score == 0


def test_fit_handles_edge_case_documents(documents, table):
    docs_df = documents(edge_case_documents())
    scores_df = fit_toxicity(
        docs_df, table(LABELS_DDL, [(n, 1) for n in range(12)])
    ).score(docs_df)
    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(
        edge_case_documents()
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores_pdf = (
        toxicity_scores(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores_pdf.doc_id
    ]
    labels_pdf = read_frame(medium_dir, "labels")
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        > 0.7
    )

    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_pdf.doc_id), "toxic"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    read_frame(medium_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    rescored_df = toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert_same_rows(rescored_df, zip(scores_pdf.doc_id, scores_pdf.score))
