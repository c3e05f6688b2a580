"""Test corpus jobs that use random splits against reference results for the same split."""

from collections import Counter, defaultdict

import pytest

from foldspar.equivalent_sql import load_equivalent_sql
from foldspar.ml.tagger import tokens_in_context
from foldspar.operators import sequences
from foldspar.operators.metrics import accuracy
from foldspar.plans import corpus
from foldspar.sources.tables import SCHEMAS
from foldspar.sources.workspace import Workspace
from tests.awkward_data import generate_edge_case_rows
from tests.helpers import assert_matches_sql, assert_same_rows, physical_plan

SENTENCES = {
    sent_id: [
        (t["word"].lower(), t["tag"]) for t in tokens if t and None not in t.values()
    ]
    for sent_id, tokens in generate_edge_case_rows()["tagged_sentences"]
}


def tokens_by_frequency(tokens, min_count=1):
    counts = Counter(tokens)
    return sorted(
        (t for t in counts if counts[t] >= min_count), key=lambda t: (-counts[t], t)
    )


def train_tokens(rows):
    return zip(
        *[
            token
            for row in rows
            if row.split == "train"
            for token in SENTENCES[row.sent_id]
        ]
    )


def test_batches_are_encoded_with_training_vocabulary(
    spark, awkward_dir, out_dir, large_plans
):
    rows = corpus.tagger_batches(spark, awkward_dir, out_dir).collect()
    words, tags = train_tokens(rows)
    word_ids = {
        word: index for index, word in enumerate(tokens_by_frequency(words, 3), 2)
    }
    tag_ids = {tag: index for index, tag in enumerate(tokens_by_frequency(tags), 1)}
    batches = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        batches[row.split, row.batch].append(row)

    batch_sizes = {
        batch_key: len(batch_rows) for batch_key, batch_rows in batches.items()
    }
    assert batch_sizes == {
        ("train", 0): 32,
        ("train", 1): 24,
        ("valid", 0): 7,
        ("test", 0): 7,
    }
    for batch_rows in batches.values():
        lengths = [len(SENTENCES[row.sent_id]) for row in batch_rows]
        assert [(r.slot, r.token_count) for r in batch_rows] == list(
            enumerate(sorted(lengths)[::-1])
        )
        for row in batch_rows:
            tokens, padding = SENTENCES[row.sent_id], [0] * (
                max(lengths) - row.token_count
            )
            assert (
                row.word_ids == [word_ids.get(word, 1) for word, _ in tokens] + padding
            )
            assert row.tag_ids == [tag_ids.get(tag, 0) for _, tag in tokens] + padding
    counts = (
        Workspace(spark, awkward_dir, "tagger_batches", out_dir)
        .load("counts")
        .collect()
    )
    assert {("train", "batches", 2), ("word", "entries", len(word_ids) + 2)} < set(
        counts
    )


def test_rare_and_common_words_are_encoded_consistently(
    spark, small_dir, large_plans, stored_plans, monkeypatch
):
    monkeypatch.setattr(sequences, "COMMON_IDS", 20)
    encoded_df = corpus.encode_and_pad_sequences(spark, small_dir)
    assert_matches_sql(
        encoded_df, small_dir, load_equivalent_sql("encode_and_pad_sequences")
    )
    explode_count = "".join([*stored_plans, physical_plan(encoded_df)]).count(
        "posexplode(tokens"
    )
    assert explode_count == 2, "one for the vocabulary and one for encoding"


def test_decodes_ids_without_original_word_column(table, large_plans):
    tokens_df = table("word string, tag string", [("a", "x")] * 3 + [("b", "x")])
    vocabulary = sequences.build_vocabulary(tokens_df)
    ids_df = sequences.encode_tokens(tokens_df, vocabulary).select("word_id")
    decoded_df = sequences.decode_tokens(ids_df, vocabulary, "word", "spelling")
    assert_same_rows(decoded_df, [(2, "a")] * 3 + [(1, "<unk>")])


def test_context_tagger_stays_accurate_with_large_vocabulary(spark, tmp_path, out_dir):
    word_expr = "hex(xxhash64((id * 4 + n) % 100000))"
    token_expr = (
        f"struct({word_expr} AS word, string(pmod(xxhash64({word_expr}), 3)) AS tag)"
    )
    tokens_expr = f"transform(sequence(0, 3), n -> {token_expr}) AS tokens"
    sentences_df = spark.range(100_000).selectExpr("id AS sent_id", tokens_expr)
    sentences_df.write.parquet(str(tmp_path / "tagged_sentences.parquet"))
    tagged_df = corpus.context_tagger(spark, str(tmp_path), out_dir, smoothings=[0.01])
    assert (
        accuracy(tagged_df.filter("split = 'test'"), "tag", "predicted_tag")
        .first()
        .accuracy
        > 0.92
    )


def test_padding_is_not_scored(table):
    ddl = "token_count int, truth array<int>, guess array<int>"
    tokens_df = sequences.unpad(
        table(ddl, [(2, [3, 4, 0, 0], [3, 5, 0, 0])]), ["truth", "guess"]
    )
    assert_same_rows(accuracy(tokens_df, "truth", "guess"), [(2, 0.5)])


def test_majority_tagger_predicts_most_frequent_training_tag(
    spark, awkward_dir, out_dir
):
    rows = corpus.majority_tagger(spark, awkward_dir, out_dir).collect()
    assert Counter(row.split for row in rows) == {"train": 63, "test": 7}
    _, train_tags = train_tokens(rows)
    majority_tag = tokens_by_frequency(train_tags)[0]
    for row in rows:
        sentence_tags = [tag for _, tag in SENTENCES[row.sent_id]]
        assert row[2:] == (
            majority_tag,
            len(sentence_tags),
            sentence_tags.count(majority_tag),
        )
    test_tags = [
        tag for row in rows if row.split == "test" for _, tag in SENTENCES[row.sent_id]
    ]
    report_df = Workspace(spark, awkward_dir, "majority_tagger", out_dir).load(
        "test_accuracy"
    )
    assert report_df.first().accuracy == pytest.approx(
        test_tags.count(majority_tag) / len(test_tags)
    )


def test_untagged_word_is_still_used_as_context(table):
    tokens = [
        {"word": w, "tag": t}
        for w, t in [("A", "x"), ("b", None), (None, "x"), ("c", "y")]
    ]
    context_df = tokens_in_context(table(SCHEMAS["tagged_sentences"], [(1, tokens)]))
    expected = [(0, "", "a", "b"), (1, "a", "b", ""), (3, "", "c", "")]
    assert_same_rows(context_df.select("pos", "before", "word", "after"), expected)
