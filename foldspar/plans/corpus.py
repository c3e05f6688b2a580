"""Text jobs: corpus statistics, vocabularies, batches for a sequence model, and taggers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.names import literal
from foldspar.ml.learners import with_predictions
from foldspar.ml.search import best_trial, run_trials, trials_table
from foldspar.ml.tagger import ContextEncoder, Tagger, tokens_in_context
from foldspar.ml.training_set import class_label
from foldspar.operators import sequences
from foldspar.operators.aggregate import distinct_values
from foldspar.operators.columns import normalize_text_columns
from foldspar.operators.metrics import accuracy, log_loss
from foldspar.operators.ordering import with_position
from foldspar.operators.profile import histograms
from foldspar.operators.splits import TRAIN_VALID_TEST, random_split
from foldspar.operators.vote import most_frequent
from foldspar.runtime import checkpoint, run_concurrently, spread
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace

__all__ = [
    "build_vocabulary",
    "context_tagger",
    "encode_and_pad_sequences",
    "majority_tagger",
    "normalize_text",
    "sentence_length_histogram",
    "tagger_batches",
    "token_frequency",
    "top_word_of_top_tag",
]

# Frequent English, French, German and Spanish function words.
STOP_WORDS = ("the", "of", "and", "is", "le", "la", "de", "der", "die", "el")
BATCH_SIZE = 32


def normalize_text(
    spark: SparkSession, data_dir: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Lowercase each document, remove stop words and collapse whitespace."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    cleaned = normalize_text_columns(documents, ["text"], stop_words)
    return cleaned.toDF("doc_id", "clean_text", "word_count")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.flatten_tokens(read_table(spark, data_dir, "tagged_sentences"))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word and tag, ranking words and tags separately by frequency."""
    ranked = sequences.rank_tokens(sequences.count_tokens(_tokens(spark, data_dir)))
    return ranked.selectExpr("kind", "token", "occurrences", "position + 1 AS place")


def top_word_of_top_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tag and its most frequent word, breaking ties lexicographically."""
    tag_word_counts = _tokens(spark, data_dir).groupBy("tag", "word").count()
    tag_stats = tag_word_counts.groupBy("tag").agg(
        F.expr("sum(count) AS tag_count"),
        F.expr("min_by(word, struct(-count, word)) AS word"),
        F.expr("max(count) AS word_count"),
    )
    return tag_stats.orderBy(F.desc("tag_count"), "tag").limit(1)


def sentence_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute a histogram of sentence lengths, useful for estimating batch padding overhead."""
    lengths = read_table(spark, data_dir, "tagged_sentences").selectExpr(
        "size(tokens.tag) AS n"
    )
    counts = histograms(lengths, ["n"], bins).drop("column_name")
    return counts.withColumnRenamed("value_count", "sentence_count")


def build_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build word and tag vocabularies from the full corpus and save them as `vocabulary`.

    Special tokens come first, then entries by frequency. Words must occur at least three times.
    """
    workspace = Workspace(spark, data_dir, "build_vocabulary", out_dir)
    return workspace.save(
        "vocabulary", sequences.build_vocabulary(_tokens(spark, data_dir))
    )


def encode_and_pad_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Encode sentences in ID order as padded batches of word IDs, alongside the decoded words."""
    workspace = Workspace(spark, data_dir, "encode_and_pad_sequences", out_dir)
    rules = {"word": sequences.DEFAULT_RULES["word"]}
    words = _tokens(spark, data_dir)
    vocabulary, (ordered, _) = run_concurrently(
        spark,
        lambda: workspace.save("vocabulary", sequences.build_vocabulary(words, rules)),
        lambda: with_position(workspace.input("tagged_sentences"), ["sent_id"]),
    )
    batched = sequences.assign_batches(ordered, batch_size)
    tokens = sequences.flatten_tokens(batched, keep_empty=True)
    encoded = sequences.encode_tokens(tokens, vocabulary, rules)
    decoded = encoded.withColumn("spelling", sequences.spelling("word", rules["word"]))
    array_cols = {"word_ids": "word_id", "decoded": "spelling"}
    grouped = sequences.collect_tokens(decoded, ["batch", "sent_id"], array_cols)
    padded = sequences.pad_batches(grouped, ["batch"], "sent_id", ["word_ids"])
    return padded.select("sent_id", "batch", "slot", "token_count", *array_cols)


def tagger_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the corpus 80/10/10 and encode it into batches using the training vocabularies.

    Saves the `vocabulary`, the `batches` of each split, and their `counts`.
    """
    workspace = Workspace(spark, data_dir, "tagger_batches", out_dir)
    # Uppercase the special tokens so they cannot collide with the lowercased words.
    rules = {
        kind: rule._replace(specials=tuple(map(str.upper, rule.specials)))
        for kind, rule in sequences.DEFAULT_RULES.items()
    }
    corpus = workspace.input("tagged_sentences")
    sentences = random_split(corpus, "sent_id", TRAIN_VALID_TEST, seed, with_place=True)
    train_tokens = sequences.flatten_tokens(sentences.filter("split = 'train'"))
    vocabulary = workspace.save(
        "vocabulary", sequences.build_vocabulary(train_tokens, rules)
    )

    batch_keys = ["split", "batch"]
    array_cols = {"word_ids": "word_id", "tag_ids": "tag_id"}
    batched = sequences.assign_batches(sentences, batch_size, by=["split"])
    tokens = sequences.flatten_tokens(batched, keep_empty=True)
    encoded = sequences.encode_tokens(tokens, vocabulary, rules)
    grouped = sequences.collect_tokens(encoded, [*batch_keys, "sent_id"], array_cols)
    padded = sequences.pad_batches(grouped, batch_keys, "sent_id", list(array_cols))
    output_cols = ["sent_id", *batch_keys, "slot", "token_count", *array_cols]
    batches = workspace.save(
        "batches", padded.select(*output_cols), partition_by=["split"]
    )

    split_sizes = batches.groupBy("split").agg(
        F.expr("count(*) sentences"), F.expr("max(batch) + 1 n")
    )
    counts = split_sizes.selectExpr(
        "split", "stack(2, 'sentences', sentences, 'batches', n)"
    )
    vocabulary_sizes = vocabulary.groupBy("kind").agg(F.lit("entries"), F.count("*"))
    workspace.save("counts", counts.union(vocabulary_sizes).toDF("of", "unit", "count"))
    return batches


def majority_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict the most frequent training tag for every token and count correct tags per sentence.

    This is the majority-class baseline for other taggers. Saves its `test_accuracy`.
    """
    workspace = Workspace(spark, data_dir, "majority_tagger", out_dir)
    non_null_tokens_sql = (
        "filter(tokens, token -> token.word IS NOT NULL AND token.tag IS NOT NULL)"
    )
    tags = workspace.input("tagged_sentences").selectExpr(
        "sent_id", f"{non_null_tokens_sql}.tag AS tags"
    )
    sentences = random_split(tags, "sent_id", {"train": 0.9, "test": 0.1}, seed)
    train_tags = sentences.filter("split = 'train'").selectExpr("explode(tags) AS tag")
    majority_row = most_frequent(train_tags, [], "tag").first()
    majority_tag_sql = f"string({literal(majority_row and majority_row.tag)})"
    scored = sentences.selectExpr(
        "sent_id",
        "split",
        f"{majority_tag_sql} AS predicted_tag",
        "size(tags) AS token_count",
        f"size(filter(tags, tag -> tag = {majority_tag_sql})) AS correct_count",
    )
    test_accuracy = scored.filter("split = 'test'").selectExpr(
        "sum(token_count) AS scored",
        "try_divide(sum(correct_count), sum(token_count)) AS accuracy",
    )
    workspace.save("test_accuracy", test_accuracy)
    return scored


def context_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    smoothings: Sequence[float] = (0.01, 0.1),
    slots_per_clue: int = ContextEncoder.slots_per_clue,
    max_slots: int = ContextEncoder.max_slots,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each token's tag from its word and a context window of two words on either side.

    Fits one naive Bayes model per smoothing value, each in a single pass over the training
    sentences. The model with the lowest validation loss is saved as `tagger`, reloaded and applied.
    Also saves the `trials` with their validation losses, and the `accuracy` per split.
    """
    workspace = Workspace(spark, data_dir, "context_tagger", out_dir)
    sentences = random_split(
        workspace.input("tagged_sentences"), "sent_id", TRAIN_VALID_TEST, seed
    )
    tokens = tokens_in_context(spread(sentences, task_bytes=64 << 10)).filter(
        "tag IS NOT NULL"
    )
    tags = distinct_values(
        sequences.flatten_tokens(sentences.filter("split = 'train'")), "tag"
    )
    encoder = ContextEncoder(slots_per_clue, max_slots).fit(
        tokens.filter("split = 'train'")
    )
    encoded = encoder.transform(tokens).select(
        "split", "features", class_label("tag", tags)
    )

    def evaluate(params: dict) -> tuple[float | None, Tagger]:
        classifier = NaiveBayes(**params).fit(encoded.filter("split = 'train'"))
        predictions = with_predictions(
            encoded.filter("split = 'valid'"), classifier, "scores"
        )
        loss = log_loss(predictions, "label", "scores").first().log_loss
        return loss, Tagger(encoder, classifier, tags)

    trial_results = run_trials(
        spark, [{"smoothing": s} for s in smoothings], evaluate, parallelism=2
    )
    best = best_trial(trial_results)
    workspace.save_model("tagger", best.result)
    tagged = workspace.load_model("tagger", Tagger).transform(tokens)
    tagged = checkpoint(
        tagged.select("sent_id", "pos", "word", "tag", "split", "predicted_tag")
    )
    run_concurrently(
        spark,
        lambda: workspace.save("trials", trials_table(spark, trial_results, best)),
        lambda: workspace.save(
            "accuracy", accuracy(tagged, "tag", "predicted_tag", ["split"])
        ),
    )
    return tagged
