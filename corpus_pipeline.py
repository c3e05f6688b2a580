"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.names import quote
from foldspar.llm.decontamination import find_contamination
from foldspar.llm.jobs import (
    TOXICITY_THRESHOLD,
    default_tokenizer_path,
    read_input,
    train_toxicity_model,
)
from foldspar.llm.packing import pack_documents
from foldspar.llm.sanitisation import sanitise
from foldspar.llm.simhash import drop_near_duplicates
from foldspar.llm.tasks import stored
from foldspar.runtime import scratch_path, temporary_scratch


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in an `others` struct so operators cannot overwrite them."""
    return docs.select(
        "text", F.struct(*map(quote, docs.drop("text").columns)).alias("others")
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*map(quote, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in `data_dir`."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        _pack_columns(docs), carry=["text", "others"]
    )
    return _unpack_columns(scored_df.filter(F.col("score") < TOXICITY_THRESHOLD), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out documents that contain an item from the benchmark in `data_dir`."""
    benchmark = read_input(spark, data_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_columns(docs), benchmark, carry=["text", "others"]
    )
    return _unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII in all documents and update `n_chars` where the text changes."""
    masked_df = sanitise(_pack_columns(docs), carry=["others"]).withColumnRenamed(
        "sanitised_text", "text"
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        masked_df = masked_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(masked_df, docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of up to 2,048 tokens."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each result to shared storage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_input(spark, data_dir)
    for _, stage in STAGES:
        with temporary_scratch(spark):
            docs = stored(stage(spark, docs, data_dir), scratch_path(spark))
    return docs
