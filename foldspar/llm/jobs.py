"""Jobs that run the text operators on a directory of `documents`, `labels` and `benchmark` tables.

Each job reports on every document, with checksums in place of large outputs. The exceptions are
`crawl_revisits` and `token_index`, which read other inputs and return full results.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.llm.decontamination import find_contamination
from foldspar.llm.edit_counts import apply_edits, index_tokens
from foldspar.llm.line_frequency import apply_quality_rules
from foldspar.llm.packing import pack_documents
from foldspar.llm.personal_data import PII_DETECTORS
from foldspar.llm.repeats import remove_repeats
from foldspar.llm.revisits import resolve_revisits
from foldspar.llm.sanitisation import DisclosurePolicy, sanitise
from foldspar.llm.simhash import find_near_duplicate_clusters
from foldspar.llm.token_files import read_token_files, write_token_files
from foldspar.llm.toxicity import ToxicityModel, fit_toxicity
from foldspar.llm.warc import parse_records, read_warc
from foldspar.runtime import scratch_path, spread
from foldspar.sources.tables import table_path

__all__ = [
    "contaminated_documents",
    "crawl_revisits",
    "near_duplicates",
    "packed_sequences",
    "personal_data_spans",
    "quality_verdicts",
    "repeated_passages",
    "token_file_contents",
    "token_index",
    "toxicity_scores",
]

TOXICITY_THRESHOLD = 0.3

_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Pass tokenizer_path, or set TOKENIZER_DIR to the tokenizers' folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_input(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it across cores if it is one small file."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    benchmark = read_input(spark, data_dir, "benchmark")
    return find_contamination(read_input(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "array_join(cast(matches.item_id AS array<string>), ',') AS item_ids",
        "coalesce(array_max(matches.overlap), 0D) AS overlap",
    )


def personal_data_spans(
    spark: SparkSession, data_dir: str, protected: Sequence[str] = ()
) -> DataFrame:
    """Return each document's PII counts by kind, and the spans of PII and terms that disclose it.

    The `protected` names are redacted in the same way as the detected PII.
    """

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitise(
        read_input(spark, data_dir), DisclosurePolicy(protected=protected)
    ).select(
        "doc_id",
        *[
            F.size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ],
        F.sha2(format_spans(filter_spans(list(PII_DETECTORS))), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        "sanitised_text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and repetition counts, boilerplate-free text and quality flags per document."""
    return apply_quality_rules(read_input(spark, data_dir), host="source")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out 25% by the CRC-32 of doc_id."""
    labels = read_input(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    return fit_toxicity(read_input(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its toxic passages as start:end."""
    scored = train_toxicity_model(spark, data_dir).score(read_input(spark, data_dir))
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "array_join(transform(passages, p -> concat(p.start, ':', p.end)), ',') AS passages",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack the documents into training sequences and return the placement of each chunk."""
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    return pack_documents(read_input(spark, data_dir), tokenizer_path, capacity)


def crawl_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified revisit in a directory of WARC files to its original response."""
    return resolve_revisits(parse_records(read_warc(spark, data_dir)))


def token_index(
    spark: SparkSession,
    data_dir: str,
    edits: str | None = None,
    previous: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's text, token count and segment trees after the Parquet `edits`.

    Pass the path of a saved index as `previous` to update it incrementally. The documents in
    `data_dir` are then not read, and only the edited regions are re-tokenized.
    """
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    if previous:
        index = spark.read.parquet(previous)
    else:
        index = index_tokens(read_input(spark, data_dir), tokenizer_path)
    return (
        apply_edits(index, spark.read.parquet(edits), tokenizer_path)
        if edits
        else index
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token files, then read back a summary of their contents."""
    path = out_dir or scratch_path(spark)
    write_token_files(
        read_input(spark, data_dir), path, tokenizer_path or default_tokenizer_path()
    )
    return read_token_files(spark, path, with_ids=False)


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a checksum of the rest."""
    return remove_repeats(read_input(spark, data_dir), length).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str, radius: int = 4) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its near-duplicate cluster."""
    return find_near_duplicate_clusters(
        read_input(spark, data_dir), radius=radius
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
