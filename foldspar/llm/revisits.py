"""Resolving WARC revisit records of the server-not-modified profile into full responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.llm.expressions import let
from foldspar.llm.tasks import stored
from foldspar.llm.warc import canonical_url, header, parse_header_fields
from foldspar.operators.joins import lookup, prefilter_by_key
from foldspar.runtime import scratch_table_path, temporary_scratch

# Headers that a 304 response can update on the stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_HTTP_OK_PATTERN = r"\A\S+ +200\b"


def as_of_self_join(events: DataFrame) -> DataFrame:
    """Run an as-of self-join on a table with `key`, `time`, `id` and `is_source` columns.

    Returns each non-source row's `id` with `source_id`, the id of the key's latest source row at a
    strictly earlier time. Ties go to the greatest id. To handle skewed keys, rows are
    range-partitioned, each partition is scanned by one task, and only its last source per key is
    carried forward to later partitions.
    """
    sort_columns = ["time", "is_source", "id"]
    source_id = F.when(F.col("is_source"), F.col("id"))
    partitioned = events.distinct().repartitionByRange("key", *sort_columns)
    partitioned = stored(partitioned.withColumn("slice", F.spark_partition_id()))

    def previous_non_null(value: Column | str, window: Window) -> Column:
        return F.last(value, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_source_id = F.max(F.when(F.col("is_source"), F.struct(*sort_columns)))[
        "id"
    ].alias("last")
    inherited_source_id = previous_non_null(
        "last", Window.partitionBy("key").orderBy("slice")
    ).alias("inherited")
    inherited_sources = (
        partitioned.groupBy("key", "slice")
        .agg(last_source_id)
        .select("key", "slice", inherited_source_id)
    )
    local_source_id = previous_non_null(
        source_id, Window.partitionBy("key", "slice").orderBy(*sort_columns)
    )
    non_sources = partitioned.withColumn("own", local_source_id).filter("NOT is_source")
    joined = lookup(
        non_sources,
        stored(inherited_sources.dropna()),
        ["key", "slice"],
        probe=partitioned,
    )
    return joined.selectExpr("id", "coalesce(own, inherited) AS source_id")


def _content_hash() -> Column:
    """Hash a record's headers and payload, since its declared id may be missing or duplicated."""
    return F.unhex(F.md5(F.concat("warc_head", "http_head", F.crc32("payload"))))


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding an `id` and dropping the payload."""

    def warc_header(name: str) -> Column:
        return header("warc_head", f"warc-{name}")

    is_complete = warc_header("(?:truncated|segment-number)").isNull()
    is_full_response = (
        (F.col("type") == "response")
        & F.col("http_head").rlike(_HTTP_OK_PATTERN)
        & is_complete
    )
    is_revisit = (F.col("type") == "revisit") & warc_header("profile").endswith(
        "/server-not-modified"
    )
    # The generator blocks predicate pushdown, so the type header is only extracted once.
    columns = (
        warc_header("type").alias("type"),
        _content_hash().alias("id"),
        "warc_head",
        "http_head",
    )
    record_headers = records.select(F.inline(F.array(F.struct(*columns))))
    return record_headers.filter(is_full_response | is_revisit).select(
        "id",
        (F.col("type") == "response").alias("is_source"),
        canonical_url(warc_header("target-uri")).alias("key"),
        warc_header("date").try_cast("timestamp").alias("time"),
        warc_header("record-id").alias("record_id"),
        warc_header("target-uri").alias("url"),
        warc_header("payload-digest").alias("digest"),
        F.col("http_head").alias("headers"),
    )


def _validators_match(revisit: Column, original: Column) -> Column:
    """Check whether a 304's validators match the stored response (RFC 9111, section 4.3.4)."""
    etag, original_etag = (
        header(capture["headers"], "etag") for capture in (revisit, original)
    )
    last_modified, original_last_modified = (
        header(capture["headers"], "last-modified") for capture in (revisit, original)
    )
    headers_match = (
        F.when(
            etag.isNotNull(),
            (etag == original_etag) | (etag == F.concat(F.lit("W/"), original_etag)),
        )
        .when(last_modified.isNotNull(), last_modified == original_last_modified)
        .otherwise(
            (original_etag.isNull() & original_last_modified.isNull())
            | (revisit["digest"] == original["digest"])
        )
    )
    digests_match = F.coalesce(revisit["digest"] == original["digest"], F.lit(True))
    return F.coalesce(headers_match, F.lit(False)) & digests_match


def _merge_headers(
    new_headers: Column, old_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    connection_header = F.lower(
        F.coalesce(header(new_headers, "connection"), F.lit(""))
    )
    new_headers, old_headers = parse_header_fields(new_headers), parse_header_fields(
        old_headers
    )
    candidate_names = F.array_intersect(
        new_headers["name"], F.lit([name.lower() for name in updatable_headers])
    )
    return let(
        F.array_except(
            candidate_names,
            F.regexp_extract_all(connection_header, F.lit(r"([^\s,]+)")),
        ),
        lambda updated_names: F.concat(
            F.filter(
                old_headers,
                lambda field: ~F.array_contains(updated_names, field["name"]),
            ),
            F.filter(
                new_headers,
                lambda field: F.array_contains(updated_names, field["name"]),
            ),
        ),
    )


def _classify_revisits(
    captures: DataFrame, updatable_headers: Sequence[str]
) -> DataFrame:
    """Classify each revisit using only headers, and set `payload_id` for resolved revisits."""
    source_ids = as_of_self_join(
        captures.select("key", "time", "is_source", "id").dropna()
    )
    revisits = captures.filter("NOT is_source").select("id", F.struct("*").alias("new"))
    linked_revisits = stored(lookup(revisits, stored(source_ids), ["id"]))
    sources = captures.filter("is_source").select(
        F.col("id").alias("source_id"),
        F.struct("record_id", "time", "digest", "headers").alias("old"),
    )
    joined = _lookup_non_null_keys(linked_revisits, sources.distinct(), "source_id")

    revisit, original = F.col("new"), F.col("old")
    status = (
        F.when(original.isNull(), "no_earlier_response")
        .when(_validators_match(revisit, original), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("status") == "resolved"
    merged_headers = _merge_headers(
        revisit["headers"], original["headers"], updatable_headers
    )
    return joined.withColumn("status", status).select(
        "new.record_id",
        "new.url",
        revisit["key"].alias("canonical_url"),
        revisit["time"].alias("date"),
        "status",
        original["record_id"].alias("original_id"),
        original["time"].alias("original_date"),
        F.when(is_resolved, merged_headers).alias("http_headers"),
        F.when(is_resolved, F.col("source_id")).alias("payload_id"),
    )


def _lookup_non_null_keys(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    joined = lookup(facts.filter(F.col(key).isNotNull()), table, [key])
    return joined.unionByName(
        facts.filter(F.col(key).isNull()), allowMissingColumns=True
    )


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `parse_records`.

    A revisit's original is the latest earlier full response (status 200, neither truncated nor
    segmented) with the same canonical URL. The `status` is `no_earlier_response`,
    `validator_mismatch` or `resolved`. Only resolved revisits get the original's `payload` and
    `http_headers`. The revisit's `updatable_headers` override the stored values, unless they are
    listed in its Connection header.

    Records without a URL or a valid date are excluded from matching. A response with the same
    timestamp does not count as earlier, and ties between responses are broken by content hash.
    Duplicate revisits are preserved. Empty input returns no rows.

    The records are scanned twice: first for the headers, which determine every status, then for the
    payloads of resolved revisits. Prefiltering keeps almost all other payloads out of the shuffle.
    """
    spark = records.sparkSession
    path = scratch_table_path(spark)
    with temporary_scratch(spark):
        classified_revisits = stored(
            _classify_revisits(stored(_select_captures(records)), updatable_headers),
            path,
        )
    payloads = records.select(_content_hash().alias("payload_id"), "payload")
    candidate_payloads = prefilter_by_key(
        payloads, classified_revisits, "payload_id"
    ).dropDuplicates(["payload_id"])
    return _lookup_non_null_keys(
        classified_revisits, candidate_payloads, "payload_id"
    ).drop("payload_id")
