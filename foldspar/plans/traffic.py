"""Aggregate per-shard web traffic counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldspar.operators.partials import DistinctSketches, group_shares, merge_counts
from foldspar.sources.tables import read_table, stream_table
from foldspar.sources.workspace import Workspace
from foldspar.streaming.sinks import merge_into_table

__all__ = ["approx_host_users", "host_audience_shares", "host_group_counts"]


def host_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and exact distinct users per host and age group across all shards."""
    keys = ["url_host", "age_group"]
    shards = read_table(spark, data_dir, "host_counts").dropna(subset=keys)
    merged = merge_counts(shards, keys, "request_count", "users")
    return merged.withColumnRenamed("member_count", "user_count")


def host_audience_shares(
    spark: SparkSession, data_dir: str, age_groups: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Compute each age group's share of requests and distinct users per host."""
    shards = read_table(spark, data_dir, "host_counts")
    return group_shares(
        shards,
        "url_host",
        "age_group",
        age_groups,
        "request_count",
        "users",
        prefix="age",
    )


def approx_host_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute exact request counts and approximate distinct user counts per host.

    Estimates come from persisted sketches of up to 16 KB each. Rerunning with the same `out_dir`
    incrementally merges new shard files without rereading those already processed.
    """
    workspace = Workspace(spark, data_dir, "approx_host_users", out_dir)
    sketches = DistinctSketches(["url_host"], "request_count", "users")
    stored = merge_into_table(
        stream_table(spark, data_dir, "host_counts"), sketches, workspace.folder
    )
    return sketches.finish(stored, "user_estimate")
