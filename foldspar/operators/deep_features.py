"""Generate features from relationships between tables.

Follows deep feature synthesis (Kanter and Veeramachaneni, 2015): each table is enriched with
date parts, parent columns and child aggregates. Related tables are expanded recursively first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from foldspar.functions.names import clean_name, quote
from foldspar.operators.aggregate import Stat, summarize
from foldspar.operators.joins import attach_features, join_dimensions

DATE_PARTS = ("day", "month", "weekday", "year")

# Aggregations for each column kind, as {feature name prefix: aggregate function}.
AGGREGATES = {
    "numeric": {name: name for name in ("max", "mean", "min", "skew", "std", "sum")},
    "categorical": {"mode": "mode", "num_unique": "nunique"},
    "boolean": {"percent_true": "mean"},
    "date": {},
}

_KIND_BY_TYPE = {
    NumericType: "numeric",
    StringType: "categorical",
    BooleanType: "boolean",
    (DateType, TimestampType, TimestampNTZType): "date",
}


class Relationship(NamedTuple):
    """A one-to-many relationship where `foreign_key` in `child` references `key` in `parent`."""

    parent: str
    key: str
    child: str
    foreign_key: str


class _FeatureTable(NamedTuple):
    rows: DataFrame
    kinds: dict[str, str]


def synthesize_features(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[Relationship],
    target_table: str,
    depth: int = 2,
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Return `target_table` with all features that can be derived in at most `depth` steps.

    A column's type determines how it is aggregated, unless it is listed in `categorical`. Key
    columns are never features. Each child table is shuffled once for all of its aggregates.
    """

    def infer_column_kinds(table_name: str) -> dict[str, str]:
        keys = {rel.key for rel in relationships if rel.parent == table_name}
        keys |= {rel.foreign_key for rel in relationships if rel.child == table_name}
        return {
            field.name: "categorical" if field.name in categorical else kind
            for field in tables[table_name].schema
            for types, kind in _KIND_BY_TYPE.items()
            if field.name not in keys and isinstance(field.dataType, types)
        }

    def build_features(
        table_name: str, remaining_depth: int, incoming_rel: Relationship | None
    ) -> _FeatureTable:
        table = _FeatureTable(tables[table_name], infer_column_kinds(table_name))
        if remaining_depth == 0:
            return table
        table = _with_date_parts(table)
        for rel in relationships:
            if rel != incoming_rel and rel.child == table_name:
                table = _with_parent_features(
                    table, build_features(rel.parent, remaining_depth - 1, rel), rel
                )
            elif rel != incoming_rel and rel.parent == table_name:
                table = _with_child_aggregates(
                    table, build_features(rel.child, remaining_depth - 1, rel), rel
                )
        return table

    return build_features(target_table, depth, None).rows


def _with_date_parts(table: _FeatureTable) -> _FeatureTable:
    date_part_exprs = {
        clean_name(f"{part}({column})"): f"{part}({quote(column)})"
        for column, kind in table.kinds.items()
        if kind == "date"
        for part in DATE_PARTS
    }
    enriched_df = table.rows.selectExpr(
        "*", *[f"{sql} AS {quote(name)}" for name, sql in date_part_exprs.items()]
    )
    return _FeatureTable(
        enriched_df, table.kinds | dict.fromkeys(date_part_exprs, "categorical")
    )


def _with_parent_features(
    table: _FeatureTable, parent: _FeatureTable, rel: Relationship
) -> _FeatureTable:
    aliases = {column: clean_name(f"{rel.parent}.{column}") for column in parent.kinds}
    parent_df = parent.rows.selectExpr(
        f"{quote(rel.key)} AS {quote(rel.foreign_key)}",
        *[f"{quote(column)} AS {quote(alias)}" for column, alias in aliases.items()],
    )
    kinds = {alias: parent.kinds[column] for column, alias in aliases.items()}
    return _FeatureTable(
        join_dimensions(table.rows, [(parent_df, rel.foreign_key)]), table.kinds | kinds
    )


def _with_child_aggregates(
    table: _FeatureTable, child: _FeatureTable, rel: Relationship
) -> _FeatureTable:
    stats = [Stat(clean_name(f"count({rel.child})"), "count", "1")] + [
        Stat(
            clean_name(f"{label}({rel.child}.{column})"),
            function,
            f"int({quote(column)})" if kind == "boolean" else quote(column),
        )
        for column, kind in child.kinds.items()
        for label, function in AGGREGATES[kind].items()
    ]
    agg_df = summarize(child.rows, [rel.foreign_key], stats)
    agg_df = agg_df.withColumnRenamed(rel.foreign_key, rel.key)
    zero_fill_cols = [stat.name for stat in stats if stat.function in ("count", "sum")]
    enriched_df = attach_features(table.rows, [agg_df], [rel.key]).fillna(
        0, zero_fill_cols
    )
    kinds = {
        s.name: "categorical" if s.function == "mode" else "numeric" for s in stats
    }
    return _FeatureTable(enriched_df, table.kinds | kinds)
