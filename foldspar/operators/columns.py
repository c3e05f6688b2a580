"""Select, rename and downcast DataFrame columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from foldspar.functions.names import clean_name, quote, require_unique
from foldspar.functions.text import content_words, join_normalized

# Size in bytes of each numeric type, narrowest first.
INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
FLOAT_BYTES = {"float": 4, "double": 8}
_FLOAT32_MAX = (2 - 2**-23) * 2**127


class Downcast(NamedTuple):
    column_name: str
    source_type: str
    minimum: float | None
    maximum: float | None
    target_type: str


class ColumnRole(NamedTuple):
    column_name: str
    place: int
    role: str
    is_constant: bool
    is_excluded: bool
    is_feature: bool


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    return [field.name for field in fields if field.name not in exclude]


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex `pattern`."""
    return [column for column in df.columns if re.search(pattern, column)]


def require_same_columns(
    train_df: DataFrame, test_df: DataFrame, ignore: Collection[str] = ()
) -> None:
    """Raise `ValueError` if column names or types differ, except for columns in `ignore`."""
    mismatched_cols = {
        name for name, _ in set(train_df.dtypes) ^ set(test_df.dtypes)
    } - set(ignore)
    if mismatched_cols:
        raise ValueError(
            f"Train and test differ in the columns {sorted(mismatched_cols)}."
        )


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> dict[str, tuple]:
    """Evaluate the SQL aggregates in a single pass, substituting each column for `{x}`."""
    if not columns:
        return {}
    struct_sql = f"struct({', '.join(aggregates)})"
    agg_df = df.selectExpr(
        *[f"{struct_sql.format(x=quote(c))} AS c{i}" for i, c in enumerate(columns)]
    )
    return {column: tuple(values) for column, values in zip(columns, agg_df.first())}


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Return each column's (min, max), or (None, None) if it has no non-null values."""
    return aggregate_columns(df, columns, "min({x})", "max({x})")


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """Return columns with exactly one distinct non-null value. All-null columns are excluded."""
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, AtomicType)
        ]
    ranges = column_ranges(df, columns)
    return [
        column
        for column, (low, high) in ranges.items()
        if low is not None and low == high
    ]


def drop_constant_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Drop constant columns, except those in `keep`."""
    return df.drop(*[column for column in constant_columns(df) if column not in keep])


def clean_column_names(df: DataFrame, join_digits: bool = False) -> DataFrame:
    """Rename all columns with `clean_name`, raising an error if the new names collide."""
    names = [clean_name(column, join_digits) for column in df.columns]
    require_unique(names)
    return df.toDF(*names)


def infer_column_roles(
    df: DataFrame,
    keys: Collection[str],
    targets: Collection[str],
    exclude: Collection[str] = (),
    categorical: Collection[str] = (),
) -> list[ColumnRole]:
    """Infer each column's role: key, target, numeric or categorical.

    Numeric and categorical columns are features unless they are constant or excluded.
    """
    constant_cols = set(constant_columns(df))
    roles = dict.fromkeys(df.columns, "categorical")
    roles |= dict.fromkeys(numeric_columns(df, categorical), "numeric")
    roles |= dict.fromkeys(targets, "target") | dict.fromkeys(keys, "key")
    non_feature_cols = {*constant_cols, *exclude, *keys, *targets}
    return [
        ColumnRole(
            name,
            position,
            roles[name],
            name in constant_cols,
            name in exclude,
            name not in non_feature_cols,
        )
        for position, name in enumerate(df.columns, 1)
    ]


def infer_downcasts(
    df: DataFrame, exclude: Collection[str] = (), narrow_floats: bool = True
) -> list[Downcast]:
    """For each numeric column, find the narrowest type whose range strictly contains its values."""
    dtypes = dict(df.dtypes)

    def infer_target_type(column: str, low: float, high: float) -> str:
        if column in exclude or low is None:
            return dtypes[column]
        if dtypes[column] in INTEGER_BYTES:
            limits = {
                name: 1 << (8 * width - 1) for name, width in INTEGER_BYTES.items()
            }
            candidate_types = (
                name
                for name, limit in limits.items()
                if -limit < low and high < limit - 1
            )
            return next(candidate_types, dtypes[column])
        use_float32 = (
            narrow_floats
            and dtypes[column] == "double"
            and max(-low, high) < _FLOAT32_MAX
        )
        return "float" if use_float32 else dtypes[column]

    return [
        Downcast(
            c,
            dtypes[c],
            *[None if x is None else float(x) for x in bounds],
            infer_target_type(c, *bounds),
        )
        for c, bounds in column_ranges(df, numeric_columns(df)).items()
    ]


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the specified columns to the given types."""
    return df.withColumns(
        {column: df[quote(column)].cast(dtype) for column, dtype in dtypes.items()}
    )


def normalize_text_columns(
    df: DataFrame,
    columns: Sequence[str],
    stop_words: Iterable[str],
    normalize: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove stop words, normalise the remaining tokens and add a `{column}_words` token count.

    Stop words are matched exactly, before tokens are lowercased or passed to `normalize`, a
    `Column` function applied to each token. Null text is treated as empty.
    """
    stop_words = list(stop_words)
    tokenized_df = df.withColumns(
        {column: content_words(column, stop_words) for column in columns}
    )
    counted_df = tokenized_df.withColumns(
        {f"{column}_words": F.size(quote(column)) for column in columns}
    )
    return counted_df.withColumns(
        {c: join_normalized(counted_df[quote(c)], normalize) for c in columns}
    )
