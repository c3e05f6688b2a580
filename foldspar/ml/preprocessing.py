"""Preprocessing stages that are fitted on training data and applied unchanged to other data.

Every model here supports streaming and is a plain projection with no shuffle, except that
high-cardinality columns are encoded through a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldspar.functions.names import column_label, double_array_sql, literal, quote
from foldspar.functions.rules import indicator_array
from foldspar.ml.base import Chain, SavableModel, SimpleEstimator
from foldspar.ml.encoders import LabelEncoder, LabelModel
from foldspar.operators.columns import numeric_columns, aggregate_columns
from foldspar.operators.profile import anova_scores
from foldspar.operators.quantiles import exact_quantiles
from foldspar.runtime import collect_bounded, run_concurrently


@dataclass(eq=False)
class ImputerModel(SavableModel):
    """Fills nulls in each column with its fitted value."""

    values: dict[str, float | str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.expr(f"coalesce({quote(c)}, {literal(v)})")
                for c, v in self.values.items()
            }
        )


@dataclass(eq=False)
class Imputer(SimpleEstimator):
    """Computes each column's exact "median" or its "mean". All-null columns are skipped."""

    columns: Sequence[str]
    strategy: str = "median"

    def _fit(self, df: DataFrame) -> ImputerModel:
        if self.strategy == "median":
            stats = dict(exact_quantiles(df, self.columns, [0.5]).collect())
        elif self.strategy == "mean":
            stats = aggregate_columns(df, self.columns, "avg(double({x}))")
        else:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; use 'median' or 'mean'."
            )
        values = {column: stats.get(column, [None])[0] for column in self.columns}
        return ImputerModel(
            {column: value for column, value in values.items() if value is not None}
        )


@dataclass(eq=False)
class ScalerModel(SavableModel):
    """Scales each column to (value - origin) / unit, or to null if its origin is None."""

    origins: dict[str, float | None]
    units: dict[str, float]

    def scaled(self, column: str) -> str:
        """Return the SQL expression that scales `column`."""
        origin = literal(self.origins[column])
        unit = literal(self.units[column])
        return f"(double({quote(column)}) - {origin}) / {unit}"

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {column: F.expr(self.scaled(column)) for column in self.origins}
        )


@dataclass(eq=False)
class Scaler(SimpleEstimator):
    """Scales by mean and population standard deviation ("standard") or by range ("minmax").

    Values are not clipped, and constant columns use a scale factor of 1.
    """

    columns: Sequence[str]
    method: str = "standard"

    def _fit(self, df: DataFrame) -> ScalerModel:
        # Detect constant columns by range, since sums have rounding error even for equal values.
        min_sql = "double(min({x}))"
        range_sql = "double(max({x})) - min({x})"
        methods = {
            "standard": ("avg(double({x}))", "stddev_pop({x})"),
            "minmax": (min_sql, range_sql),
        }
        origin, unit = methods[self.method]
        varies = f"{range_sql} > 0"
        stats = aggregate_columns(
            df,
            self.columns,
            f"if({varies}, {origin}, {min_sql})",
            f"if({varies}, {unit}, 1D)",
        )
        return ScalerModel(
            {column: origin for column, (origin, _) in stats.items()},
            {column: unit or 1.0 for column, (_, unit) in stats.items()},
        )


def _explode_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    casts = ", ".join(f"string({quote(column)})" for column in columns)
    return df.selectExpr(
        f"posexplode(CAST(array({casts}) AS array<string>)) AS (at, category)"
    )


def _category_index_sql(column: str, categories: Sequence[str]) -> str:
    """Return SQL for the value's 1-based index in `categories`, or 0 if it is unseen or null."""
    array_sql = f"CAST(array({', '.join(map(literal, categories))}) AS array<string>)"
    return f"int(coalesce(array_position({array_sql}, string({quote(column)})), 0))"


@dataclass(eq=False)
class OneHotModel(SavableModel):
    """Adds a one-hot array `{column}_flags` per column. Unseen categories encode as all zeros."""

    categories: dict[str, list[str | None]]

    def feature_names(self) -> list[str]:
        """Return the `{column}_{value}` name of each indicator, in order."""
        return [
            f"{c}_{value}" for c, values in self.categories.items() for value in values
        ]

    def flag_columns(self) -> list[Column]:
        """Return one 0/1 indicator column per category, for tools that do not support arrays."""
        return [
            F.expr(
                f"int(string({quote(c)}) <=> {literal(v)}) {quote(f'{c}_{column_label(v)}')}"
            )
            for c, values in self.categories.items()
            for v in values
        ]

    def _flags(self, column: str) -> Column:
        values = self.categories[column]
        null_index = values.index(None) if None in values else -1
        index = f"if({quote(column)} IS NULL, {null_index}, {_category_index_sql(column, values)} - 1)"
        return indicator_array(F.expr(index), len(values))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"{name}_flags": self._flags(name) for name in self.categories}
        )


@dataclass(eq=False)
class OneHotEncoder(SimpleEstimator):
    """Learns each column's categories in code point order, with null last if present.

    Each category adds a feature to every row, so fitting fails above `max_categories` in total.
    """

    columns: Sequence[str]
    max_categories: int = 50_000

    def _fit(self, df: DataFrame) -> OneHotModel:
        categories_df = _explode_categories(df, self.columns).distinct()
        rows = collect_bounded(
            categories_df, "categories to one-hot encode", self.max_categories
        )
        categories = {column: [] for column in self.columns}
        rows.sort(key=lambda row: (row.category is None, row.category or ""))
        for idx, category in rows:
            categories[self.columns[idx]].append(category)
        return OneHotModel(categories)


@dataclass(eq=False)
class ColumnChoice(SavableModel):
    """Selects `columns` in order, then any `optional` columns (e.g. targets) that are present."""

    columns: list[str]
    optional: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        present = [column for column in self.optional if column in df.columns]
        return df.selectExpr(*map(quote, self.columns + present))


@dataclass(eq=False)
class SelectionModel(SavableModel):
    """Drops the `rejected` columns."""

    selected: list[str]
    rejected: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.rejected)


@dataclass(eq=False)
class AnovaSelector(SimpleEstimator):
    """Selects the `count` columns with the highest ANOVA F-score against `label`.

    Undefined scores rank last, ties go to the earlier column, and all-null columns are excluded.
    """

    columns: Sequence[str]
    label: str
    count: int = 5

    def _fit(self, df: DataFrame) -> SelectionModel:
        # Round to 12 significant digits so that floating-point error does not break ties.
        scores = {
            row.feature: -1.0 if row.f_score is None else float(f"{row.f_score:.12g}")
            for row in anova_scores(df, self.columns, self.label).collect()
            if row.value_count
        }
        candidates = [column for column in self.columns if column in scores]
        selected = sorted(candidates, key=lambda column: -scores[column])[: self.count]
        return SelectionModel(
            [column for column in self.columns if column in selected],
            [column for column in self.columns if column not in selected],
        )


@dataclass(eq=False)
class Assembler(SavableModel):
    """Assembles a feature vector from `numbers`, with nulls as 0, then the elements of `arrays`."""

    numbers: list[str]
    arrays: list[str]
    output: str = "features"

    def _transform(self, df: DataFrame) -> DataFrame:
        numeric_sql = (
            f"transform({double_array_sql(self.numbers)}, x -> coalesce(x, 0D))"
        )
        parts = [
            f"CAST({sql} AS array<double>)"
            for sql in [numeric_sql, *map(quote, self.arrays)]
        ]
        return df.withColumn(
            self.output, array_to_vector(F.expr(f"concat({', '.join(parts)})"))
        )


def build_linear_preprocessor(
    numeric: Sequence[str],
    categorical: Sequence[str],
    scale: bool = True,
    output: str = "features",
) -> Chain:
    """Build a linear model pipeline: impute, optionally standardise, one-hot encode, assemble."""
    numeric_stages = [Imputer(numeric, "mean"), *([Scaler(numeric)] if scale else [])]
    categorical_stages = [OneHotEncoder(categorical)] if categorical else []
    assembler = Assembler(
        list(numeric), [f"{column}_flags" for column in categorical], output
    )
    return Chain([*numeric_stages, *categorical_stages, assembler])


@dataclass(eq=False)
class TreePreprocessorModel(SavableModel):
    """Adds the feature vector for tree models: one feature per column, categoricals as nominal.

    Columns in `ranked` use their category code as a numeric feature, or -1 if there is no code.
    """

    means: dict[str, float]
    categories: dict[str, list[str]]
    output: str = "features"
    ranked: dict[str, LabelModel] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        """The source column of each feature, in vector order."""
        return [*self.means, *self.ranked, *self.categories]

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = [
            f"coalesce(double({quote(c)}), {literal(mean)})"
            for c, mean in self.means.items()
        ]
        for column, encoder in self.ranked.items():
            df = df.withColumn(encoder.column, F.expr(f"string({quote(column)})"))
            df = encoder.transform(df).drop(encoder.column)
            exprs.append(f"coalesce(double({encoder.output}), -1D)")
        numeric = [*self.means, *self.ranked]
        exprs += [
            f"double({_category_index_sql(c, values)})"
            for c, values in self.categories.items()
        ]
        attributes = {
            "numeric": [
                {"idx": idx, "name": column} for idx, column in enumerate(numeric)
            ],
            "nominal": [
                {"idx": idx, "name": column, "num_vals": max(len(values) + 1, 2)}
                for idx, (column, values) in enumerate(
                    self.categories.items(), len(numeric)
                )
            ],
        }
        metadata = {"ml_attr": {"attrs": {k: v for k, v in attributes.items() if v}}}
        metadata["ml_attr"]["num_attrs"] = len(exprs)
        vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
        encoded = df.select("*", vector.alias(self.output, metadata=metadata))
        return encoded.drop(*[encoder.output for encoder in self.ranked.values()])


@dataclass(eq=False)
class TreePreprocessor(SimpleEstimator):
    """Encodes raw columns for tree models, so that prediction never fails on null or unseen values.

    Numeric columns are mean-imputed, and constant ones are dropped. Each training category gets
    its own code, while null and unseen values share a separate one. Trees keep per-category
    statistics in every node, and MLlib gives every numeric feature as many bins as the highest
    categorical cardinality. Columns with more than `rank_above` categories, such as IDs, are
    therefore encoded by frequency rank, rarest first, and treated as numeric. Fitting fails if
    the remaining columns have more than `max_categories` categories in total.
    """

    columns: Sequence[str]
    max_categories: int = 10_000
    output: str = "features"
    rank_above: int = 1_000

    def _fit(self, df: DataFrame) -> TreePreprocessorModel:
        all_numeric = set(numeric_columns(df))
        numeric = [column for column in self.columns if column in all_numeric]
        categorical = [column for column in self.columns if column not in all_numeric]
        means, (categories, ranked) = run_concurrently(
            df.sparkSession,
            lambda: self._means_of_varying(df, numeric),
            lambda: self._codes(df, categorical),
        )
        # MLlib requires at least one feature, even an uninformative one.
        means = means or dict.fromkeys(numeric[:1], 0.0)
        return TreePreprocessorModel(means, categories, self.output, ranked)

    @staticmethod
    def _means_of_varying(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
        values_df = df.selectExpr(
            f"posexplode(CAST({double_array_sql(columns)} AS array<double>))"
        )
        stats = (
            values_df.groupBy("pos")
            .agg(F.avg("col"), F.expr("min(col) < max(col)"))
            .collect()
        )
        # Round to nine significant digits so that the mean does not depend on summation order.
        return {
            columns[idx]: float(f"{mean:.9g}")
            for idx, mean, varies in sorted(stats)
            if varies
        }

    def _codes(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[dict[str, list[str]], dict[str, LabelModel]]:
        """Return categories for low-cardinality columns and fitted label encoders for the rest."""
        ranked = {}
        if columns:
            counts = (
                _explode_categories(df, columns)
                .dropna()
                .distinct()
                .groupBy("at")
                .count()
            )
            for idx, _ in sorted(
                counts.filter(F.col("count") > self.rank_above).collect()
            ):
                values_df = df.selectExpr(f"string({quote(columns[idx])}) AS _category")
                encoder = LabelEncoder("_category", f"_code{idx}", rarest_first=True)
                ranked[columns[idx]] = encoder.fit(values_df)
        return self._categories(df, [c for c in columns if c not in ranked]), ranked

    def _categories(
        self, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, list[str]]:
        categories = {column: [] for column in columns}
        if columns:
            categories_df = _explode_categories(df, columns).dropna().distinct()
            description = f"categories in {', '.join(columns)}"
            for idx, category in sorted(
                collect_bounded(categories_df, description, self.max_categories)
            ):
                categories[columns[idx]].append(category)
        return categories
