"""Model evaluation metrics. Grouping columns let one job evaluate every run, learner and fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldspar.functions.scores import array_sum, quantize_score

REGRESSION_METRICS = ("rmse", "mae", "mse", "r2", "msle", "explained_variance")

# Clip probabilities to this minimum so that log loss stays finite for confident errors.
_MIN_PROBABILITY = 1e-15


def _non_null_pairs(
    df: DataFrame, truth: Column | str, prediction: Column | str, by: Sequence[str]
) -> DataFrame:
    """Select ground truth as `_y` and prediction as `_p`, dropping rows that lack either."""
    return (
        df.select(*by, truth, prediction)
        .toDF(*by, "_y", "_p")
        .dropna(subset=["_y", "_p"])
    )


def regression_scores(
    df: DataFrame, truth: Column | str, prediction: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored` and the `REGRESSION_METRICS` over rows where both values are present.

    `r2` and `explained_variance` are null if the ground truth is constant. `msle` is null if
    any value is negative.
    """
    pairs_df = _non_null_pairs(df, truth, prediction, by)
    mse_sql = "avg((double(_y) - _p) * (double(_y) - _p))"
    variance_sql = "if(min(_y) = max(_y), NULL, var_pop(_y))"
    return pairs_df.groupBy(*by).agg(
        F.expr("count(*) AS scored"),
        F.expr(f"sqrt({mse_sql}) AS rmse"),
        F.expr("avg(abs(_y - _p)) AS mae"),
        F.expr(f"{mse_sql} AS mse"),
        F.expr(f"1 - try_divide({mse_sql}, {variance_sql}) AS r2"),
        F.expr(
            "if(min(least(_y, _p)) < 0, NULL, avg(pow(log1p(_y) - log1p(_p), 2))) AS msle"
        ),
        F.expr(
            f"1 - try_divide(var_pop(_y - _p), {variance_sql}) AS explained_variance"
        ),
    )


def classification_metrics(
    df: DataFrame, truth: Column | str, prediction: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored`, `accuracy` and F1 averages over all true and predicted classes."""
    pairs_df = _non_null_pairs(df, truth, prediction, by)
    confusion_df = pairs_df.groupBy(*by, "_y", "_p").count()
    unpivoted_df = confusion_df.select(
        *by,
        F.expr(
            "stack(2, _y, count, 0L, if(_y = _p, count, 0L), _p, 0L, count, 0L)"
            " AS (_class, _truths, _labels, _hits)"
        ),
    )
    class_counts_df = unpivoted_df.groupBy(*by, "_class").agg(
        *[F.sum(name).alias(name) for name in ("_truths", "_labels", "_hits")]
    )
    f1_sql = "2 * _hits / (_truths + _labels)"
    return class_counts_df.groupBy(*by).agg(
        F.expr("sum(_truths) AS scored"),
        F.expr("sum(_hits) / sum(_truths) AS accuracy"),
        F.expr(f"avg({f1_sql}) AS f1_macro"),
        F.expr("2 * sum(_hits) / sum(_truths + _labels) AS f1_micro"),
        F.expr(f"sum(_truths * ({f1_sql})) / sum(_truths) AS f1_weighted"),
    )


def accuracy(
    df: DataFrame, truth: Column | str, prediction: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored` and `accuracy` over rows with both a true and a predicted label."""
    pairs_df = _non_null_pairs(df, truth, prediction, by)
    return pairs_df.groupBy(*by).agg(
        F.expr("count(*) AS scored"), F.expr("avg(int(_y = _p)) AS accuracy")
    )


def _prepare_class_scores(
    df: DataFrame, truth: Column | str, scores: Column | str, by: Sequence[str]
) -> DataFrame:
    """Select `_truth` (zero-based class index) and `_scores` (one per class) for labeled rows."""
    scores_df = df.select(*by, truth, scores).toDF(*by, "_truth", "_scores")
    return scores_df.withColumn("_truth", F.expr("int(_truth)")).filter(
        "_truth IS NOT NULL"
    )


def log_loss(
    df: DataFrame, truth: Column | str, scores: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored`, `log_loss` and `perplexity`, normalizing each row's scores to sum to 1."""
    scores_df = _prepare_class_scores(df, truth, scores, by).withColumn(
        "_total", array_sum(F.col("_scores"))
    )
    probability_sql = "if(_total > 0, get(_scores, _truth) / _total, 0D)"
    loss_sql = (
        f"avg(0 - ln(least(greatest({probability_sql}, {_MIN_PROBABILITY}), 1D)))"
    )
    return scores_df.groupBy(*by).agg(
        F.expr("count(*) AS scored"),
        F.expr(f"{loss_sql} AS log_loss"),
        F.expr(f"exp({loss_sql}) AS perplexity"),
    )


def binary_auc(
    df: DataFrame,
    is_positive: Column | str,
    score: Column | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc`, which is null if either count is 0.

    Each score range is summarized by its counts of positives, negatives and concordant pairs.
    These are aggregated by score, then by range partition, then by group, so no task processes
    more than one range partition of a group.
    """

    def merge_partials(
        partials_df: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            partials_df.withColumn("_below", F.sum("negatives").over(preceding_window))
            .groupBy(*group_cols)
            .agg(
                F.expr("sum(positives) AS positives"),
                F.expr("sum(negatives) AS negatives"),
                F.expr("sum(_wins + double(positives) * coalesce(_below, 0)) AS _wins"),
            )
        )

    score_counts_df = (
        df.select(*by, is_positive, score)
        .toDF(*by, "_positive", "_score")
        .groupBy(*by, "_score")
        .agg(
            F.expr("count_if(_positive) positives"),
            F.expr("count_if(NOT _positive) negatives"),
        )
        .repartitionByRange(*by, "_score")
        .selectExpr(
            "*", "positives / 2 * negatives AS _wins", "spark_partition_id() AS _slice"
        )
    )
    totals_df = merge_partials(
        merge_partials(score_counts_df, [*by, "_slice"], "_score"), by, "_slice"
    )
    auc = F.expr("try_divide(_wins, double(positives) * negatives)")
    return totals_df.withColumn("auc", auc).drop("_wins")


def roc_auc(
    df: DataFrame, truth: Column | str, scores: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored` and the one-vs-rest `auc_macro`, `auc_weighted` and `auc_micro`.

    The macro and weighted averages exclude classes with no positives or no negatives.
    """
    scores_df = _prepare_class_scores(df, truth, scores, by)
    exploded_df = scores_df.select(
        *by, "_truth", F.posexplode("_scores").alias("_class", "_value")
    )
    # Rank each score within its class, and across all classes (pool -1) for the micro average.
    pooled_df = exploded_df.withColumn("_pool", F.expr("explode(array(_class, -1))"))
    auc_df = binary_auc(pooled_df, F.expr("_class = _truth"), "_value", [*by, "_pool"])
    class_filter = "FILTER (WHERE _pool >= 0 AND auc IS NOT NULL)"
    return auc_df.groupBy(*by).agg(
        F.expr("max(positives) FILTER (WHERE _pool < 0) AS scored"),
        F.expr(f"avg(auc) {class_filter} AS auc_macro"),
        F.expr(
            f"sum(auc * positives) {class_filter} / sum(positives) {class_filter} AS auc_weighted"
        ),
        F.expr("max(auc) FILTER (WHERE _pool < 0) AS auc_micro"),
    )


def auc_mu(
    df: DataFrame, truth: Column | str, scores: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `scored`, `class_pairs` and `auc_mu` (Kleiman and Page, 2019).

    AUC-mu is the mean AUC over all pairs of observed classes, where each pair's rows are
    ranked by the difference between the two class scores.
    """
    scores_df = _prepare_class_scores(df, truth, scores, by)
    class_pairs_df = scores_df.select(
        *by,
        "_truth",
        F.expr("_scores[_truth] AS _own"),
        F.posexplode("_scores").alias("_rival", "_other"),
    ).filter("_rival != _truth")
    margins_df = class_pairs_df.select(
        *by,
        F.expr("least(_truth, _rival) AS _first"),
        F.expr("greatest(_truth, _rival) AS _second"),
        F.expr("_truth < _rival AS _is_first"),
        quantize_score(
            F.expr("if(_truth < _rival, _own - _other, _other - _own)")
        ).alias("_margin"),
    )
    pairwise_auc_df = binary_auc(
        margins_df, "_is_first", "_margin", [*by, "_first", "_second"]
    )
    # Count each row once: in its pair with class 0, or in pair (0, 1) if its true class is 0.
    row_count_sql = "sum(if(_first = 0, negatives + if(_second = 1, positives, 0), 0))"
    return pairwise_auc_df.groupBy(*by).agg(
        F.expr(f"{row_count_sql} AS scored"),
        F.expr("int(count(auc)) AS class_pairs"),
        F.expr("avg(auc) AS auc_mu"),
    )
