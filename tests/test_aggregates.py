"""Test group statistics, quantiles, imputation and feature synthesis against pandas."""

import numpy as np
import pandas as pd
import pytest

from foldspar.operators import aggregate, impute
from foldspar.operators.aggregate import AGG_FUNCTIONS, column_stats, summarize
from foldspar.operators.deep_features import Relationship, synthesize_features
from foldspar.operators.ordering import cumulative_counts
from foldspar.operators.quantiles import exact_quantiles
from foldspar.plans.exploration import approx_column_summary
from foldspar.plans.features import approx_car_medians, deep_features
from foldspar.runtime import estimated_bytes, measured, settings
from foldspar.sources.tables import RIDE_MEASURES
from tests.helpers import assert_same_rows, physical_plan, read_frame, frame_to_rows


@pytest.mark.parametrize(
    "group_row_limit", [1_000, 20, 0], ids=["memory", "mixed", "spread"]
)
def test_statistics_match_pandas_for_every_aggregation_strategy(
    table, large_plans, group_row_limit
):
    rng = np.random.default_rng(0)
    groups = {
        "hot": rng.normal(1e6, 1, 300).round(1).tolist() + [None] * 5,
        "skewed": [1.0, 2.0, 4.0, 10.0],
        "constant": [5.0] * 30,
        "pair": [2.0, 1.0],
        "empty": [None] * 25,
        None: [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    exact_aggs = [name for name in AGG_FUNCTIONS if name != "approx_median"]
    stats = column_stats(["x"], exact_aggs)
    result_df = summarize(
        table("key string, x double", rows), ["key"], stats, group_row_limit
    )

    pandas_aggs = [
        (lambda x: x.mode().min()) if name == "mode" else name for name in exact_aggs
    ]
    expected_pdf = (
        pd.DataFrame(rows, columns=["key", "x"]).groupby("key").x.agg(pandas_aggs)
    )
    assert_same_rows(result_df, frame_to_rows(expected_pdf.reset_index()))


def test_median_is_approximate_only_for_large_groups(spark):
    df = spark.range(0, 90_004, 1, 6).selectExpr("id < 4 AS small", "id AS x")
    medians = dict(
        summarize(df, ["small"], column_stats(["x"], ["approx_median"])).collect()
    )
    assert medians == {True: 1.5, False: pytest.approx(45_004, abs=91)}


def test_quantiles_stay_exact_with_range_narrowing_on_large_groups(spark, large_plans):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "group": np.repeat(["a", "b", "c", "d"], [9_000, 2_001, 10, 1]),
            "smooth": rng.lognormal(size=11_012),
            "steps": np.arange(11_012) % 2 * 100.0,
        }
    )
    probabilities = [0.75, 0.0, 0.001, 0.5, 0.501, 1.0]
    result_df = exact_quantiles(
        spark.createDataFrame(pdf), ["smooth", "steps"], probabilities, ["group"]
    )
    expected = [
        (group, column, group_pdf[column].quantile(probabilities).tolist())
        for group, group_pdf in pdf.groupby("group")
        for column in ("smooth", "steps")
    ]
    assert_same_rows(result_df, expected)


def test_cumulative_counts_span_range_partitions(spark, large_plans):
    counts_df = cumulative_counts(spark.range(300).selectExpr("id div 3 AS x"), [], "x")
    assert_same_rows(counts_df, [(x, 3, 3 * x, 300, 100) for x in range(100)])


LEVELS = [["user", "model"], ["user", "kind"], ["user"]]


def test_imputes_nulls_from_most_granular_level_with_a_mean(table):
    rows = [
        ("u", "m1", "t1", 2.0),
        ("u", "m1", "t1", None),
        ("u", "m2", "t1", None),
        ("u", None, "t2", 8.0),
        ("u", None, "t3", None),
        (None, "m1", "t1", 1.0),
        (None, "m1", "t1", None),
    ]
    rides_df = table("user string, model string, kind string, x double", rows)
    imputed_df = impute.impute_from_groups(rides_df, LEVELS, [impute.mean_fill("x")])
    assert_same_rows(
        imputed_df, [(*row[:3], x) for row, x in zip(rows, [2, 2, 2, 8, 5, 1, None])]
    )


def test_imputes_ratio_estimate_only_when_larger_than_mean(table):
    rows = [
        ("u", 100.0, 50),
        ("u", 100.0, 0),
        ("u", None, 60),
        ("u", None, 40),
        ("u", None, None),
    ]
    rides_df = table("user string, top double, mean int", rows)
    imputed_df = impute.impute_from_groups(
        rides_df, [["user"]], [impute.mean_or_ratio_fill("top", "mean")]
    )
    top_by_mean = {row.mean: row.top for row in imputed_df.collect()}
    assert top_by_mean == {50: 100, 0: 100, 60: 120, 40: 100, None: 100}


def test_feature_synthesis_stacks_aggregations(table):
    tables = {
        "shops": table("shop int", [(1,), (2,)]),
        "orders": table(
            "id int, at int, paid boolean", [(10, 1, True), (11, 1, False)]
        ),
        "items": table("of int, price double", [(10, 1.0), (10, 3.0), (11, 8.0)]),
    }
    relationships = [
        Relationship("shops", "shop", "orders", "at"),
        Relationship("orders", "id", "items", "of"),
    ]
    expected_cols = [
        "shop",
        "count_orders",
        "percent_true_orders_paid",
        "mean_orders_sum_items_price",
    ]
    features_df = synthesize_features(tables, relationships, "shops")
    assert_same_rows(
        features_df.select(*expected_cols), [(1, 2, 0.5, 6.0), (2, 0, None, None)]
    )
    assert (
        synthesize_features(tables, relationships, "shops", depth=1).columns
        == expected_cols[:3]
    )


def test_fleet_deep_features_match_pandas(spark, awkward_dir, out_dir):
    features = deep_features(spark, awkward_dir, out_dir).where("split = 'train'")
    features = features.toPandas().set_index("car_id")
    users_pdf = read_frame(awkward_dir, "driver_info")
    rides_by_car = (
        read_frame(awkward_dir, "rides_info")
        .merge(users_pdf, "left", "user_id")
        .groupby("car_id")
    )
    fixes_by_car = read_frame(awkward_dir, "fix_info").groupby("car_id")
    year_by_date = {
        "2023-2-30": 2023,
        "2023/02/3 9:5": 2023,
        " 2024 2 31 24:0:59": 2024,
        "23-1-1": 23,
    }
    year_by_date["2022-12\n-1"] = 2022
    expected = {
        "count_rides": rides_by_car.size().reindex(features.index, fill_value=0),
        "skew_rides_deviation_normal": rides_by_car.deviation_normal.skew(),
        "std_rides_users_age": rides_by_car.age.std(),
        "mode_rides_users_sex": rides_by_car.sex.agg(lambda sex: sex.mode().min()),
        "num_unique_fixes_worker_id": fixes_by_car.worker_id.nunique(),
        "num_unique_fixes_year_fix_date": fixes_by_car.fix_date.agg(
            lambda d: d.map(year_by_date).nunique()
        ),
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            features[name], values.reindex(features.index), atol=1e-9
        )
    assert "max_rides_refueling" not in features, "a constant feature is dropped"


def test_approx_medians_are_within_one_percent_rank_error(spark, medium_dir):
    medians_pdf = approx_car_medians(spark, medium_dir).toPandas().set_index("car_id")
    for car_id, rides_pdf in read_frame(medium_dir, "rides_info").groupby("car_id"):
        assert medians_pdf.ride_count[car_id] == len(rides_pdf)
        for measure in RIDE_MEASURES:
            values = np.sort(rides_pdf[measure].dropna())
            median = medians_pdf[f"{measure}_median"][car_id]
            if n := len(values):
                assert values[(49 * n - 1) // 100] <= median <= values[51 * n // 100]
            else:
                assert np.isnan(median)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_column_summary_is_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rides_pdf = read_frame(data_dir, "rides_info")
    for row in approx_column_summary(spark, data_dir).collect():
        values = rides_pdf[row.column_name].dropna()
        assert (row.value_count, row.null_count) == (
            len(values),
            len(rides_pdf) - len(values),
        )
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)
        if values.empty:
            assert row.minimum is row.p50 is row.maximum is None
            continue
        assert (row.minimum, row.maximum) == (values.min(), values.max())
        for probability, estimate in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert estimate >= values.quantile(probability - 0.001, "lower")
            assert estimate <= values.quantile(probability + 0.001, "higher")


def test_group_means_use_all_rows_but_return_only_requested_groups(table):
    rows = [("u", "m1", "t", None), ("u", "m2", "t", 4.0), ("u", "m3", "t", 2.0)]
    rides_df = table(
        "user string, model string, kind string, x double",
        [*rows, ("v", "m", "t", 9.0)],
    )
    means_df = impute.group_means(rides_df, LEVELS, {"mean": "x"}, wanted="x IS NULL")
    assert_same_rows(means_df, [("u", "m1", "t", 3.0)])


@pytest.mark.parametrize("size", [3_000, 6_000])
def test_partition_count_scales_with_row_count(spark, large_plans, monkeypatch, size):
    monkeypatch.setattr(aggregate, "_TASK_CELLS", 1_000)
    df = spark.range(size).selectExpr("id div 3 AS key", "id AS x")
    medians_df = summarize(df, ["key"], column_stats(["x"], ["median"]))
    assert medians_df.rdd.getNumPartitions() == size // 500
    assert_same_rows(medians_df, [(key, 3.0 * key + 1) for key in range(size // 3)])


def test_join_to_much_smaller_parent_does_not_shuffle_child_table(spark):
    items_df = measured(
        spark.range(100_000).selectExpr("id % 1000 AS of", "xxhash64(id) AS code")
    )
    orders_df = measured(spark.range(0, 1000, 1, 1).selectExpr("id", "2 * id AS total"))
    tables = {"items": items_df, "orders": orders_df}
    relationship = Relationship("orders", "id", "items", "of")
    threshold = str(estimated_bytes(orders_df) // 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        features_df = synthesize_features(tables, [relationship], "items", depth=1)
        assert "hashpartitioning" not in physical_plan(features_df)
        assert features_df.where("orders_total = 2 * of").count() == 100_000


def test_sort_based_aggregation_matches_collect_list_on_large_input(
    spark, large_plans, monkeypatch
):
    df = spark.range(4_000).selectExpr(
        "nullif(string(int(sqrt(id))), '9') AS key",
        "id % 3 = 0 AS side",
        "if(id % 7 = 0 OR id < 9, NULL, 1e6 + pmod(xxhash64(id), 50) / 10) AS x",
        "if(id % 97 = 0 OR id < 16, double('NaN'), if(id = 999, double('inf'), id div 300)) AS odd",
        "int(xxhash64(id % 11) % 2147483647) AS n",
        "array('b', 'я', '', 'B', NULL)[int(pmod(xxhash64(id), 5))] AS word",
        "int(NULL) AS nothing",
    )
    stats = [
        *column_stats(["n", "nothing"], AGG_FUNCTIONS),
        *column_stats(
            ["x", "odd"], [f for f in AGG_FUNCTIONS if f not in ("nunique", "mode")]
        ),
        *column_stats(["word"], ["count", "min", "max", "nunique", "mode"]),
    ]
    collect_list_df = summarize(df, ["key", "side"], stats)
    monkeypatch.setattr(aggregate, "_TASK_CELLS", 10_000)
    result_df = summarize(df, ["key", "side"], stats)
    assert "collect_list" in physical_plan(
        collect_list_df
    ) and "collect_list" not in physical_plan(result_df)
    assert result_df.schema == collect_list_df.schema
    assert_same_rows(
        result_df.replace(np.nan, -1.0), collect_list_df.replace(np.nan, -1.0)
    )


def test_pivot_columns_are_computed_after_shuffle(spark, large_plans):
    df = measured(spark.range(60).selectExpr("id % 2 AS key", "id % 5 AS x"))
    conditions = {f"is{n}": f"x = {n}" for n in range(5)}
    result_df = summarize(
        df, ["key"], aggregate.pivot_stats(column_stats(["x"], ["mode"]), conditions)
    )
    assert "_v0" not in physical_plan(result_df).split("Exchange")[-1]
    assert_same_rows(result_df, [(0, *range(5)), (1, *range(5))])
