import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from foldspar import runtime
from foldspar.operators import joins
from foldspar.operators.impute import mean_fill, mean_or_ratio_fill
from foldspar.plans.cleaning import enrich_rides, prepare_rides
from foldspar.runtime import settings
from tests.helpers import force_shuffle_plans, assert_same_rows, physical_plan


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_broadcasts_small_table(spark, table):
    plan = physical_plan(
        joins.lookup(spark.range(9), table("id long, v int", [(1, 1)]), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(spark, large_plans, hot_key):
    facts = spark.range(0, 8_000, 1, 8).selectExpr(
        f"if(id % 4 > 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(4_000).selectExpr("int(id) AS key", "id * 2 AS value")
    joined = joins.lookup(facts, lookup_df, ["key"])
    assert largest_partition_share(facts.join(lookup_df, "key", "left")) > 0.75
    assert largest_partition_share(joined) < 0.65
    assert_same_rows(joined, facts.join(lookup_df, "key", "left"))


def test_only_hot_keys_are_salted(spark):
    facts = spark.range(1_200_000).selectExpr(
        "id", "if(id % 100 = 0, -1, id) AS skewed"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        uniform_salts, skewed_salts = joins.compute_hot_key_salts(
            facts, [["id"], ["skewed"]]
        )
    assert uniform_salts == {} and list(skewed_salts.values()) == [100]


def test_rides_are_shuffled_by_car_once(
    spark, awkward_dir, out_dir, large_plans, stored_plans
):
    prepare_rides(spark, awkward_dir, out_dir)
    assert (
        len(re.findall(r"SortMergeJoin \[car_id.*LeftOuter", "\n".join(stored_plans)))
        == 1
    )


def test_null_safe_join_is_opt_in(table, large_plans):
    facts = table("a int, b int", [(1, None), (None, 1), (1, 1)] * 20)
    lookup_df = table("a int, b int, v string", [(1, None, "x"), (1, 1, "y")])
    assert joins.lookup(facts, lookup_df, ["a", "b"], "inner").count() == 20
    matched = joins.lookup(facts, lookup_df, ["a", "b"], match_nulls=True)
    assert_same_rows(matched, [(1, None, "x"), (None, 1, None), (1, 1, "y")] * 20)


def test_attach_features_returns_nulls_for_unmatched_entities(table):
    feature_dfs = [
        table("id int, a int", [(1, 5)]),
        table("id int, b int", [(2, 6), (3, 7)]),
    ]
    joined = joins.attach_features(
        table("n string, id int", [("x", 1), ("y", 2)]), feature_dfs, ["id"]
    )
    assert_same_rows(joined, [("x", 1, 5, None), ("y", 2, None, 6)])


def test_separate_splits_keeps_targets_only_in_train(table):
    train = table("id int, x int, y int", [(1, 1, 9)])
    test = table("id int, x int", [(2, 2)])
    features = joins.combine_splits(train, test).withColumn("z", F.col("x") * 10)
    train_split, test_split = joins.separate_splits(features, targets=["y"])
    assert [row.asDict() for row in train_split.collect()] == [
        {"id": 1, "x": 1, "y": 9, "z": 10}
    ]
    assert [row.asDict() for row in test_split.collect()] == [
        {"id": 2, "x": 2, "z": 20}
    ]


@pytest.mark.parametrize("heap, is_copied", [(1 << 30, True), (1 << 18, False)])
def test_much_smaller_dimension_is_broadcast_if_it_fits_in_heap(
    spark, monkeypatch, heap, is_copied
):
    facts = runtime.measured(
        spark.range(100_000).selectExpr("id % 1100 AS key", "xxhash64(id) x")
    )
    dim_df = runtime.measured(
        spark.range(0, 1000, 1, 1).selectExpr("id AS key", "string(id) name")
    )
    monkeypatch.setattr(runtime, "_heap_bytes", lambda _: heap)
    threshold = str(runtime.estimated_bytes(dim_df) // 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined = joins.join_dimensions(facts, [(dim_df, "key")])
        assert ("hashpartitioning" not in physical_plan(joined)) == is_copied
        assert (
            joined.filter("name <=> if(key < 1000, string(key), NULL)").count()
            == 100_000
        )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, large_plans):
    df = spark.range(30_000)
    keys_df = spark.range(0, 30_000, 10).selectExpr("nullif(id, 0) AS id")
    candidate_ids = {n for (n,) in joins.prefilter_by_key(df, keys_df, "id").collect()}
    assert candidate_ids >= set(range(10, 30_000, 10)) and len(candidate_ids) < 4_000
    assert joins.prefilter_by_key(df, keys_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize(
    "user, stored", [("id % 400", []), ("if(id < 900, 7, id % 400)", [{7}])]
)
def test_imputation_materializes_rides_only_for_hot_user_keys(
    spark, monkeypatch, user, stored
):
    rides = spark.range(0, 3_000, 1, 4).selectExpr(
        "id",
        f"nullif({user}, 0) AS user_id",
        "nullif(pmod(xxhash64(id), 60), 0) AS car_id",
        "'2020-1-2' AS ride_date",
        "if(id % 7 < 3, NULL, double(id % 13)) AS quality",
        "if(id % 11 < 2 OR id % 400 = 5, NULL, double(id % 17)) AS top",
        "id % 9 AS usual",
    )
    cars = spark.range(50).selectExpr(
        "id car_id", "nullif(id % 9, 0) model", "id % 2 car_type"
    )
    users = spark.range(390).selectExpr(
        "id user_id", "'' first_ride_date", "1D user_time_accident"
    )
    imputations = [mean_fill("quality"), mean_or_ratio_fill("top", "usual")]
    expected = enrich_rides(rides, cars, users, imputations).collect()
    materialize_spy = Mock(side_effect=runtime.measured)
    monkeypatch.setattr("foldspar.plans.cleaning.measured", materialize_spy)
    monkeypatch.setattr(joins, "_TASK_CELLS", 5_500)
    with force_shuffle_plans(spark):
        imputed = enrich_rides(rides, cars, users, imputations)
        assert (
            len(re.findall(r"partitioning\(user_id#\d+L, 6\)", physical_plan(imputed)))
            == 1
        )
        assert_same_rows(imputed, expected)
    assert [
        {r.user_id for r in call.args[0].collect()}
        for call in materialize_spy.call_args_list
    ] == stored
