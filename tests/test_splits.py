from collections import Counter

import pandas as pd
import pytest

from foldspar.operators import splits
from foldspar.plans import splitting
from foldspar.plans.exploration import sample_rows
from tests.helpers import assert_same_rows, read_frame

SPLITTERS = {
    "random": lambda df, seed: splits.random_split(
        df, "id", splits.TRAIN_VALID_TEST, seed
    ),
    "stratified": lambda df, seed: splits.stratified_split(df, "id", "kind", seed=seed),
    "kfold": lambda df, seed: splits.kfold(df, "id", seed=seed),
    "stratified_kfold": lambda df, seed: splits.stratified_kfold(
        df, "id", "kind", seed=seed
    ),
}


@pytest.mark.parametrize("name", SPLITTERS)
def test_split_assignment_depends_on_seed_not_partitioning(spark, large_plans, name):
    df = spark.range(200).selectExpr("id", "nullif(id % 3, 0) AS kind")
    baseline = SPLITTERS[name](df, 1).collect()
    assert_same_rows(SPLITTERS[name](df.orderBy(-df.id).repartition(7), 1), baseline)
    assert set(SPLITTERS[name](df, 2).collect()) != set(baseline)


@pytest.mark.parametrize(
    "rows, expected", [(7, [1, 1, 1, 2, 2, 3, 3]), (2, [1, 2]), (0, [])]
)
def test_contiguous_kfold_assigns_remainder_to_first_folds(
    spark, large_plans, rows, expected
):
    assert_same_rows(
        splits.kfold(spark.range(rows), "id", 3, seed=None), enumerate(expected)
    )


def test_random_split_has_exact_sizes_and_per_split_positions(spark):
    fractions = {"a": 0.29, "none": 0.0, "b": 0.71}
    split_df = splits.random_split(spark.range(100), "id", fractions, with_place=True)
    expected = [("a", pos) for pos in range(29)] + [("b", pos) for pos in range(71)]
    assert_same_rows(split_df.select("split", "position"), expected)


def test_rejects_invalid_fractions_and_fold_count(spark):
    with pytest.raises(ValueError, match="sum to 1"):
        splits.random_split(spark.range(3), "id", {"a": 0.5, "b": 0.6})
    with pytest.raises(ValueError, match="two folds"):
        splits.kfold(spark.range(3), "id", 1)


def test_random_split_is_independent_of_id_order(spark, medium_dir):
    labels = (
        splitting.random_split(spark, medium_dir).toPandas().sort_values("car_id").split
    )
    total = len(labels)
    assert (
        Counter(labels)["train"] == total * 8 // 10
        and Counter(labels)["valid"] == total // 10
    )
    assert 0.75 < (labels[: total // 2] == "train").mean() < 0.85


def test_stratified_split_rounds_within_each_class(spark, awkward_dir):
    split_pdf = splitting.stratified_split(spark, awkward_dir).toPandas()
    assert len(split_pdf) == len(read_frame(awkward_dir, "car_train"))
    for _, class_pdf in split_pdf.groupby("target_class"):
        assert (class_pdf.split == "valid").sum() == round(len(class_pdf) / 5)


def test_contiguous_and_shuffled_folds_have_same_sizes(spark, awkward_dir):
    folds = splitting.kfold(spark, awkward_dir).toPandas().sort_values("car_id")
    assert folds.contiguous_fold.tolist() == sorted(folds.shuffled_fold)
    assert folds.contiguous_fold.value_counts(sort=False).tolist() == [
        25,
        25,
        25,
        24,
        24,
    ]
    assert (folds.contiguous_fold == folds.shuffled_fold).mean() < 0.4


def test_stratified_folds_are_balanced_overall_and_per_class(spark, awkward_dir):
    folds = splitting.stratified_kfold(spark, awkward_dir).toPandas().fillna("no class")
    counts = pd.crosstab(folds.target_class, folds.fold, margins=True).drop(
        columns="All"
    )
    assert list(counts.columns) == [1, 2, 3, 4, 5]
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1


def test_sample_rows_returns_first_rows_and_seeded_sample(spark, awkward_dir):
    def sample_ids(kind, **options):
        sample_df = sample_rows(spark, awkward_dir, **options).where(f"kind = '{kind}'")
        return [row.car_id for row in sample_df.orderBy("place").collect()]

    assert sample_ids("first") == ["S000", "S001", "S002", "S003", "S004"]
    assert sample_ids("random") == sample_ids("random") != sample_ids("random", seed=1)
    assert len(set(sample_ids("random", count=500))) == 123
