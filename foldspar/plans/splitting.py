"""Reproducible validation splits and fold assignments for the car tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldspar import DEFAULT_SEED
from foldspar.operators import splits
from foldspar.sources.tables import read_table

__all__ = ["kfold", "random_split", "stratified_kfold", "stratified_split"]


def random_split(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[str, float] = splits.TRAIN_VALID_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign the starter cars to splits of exact sizes."""
    cars = read_table(spark, data_dir, "starter_cars").select("car_id")
    return splits.random_split(cars, "car_id", fractions, seed)


def stratified_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a fraction of the training cars, stratified by breakdown class."""
    cars = read_table(spark, data_dir, "car_train").select("car_id", "target_class")
    return splits.stratified_split(cars, "car_id", "target_class", fraction, seed)


def kfold(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each starter car a contiguous fold (in ID order) and a shuffled fold."""
    cars = read_table(spark, data_dir, "starter_cars").select("car_id")
    contiguous_folds = splits.kfold(
        cars, "car_id", folds, seed=None, name="contiguous_fold"
    )
    return splits.kfold(contiguous_folds, "car_id", folds, seed, name="shuffled_fold")


def stratified_kfold(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the starter cars to folds, stratified by breakdown class."""
    cars = read_table(spark, data_dir, "starter_cars").select("car_id", "target_class")
    return splits.stratified_kfold(cars, "car_id", "target_class", folds, seed)
