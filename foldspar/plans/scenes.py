"""Image dataset jobs: listing files by class, normalising pixels and classifying scenes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.images import CHANNEL_STATS, standardize_channel
from foldspar.functions.scores import argmax_label
from foldspar.ml.base import Chain
from foldspar.ml.encoders import LabelEncoder
from foldspar.ml.learners import ConvergenceCheckedEstimator, with_predictions
from foldspar.ml.preprocessing import Assembler
from foldspar.ml.training_set import training_set
from foldspar.operators.joins import union_tables
from foldspar.operators.metrics import accuracy
from foldspar.operators.splits import random_split
from foldspar.runtime import checkpoint, map_concurrently
from foldspar.sources.folders import labelled_files, list_files
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace

__all__ = ["labelled_folder_scan", "normalize_channels", "scene_classifier"]


def labelled_folder_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """List the files in class directories with their split, class name and class ID.

    Scans `root` if given, otherwise reads paths from the `scene_images` table. Saves the
    name-to-ID encoder as `classes`.
    """
    ws = Workspace(spark, data_dir, "labelled_folder_scan", out_dir)
    listing = (
        list_files(spark, root) if root else ws.input("scene_images").select("path")
    )
    files = labelled_files(listing)
    encoder = LabelEncoder("class_name", "class_id").fit(files)
    ws.save_model("classes", encoder)
    return encoder.transform(files).withColumn(
        "class_id", F.col("class_id").cast("int")
    )


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to three-channel images and standardise each channel for a pretrained network."""
    images = read_table(spark, data_dir, "scene_images").filter(
        f"size(pixels) = {len(CHANNEL_STATS)} AND forall(pixels, channel -> channel IS NOT NULL)"
    )
    channels = [
        standardize_channel(F.get("pixels", index), mean, std).alias(name)
        for index, (name, (mean, std)) in enumerate(CHANNEL_STATS.items())
    ]
    return images.select("path", "height", "width", *channels)


def scene_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedding_size: int = 32,
    hidden_units: int = 32,
    tolerance: float = ConvergenceCheckedEstimator.tolerance,
    max_iterations: int = ConvergenceCheckedEstimator.max_iterations,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify images with one- and two-layer heads trained on a frozen network's embeddings.

    Holds out 20% of the `train` images for validation. Saves the `accuracy` per model and split.
    """
    ws = Workspace(spark, data_dir, "scene_classifier", out_dir)
    images = labelled_files(
        ws.input("scene_images").select("path", "embedding")
    ).filter(
        f"size(embedding) = {embedding_size} AND forall(embedding, value -> value IS NOT NULL)"
    )
    train = images.filter("split = 'train'").drop("split")
    split_df = random_split(
        train, "path", {"train": 0.8, "valid": 0.2}, seed
    ).unionByName(images.filter("split = 'test'"))
    encoder = Chain([Assembler([], ["embedding"])])
    dataset = training_set(
        split_df,
        ["path"],
        "class_name",
        encoder,
        "split = 'train'",
        ["split"],
        embedding_size,
    )
    layer_sizes = [embedding_size, hidden_units, len(dataset.classes)]
    heads = {
        1: LogisticRegression(regParam=0.01),
        2: MultilayerPerceptronClassifier(layers=layer_sizes, seed=seed),
    }

    def fit_and_predict(num_layers: int) -> DataFrame:
        head = ConvergenceCheckedEstimator(heads[num_layers], tolerance, max_iterations)
        model = head.fit(dataset.rows.filter("split = 'train'"))
        predicted = argmax_label(F.col("scores"), dataset.classes).alias(
            "predicted_class"
        )
        scored = with_predictions(dataset.rows, model, "scores").withColumn(
            "layers", F.lit(num_layers)
        )
        return scored.select("layers", "path", "split", "class_name", predicted)

    predictions = checkpoint(
        union_tables(map_concurrently(spark, fit_and_predict, heads))
    )
    scores = accuracy(predictions, "class_name", "predicted_class", ["layers", "split"])
    ws.save("accuracy", scores)
    return predictions
