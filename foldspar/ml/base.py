"""Base classes for defining `pyspark.ml` estimators and persistable models as dataclasses."""

from __future__ import annotations

import dataclasses
import importlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from foldspar.runtime import map_concurrently
from foldspar.sources.files import HadoopPath

# `PipelineModel.load` reads a stage's class name from this path.
_METADATA_PATH = "metadata/part-00000"
_TRUSTED_PACKAGES = ("foldspar.", "pyspark.ml.")


class SimpleEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class SavableModel(Model, MLReadable, MLWritable):
    """A model that stores its state in dataclass fields: JSON values, DataFrames or models."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


def _qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _import_model_class(name: str) -> type:
    if not name.startswith(_TRUSTED_PACKAGES):
        raise ValueError(f"Refusing to load a model of class {name}.")
    module, _, attribute = name.rpartition(".")
    return getattr(importlib.import_module(module), attribute)


class _Writer(MLWriter):
    """Writes a JSON metadata file, plus a directory per referenced DataFrame or MLlib model."""

    def __init__(self, model: SavableModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        parts = []

        def serialize(value: object) -> dict:
            if isinstance(value, SavableModel):
                fields = {
                    f.name: getattr(value, f.name) for f in dataclasses.fields(value)
                }
                return {"class": _qualified_class_name(value), "@fields": fields}
            parts.append(value)
            class_name = (
                None if isinstance(value, DataFrame) else _qualified_class_name(value)
            )
            return {"class": class_name, "@part": len(parts) - 1}

        def save_part(index: int) -> None:
            if isinstance(parts[index], DataFrame):
                parts[index].write.parquet(f"{path}/parts/{index}")
            else:
                parts[index].write().session(spark).save(f"{path}/parts/{index}")

        spark = self.sparkSession
        metadata = json.dumps(self.model, default=serialize)
        map_concurrently(spark, save_part, range(len(parts)))
        HadoopPath(spark, f"{path}/{_METADATA_PATH}").write_text(metadata)


class _Reader(MLReader):
    def load(self, path: str) -> SavableModel:
        spark = self.sparkSession

        def deserialize(entry: dict) -> object:
            if "@fields" in entry:
                return _import_model_class(entry["class"])(**entry["@fields"])
            if "@part" not in entry:
                return entry
            part_path = f"{path}/parts/{entry['@part']}"
            if entry["class"] is None:
                return spark.read.parquet(part_path)
            return (
                _import_model_class(entry["class"])
                .read()
                .session(spark)
                .load(part_path)
            )

        return json.loads(
            HadoopPath(spark, f"{path}/{_METADATA_PATH}").read_text(),
            object_hook=deserialize,
        )


@dataclass(eq=False)
class ChainModel(SavableModel):
    """Applies fitted steps in order. Unlike `PipelineModel`, saving needs no Spark job per step."""

    steps: list[Transformer]

    def _transform(self, df: DataFrame) -> DataFrame:
        return reduce(lambda acc, step: step.transform(acc), self.steps, df)


@dataclass(eq=False)
class Chain(SimpleEstimator):
    """Fits steps in order, each on the output of the previous step."""

    steps: list[Estimator | Transformer]

    def _fit(self, df: DataFrame) -> ChainModel:
        return ChainModel(Pipeline(stages=self.steps).fit(df).stages)
