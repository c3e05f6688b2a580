"""MLlib tree ensembles with unified hyperparameter names, plus features that MLlib lacks.

Adds early stopping with patience, solver convergence checks, and one-vs-rest models that output
class scores. Estimators read the `features` and `label` columns.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from importlib.resources import files
from itertools import accumulate
from pathlib import Path
from statistics import median

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.scores import normalize_scores
from foldspar.ml.base import SavableModel, SimpleEstimator
from foldspar.ml.training_set import (
    class_names,
    choose_fit_concurrency,
    map_fits,
    own_cores,
    cache_headroom_per_row,
    choose_tree_task_count,
)
from foldspar.runtime import map_concurrently

# Number of trees, in addition to `patience`, in the first boosting attempt.
_INITIAL_TREES = 16
# Replaces _INITIAL_TREES when the label is expected to have little signal.
_REDUCED_INITIAL_TREES = 2
# Minimum relative loss reduction for a tree to count as an improvement.
_MIN_GAIN = 1e-5
# Shorter loss curves are not enough to extrapolate when boosting will stop.
_MIN_TREES_FOR_TREND = 100
# Minimum exponent assumed for the power-law decay of the gain per tree.
_MIN_GAIN_DECAY = 1.5
# Safety factor for tree count estimates, since an underestimate forces a full refit.
_TREE_COUNT_MARGIN = 1.15
# Bounds on the ratio of the estimated tree count to the current one.
_LEAST_GROWTH, _MOST_GROWTH = 1.5, 6
# Each group of trees in a forest bins the rows again, which is not worthwhile for smaller groups.
_MIN_TREES_PER_GROUP = 10
# MLlib adds the partition index to the seed, so group seeds must be far apart.
_GROUP_SEED_STEP = 1_000_003
# Per row and tree, MLlib caches the row's sample count and its node ID at up to four levels.
_NODE_ID_CELLS = 5
# Often enough to keep the lineage short, and seldom enough not to slow a short run.
_CHECKPOINT_INTERVAL = 15

log = logging.getLogger(__name__)


def with_predictions(df: DataFrame, model: Model, name: str) -> DataFrame:
    """Add the model's predictions as column `name`: an array of class scores, or a scalar."""
    scored = model.transform(df)
    added = {
        column: dtype for column, dtype in scored.dtypes if column not in df.columns
    }
    source = next(
        c for c in ("probability", "rawPrediction", "prediction") if c in added
    )
    output = (
        vector_to_array(F.expr(source)) if added[source] == "vector" else F.expr(source)
    )
    return scored.withColumn(name, output).drop(*(set(added) - {name}))


@dataclass(eq=False)
class OneVsRestModel(SavableModel):
    """Adds per-class scores as `probability`, normalised to sum to 1, or as `rawPrediction`."""

    models: list[Model]

    def _transform(self, df: DataFrame) -> DataFrame:
        names = [f"_class{index}" for index in range(len(self.models))]
        for model, name in zip(self.models, names):
            df = with_predictions(df, model, name)
        scores = F.expr(f"array({', '.join(f'{name}[1]' for name in names)})")
        if not self.models[0].hasParam("probabilityCol"):
            return df.withColumn("rawPrediction", scores).drop(*names)
        scored = df.withColumn("probability", scores).drop(*names)
        return scored.withColumn("probability", normalize_scores(F.col("probability")))


@dataclass(eq=False)
class OneVsRest(SimpleEstimator):
    """Fits a binary `classifier` per class. MLlib's version outputs labels but no probabilities."""

    classifier: Estimator

    def _fit(self, df: DataFrame) -> OneVsRestModel:
        return _fit_one_vs_rest(df, lambda rows: self.classifier.copy().fit(rows))


def _fit_one_vs_rest(
    df: DataFrame, fit: Callable[[DataFrame], Model]
) -> OneVsRestModel:
    def fit_class(index: int) -> Model:
        # Mark the label as binary so that a class missing from this fold can still be fitted.
        binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        binary_label = F.expr(f"double(label = {index})").alias(
            "label", metadata=binary_metadata
        )
        return fit(df.withColumn("label", binary_label))

    num_classes = len(class_names(df)) or int(df.agg(F.max("label")).first()[0]) + 1
    return OneVsRestModel(map_fits(df, fit_class, range(num_classes)))


@dataclass(eq=False)
class ConvergenceCheckedEstimator(SimpleEstimator):
    """Fits an iterative MLlib `solver` to `tolerance`, and warns if it reaches `max_iterations`."""

    solver: Estimator
    tolerance: float = 1e-3
    max_iterations: int = 1000

    def _fit(self, df: DataFrame) -> Model:
        params = {
            self.solver.tol: self.tolerance,
            self.solver.maxIter: self.max_iterations,
        }
        model = self.solver.copy(params).fit(df)
        summary = model.summary() if callable(model.summary) else model.summary
        if summary.totalIterations >= self.max_iterations:
            log.warning(
                "%s did not converge in %d steps.", self.solver, self.max_iterations
            )
        return model


@dataclass(eq=False)
class _TreeEnsemble(SimpleEstimator):
    """Fits a classifier if the `label` metadata lists class names, and a regressor otherwise.

    `bins` is the bin count per numeric feature, raised to the highest categorical cardinality.
    """

    trees: int = 100
    depth: int = 5
    subsample: float = 1.0
    feature_fraction: float = 1.0
    min_leaf: int = 1
    bins: int = 32
    seed: int = DEFAULT_SEED

    def _prepare(self, df: DataFrame, fitted_rows: int) -> tuple[DataFrame, dict]:
        """Return the DataFrame and MLlib parameters to fit with.

        MLlib rejects features with more categories than rows, so those are treated as numeric.
        """
        metadata = df.schema["features"].metadata.get("ml_attr", {})
        attrs = {"numeric": [], "nominal": []} | metadata.get("attrs", {})
        nominal = [
            slot for slot in attrs["nominal"] if _category_count(slot) <= fitted_rows
        ]
        if high_cardinality := [
            slot for slot in attrs["nominal"] if slot not in nominal
        ]:
            attrs |= {
                "numeric": attrs["numeric"] + high_cardinality,
                "nominal": nominal,
            }
            attrs = {attr_type: slots for attr_type, slots in attrs.items() if slots}
            df = df.withMetadata("features", {"ml_attr": metadata | {"attrs": attrs}})
        return df, {
            "maxDepth": self.depth,
            "subsamplingRate": self.subsample,
            "featureSubsetStrategy": str(float(self.feature_fraction)),
            "minInstancesPerNode": self.min_leaf,
            "maxBins": max([self.bins, *map(_category_count, nominal)]),
            "seed": self.seed,
        }


def _category_count(slot: Mapping) -> int:
    return slot.get("num_vals") or len(slot["vals"])


@dataclass(eq=False)
class Forest(_TreeEnsemble):
    """A random forest. Without `bootstrap`, every tree uses all rows and only features vary.

    Spare cores train groups of trees concurrently, each group on all rows. Using more partitions
    instead would increase the number of histograms shuffled. When memory allows, node IDs are
    cached to avoid traversing every tree from its root at each level.
    """

    bootstrap: bool = True

    def _fit(self, df: DataFrame) -> Model:
        forest_cls = (
            RandomForestClassifier if class_names(df) else RandomForestRegressor
        )
        rows, cores = df.count(), own_cores(df)
        df, params = self._prepare(df, rows)
        groups = self._group_count(df, rows)
        df = df.coalesce(choose_tree_task_count(df, rows, cores / groups))
        if _NODE_ID_CELLS * self.trees <= cache_headroom_per_row(df, rows, groups):
            params |= {"cacheNodeIds": True, "checkpointInterval": _CHECKPOINT_INTERVAL}

        def fit_group(group: int) -> Model:
            group_params = {"numTrees": len(range(group, self.trees, groups))}
            group_params["seed"] = self.seed + group * _GROUP_SEED_STEP
            return forest_cls(bootstrap=self.bootstrap, **params | group_params).fit(df)

        return _one_forest(
            map_concurrently(df.sparkSession, fit_group, range(groups), groups)
        )

    def _group_count(self, df: DataFrame, rows: int) -> int:
        if df.rdd.getNumPartitions() < 2:
            return 1
        max_groups = math.ceil(own_cores(df) / choose_tree_task_count(df, rows, 1))
        return max(
            min(
                max_groups,
                choose_fit_concurrency(df, rows),
                self.trees // _MIN_TREES_PER_GROUP,
            ),
            1,
        )


def _one_forest(parts: Sequence[Model]) -> Model:
    """Merge the forests in `parts` into one model. PySpark has no constructor for this."""
    first = parts[0]
    if len(parts) == 1:
        return first
    trees = [tree for part in parts for tree in part._java_obj.trees()]
    tree_cls = getattr(SparkSession.active()._jvm, trees[0].getClass().getName())
    sizes = [
        first.numFeatures,
        *([first.numClasses] if first.hasParam("probabilityCol") else []),
    ]
    java_args = first.uid, first._new_java_array(trees, tree_cls), *sizes
    merged = type(first)(
        first._new_java_obj(first._java_obj.getClass().getName(), *java_args)
    )
    first._copyValues(merged._resetUid(first.uid), {first.numTrees: len(trees)})
    merged._transfer_params_to_java()
    return merged


@dataclass(eq=False)
class BoostedTrees(_TreeEnsemble):
    """Gradient-boosted trees: squared error regression or one-vs-rest log loss classification.

    Regardless of input size, a `watch_share` fraction of the rows is held out for early stopping.
    Boosting stops once `patience` consecutive trees have not reduced the validation loss by more
    than the relative `tolerance`, or at `trees`, and the model is truncated to its best iteration.
    Validation rows come only from the data passed to `fit`.
    """

    trees: int = 1000
    learning_rate: float = 0.1
    watch_share: float = 0.15
    patience: int = 10
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        super().__post_init__()
        # Copies share this list, so earlier folds inform the initial tree count of later ones.
        self._needed_lengths: list[int] = []
        self._first_trees = _INITIAL_TREES

    def starting_short(self) -> BoostedTrees:
        """Return a copy that fits the same models, but faster when boosting stops very early."""
        learner = replace(self)
        learner._first_trees = _REDUCED_INITIAL_TREES
        return learner

    def _fit(self, df: DataFrame) -> Model:
        # The lowest hash bucket always goes to validation and the highest to training, so neither
        # split is empty unless all rows have identical features, in which case one tree is enough.
        bucket_sql = f"pmod(xxhash64({self.seed}, features), 1000000)"
        low, high = df.selectExpr(f"min({bucket_sql})", f"max({bucket_sql})").first()
        cutoff = min(max(int(self.watch_share * 1_000_000), low), high - 1)
        df = df.withColumn("_watched", F.expr(f"{bucket_sql} <= {cutoff}"))
        if self.patience > 1 and low < high:
            fit = self._fit_patiently
        else:
            fitted_rows = df.filter("NOT _watched").count()
            fit = partial(
                self._fit_once, fitted_rows=fitted_rows, any_watched=low < high
            )
        # The hash excludes the label, so all classes share one split.
        return _fit_one_vs_rest(df, fit) if class_names(df) else fit(df)

    def _fit_patiently(self, df: DataFrame) -> Model:
        model, losses = self.grow(df.filter("NOT _watched"), df.filter("_watched"))
        return truncate_ensemble(model, best_tree_count(losses))

    def _fit_once(self, df: DataFrame, fitted_rows: int, any_watched: bool) -> Model:
        df, booster = self._booster(df, fitted_rows)
        if not any_watched:
            return booster.setMaxIter(1).fit(df)
        # MLlib's built-in early stopping ends at the first tree that does not improve the loss.
        booster.setParams(
            validationIndicatorCol="_watched", validationTol=self.tolerance
        )
        return booster.setMaxIter(self.trees).fit(df)

    def _booster(self, df: DataFrame, fitted_rows: int) -> tuple[DataFrame, Estimator]:
        df, params = self._prepare(df, fitted_rows)
        df = df.coalesce(choose_tree_task_count(df, fitted_rows, own_cores(df)))
        is_binary = (
            df.schema["label"].metadata.get("ml_attr", {}).get("type") == "nominal"
        )
        booster_cls = GBTClassifier if is_binary else GBTRegressor
        params |= {
            "stepSize": self.learning_rate,
            "checkpointInterval": _CHECKPOINT_INTERVAL,
        }
        return df, booster_cls(**params)

    def grow(
        self, train: DataFrame, validation: DataFrame
    ) -> tuple[Model, list[float]]:
        """Return a model with enough trees, and its validation losses up to the stopping point.

        MLlib has no warm start, so a model with too few trees is refitted with a tree count
        estimated from its loss curve. The refit starts with the same trees, so the estimate only
        affects run time. The initial tree count is based on this estimator's earlier fits, if any.
        """
        train, booster = self._booster(train, train.count())
        num_trees = self._first_length()
        while True:
            model = booster.setMaxIter(min(num_trees, self.trees)).fit(train)
            losses = loss_curve(model, validation)
            best_losses = list(accumulate(losses, min))
            for end in range(self.patience, len(losses)):
                if (
                    best_losses[end]
                    >= (1 - self.tolerance) * best_losses[end - self.patience]
                ):
                    self._needed_lengths.append(end + 1)
                    return model, losses[: end + 1]
            if num_trees >= self.trees:
                self._needed_lengths.append(self.trees)
                return model, losses
            num_trees = self._next_length(best_losses)

    def _first_length(self) -> int:
        if not self._needed_lengths:
            return self.patience + self._first_trees
        median_trees = median(self._needed_lengths)
        # Few extra trees are needed if earlier fits stopped as soon as `patience` allowed.
        extra_trees = min(
            self.patience, max(math.ceil(median_trees) - self.patience, 0)
        )
        return math.ceil(_TREE_COUNT_MARGIN * median_trees) + extra_trees

    def _next_length(self, best_losses: Sequence[float]) -> int:
        """Estimate the tree count needed by extrapolating the decay of the gain per tree.

        A nonzero `tolerance` sets the gain at which boosting stops. Otherwise the estimate is at
        least twice the current count, and is rounded up to `trees` when close to that limit.
        """
        num_trees = len(best_losses)
        if best_losses[-1] <= 0 or (
            num_trees < _MIN_TREES_FOR_TREND and not self.tolerance
        ):
            return 2 * num_trees

        def mean_gain(start: int, stop: int) -> float:
            return math.log(best_losses[start - 1] / best_losses[stop - 1]) / (
                stop - start
            )

        step = num_trees // 3
        early = mean_gain(num_trees - 2 * step, num_trees - step)
        late = mean_gain(num_trees - step, num_trees)
        min_gain = max(self.tolerance / self.patience, _MIN_GAIN)
        if self.tolerance:
            midpoint = num_trees - step / 2
            late = max(late, min_gain)
            decay = max(
                math.log(max(early / late, 1), midpoint / (midpoint - step)),
                _MIN_GAIN_DECAY,
            )
            estimate = (
                _TREE_COUNT_MARGIN * midpoint * (late / min_gain) ** (1 / decay)
                + self.patience
            )
            return math.ceil(
                min(max(estimate, _LEAST_GROWTH * num_trees), _MOST_GROWTH * num_trees)
            )
        if late <= min_gain:
            return 2 * num_trees
        remaining_steps = math.log(late / min_gain) / math.log(max(early / late, 1.1))
        estimate = max(math.ceil(num_trees + step * remaining_steps), 2 * num_trees)
        return self.trees if 3 * estimate > 2 * self.trees else estimate


def loss_curve(model: Model, df: DataFrame) -> list[float]:
    """Return a boosted model's mean squared error or log loss on `df` after each iteration."""
    loss_args = [] if model.hasParam("probabilityCol") else ["squared"]
    return list(model.evaluateEachIteration(df, *loss_args))


def best_tree_count(losses: Sequence[float]) -> int:
    """Return the tree count with the lowest loss, preferring fewer trees on ties."""
    return 1 + losses.index(min(losses))


def truncate_ensemble(model: Model, count: int) -> Model:
    """Truncate a boosted model to its first `count` trees. PySpark has no constructor for this."""
    java_model = model._java_obj
    java_class = java_model.getClass().getName()
    sizes = [model.numFeatures, *([2] if model.hasParam("probabilityCol") else [])]
    java_args = (
        model.uid,
        java_model.trees()[:count],
        java_model.treeWeights()[:count],
        *sizes,
    )
    return type(model)(model._new_java_obj(java_class, *java_args))


def count_boosting_iterations(model: Model) -> int:
    """Return the number of boosting iterations retained by a fitted `BoostedTrees`."""
    submodels = model.models if isinstance(model, OneVsRestModel) else [model]
    return max(submodel.getNumTrees for submodel in submodels)


def compute_feature_importances(
    models: list[Model], names: list[str]
) -> dict[str, float]:
    """Return each feature's impurity-based importance across the tree models, as a percentage."""
    totals = sum(model.featureImportances.toArray() for model in models)
    if not totals.sum():
        totals = totals + 1
    return dict(zip(names, (100 * totals / totals.sum()).tolist(), strict=True))


def load_preset(preset: str) -> dict[str, Estimator]:
    """Load named estimators from `preset`, either a packaged preset name or a JSON file path."""
    packaged = files(__package__) / "presets" / f"{preset}.json"
    source = Path(preset) if preset.endswith(".json") else packaged
    if not source.is_file():
        raise FileNotFoundError(f"There is no preset {preset!r} at {source}.")
    configs = json.loads(source.read_text(encoding="utf-8"))
    return {name: _build_learner(settings) for name, settings in configs.items()}


def _build_learner(settings: Mapping) -> Estimator:
    learner_cls = {"boosted": BoostedTrees, "forest": Forest}[settings["family"]]
    return learner_cls(
        **{name: value for name, value in settings.items() if name != "family"}
    )
