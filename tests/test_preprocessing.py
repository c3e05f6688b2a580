import pytest
from pyspark.ml import Pipeline, PipelineModel

from foldspar.ml.base import ChainModel
from foldspar.ml.encoders import ClassStatsEncoder, ClassStatsModel, LabelModel
from foldspar.ml.preprocessing import (
    ColumnChoice,
    Imputer,
    OneHotEncoder,
    Scaler,
    TreePreprocessor,
    build_linear_preprocessor,
)
from foldspar.operators import columns
from foldspar.operators.profile import anova_scores
from foldspar.plans import model_input
from foldspar.sources.tables import read_table
from foldspar.sources.workspace import Workspace
from tests.helpers import assert_same_rows


def collect_feature_vectors(df):
    return [row.features.toArray().tolist() for row in df.collect()]


def test_drop_constant_columns_ignores_nulls_and_keeps_all_null_columns(table):
    df = table("a int, b int, c int, d int", [(1, 1, None, 1), (1, None, None, 2)])
    assert columns.drop_constant_columns(df).columns == ["c", "d"]


def test_downcast_requires_values_strictly_within_type_bounds(table):
    df = table(
        "a long, b long, c long, d double", [(0, 0, -128, 1.0), (126, 127, 0, 2.0)]
    )
    types = [
        downcast.target_type
        for downcast in columns.infer_downcasts(df, narrow_floats=False)
    ]
    assert types == ["tinyint", "smallint", "smallint", "double"]


def test_column_names_are_cleaned_matched_and_compared(table):
    cleaned = columns.clean_column_names(
        table("`MAX(a.b)` int, p_1_2 int", []), join_digits=True
    )
    assert cleaned.columns == ["max_a_b", "p_12"]
    assert columns.matching_columns(cleaned, r"\d$") == ["p_12"]
    with pytest.raises(ValueError, match="collide"):
        columns.clean_column_names(table("`a.b` int, a_b int", []))
    with pytest.raises(ValueError, match="p_12"):
        columns.require_same_columns(cleaned, cleaned.drop("p_12"))


def test_stages_round_trip_through_saved_mllib_pipeline(table, out_dir):
    train = table("x int, c string", [(1, "b"), (2, None), (4, "a"), (10, "a")])
    stages = [Imputer(["x"]), Scaler(["x"], "minmax"), OneHotEncoder(["c"])]
    Pipeline(stages=stages).fit(train).save(out_dir)
    model = PipelineModel.load(out_dir)
    test = table("x int, c string", [(None, None), (19, "unseen")])
    assert_same_rows(
        model.transform(test), [(2 / 9, None, [0, 0, 1]), (2, "unseen", [0, 0, 0])]
    )
    flags = test.select(*model.stages[-1].flag_columns())
    assert flags.columns[:2] == ["c_a", "c_b"]
    assert_same_rows(flags, [(0, 0, 1), (0, 0, 0)])


def test_constant_columns_have_zero_variance_despite_rounding_error(spark):
    df = spark.range(0, 1_003, 1, 7).selectExpr(
        "id % 3 y", "4.1D x", "0.1D * (id % 3) + 0.7 z"
    )
    assert Scaler(["x"]).fit(df).transform(df).select("x").distinct().collect() == [
        (0.0,)
    ]
    assert [row.f_score for row in anova_scores(df, ["x", "z"], "y").collect()] == [
        None,
        None,
    ]


def test_tree_and_linear_preprocessors_build_expected_feature_vectors(table):
    ddl = "x int, flat int, c string"
    train = table(ddl, [(1, 7, "often"), (5, 7, "often"), (None, 7, "rare")])
    test = table(ddl, [(None, 7, "often"), (5, None, "rare")])
    assert collect_feature_vectors(
        TreePreprocessor(train.columns).fit(train).transform(test)
    ) == [[3, 1], [5, 2]]
    assert collect_feature_vectors(
        TreePreprocessor(["c"]).fit(train.filter("x = 1")).transform(test)
    ) == [[1], [0]]
    unscaled = build_linear_preprocessor(["x", "flat"], ["c"], scale=False).fit(train)
    assert collect_feature_vectors(unscaled.transform(test)) == [
        [3, 7, 1, 0],
        [5, 7, 0, 1],
    ]
    assert collect_feature_vectors(
        build_linear_preprocessor(["x", "flat"], []).fit(train).transform(test)
    )[0] == [0, 0]


def test_class_statistics_cover_all_classes_and_omit_constants(table, out_dir):
    rows = [("g", "a", 1), ("g", "a", 2), ("g", "a", 6), ("h", "a", 2), ("h", "b", 4)]
    train = table("grp string, y string, x int", rows)
    ClassStatsEncoder("grp", "y", ["x"], with_counts=True).fit(train).save(out_dir)
    encoded = ClassStatsModel.load(out_dir).transform(
        table("grp string", [("g",), ("new",)])
    )
    assert "a_x_median_tenc" not in encoded.columns
    selected = encoded.select("grp", "a_x_mean_tenc", "a_count_tenc", "b_x_median_tenc")
    assert_same_rows(selected, [("g", 3, 3, 0), ("new", None, None, None)])


@pytest.fixture
def run(spark, awkward_dir, out_dir):
    """Provide a job runner that returns (result, workspace)."""
    return lambda job, **options: (
        job(spark, awkward_dir, out_dir, **options),
        Workspace(spark, awkward_dir, job.__name__, out_dir),
    )


def test_label_encoded_users_decode_to_original_ids(run):
    encoded, workspace = run(model_input.label_encode)
    decoded = workspace.load_model("encoder", LabelModel).decode(encoded)
    assert_same_rows(decoded.select(*encoded.columns), encoded)


def test_saved_one_hot_encoder_transforms_test_data(run):
    encoded, workspace = run(model_input.one_hot_model_input, scale=False)
    encoded_test = workspace.load_model("encoder", ChainModel).transform(
        workspace.input("car_test")
    )
    assert_same_rows(
        encoded.filter("split = 'test'").drop("split"),
        encoded_test.select(*encoded.columns[1:]),
    )
    feature_names = [
        row.feature for row in workspace.load("features").orderBy("place").collect()
    ]
    assert feature_names[0] == "car_rating" and "car_type_city" in feature_names
    assert len(feature_names) == 4 + sum(map(len, encoded.first()[-3:]))


def test_column_selector_transforms_unlabelled_data(run):
    roles, workspace = run(model_input.select_model_columns)
    features = [role.column_name for role in roles.collect() if role.is_feature]
    assert workspace.load("reduced").columns == [
        "car_id",
        *features,
        "target_reg",
        "target_class",
    ]
    unlabelled = workspace.input("starter_cars").drop("target_reg", "target_class")
    assert (
        workspace.load_model("choice", ColumnChoice).transform(unlabelled).columns[1:]
        == features
    )


def test_downcasting_preserves_integers_and_strings(spark, awkward_dir, run):
    downcasts, workspace = run(model_input.downcast_types)
    downcast_df = workspace.load("narrowed")
    assert {(row.column_name, row.target_type) for row in downcasts.collect()} < set(
        downcast_df.dtypes
    )
    lossless_columns = [name for name, dtype in downcast_df.dtypes if dtype != "float"]
    original = read_table(spark, awkward_dir, "starter_cars")
    assert_same_rows(
        downcast_df.select(*lossless_columns), original.select(*lossless_columns)
    )
    sizes = {row.state: row.memory for row in workspace.load("sizes").collect()}
    assert sizes["after"] < sizes["before"]
