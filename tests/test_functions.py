from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldspar.functions import dates, names, rows, rules, scores, text
from tests.helpers import assert_same_rows


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression for each given value of column `x`."""
    return lambda dtype, values, expression: [
        row[0] for row in table(f"x {dtype}", zip(values)).select(expression).collect()
    ]


def test_invalid_days_are_preserved_in_text_and_clamped_in_dates(apply):
    raw_dates = ["2020-2-30", "2019/3/7 9:5", "2023-13-1", "2023-4", None]
    assert apply("string", raw_dates, dates.date_text("x")) == [
        "2020-02-30",
        "2019-03-07",
        "2023-13-01",
        None,
        None,
    ]
    assert apply("string", raw_dates[:2], dates.minute_text("x")) == [
        None,
        "2019-03-07 09:05",
    ]
    repaired = apply("string", raw_dates, dates.repaired_date("x"))
    assert repaired == [date(2020, 2, 29), date(2019, 3, 7), None, None, None]


def test_bucket_upper_bound_is_inclusive(apply):
    bucket = rules.bucket_index(F.col("x"), [18, 25, 35, 45, 55, 65])
    assert apply("int", [18, 19, 25, 65, 66, None], bucket) == [0, 1, 1, 5, 6, None]


def test_indicator_array(apply):
    flags = apply("int", [0, 2, 3, -1, None], rules.indicator_array(F.col("x"), 3))
    assert flags == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0], None]


def test_clip_negative_preserves_nulls(apply):
    assert apply("double", [-1.0, 2.0, None], rules.clip_negative(F.col("x"))) == [
        0,
        2,
        None,
    ]


def test_first_matching_rule_applies_even_if_result_is_null(apply):
    ordered_rules = [(F.col("x") > 5, None), (F.col("x") > 1, "some")]
    assert apply("int", [9, 2, None], rules.first_match(ordered_rules, "few")) == [
        None,
        "some",
        "few",
    ]
    assert apply("int", [9, 2, None], rules.matching_rule_index(ordered_rules)) == [
        1,
        2,
        3,
    ]


def test_stop_words_are_removed_before_lowercasing(apply):
    cleaned = text.join_normalized(text.content_words("x", ["the", "ещё"]))
    texts = ["The the cat", " ещё Раз\n", "ΟΔΟΣ İ", None]
    assert apply("string", texts, cleaned) == ["the cat", "раз", "ΟΔΟΣ İ".lower(), ""]


def test_join_normalized_accepts_custom_normalizer(apply):
    stems = text.join_normalized(
        text.content_words("x", []), lambda word: word.substr(1, 3)
    )
    assert apply("string", ["Walking dogs"], stems) == ["Wal dog"]


def test_homoglyph_search_matches_other_characters_literally(apply):
    matches = apply(
        "string", ["xКа.1", "KA.1", "KAx1", None], text.contains_normalized("x", "kа.1")
    )
    assert matches == [True, True, False, None]


def test_scores_are_normalized_only_if_sum_is_positive(apply):
    arrays = [[1.0, 3.0], [2.0, 2.0], [0.0, 0.0]]
    normalized = apply("array<double>", arrays, scores.normalize_scores(F.col("x")))
    assert normalized == [[0.25, 0.75], [0.5, 0.5], None]
    assert apply(
        "array<double>", arrays, scores.argmax_label(F.col("x"), "ab")
    ) == list("baa")


def test_row_stats_skip_nulls(table):
    values = [(1, 2, 4, 10), (5, 5, 5, None), (1, None, 2, None), (None,) * 4]
    stats = table("a int, b int, c int, d int", values).select(
        *rows.row_stats(list("abcd"))
    )
    complete_row = pd.Series(values[0])
    expected = [
        (1, 10, 4.25, 3, complete_row.std(ddof=0), complete_row.skew()),
        (5, 5, 5, 5, 0, 0),
        (1, 2, 1.5, 1.5, 0.5, None),
        (None,) * 6,
    ]
    assert_same_rows(stats, expected)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**62), 2**62),
        min_size=5,
    )
)
def test_literals_round_trip_through_sql_parser(spark, values):
    assert (
        list(spark.range(1).selectExpr(*map(names.literal, values)).first()) == values
    )


def test_clean_names():
    assert names.clean_name("MEAN(rides.speed_max)") == "mean_rides_speed_max"
    assert names.clean_name("a_1_2") == "a_1_2"
    assert names.clean_name("a_1_2_3", join_digits=True) == "a_123"


def test_similar_values_get_unique_column_labels():
    labels = [
        names.column_label(v)
        for v in ["tyres", "Tyres", "tyres ", "шины", "None", None]
    ]
    assert labels[0] == "tyres"
    names.require_unique(labels)
    with pytest.raises(ValueError, match="collide"):
        names.require_unique(["a", "A"])
