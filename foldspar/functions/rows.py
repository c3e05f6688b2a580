"""Row-wise features computed across columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldspar.functions.names import double_array_sql, quote

# Standard deviations and divisors below this tolerance are rounding error and treated as zero.
EPSILON = "1e-9"


def row_stats(columns: Sequence[str]) -> list[Column]:
    """Compute `min_row`, `max_row`, `mean_row`, `median_row`, `std_row` and `skew_row`.

    Nulls are ignored. `std_row` is the population standard deviation. `skew_row` is the adjusted
    Fisher-Pearson coefficient: null for fewer than three values and zero when the variance is zero.
    """
    names = [quote(column) for column in columns]
    values = double_array_sql(columns)
    count = "(" + " + ".join(f"int({name} IS NOT NULL)" for name in names) + ")"

    def average(terms: list[str]) -> str:
        return f"try_divide({' + '.join(f'coalesce({term}, 0D)' for term in terms)}, {count})"

    mean = average(names)
    moment2, moment3 = (
        average([f"pow({name} - {mean}, {k})" for name in names]) for k in (2, 3)
    )
    nulls_last = f"sort_array({values}, false)"
    lower, upper = (f"get({nulls_last}, int(({count} - {k}) div 2))" for k in (1, 0))
    statistics = {
        "min": f"array_min({values})",
        "max": f"array_max({values})",
        "mean": mean,
        "median": f"({lower} + {upper}) / 2",
        "std": f"sqrt({moment2})",
        "skew": f"""CASE WHEN {count} < 3 THEN NULL WHEN sqrt({moment2}) < {EPSILON} THEN 0D
            ELSE {moment3} / pow({moment2}, 1.5) * sqrt({count} * ({count} - 1)) / ({count} - 2)
            END""",
    }
    return [F.expr(f"{sql} AS {name}_row") for name, sql in statistics.items()]


def pairwise_features(columns: Mapping[str, str]) -> list[Column]:
    """Build differences `{a}_dif_{b}`, then ratios `{a}_div_{b}`, for all ordered column pairs."""
    operations = {
        "dif": "{0} - {1}",
        "div": f"if(abs({{1}}) > {EPSILON}, {{0}} / {{1}}, NULL)",
    }
    return [
        F.expr(
            f"{sql.format(quote(left), quote(right))} AS {quote(f'{a}_{operation}_{b}')}"
        )
        for operation, sql in operations.items()
        for a, left in columns.items()
        for b, right in columns.items()
    ]
