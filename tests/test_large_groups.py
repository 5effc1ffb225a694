"""Tests that skewed groups split across tasks give the same results as standard window functions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strainline.operators.ordering import (
    Grouping,
    SkewAwareWindow,
    add_global_rank,
    with_running_totals,
)
from strainline.operators.quantiles import exact_quantiles
from tests.comparing import assert_tables_equal, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("small_tasks")

DEFAULT_GROUPING = Grouping(("key",))


@pytest.fixture
def rows(spark):
    """Return skewed data: half the rows have key 1, a quarter have a null key, and many tie on ``tick``."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 1).when(row_id % 4 == 1, row_id % 50 + 2)
    amount = F.when(row_id % 7 != 0, F.hash(row_id) % 100)
    tick = F.hash(row_id) % 40
    return spark.range(1000).withColumns({"key": key, "tick": tick, "amount": amount})


def test_only_large_groups_are_detected_as_skewed(rows):
    assert set(Grouping.measure(rows, "key").crowded) == {1, None}


@pytest.mark.parametrize("lookback", [1, 6, 150])
def test_trailing_windows_and_row_numbers(rows, lookback):
    def build_columns(window_spec):
        return {"trailing": F.sum("amount").over(window_spec.rowsBetween(-lookback, 0))}

    window = SkewAwareWindow(
        ["key"], [F.col("tick"), F.col("id")], build_columns, lookback
    )
    assert_tables_equal(window.add_to(rows), window.in_one_task(rows).toArrow())


def test_running_totals_include_ties(rows):
    def compute_totals(grouping):
        return with_running_totals(rows, grouping, "tick", ["amount"])

    assert_tables_equal(
        compute_totals(Grouping.measure(rows, "key")),
        compute_totals(DEFAULT_GROUPING).toArrow(),
    )


def test_global_rank_has_no_gaps(rows):
    ranked_df = add_global_rank(rows, [F.desc("id")], "rank")
    assert to_sorted_tuples(ranked_df, "rank", "id") == [
        (rank, 1000 - rank) for rank in range(1, 1001)
    ]


def test_quantiles_are_exact_across_distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": np.array([3.5]),
        "four": np.array([1.0, 2.0, 3.0, 4.0]),
        "constant": np.full(500, 0.1),
        "around zero": np.r_[rng.normal(size=500) * 1e-9, 0.0, -0.0],
        "narrow": 60 + rng.random(1001) * 1e-6,
        "wide": rng.normal(size=1000) * 10.0 ** rng.integers(-200, 200, 1000),
        "ratings": rng.integers(1, 11, 999).astype(float),
    }
    quantiles = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "greatest": 1.0}
    values = pd.concat(
        pd.DataFrame({"group": name, "x": x}) for name, x in groups.items()
    )
    actual = exact_quantiles(
        spark.createDataFrame(values), ["group"], "x", quantiles
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        expected = np.quantile(groups[row.group], list(quantiles.values()))
        np.testing.assert_allclose(
            [row[name] for name in quantiles], expected, rtol=1e-12
        )
