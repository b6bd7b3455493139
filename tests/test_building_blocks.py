"""Ordering, joins, batch aggregation and isotonic regression give the same results regardless of partitioning."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from ratecraft.operators import ordering
from ratecraft.operators.isotonic import isotonic_fit
from ratecraft.operators.joins import as_of, lookup_join
from ratecraft.operators.passes import FEW_TASKS, sum_batches
from ratecraft.operators.splits import Fold, split_in_order, walk_forward_folds
from ratecraft.session import create_local_df
from tests import brute


@pytest.fixture(params=["one partition", "many partitions"])
def layout(request):
    if request.param == "many partitions":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with a hot key, a null key, a single-row group and a heavily repeated value."""
    rng = np.random.default_rng(1)
    groups = ["lone", *rng.choice(["hot", "hot", "hot", "cold", None], 399)]
    values = np.where(rng.random(400) < 1 / 3, 5.0, rng.normal(5, 3, 400).round(1))
    return pd.DataFrame(
        {"id": range(400), "g": groups, "x": values, "w": rng.uniform(0.1, 1, 400)}
    )


def test_running_totals(spark, layout, skewed):
    result = ordering.running_totals(
        spark.createDataFrame(skewed), ["x"], ["g"], {"w": col("w")}
    ).toPandas()
    assert len(result) == len(skewed.drop_duplicates(["g", "x"]))
    for row in result.itertuples():
        group = skewed[skewed.g.isin([row.g])]
        assert (row.n, row.n_before, row.n_total) == (
            (group.x == row.x).sum(),
            (group.x < row.x).sum(),
            len(group),
        )
        assert (row.w_before, row.w_total) == approx(
            (group.w[group.x < row.x].sum(), group.w.sum())
        )


def test_quantiles_are_exact(spark, layout, skewed):
    probabilities = {
        "least": 0,
        "low": 0.01,
        "third": 0.3,
        "middle": 0.5,
        "greatest": 1,
    }
    for group, *result in ordering.quantiles(
        spark.createDataFrame(skewed), "x", probabilities, ["g"]
    ).collect():
        assert result == approx(
            np.quantile(skewed.x[skewed.g.isin([group])], list(probabilities.values()))
        )


def test_running_totals_prunes_ranges_without_requested_quantiles(spark, as_if_large):
    totals = ordering.running_totals(spark.range(1000), ["id"], around=[0.9])
    assert totals.count() < 500
    assert tuple(
        totals.agg(ordering.quantile("id", 0.9), F.max("n_total")).first()
    ) == (899.1, 1000)


def test_split_in_order_rounds_boundaries_down(spark, layout, skewed):
    splits = split_in_order(
        spark.createDataFrame(skewed[:399]), ["x", "id"], {"a": 0.6, "b": 0.2, "c": 0.2}
    ).toPandas()
    assert (
        list(splits.sort_values(["x", "id"]).part)
        == ["a"] * 239 + ["b"] * 80 + ["c"] * 80
    )


def test_walk_forward_folds_leave_a_gap():
    assert walk_forward_folds(range(2019, 2025)) == [
        Fold((2019, 2020), 2020, 2022),
        Fold((2019, 2020, 2021), 2021, 2023),
        Fold((2019, 2020, 2021, 2022), 2022, 2024),
    ]
    assert walk_forward_folds([2019, 2021, 2024]) == [Fold((2019, 2021), 2022, 2024)]
    assert walk_forward_folds([]) == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_does_not_drop_or_duplicate_rows(spark, layout, skewed, how):
    lookup = {"hot": 1, None: 2, "unused": 3}
    result = lookup_join(
        spark.createDataFrame(skewed),
        create_local_df(spark, lookup.items(), "g string, v int"),
        ["g"],
        how,
    ).collect()
    expected = (
        skewed
        if how == "left"
        else skewed[skewed.g.isin(lookup) != (how == "left_anti")]
    )
    assert sorted(row.id for row in result) == list(expected.id)
    assert all(row.v == lookup.get(row.g) for row in result if "v" in row)


def test_as_of_join_matches_latest_entry_on_or_before_date(spark, layout):
    entries = [
        ("m", date(2023, 1, 10), 1),
        ("m", date(2023, 1, 20), 2),
        ("m", date(2023, 5, 1), 3),
    ]
    expected = {
        None: None,
        date(2023, 1, 9): None,
        date(2023, 1, 10): 1,
        date(2023, 4, 30): 2,
        date(2099, 1, 1): 3,
    }
    df = create_local_df(spark, [("m", day) for day in expected], "k string, day date")
    joined = as_of(
        df,
        create_local_df(spark, entries, "k string, since date, v int"),
        ["k"],
        "day",
        "since",
    )
    assert dict(joined.select("day", "v").collect()) == expected


def test_sums_from_many_tasks_are_combined(spark):
    df = spark.range(0, 1000, numPartitions=FEW_TASKS + 6)
    assert sum_batches(df, lambda batch: [np.array([len(batch), batch["id"].sum()])])[
        0
    ].tolist() == [1000, 499_500]
    assert sum_batches(df.where("id < 0").coalesce(2), lambda batch: [np.ones(1)]) == []


@pytest.mark.parametrize("slice_size", [20, 1000])
def test_isotonic_fit(spark, as_if_large, skewed, slice_size):
    pdf = skewed.assign(
        y=(skewed.x + np.random.default_rng(2).normal(0, 3, 400)) * skewed.w
    )
    result = isotonic_fit(
        spark.createDataFrame(pdf), "x", col("y"), col("w"), ["g"], slice_size
    ).toPandas()
    for group in set(pdf.g):
        totals = pdf[pdf.g.isin([group])].groupby("x")[["y", "w"]].sum()
        assert result[result.g.isin([group])].sort_values(
            "x"
        ).fitted.to_numpy() == approx(brute.fit_isotonic(totals.y, totals.w))


def test_isotonic_fit_pools_large_violator_across_slices(spark):
    pdf = pd.DataFrame({"x": range(16), "y": [*range(15), -60], "w": 1.0})
    result = isotonic_fit(
        spark.createDataFrame(pdf), "x", col("y"), col("w"), slice_size=6
    ).toPandas()
    assert result.sort_values("x").fitted.to_numpy() == approx(
        brute.fit_isotonic(pdf.y, pdf.w)
    )
