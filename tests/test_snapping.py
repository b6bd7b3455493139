"""Tests for vertex snapping: agreement with brute-force pairwise clustering, size estimates and shuffle volume."""

import json

import numpy as np
import pytest
from pytest import approx

from ratecraft.operators import snapping
from ratecraft.session import create_local_df
from tests import brute


def test_snapping_matches_brute_force_including_dense_cells(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(snapping, "_VERTICES_PER_BLOCK", 8)
    rng = np.random.default_rng(2)
    # Small discs that nearly touch diagonally, so their extreme vertices cannot determine whether they merge.
    unit_vectors = np.exp(2j * np.pi * rng.random((30, 25)))
    discs = (
        0.25 * unit_vectors
        + np.cumsum(rng.uniform(1.46, 1.54, (30, 1)), axis=0) * np.exp(0.8j)
        + 40
    )
    points = np.vstack(
        [rng.uniform(-12, 12, (500, 2)), discs.reshape(-1, 1).view(float)]
    )
    vertices = create_local_df(
        spark, [*points.tolist(), *[points[0].tolist()] * 600], "x double, y double"
    )
    actual = {
        (row.x, row.y): tuple(row.to)
        for row in snapping.vertex_moves(vertices, 1.0).collect()
    }
    assert actual == {
        vertex: target
        for vertex, target in brute.snap_points(points, 1.0).items()
        if target != vertex
    }


def test_vertices_do_not_inherit_size_estimate_from_outlines(spark, monkeypatch):
    def record_size_estimate(vertices, tolerance):
        estimates.append(
            int(
                str(
                    vertices._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
                )
            )
        )
        return vertices.selectExpr("x", "y", "struct(x, y) as to").limit(0)

    estimates = []
    outline = json.dumps(
        {"type": "Polygon", "coordinates": [[[0, 0], [9, 0], [9, 9], [0, 0]]]}
    )
    monkeypatch.setattr(snapping, "vertex_moves", record_size_estimate)
    snapping.snap_outlines(
        create_local_df(spark, [("a", outline)], "area string, boundary string"),
        "area",
        3.0,
    )
    assert estimates[0] > 2**40


def test_shuffle_does_not_replicate_cells_per_neighbour(spark, as_if_large, shuffles):
    points = np.random.default_rng(3).uniform(-25, 25, (600, 2))
    moves = snapping.vertex_moves(
        create_local_df(spark, points.tolist(), "x double, y double"), 1.0
    ).collect()
    expected = {
        vertex: target
        for vertex, target in brute.snap_points(points, 1.0).items()
        if target != vertex
    }
    assert {(row.x, row.y): tuple(row.to) for row in moves} == expected
    assert max(shuffle.rows for shuffle in shuffles) < 2 * len(points)
