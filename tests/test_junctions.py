"""Tests for T-junctions, where one polygon's vertex lies on another's edge. All geometries are synthetic."""

import json

import numpy as np
import pandas as pd

from ratecraft.operators import junctions
from ratecraft.operators.snapping import snap_outlines
from ratecraft.session import materialise, create_local_df


def test_hierarchical_grid_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(junctions, "_FEW_VERTICES", 20)
    rng = np.random.default_rng(2)
    points = np.vstack(
        [rng.uniform(-500, 500, (300, 2)), rng.uniform(-40, 40, (500, 2))]
    )
    starts, ends = points[::8], points[1::8]
    directions = ends - starts
    projections = (
        np.einsum("svk,sk->sv", points - starts[:, None], directions)
        / (directions**2).sum(axis=1)[:, None]
    )
    distances = np.linalg.norm(
        starts[:, None] + projections[..., None] * directions[:, None] - points, axis=2
    )
    segment_idx, vertex_idx = np.nonzero(
        (projections > 1e-12) & (projections < 1 - 1e-12) & (distances <= 2)
    )

    segments_df = spark.createDataFrame(
        pd.DataFrame(np.hstack([starts, ends]), columns=list("abcd"))
    )
    segments_df = materialise(
        segments_df.selectExpr(
            "struct(a as x, b as y) as start", "struct(c as x, d as y) as `end`"
        )
    )
    result_df = junctions.find_vertices_on_segments(
        segments_df, spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"])), 2
    )
    assert sorted(result_df.select("start.x", "vertex.x").collect()) == sorted(
        zip(starts[segment_idx, 0], points[vertex_idx, 0])
    )
    assert len(segment_idx) > 500


def test_geometry_without_segments_has_no_junctions(spark):
    schema = "ring string, place int, to struct<x double, y double>"
    points_df = create_local_df(spark, [("dot", 0, {"x": 1.0, "y": 2.0})], schema)
    assert (
        junctions.with_junctions(points_df, ["ring"], 1).collect()
        == points_df.collect()
    )
