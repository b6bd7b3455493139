"""Detect T-junctions: vertices that lie on another boundary's segment, e.g. where two polygons meet a third's edge.

These neighbours share no vertex, so vertex snapping cannot join them. The vertex must also be inserted into the
segment. Segments are matched to vertices with a hierarchical grid: sparse cells are searched directly, and dense
cells are subdivided, with each segment kept only in the subcells it passes through. This limits the number of
candidate vertices for a long segment next to a dense area.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    lead,
    least,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from ratecraft.functions.columns import clip
from ratecraft.operators.joins import join_totals, lookup_join
from ratecraft.session import materialise, union_all

_CELL = ("across", "up")
_SEGMENT = ("start", "end")
_FEW_VERTICES, _PARTS_PER_SIDE = 64, 8


def with_junctions(
    points: DataFrame, ring_cols: list[str], tolerance: float
) -> DataFrame:
    """Insert a row for each vertex, from any ring, that is within ``tolerance`` of a segment's interior.

    Each row holds a position ``to`` at index ``place`` in the ring identified by ``ring_cols``. Inserted rows get a
    fractional ``place`` between those of their segment's endpoints. Open rings are treated as closed.
    """
    ring_window = Window.partitionBy(*ring_cols).orderBy("place")
    next_vertex = coalesce(
        lead("to").over(ring_window), F.first("to").over(ring_window)
    )
    # Normalise the endpoint order so that rings sharing a segment have the same join key and get the same vertices.
    endpoints = least("to", next_vertex).alias("start"), greatest(
        "to", next_vertex
    ).alias("end")
    edges = materialise(
        points.select(*ring_cols, col("place").cast("double"), "to", *endpoints)
    )
    segments = materialise(
        edges.filter(col("start") != col("end")).select(*_SEGMENT).distinct()
    )
    junctions = find_vertices_on_segments(
        segments, edges.select("to.*").distinct(), tolerance
    )
    per_segment = junctions.groupBy(*_SEGMENT).agg(
        collect_list(struct("along", "vertex")).alias("found")
    )

    matched = lookup_join(edges, per_segment, _SEGMENT, "inner").select(
        "*", inline("found")
    )
    place = col("place") + when(col("to") == col("start"), col("along")).otherwise(
        1 - col("along")
    )
    return edges.drop(*_SEGMENT).union(matched.select(*ring_cols, place, "vertex"))


def find_vertices_on_segments(
    segments: DataFrame, vertices: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``start, end, vertex, along`` for each vertex within ``tolerance`` of a segment.

    ``segments`` should be materialised, and ``vertices`` must hold distinct ``x, y`` pairs. ``along`` is the
    fractional position from start to end, strictly between 0 and 1.
    """
    cell_size = (
        segments.agg(F.max(hypot(*_segment_vector()))).first()[0] or 0
    ) + 2 * tolerance
    pending, candidates = segments, []
    for name, axis in zip(_CELL, "xy"):
        ends = col("start")[axis], col("end")[axis]
        first = floor((least(*ends) - tolerance) / cell_size)
        last = floor((greatest(*ends) + tolerance) / cell_size)
        pending = pending.withColumn(name, explode(sequence(first, last)))
    while True:
        indexed = vertices.select(
            "x",
            "y",
            *(floor(col(axis) / cell_size).alias(n) for n, axis in zip(_CELL, "xy"))
        )
        counts = materialise(indexed.groupBy(*_CELL).count())
        indexed = materialise(join_totals(indexed, counts, _CELL, "count"))
        is_sparse = col("count") <= _FEW_VERTICES
        cells = indexed.groupBy(*_CELL).agg(
            collect_list(when(is_sparse, struct("x", "y"))).alias("members")
        )
        centre = ((col(name) + 0.5) * cell_size for name in _CELL)
        # Every point in a cell is within 0.71 * cell_size (half the diagonal) of its centre.
        matched = materialise(
            lookup_join(
                pending.filter(
                    _distance_to_segment(*centre) <= 0.71 * cell_size + tolerance
                ),
                cells,
                _CELL,
                "inner",
            )
        )
        candidates.append(matched.select(*_SEGMENT, explode("members").alias("vertex")))

        pending = matched.filter(size("members") == 0).drop("members")
        if pending.isEmpty():
            break
        vertices, cell_size = indexed.filter(~is_sparse), cell_size / _PARTS_PER_SIDE
        for name in _CELL:
            first = col(name) * _PARTS_PER_SIDE
            pending = pending.withColumn(
                name, explode(sequence(first, first + _PARTS_PER_SIDE - 1))
            )
    vertex = col("vertex.x"), col("vertex.y")
    within_tolerance = union_all(candidates).filter(
        _distance_to_segment(*vertex) <= tolerance
    )
    return within_tolerance.withColumn("along", _projection_fraction(*vertex)).filter(
        "along > 0 and along < 1"
    )


def _segment_vector() -> tuple[Column, Column]:
    return col("end.x") - col("start.x"), col("end.y") - col("start.y")


def _projection_fraction(x: Column, y: Column) -> Column:
    """Return the fractional position of a point's projection onto the segment, clipped to [0, 1]."""
    dx, dy = _segment_vector()
    dot_product = (x - col("start.x")) * dx + (y - col("start.y")) * dy
    return clip(try_divide(dot_product, dx * dx + dy * dy), 0.0, 1.0)


def _distance_to_segment(x: Column, y: Column) -> Column:
    (dx, dy), fraction = _segment_vector(), _projection_fraction(x, y)
    return hypot(col("start.x") + fraction * dx - x, col("start.y") + fraction * dy - y)
