"""Repair misaligned boundaries between adjacent polygons by snapping nearby vertices to a common point.

Vertices within the tolerance of each other are clustered transitively. They are indexed on a grid fine enough that all
vertices in a cell belong to one cluster, which avoids pairwise comparisons within dense cells (Gunawan, 2013). Nearby
cells are linked by their extreme vertices or pruned by their bounding boxes. Their remaining vertices are compared,
block by block, only when both checks are inconclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    get,
    hypot,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ratecraft.operators.adjacency import GEOMETRY, polygons
from ratecraft.operators.components import symmetrise_edges, find_component_roots
from ratecraft.operators.joins import lookup_join
from ratecraft.operators.junctions import with_junctions
from ratecraft.session import materialise, materialise_without_stats

# Cell side as a fraction of the tolerance, chosen so that diagonal < tolerance < two sides.
_CELL_SIDE = 0.7
# Side length, in cells, of the square tiles used to join neighbouring cells. Also bounds the rows per join key.
_TILE_SIDE = 16
_VERTICES_PER_BLOCK = 256


def snap_outlines(
    areas: DataFrame,
    key: str,
    tolerance: float,
    boundary: str = "boundary",
    junctions: bool = False,
) -> DataFrame:
    """Return one row per area: ``key``, the snapped GeoJSON ``boundary``, ``n_vertices``, ``n_moved`` and ``max_move``.

    Counts refer to the area's distinct vertices before snapping. Ring order is preserved and open rings are closed.
    A null or unparseable boundary becomes null, with all metrics set to zero. Choose a tolerance below the vertex
    spacing along a boundary, or consecutive vertices collapse to a point; ``max_move`` shows where this has happened.

    With ``junctions``, snapped vertices within the tolerance of a line segment are also inserted into that segment.
    """
    shapes = areas.select(
        col(key).alias("node"), from_json(boundary, GEOMETRY).alias("shape")
    )
    points = materialise_without_stats(_explode_points(shapes))
    snapped = lookup_join(points, vertex_moves(points, tolerance), ["x", "y"])
    distance = hypot(col("to.x") - col("x"), col("to.y") - col("y"))
    snapped = (
        snapped.withColumn("to", coalesce("to", struct("x", "y")))
        .withColumn("move", distance)
        .repartition("node")
    )
    moves_by_area = snapped.select("node", "x", "y", "move").distinct().groupBy("node")
    stats = moves_by_area.agg(
        count("*").cast("int").alias("n_vertices"),
        count_if(col("move") > 0).cast("int").alias("n_moved"),
        F.max("move").alias("max_move"),
    )
    output_points = (
        with_junctions(snapped, ["node", "type", "piece", "ring"], tolerance)
        if junctions
        else snapped
    )
    repaired = (
        _to_geojson(output_points)
        .join(stats, "node")
        .withColumnsRenamed({"text": boundary, "node": key})
    )
    return areas.select(key).join(repaired, key, "left").fillna(0, stats.columns[1:])


def vertex_moves(vertices: DataFrame, tolerance: float) -> DataFrame:
    """Return ``x, y, to`` for each distinct vertex that moves. ``to`` is its cluster's minimum, by x and then y."""
    if not tolerance > 0:
        raise ValueError(f"The tolerance must be positive, not {tolerance}")
    vertex = struct("x", "y")
    vertex_yx = struct("y", "x")
    cell_side = _CELL_SIDE * tolerance
    grid = {"across": floor(col("x") / cell_side), "up": floor(col("y") / cell_side)}
    indexed_vertices = materialise(
        vertices.select("x", "y")
        .distinct()
        .withColumns(grid)
        .withColumn("node", _cell_id(*grid))
    )
    south, north = (
        struct(point.x.alias("x"), point.y.alias("y"))
        for point in (F.min(vertex_yx), F.max(vertex_yx))
    )
    # Extreme vertices in the order west, east, south, north. The first is also the cell's minimum vertex.
    extremes = array(F.min(vertex), F.max(vertex), south, north)
    cells = materialise(
        indexed_vertices.groupBy(*grid).agg(
            count("*").alias("size"), extremes.alias("rim")
        )
    )

    cell_minima = cells.select(
        _cell_id(*grid).alias("node"), "size", get("rim", 0).alias("to")
    )
    components = cell_minima.join(
        find_component_roots(
            symmetrise_edges(_find_cell_edges(indexed_vertices, cells, tolerance))
        ),
        "node",
        "left",
    )
    # Skip isolated cells with a single vertex, since that vertex does not move.
    components = components.filter("root is not null or size > 1")
    components = materialise(
        components.select("node", coalesce("root", "node").alias("root"), "to")
    )
    targets = lookup_join(
        components.drop("to"),
        components.groupBy("root").agg(F.min("to").alias("to")),
        ["root"],
    )
    return (
        lookup_join(indexed_vertices, targets.drop("root"), ["node"])
        .filter(vertex != col("to"))
        .select("x", "y", "to")
    )


def _cell_id(across: str, up: str) -> Column:
    return concat_ws(" ", across, up)


def _neighbouring_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each ``node, neighbour`` pair of cells at most two apart on both axes, without duplicates.

    Each row includes the vertex count (``size``) and extreme vertices (``rim``) of both cells. The join key is the
    tile, and a cell is replicated to an adjacent tile only if it is within two cells of it.
    """

    def to_tile(cell_index: Column) -> Column:
        return floor(cell_index / _TILE_SIDE)

    cell_x, cell_y, other_x, other_y = map(
        col, ("across", "up", "other_across", "other_up")
    )
    replicated = cells.withColumn(
        "tile_across", explode(sequence(to_tile(cell_x), to_tile(cell_x + 2)))
    )
    replicated = replicated.withColumn(
        "tile_up", explode(sequence(to_tile(cell_y - 2), to_tile(cell_y + 2)))
    )
    other_cells = cells.toDF(*(f"other_{name}" for name in cells.columns))
    in_tile = (col("tile_across") == to_tile(other_x)) & (
        col("tile_up") == to_tile(other_y)
    )
    is_near = other_x.between(cell_x, cell_x + 2) & other_y.between(
        cell_y - 2, cell_y + 2
    )
    is_ordered = (other_x > cell_x) | (other_y > cell_y)
    id_cols = _cell_id("across", "up").alias("node"), _cell_id(
        "other_across", "other_up"
    ).alias("neighbour")
    return replicated.join(other_cells, in_tile & is_near & is_ordered).select(
        *id_cols, "size", "rim", "other_size", "other_rim"
    )


def _find_cell_edges(
    vertices: DataFrame, cells: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``node, neighbour`` edges between cells that have vertices within the tolerance of each other."""
    tolerance_sq = f"{float(tolerance) ** 2!r}d"

    def any_within_tolerance(left: str, right: str) -> str:
        return f"exists({left}, a -> exists({right}, b -> pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= {tolerance_sq}))"

    gap_x = "greatest(other_rim[0].x - rim[1].x, rim[0].x - other_rim[1].x, 0)"
    gap_y = "greatest(other_rim[2].y - rim[3].y, rim[2].y - other_rim[3].y, 0)"
    pairs = _neighbouring_cell_pairs(cells).filter(
        f"pow({gap_x}, 2) + pow({gap_y}, 2) <= {tolerance_sq}"
    )
    pairs = materialise(
        pairs.withColumn("sure", expr(any_within_tolerance("rim", "other_rim"))).drop(
            "rim", "other_rim"
        )
    )
    confirmed_edges = pairs.filter("sure").select("node", "neighbour")
    # If both cells have at most two vertices, all of them are extremes and have already been compared.
    unresolved_pairs = pairs.filter("not sure and greatest(size, other_size) > 2")
    if unresolved_pairs.isEmpty():
        return confirmed_edges

    def count_blocks(size_col: str) -> Column:
        return ceil(col(size_col) / _VERTICES_PER_BLOCK)

    unresolved_cells = (
        unresolved_pairs.select("node", "size")
        .union(unresolved_pairs.select("neighbour", "other_size"))
        .distinct()
    )
    block_id = pmod(xxhash64("x", "y"), count_blocks("size")).alias("block")
    blocks = lookup_join(vertices, unresolved_cells, ["node"], "inner").groupBy(
        "node", block_id
    )
    blocks = materialise(blocks.agg(collect_list(struct("x", "y")).alias("members")))
    block_pairs = (
        unresolved_pairs.withColumn(
            "block", explode(sequence(lit(0), count_blocks("size") - 1))
        )
        .join(blocks, ["node", "block"])
        .withColumn(
            "other_block", explode(sequence(lit(0), count_blocks("other_size") - 1))
        )
        .join(
            blocks.toDF("neighbour", "other_block", "other_members"),
            ["neighbour", "other_block"],
        )
    )
    return confirmed_edges.union(
        block_pairs.filter(any_within_tolerance("members", "other_members"))
        .select("node", "neighbour")
        .distinct()
    )


def _explode_points(shapes: DataFrame) -> DataFrame:
    """Explode geometries into ``x, y`` rows, indexed by polygon (``piece``), ``ring`` and position (``place``)."""
    polygon_df = shapes.select(
        "node", "shape.type", posexplode(polygons(col("shape"))).alias("piece", "rings")
    )
    rings = polygon_df.select("*", posexplode("rings").alias("ring", "points")).drop(
        "rings"
    )
    points = rings.select("*", posexplode("points").alias("place", "point")).drop(
        "points"
    )
    return (
        points.withColumns({"x": get("point", 0), "y": get("point", 1)})
        .drop("point")
        .dropna(subset=["x", "y"])
    )


def _to_geojson(snapped: DataFrame) -> DataFrame:
    """Build the GeoJSON ``text`` of each ``node`` from ``_explode_points`` rows with a snapped position ``to``."""

    def collect_ordered(index_col: str, part: Column) -> Column:
        return sort_array(collect_list(struct(index_col, part.alias("part"))))[
            "part"
        ].alias("parts")

    parts = col("parts")
    closed_ring = when(parts[0] == element_at(parts, -1), parts).otherwise(
        concat(parts, F.slice(parts, 1, 1))
    )
    rings = snapped.groupBy("node", "type", "piece", "ring").agg(
        collect_ordered("place", array("to.x", "to.y"))
    )
    polygon_df = rings.groupBy("node", "type", "piece").agg(
        collect_ordered("ring", closed_ring)
    )
    shapes = polygon_df.groupBy("node", "type").agg(collect_ordered("piece", parts))
    polygon_json, multipolygon_json = (
        to_json(struct("type", coords.alias("coordinates")))
        for coords in (parts[0], parts)
    )
    geojson = when(col("type") == "Polygon", polygon_json).otherwise(multipolygon_json)
    return shapes.select(
        "node", regexp_replace(geojson, r"\.0(?=[,\]])", "").alias("text")
    )
