"""Approximate Euclidean silhouette scores for labelled 2D points, without computing pairwise point distances.

Each group is binned on a polar grid around its centroid, with cells that grow with distance from the centroid. A
point's mean distance to a group is at least its distance to the centroid and at least half the group's mean radius, so
cells are always small relative to the distances they approximate. A group's mean silhouette is accurate to within
0.02, and typically within 0.001. No points are sampled out, and the cell count grows logarithmically with group size.

Each cell is compared only with the groups that could be nearest to it. These candidates are found by recursively
subdividing the plane into tiles. Within a tile, the mean distance to a group differs from its value at the tile centre
by at most the tile radius, so any group more than one tile diameter farther than the second nearest can be pruned.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    inline,
    pmod,
    size,
    struct,
    xxhash64,
)

from sigwin.functions.arrow import AXIS_TYPE, signal_udf
from sigwin.operators.ordering import top_n_per_group
from sigwin.runtime import MAX_BROADCAST_ROWS, broadcast_if_small, materialize

SECTORS = 64
SITES_PER_LANE = 100_000

_GROUP = ["column_name", "group_label"]
_TARGET = ["column_name", "target"]
_TILE = ["column_name", "tile"]
# Maximum subdivision depth; each level splits a tile into a 4x4 grid.
_MAX_DEPTH = 10
_CACHED_DISTANCES = 32_768


def compute_group_centroids(points: DataFrame) -> DataFrame:
    """Compute each group's ``n_points``, centroid and ``variance``, summed over both axes."""
    moments = (
        "count(*) AS n_points",
        "avg(x) AS centre_x",
        "avg(y) AS centre_y",
        "var_pop(x) + var_pop(y) AS variance",
    )
    return materialize(points.groupBy(_GROUP).agg(*map(expr, moments)))


def _aggregate_grid_cells(points: DataFrame, centroids: DataFrame) -> DataFrame:
    bin_width = 2 * math.pi / SECTORS
    radial_scale = "sqrt(variance / n_points)"
    ring = expr(
        f"floor(asinh(try_divide(hypot(x - centre_x, y - centre_y), {radial_scale})) / {bin_width}D) AS ring"
    )
    sector = expr(f"floor(atan2(y - centre_y, x - centre_x) / {bin_width}D) AS sector")
    cells = (
        points.join(broadcast_if_small(centroids), _GROUP)
        .groupBy(*_GROUP, "n_points", ring, sector)
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n",
                    "avg(x) AS x",
                    "avg(y) AS y",
                    "(var_pop(x) + var_pop(y)) / 2 AS blur",
                ),
            )
        )
    )
    return materialize(cells)


def _mean_distances(*arrays: np.ndarray) -> np.ndarray:
    """Compute the count-weighted mean distance from each query point to a group's cells.

    The ``blur`` terms correct for the variance of the points within a cell.
    """
    *query_arrays, cell_x, cell_y, cell_blur, counts = arrays
    means = []
    n_chunks = len(query_arrays[0]) * len(counts) // _CACHED_DISTANCES + 1
    for x, y, blur in np.array_split(
        np.array(query_arrays)[..., None], n_chunks, axis=1
    ):
        squared_distances = (
            np.square(x - cell_x) + np.square(y - cell_y) + blur + cell_blur
        )
        means.append(np.sqrt(squared_distances) @ (counts / counts.sum()))
    return np.concatenate(means)


def _beside_targets(visits: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each row of ``visits`` to the ``cells`` of its target group, avoiding skew on frequent targets.

    Uses a broadcast join if there are few cells. Otherwise the join key is salted with ``lane``, and each target is
    replicated once per ``SITES_PER_LANE`` query points compared with it.
    """
    cell_list = collect_list(struct("x", "y", "blur", "n")).alias("cells")
    targets = cells.groupBy("column_name", col("group_label").alias("target")).agg(
        cell_list
    )
    n_partitions = cells.sparkSession.sparkContext.defaultParallelism
    row_hash = xxhash64("target", col("sites")[0])
    if cells.count() <= MAX_BROADCAST_ROWS:
        return visits.repartition(n_partitions, row_hash).join(
            broadcast(targets), _TARGET
        )
    salt_counts = materialize(
        visits.groupBy(_TARGET).agg(
            ceil(F.sum(size("sites")) / SITES_PER_LANE).alias("lane")
        )
    )
    salt_lookup = broadcast_if_small(salt_counts)
    salted = (
        visits.join(salt_lookup, _TARGET)
        .withColumn("lane", pmod(row_hash, "lane"))
        .repartition(n_partitions, *_TARGET, "lane")
    )
    replicated = targets.join(salt_lookup, _TARGET).withColumn(
        "lane", expr("explode(sequence(0, lane - 1))")
    )
    return salted.join(replicated.hint("merge"), [*_TARGET, "lane"])


def _measure(visits: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per query point in ``sites``, with its mean ``distance`` to the points of the ``target`` group."""
    udf_args = [
        f"{side}.{field}" for side in ("sites", "cells") for field in ("x", "y", "blur")
    ]
    distances = signal_udf(_mean_distances, AXIS_TYPE)(*udf_args, "cells.n")
    with_distances = _beside_targets(visits, cells).withColumn("distance", distances)
    other_columns = [name for name in visits.columns if name != "sites"]
    return with_distances.select(
        *other_columns, inline(arrays_zip("sites", "distance"))
    ).select(*other_columns, "sites.*", "distance")


def _tile_id(depth: int) -> Column:
    """Compute a cell's tile ID at ``depth`` from ``across`` and ``down``, its coordinates scaled to [0, 1)."""
    return floor(col("across") * 4**depth) * 4**depth + floor(col("down") * 4**depth)


def _refine_candidates(
    candidates: DataFrame, cells: DataFrame, depth: int
) -> DataFrame:
    """Split each tile into its subtiles at ``depth`` and prune the candidate target groups of each subtile."""
    extents = (
        "(min(x) + max(x)) / 2 AS x",
        "(min(y) + max(y)) / 2 AS y",
        "min(blur) AS blur",
        "hypot(hypot(max(x) - min(x), max(y) - min(y)) / 2, sqrt(max(blur)) - sqrt(min(blur))) AS radius",
        "count(*) AS n_cells",
    )
    subtiles = cells.groupBy(
        "column_name", _tile_id(depth - 1).alias("tile"), _tile_id(depth).alias("part")
    )
    query_points = collect_list(
        struct("part", "x", "y", "blur", "radius", "n_cells")
    ).alias("sites")
    queries = (
        subtiles.agg(*map(expr, extents))
        .groupBy(_TILE)
        .agg(query_points)
        .join(candidates.drop("n_cells"), _TILE)
    )
    distances = materialize(
        _measure(queries.drop("tile"), cells).withColumnRenamed("part", "tile")
    )
    # The nearest group may be the cell's own, so base the pruning threshold on the second nearest.
    thresholds = (
        top_n_per_group(distances, _TILE, ["distance"], 2)
        .groupBy(_TILE)
        .agg(F.max("distance").alias("bar"))
    )
    refined = distances.join(broadcast_if_small(materialize(thresholds)), _TILE).filter(
        "distance <= bar + 2 * radius"
    )
    return refined.select(*_TILE, "target", "n_cells")


def _find_candidate_groups(
    cells: DataFrame, centroids: DataFrame, candidates_per_cell: float
) -> tuple[DataFrame, DataFrame]:
    """Return the cells with their ``tile``, and the candidate nearest groups of each tile.

    Tiles are subdivided until a cell has at most ``candidates_per_cell`` candidates on average, up to ``_MAX_DEPTH``.
    """
    candidates = centroids.selectExpr(
        "column_name", "0L AS tile", "group_label AS target", "1 AS n_cells"
    )
    bounds = [
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xy"
        for agg in ("min", "max")
    ]
    scaled_x, scaled_y = (
        expr(
            f"nvl(try_divide({axis} - min_{axis}, max_{axis} - min_{axis}), 0) * 0.999999D"
        )
        for axis in "xy"
    )
    scaled_cells = cells.join(
        broadcast(cells.groupBy("column_name").agg(*bounds)), "column_name"
    )
    scaled_cells = scaled_cells.withColumns({"across": scaled_x, "down": scaled_y})
    depth = 0
    while depth < _MAX_DEPTH and candidates_per_cell < math.inf:
        candidate_counts = candidates.groupBy(*_TILE, "n_cells").count()
        if (
            candidate_counts.selectExpr("sum(count * n_cells) / sum(n_cells)").first()[
                0
            ]
            or 0
        ) <= candidates_per_cell:
            break
        depth += 1
        candidates = _refine_candidates(candidates, scaled_cells, depth)
    return (
        scaled_cells.withColumn("tile", _tile_id(depth))
        if depth
        else cells.selectExpr("*", "0L AS tile")
    ), candidates


def compute_silhouette_scores(
    points: DataFrame,
    centroids: DataFrame | None = None,
    candidates_per_cell: float = 32,
) -> DataFrame:
    """Compute ``n_points`` and the mean ``silhouette`` of each ``group_label`` within its ``column_name``.

    ``points`` must have ``column_name``, ``group_label``, ``x`` and ``y``, with few distinct ``column_name`` values.
    The silhouette is null for a column with only one group. Pass ``centroids`` to reuse the output of
    :func:`compute_group_centroids`. ``candidates_per_cell`` controls candidate pruning and does not affect the results;
    pass infinity to skip pruning when there are few groups.
    """
    centroids = compute_group_centroids(points) if centroids is None else centroids
    cells = _aggregate_grid_cells(points, centroids)
    tiled_cells, candidates = _find_candidate_groups(
        cells, centroids, candidates_per_cell
    )
    query_points = collect_list(struct("ring", "sector", "n", "x", "y", "blur")).alias(
        "sites"
    )
    packed = tiled_cells.groupBy(*_TILE, "group_label", "n_points").agg(query_points)
    inter_group_queries = packed.join(candidates.drop("n_cells"), _TILE).filter(
        "target != group_label"
    )
    queries = inter_group_queries.unionByName(
        packed.withColumn("target", col("group_label"))
    )
    distances = (
        _measure(queries, cells)
        .groupBy(*_GROUP, "n_points", "ring", "sector", "n", "x", "y")
        .agg(
            expr(
                "min(distance) FILTER (WHERE target = group_label) * n_points / greatest(n_points - 1, 1) AS own"
            ),
            expr("min(distance) FILTER (WHERE target != group_label) AS nearest"),
        )
    )
    # Treat distances within the floating-point error of the coordinates as zero.
    silhouette_sql = """CASE
        WHEN nearest IS NULL THEN NULL
        WHEN n_points = 1 OR greatest(own, nearest) <= 1e-12 * hypot(x, y) THEN 0
        ELSE (nearest - own) / greatest(own, nearest) END"""
    return distances.groupBy(*_GROUP, "n_points").agg(
        expr(f"sum(n * {silhouette_sql}) / sum(n) AS silhouette")
    )
