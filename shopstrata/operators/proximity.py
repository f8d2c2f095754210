"""Exact geospatial nearest-neighbour and radius search without a cross join.

Sites are indexed in a hierarchical grid, where each cell stores the bounding box of its sites.
Each point traverses the grid with one join per level. Cells that can neither contain the nearest
site nor intersect the radius boundary are pruned, and cells entirely within the radius contribute
their total weight without being expanded. The densest cluster of sites determines the grid depth.
"""

import math

from pyspark.sql import DataFrame

from shopstrata.functions.geo import EARTH_RADIUS_KM, great_circle_km, unit_vector
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import materialize

AXES = "xyz"
# Each level splits a cell 4 x 4 by latitude and longitude. The deepest cells are centimetres wide.
MAX_DEPTH = 14
# Pads each distance bound by a few millimetres so that floating-point error never prunes a site.
EPSILON = 1e-9


def _cell_id_expr(level: str | int) -> str:
    """Return a SQL expression for a site's cell ID at ``level``. Level 0 is a single global cell."""
    cells_per_axis = f"shiftleft(1L, 2 * ({level}))"
    return f"floor((site_lat + 90) / 512 * {cells_per_axis}) * {cells_per_axis} + floor((site_lng + 180) / 512 * {cells_per_axis})"


def _build_grid_index(sites: DataFrame) -> DataFrame:
    site_vectors = derive(sites, **unit_vector("site_lat", "site_lng"))
    site_vectors = site_vectors.selectExpr(
        "*", f"explode(sequence(1, {MAX_DEPTH})) AS level"
    )
    return summarize(
        derive(
            site_vectors, cell=_cell_id_expr("level"), parent=_cell_id_expr("level - 1")
        ),
        ["level", "parent", "cell"],
        site_count="count(*)",
        cell_weight="sum(weight)",
        **{
            f"{bound}_{axis}": f"{bound}({axis})"
            for bound in ("min", "max")
            for axis in AXES
        },
    )


def _get_search_levels(grid: DataFrame, leaf_size: int) -> range:
    """Return the grid levels to traverse.

    The range runs from the finest level with at most ``leaf_size`` cells to the first level with at
    most ``leaf_size`` sites per cell.
    """
    level_stats = summarize(
        grid, ["level"], cells="count(*)", fullest="max(site_count)"
    ).collect()
    leaf_level = min(
        (row.level for row in level_stats if row.fullest <= leaf_size),
        default=len(level_stats),
    )
    coarse_levels = (
        row.level
        for row in level_stats
        if row.cells <= leaf_size and row.level <= leaf_level
    )
    return range(max(coarse_levels, default=1), leaf_level + 1)


def _expand_frontier(
    frontier: DataFrame, cells: DataFrame, chord_radius: float
) -> DataFrame:
    """Expand each point's candidate cells into their children and prune them by distance bounds.

    ``within`` is the point's accumulated weight, and ``on_rim`` flags cells on the radius boundary
    whose sites are not yet counted. The cell containing a point's nearest site is never pruned.
    """
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in AXES
    )
    with_bounds = derive(
        lookup_join(frontier, cells, "parent", "inner"),
        near=f"sqrt({min_dist_sq}) - {EPSILON}",
        far=f"sqrt({max_dist_sq}) + {EPSILON}",
    )
    point_window = "OVER (PARTITION BY point)"
    classified = project(
        with_bounds,
        "point",
        "lat",
        "lng",
        *AXES,
        parent="cell",
        within=f"within + sum(IF(on_rim AND far <= {chord_radius}D, cell_weight, 0)) {point_window}",
        on_rim=f"on_rim AND near <= {chord_radius}D AND far > {chord_radius}D",
        may_be_nearest=f"near <= min(far) {point_window}",
    )
    return classified.filter("on_rim OR may_be_nearest")


def find_nearest_and_radius_weight(
    points: DataFrame, sites: DataFrame, radius_km: float, leaf_size: int = 64
) -> DataFrame:
    """Find each point's nearest site at any distance, and the total site weight within ``radius_km``.

    ``points`` has a unique ``point`` with ``lat`` and ``lng``; ``sites`` has ``site``, ``lat``,
    ``lng`` and ``weight``. The result has ``point``, ``nearest_site`` (the smallest on a tie),
    ``nearest_km`` and ``weight_within``. Both ``nearest_*`` columns are null if there are no sites.
    """
    sites = project(sites, "site", "weight", site_lat="lat", site_lng="lng")
    sites = materialize(
        summarize(
            sites, ["site_lat", "site_lng"], site="min(site)", weight="sum(weight)"
        )
    )
    grid = materialize(_build_grid_index(sites))
    levels = _get_search_levels(grid, leaf_size)
    if not levels:
        null_site = f"CAST(NULL AS {sites.schema['site'].dataType.simpleString()})"
        return project(
            points,
            "point",
            nearest_site=null_site,
            nearest_km="double(NULL)",
            weight_within="0L",
        )
    chord_radius = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)

    root_cells = {
        row.parent
        for row in grid.filter(f"level = {levels[0]}").select("parent").collect()
    }
    frontier = derive(
        points.repartition("point"),
        **unit_vector("lat", "lng"),
        parent=f"explode(CAST(array({', '.join(map(str, root_cells))}) AS ARRAY<BIGINT>))",
        within="0L",
        on_rim="true",
    )
    for level in levels:
        frontier = _expand_frontier(
            frontier, grid.filter(f"level = {level}"), chord_radius
        )

    distances = derive(
        lookup_join(
            frontier, derive(sites, parent=_cell_id_expr(levels[-1])), "parent", "inner"
        ),
        km=great_circle_km("lat", "lng", "site_lat", "site_lng"),
    )
    return summarize(
        distances,
        ["point"],
        nearest_site="min(struct(km, site)).site",
        nearest_km="min(km)",
        weight_within=f"max(within) + sum(IF(on_rim AND km <= {radius_km}, weight, 0))",
    )
