"""Weighted k-means steps with fixed tie-breaks, for a handful of centres.

Each step is one aggregate over the points that returns a row per centre.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shopstrata.functions.sql import number
from shopstrata.operators.frames import derive, summarize

Centroid = tuple[float, ...]


class Cluster(NamedTuple):
    """Where a centre has moved to, and the points that drew it there."""

    centre: Centroid
    points: int
    weight: int


def assign_clusters(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Centroid]
) -> DataFrame:
    """Add ``cluster``, the nearest centre counted from 1, and ``gap``, its squared distance.

    A tie goes to the lowest number. The centres travel in one array, so that moving them does not
    change the generated code.
    """
    values = ", ".join(number(value) for centre in centres for value in centre)
    gaps = ", ".join(
        " + ".join(
            f"pow({axis} - _centres[{index * len(axes) + offset}], 2)"
            for offset, axis in enumerate(axes)
        )
        for index in range(len(centres))
    )
    with_centres = points.selectExpr(
        "*", f"explode(array(array({values}))) AS _centres"
    )
    with_gaps = derive(with_centres, _gaps=f"array({gaps})")
    nearest = derive(
        with_gaps,
        cluster="int(array_position(_gaps, array_min(_gaps)))",
        gap="array_min(_gaps)",
    )
    return nearest.drop("_centres", "_gaps")


def update_centroids(
    points: DataFrame, axes: Sequence[str], weight: str, centres: Sequence[Centroid]
) -> list[Cluster]:
    """One step of Lloyd's algorithm. A centre without points stays where it is."""
    # The mean of equal values is taken as that value, so that rounding cannot break a tie.
    means = ", ".join(
        f"IF(min({axis}) = max({axis}), min({axis}), sum({axis} * {weight}) / sum({weight}))"
        for axis in axes
    )
    moved = summarize(
        assign_clusters(points, axes, centres),
        ["cluster"],
        centre=f"array({means})",
        points="count(*)",
        weight=f"sum({weight})",
    )
    found = {
        row.cluster: Cluster(tuple(row.centre), row.points, row.weight)
        for row in moved.collect()
    }
    return [
        found.get(cluster, Cluster(centre, 0, 0))
        for cluster, centre in enumerate(centres, 1)
    ]


def reseed_empty_clusters(
    points: DataFrame, axes: Sequence[str], centres: Sequence[Centroid], count: int
) -> list[Centroid]:
    """``count`` centres that all have points, or fewer if there are fewer distinct points.

    Centres without points are dropped, and the point farthest from its centre becomes a new one.
    """
    while True:
        farthest = f"max(struct(gap, array({', '.join(axes)}) AS place))"
        used = summarize(
            assign_clusters(points, axes, centres), ["cluster"], farthest=farthest
        ).collect()
        centres = [
            centres[cluster - 1] for cluster in sorted(row.cluster for row in used)
        ]
        gap, place = max(row.farthest for row in used)
        if len(centres) >= count or gap == 0:
            return centres
        centres.append(tuple(place))
