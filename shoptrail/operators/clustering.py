"""k-means clustering for low-dimensional points.

A single k-means run often converges to a poor local optimum, and each MLlib restart costs tens of passes over the
data. This implementation aggregates rows into weighted distinct points and shares each pass across restarts, for
both greedy k-means++ sampling and Lloyd iterations. Both phases account for every row, and only centres are
collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    ln,
    min_by,
    posexplode,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.workspace import cached

_RESTARTS = 6
_CANDIDATES_PER_CENTRE = 4
_SHARED_STEPS = 3
_CONVERGENCE_TOLERANCE = 0.01

Centres = list[list[float]]


class _VectorSpace:
    """Builds column expressions over the ``_point`` array and an array of at most ``count`` centres."""

    def __init__(self, n_dims: int, count: int):
        self._axes = range(n_dims)
        self._count = count

    def _distances(self, centres_col: str) -> list[str]:
        """Return SQL expressions for the squared distance to each centre (null for missing centres)."""
        diffs = [
            [f"(_point[{a}] - get({centres_col}, {c})[{a}])" for a in self._axes]
            for c in range(self._count)
        ]
        return [
            " + ".join(f"pow({diff}, 2)" for diff in centre_diffs)
            for centre_diffs in diffs
        ]

    def distance(self, centres_col: str) -> Column:
        return expr(f"array_min(array({', '.join(self._distances(centres_col))}))")

    def nearest(self, centres_col: str) -> Column:
        candidates = (
            f"(coalesce({d}, double('inf')), {c})"
            for c, d in enumerate(self._distances(centres_col))
        )
        return expr(
            f"if(size({centres_col}) > 0, array_min(array({', '.join(candidates)})).col2, NULL)"
        )

    def point_of_least(self, column: str) -> Column:
        """Return the point that minimises ``column``.

        Aggregates each dimension separately, because aggregating arrays would force a sort-based aggregation.
        """
        point = array(*(min_by(col("_point")[axis], column) for axis in self._axes))
        return when(F.count(column) > 0, point)

    def mean(self) -> Column:
        """Return the weighted mean. Decimal sums are independent of row order, keeping seeded runs reproducible."""
        sums = (
            f"sum(cast(_point[{axis}] * weight AS decimal(28,9)))"
            for axis in self._axes
        )
        return array(*(expr(f"double({total}) / sum(weight)") for total in sums))


def _centres_literal(*restarts: Centres) -> Column:
    return from_json(lit(json.dumps(restarts)), "array<array<array<double>>>")


def _explode_restarts(points: DataFrame, restarts: list[Centres]) -> DataFrame:
    return points.select(
        "*", posexplode(_centres_literal(*restarts)).alias("restart", "centres")
    )


def _add_sampled_centre(
    points: DataFrame, space: _VectorSpace, restarts: list[Centres], seed: int
) -> list[Centres]:
    """Add a centre to each restart, sampled in proportion to weighted squared distance.

    Each point draws an exponential waiting time with that distance as its rate, and the minimum is selected.
    """
    point_hash = xxhash64(lit(seed), "restart", size("centres"), "_point")
    exp_variate = -ln((shiftrightunsigned(point_hash, 11) + 1) / 2.0**53)
    rate = col("weight") * coalesce(space.distance("centres"), lit(1.0))
    candidates = _explode_restarts(points, restarts).withColumn(
        "wait", try_divide(exp_variate, rate)
    )
    sampled = dict(
        candidates.groupBy("restart").agg(space.point_of_least("wait")).collect()
    )
    return [
        [*centres, sampled[i]] if sampled.get(i) else centres
        for i, centres in enumerate(restarts)
    ]


def _lloyd_step(
    points: DataFrame, space: _VectorSpace, restarts: list[Centres]
) -> list[tuple[float, Centres]]:
    """Return each restart's cost and cluster means. The cost omits a constant term shared by all restarts."""
    clusters = _explode_restarts(points, restarts).groupBy(
        "restart", space.nearest("centres")
    )
    costs = [0.0] * len(restarts)
    means = [[] for _ in restarts]
    for restart, _, weight, mean in sorted(
        clusters.agg(F.sum("weight"), space.mean()).collect()
    ):
        costs[restart] -= weight * math.sumprod(mean, mean)
        means[restart].append(mean)
    return list(zip(costs, means))


def _init_centres(
    points: DataFrame, space: _VectorSpace, count: int, seed: int
) -> Centres:
    """Initialise centres with greedy k-means++, starting from the global mean.

    Each round samples several candidates and adds the one with the lowest cost after a Lloyd iteration.
    """
    restarts = [means for _, means in _lloyd_step(points, space, [[]])] * _RESTARTS
    for _ in range(count - 1):
        trials = _add_sampled_centre(
            points,
            space,
            [centres for centres in restarts for _ in range(_CANDIDATES_PER_CENTRE)],
            seed,
        )
        restarts = [
            min(scored)[1]
            for scored in batched(
                _lloyd_step(points, space, trials), _CANDIDATES_PER_CENTRE
            )
        ]
    for _ in range(_SHARED_STEPS):
        restarts = [means for _, means in sorted(_lloyd_step(points, space, restarts))]
    return sorted(restarts[0], key=sum)


def _reassign_points(
    points: DataFrame, space: _VectorSpace, old_centres: Centres, new_centres: Centres
) -> list[Row]:
    """Return each new cluster's ``size``, its ``mean`` and the weight reassigned to it (``moved``)."""
    with_centres = points.withColumns(
        {
            "old": _centres_literal(old_centres)[0],
            "new": _centres_literal(new_centres)[0],
        }
    )
    is_unchanged = space.nearest("old").eqNullSafe(space.nearest("new"))
    clusters = with_centres.groupBy(space.nearest("new")).agg(
        F.sum("weight").alias("size"),
        F.sum(when(is_unchanged, 0).otherwise(col("weight"))).alias("moved"),
        space.mean().alias("mean"),
    )
    return sorted(clusters.collect())


def with_clusters(
    df: DataFrame, features: Sequence[Column], count: int, seed: int
) -> DataFrame:
    """Add a ``cluster`` column in ``[0, count)``, with clusters numbered by the sum of their centre's coordinates.

    At least 99% of rows end up closest to the mean of their assigned cluster. ``df`` is read twice.
    """
    space = _VectorSpace(len(features), count)
    with_point = df.withColumn("_point", array(*features))
    with cached(
        with_point.groupBy("_point").agg(F.count("*").alias("weight"))
    ) as points:
        centres, means = [], _init_centres(points, space, count, seed)
        while True:
            clusters = _reassign_points(points, space, centres, means)
            if sum(row.moved for row in clusters) <= _CONVERGENCE_TOLERANCE * sum(
                row.size for row in clusters
            ):
                break
            centres, means = means, [row.mean for row in clusters]
    with_centres = with_point.withColumn("_centres", _centres_literal(centres)[0])
    return with_centres.withColumn("cluster", space.nearest("_centres")).drop(
        "_point", "_centres"
    )
