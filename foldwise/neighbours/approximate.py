"""Approximate search that measures its own error.

The points are sorted a few times, each time by the side they take of a series of planes halfway
between sampled points (after Bawa, Condie and Ganesan, 2005). Close points tend to sort together, and
each run of consecutive points is searched exactly. A few probes, whose true neighbours take one more
pass, tell whether that is close enough. While it is not, the neighbours of each point are introduced
to each other (Dong, Charikar and Li, 2011). Every step costs time linear in the table.
"""

import logging
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import matrix, small_frame
from foldwise.neighbours.tiles import (
    FOUND_TYPES,
    POINT,
    Tile,
    closest,
    found,
    map_tiles,
    pack,
    sample,
)
from foldwise.operators.skew import lookup, running_totals
from foldwise.session import WorkTable, pin

log = logging.getLogger(__name__)

_MIN_TILE, _MAX_TILE = 256, 4096
_N_PLANES = 32
_N_PROBES = 256
_N_ORDERS = 4
# While refining, a point remembers this many times the wanted neighbours, so that introductions reach further.
_BREADTH = 3


def approximate_neighbours(
    points: DataFrame,
    k: int,
    stretch: float = 1.1,
    share: float = 0.97,
    tile: int | None = None,
) -> DataFrame:
    """For each pattern, ``k`` close rows with their true distances. All points must ask.

    The lists are refined until, for the probes, ``share`` of the rows found are at most ``stretch``
    times as far as the true neighbour of the same rank. If they stop improving first, that is logged.
    """
    points = pin(points.select(*POINT))
    n_points = points.count()
    if not n_points:
        return small_frame(points.sparkSession, [], FOUND_TYPES)
    tile = max(k, tile or min(_MAX_TILE, max(_MIN_TILE, n_points // 32)))
    patterns, vectors = sample(points, 4 * _N_PROBES)
    probes, first = np.unique(patterns[:_N_PROBES], return_index=True)

    def search_probes(row: dict) -> Iterator[dict]:
        yield found(probes, Tile(row["points"]).nearest(vectors[first], k))

    def probe_distances(neighbours: DataFrame) -> np.ndarray:
        rows = closest(
            neighbours.filter(F.col("pattern").isin(probes.tolist())), k
        ).select("pattern", "distance")
        return np.array([row.distance for row in sorted(rows.collect())])

    def improved(tiles: DataFrame, width: int, *known: DataFrame) -> WorkTable:
        met = reduce(
            DataFrame.unionByName,
            known,
            map_tiles(tiles, [], FOUND_TYPES, partial(_search_own, k=width)),
        )
        return WorkTable(closest(met.dropDuplicates(["pattern", "row_id"]), width))

    runs = pin(_sorted_tiles(points, vectors, tile, max(n_points // tile, 1)))
    truth = probe_distances(
        map_tiles(runs.filter(F.col("order") == 0), [], FOUND_TYPES, search_probes)
    )
    best, before = improved(runs, k), np.inf
    while (
        reached := np.mean((distances := probe_distances(best.rows)) <= stretch * truth)
    ) < share:
        if not (distances < before).any():
            log.warning(
                "Neighbour search stalled with %.0f%% of the probes' neighbours close enough",
                100 * reached,
            )
            break
        previous = best
        best = improved(_circles(points, best.rows, k), _BREADTH * k, best.rows)
        before = distances
        previous.discard()
    return closest(best.rows, k)


def _search_own(row: dict, k: int) -> Iterator[dict]:
    own = Tile(row["points"])
    yield found(own.patterns, own.nearest(own.vectors, k))


def _circles(points: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """A tile per point, with those that it lists and those that list it. A popular point hosts several tiles."""
    owners = points.select(
        F.col("pattern").alias("other"), F.explode("first_ids").alias("row_id")
    )
    links = neighbours.join(owners, "row_id").select(
        F.col("pattern").alias("host"), F.col("other").alias("pattern")
    )
    guests = links.union(links.select("pattern", "host")).distinct()
    sizes = guests.groupBy("host").agg(
        F.ceil(F.count("*") / (4 * _BREADTH * k)).alias("n_circles")
    )
    seated = lookup(guests, sizes, ["host"]).withColumn(
        "circle", F.pmod(F.xxhash64("host", "pattern"), "n_circles")
    )
    return pack(seated.join(points, "pattern"), ["host", "circle"])


def _sorted_tiles(
    points: DataFrame, vectors: np.ndarray, tile: int, n_runs: int
) -> DataFrame:
    """For each order, all points in ``n_runs`` runs of ``tile``; the last run takes the rest as well."""
    ends = vectors[
        np.random.default_rng(0).integers(len(vectors), size=(2, _N_ORDERS * _N_PLANES))
    ]
    normals = ends[1] - ends[0]
    offsets = (normals * ends.mean(axis=0)).sum(axis=1)

    @F.arrow_udf("array<bigint>")
    def sides(features: pa.Array) -> pa.Array:
        bits = (matrix(features) @ normals.T > offsets).reshape(
            len(features), _N_ORDERS, _N_PLANES
        )
        return pa.array(list(bits @ (1 << np.arange(_N_PLANES))), pa.list_(pa.int64()))

    # Points on the same side of all planes are shuffled, so that no code is shared by a large group.
    shuffle = F.shiftrightunsigned(F.xxhash64("order", "pattern"), _N_PLANES + 1)
    coded = (
        pin(points.withColumn("sides", sides("features")))
        .select(*POINT, F.posexplode("sides").alias("order", "code"))
        .withColumn("code", F.shiftleft("code", 63 - _N_PLANES) + shuffle)
    )
    placed = running_totals(
        coded, ["order"], "code", {"place": F.lit(1)}, then_by=["pattern", "label"]
    )
    run = F.least(F.floor((F.col("place") - 1) / tile), F.lit(n_runs - 1))
    return pack(placed.withColumn("run", run), ["order", "run"])
