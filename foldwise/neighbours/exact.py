"""Exact search that skips far cells (after Lu, Shen, Chen and Ooi, 2012).

Points go to the cell of their nearest pivot, and a large cell is cut into several tiles. A query's
own tile bounds how far its neighbours can be. Cells are grouped into regions, and a query is copied
once to each region that has a cell within its reach. There it passes the tiles with a running list of
its nearest rows. How much is skipped depends on the data having clusters; the result does not.
"""

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import arrow_schema, matrix, places
from foldwise.functions.distances import (
    MARGIN,
    Members,
    Neighbours,
    nearest_members,
    squared_distances,
)
from foldwise.functions.numbers import DECIMALS
from foldwise.neighbours.tiles import POINT, Tile, closest, map_tiles, pack, sample
from foldwise.operators.skew import lookup
from foldwise.session import pin, shuffle_width

_MIN_TILE, _MAX_TILE = 256, 8192
_REGION_CELLS = 16
# About the most points, and the most queries, that meet in one task.
_MAX_SIDE = _MAX_TILE * _REGION_CELLS
# Pivots are broadcast. They grow with the table up to this many numbers; after that, cells get more tiles.
_MAX_PIVOT_VALUES = 1 << 24
_LIST_TYPES = "pattern bigint, metric string, neighbours array<struct<distance: double, row_id: bigint, label: int>>"


def exact_neighbours(points: DataFrame, k: int, tile: int | None = None) -> DataFrame:
    """For each asking pattern, its ``k`` nearest rows by Euclidean distance."""
    return closest(
        neighbour_lists(points, k, tile=tile).select("pattern", F.inline("neighbours")),
        k,
    )


def neighbour_lists(
    points: DataFrame,
    k: int,
    keys: Sequence[str] = (),
    metrics: Sequence[str] = ("euclidean",),
    tile: int | None = None,
) -> DataFrame:
    """Per key, asking ``pattern`` and ``metric``, a few lists of ``neighbours`` that include its ``k`` nearest."""
    points, width = points.select(*keys, *POINT), shuffle_width(points.sparkSession)
    sizes = points.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max(F.size("features")).alias("length")
    )
    n_points, n_largest, length = (
        value or 1
        for value in sizes.agg(F.sum("n"), F.max("n"), F.max("length")).first()
    )
    # Every further task costs further copies of the vectors, so their number follows the cores.
    n_tasks = min(width, 4 * points.sparkSession.sparkContext.defaultParallelism)
    tile = tile or min(_MAX_TILE, max(_MIN_TILE, n_points // n_tasks + 1))
    n_pivots = min(-(-n_largest // tile), _MAX_PIVOT_VALUES // length + 1)
    pivots = points.sparkSession.sparkContext.broadcast(
        sample(points, n_pivots, keys)[1]
    )

    @F.arrow_udf("int")
    def nearest_pivot(features: pa.Array) -> pa.Array:
        vectors = matrix(features) - pivots.value[0]
        centres = pivots.value - pivots.value[0]
        chunks = np.array_split(vectors, len(vectors) * len(centres) // (1 << 22) + 1)
        return pa.array(
            np.concatenate(
                [squared_distances(some, centres).argmin(axis=1) for some in chunks]
            ),
            pa.int32(),
        )

    cell, region = [*keys, "cell"], [*keys, "region"]
    placed = points.withColumn(
        "cell", nearest_pivot("features") if n_pivots > 1 else F.lit(0)
    )
    shards = placed.groupBy(*cell).agg(F.ceil(F.count("*") / tile).alias("n_shards"))
    sharded = lookup(placed, shards, cell).withColumn(
        "shard", F.pmod(F.xxhash64("pattern", "cell"), "n_shards")
    )
    types = "region int, cell int, shard bigint, n_shards bigint, content binary, n_visitors array<bigint>"
    homes = pack(sharded, [*cell, "shard", "n_shards"])
    tiles = pin(
        map_tiles(
            homes, keys, types, lambda row: _search_home(row, pivots.value, k, metrics)
        )
    )

    # A region's tiles are cut into layers only to fit a task, and its visitors into slices also to occupy the cluster.
    n_regions = -(-n_pivots // _REGION_CELLS)
    per_slice = min(_MAX_SIDE, max(tile, n_points * n_regions // n_tasks))
    crowds = (
        tiles.select(*keys, F.posexplode("n_visitors").alias("region", "n"))
        .filter("n > 0")
        .groupBy(*region)
    )
    plan = crowds.agg(F.ceil(F.sum("n") / per_slice).alias("n_slices")).join(
        tiles.groupBy(*region).agg(
            F.ceil(F.count("*") * tile / _MAX_SIDE).alias("n_layers")
        ),
        region,
    )
    sent = map_tiles(
        tiles,
        keys,
        "region int, sender bigint, queries binary",
        lambda row: _send(row, pivots.value),
    )
    visitors = lookup(sent, plan, region).withColumn(
        "slice", F.col("sender") % F.col("n_slices")
    )
    visitors = visitors.withColumn(
        "layer", F.explode(F.sequence(F.lit(0), F.col("n_layers") - 1))
    )
    hosts = lookup(tiles.select(*region, "cell", "shard", "content"), plan, region)
    hosts = hosts.withColumn(
        "layer", (F.col("cell") + F.col("shard")) % F.col("n_layers")
    )
    hosts = hosts.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )

    at_home = map_tiles(tiles, keys, _LIST_TYPES, _home_lists)
    schema = arrow_schema(at_home.schema.toDDL())

    def visit(hosting: pa.Table, visiting: pa.Table) -> pa.Table:
        found = []
        for columns in (
            _search_region(hosting, visiting, pivots.value, k)
            if len(hosting) and len(visiting)
            else ()
        ):
            repeated = {
                key: pa.repeat(hosting[key][0], len(columns["pattern"])) for key in keys
            }
            found.append(pa.RecordBatch.from_pydict(repeated | columns, schema))
        return pa.Table.from_batches(found, schema)

    meeting = [*region, "layer", "slice"]
    # Both sides descend from the tiles, and a cogroup needs the columns of its two sides to be distinct.
    hosts, visitors = (
        side.toDF(*side.columns).repartition(2 * width, *meeting).groupBy(*meeting)
        for side in (hosts, visitors)
    )
    return at_home.unionByName(
        hosts.cogroup(visitors).applyInArrow(visit, at_home.schema)
    )


def _borders(queries: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How far at least each query, by row, is from each other pivot's cell: the plane halfway to its own pivot.

    Manhattan distances are never shorter than these Euclidean ones.
    """
    towards = others - own
    lengths = np.linalg.norm(towards, axis=1)
    return lengths * (0.5 - MARGIN) - (queries - own) @ towards.T / np.where(
        lengths > 0, lengths, 1
    )


def _reach(near: Neighbours, n_queries: int, k: int) -> np.ndarray:
    reach = np.full(n_queries, np.inf)
    is_last = places(near.query) == k - 1
    reach[near.query[is_last]] = near.distance[is_last] + MARGIN
    return reach


def _travellers(tile: dict, pivots: np.ndarray) -> Iterator[np.ndarray]:
    """For each region, which queries of a tile may have a neighbour in one of its other tiles."""
    queries = tile["vectors"][tile["asking"]]
    farthest = np.max(list(tile["reach"].values()), axis=0)
    for start in range(0, len(pivots), _REGION_CELLS):
        cells = [
            cell
            for cell in range(start, len(pivots))[:_REGION_CELLS]
            if cell != tile["cell"] or tile["n_shards"] > 1
        ]
        yield (
            _borders(queries, pivots[tile["cell"]], pivots[cells]) <= farthest[:, None]
        ).any(axis=1)


def _search_home(
    row: dict, pivots: np.ndarray, k: int, metrics: Sequence[str]
) -> Iterator[dict]:
    """Pack a tile together with what its queries find in it and how far they must still look."""
    home = Tile(row["points"])
    tile = {name: row[name].as_py() for name in ("cell", "shard", "n_shards")}
    near = {
        metric: home.nearest(home.vectors[home.asking], k, metric) for metric in metrics
    }
    with np.errstate(over="ignore"):
        narrow = home.vectors.astype(np.float32)
    content = tile | {
        "vectors": narrow if (narrow == home.vectors).all() else home.vectors,
        "members": tuple(home.members),
        "asking": home.asking,
        "patterns": home.patterns[home.asking],
        "near": {metric: tuple(found) for metric, found in near.items()},
        "reach": {
            metric: _reach(found, len(home.asking), k) for metric, found in near.items()
        },
    }
    n_visitors = [going.sum() for going in _travellers(content, pivots)]
    packed = {
        "region": tile["cell"] // _REGION_CELLS,
        "content": pickle.dumps(content),
        "n_visitors": n_visitors,
    }
    yield {name: [value] for name, value in (tile | packed).items()}


def _home_lists(row: dict) -> Iterator[dict]:
    tile = pickle.loads(row["content"].as_buffer())
    return (
        _lists(tile["patterns"], metric, Neighbours(*near))
        for metric, near in tile["near"].items()
    )


def _send(row: dict, pivots: np.ndarray) -> Iterator[dict]:
    tile = pickle.loads(row["content"].as_buffer())
    for region, going in enumerate(_travellers(tile, pivots)):
        if going.any():
            columns = {
                "pattern": tile["patterns"],
                "vector": tile["vectors"][tile["asking"]],
                **tile["reach"],
            }
            queries = {name: column[going] for name, column in columns.items()}
            message = pickle.dumps(((tile["cell"], tile["shard"]), queries))
            yield {
                "region": [region],
                "sender": [tile["cell"] + tile["shard"]],
                "queries": [message],
            }


def _search_region(
    hosting: pa.Table, visiting: pa.Table, pivots: np.ndarray, k: int
) -> Iterator[dict]:
    """Lead all visiting queries past the tiles of a region, keeping each one's ``k`` nearest rows so far."""
    tiles = [pickle.loads(content.as_buffer()) for content in hosting["content"]]
    homes, parties = zip(
        *[pickle.loads(message.as_buffer()) for message in visiting["queries"]]
    )
    borders = []
    for home, party in zip(homes, parties):
        own = _borders(
            party["vector"], pivots[home[0]], pivots[[tile["cell"] for tile in tiles]]
        )
        borders.append(
            np.where(
                [(tile["cell"], tile["shard"]) == home for tile in tiles], np.nan, own
            )
        )
    queries = {
        name: np.concatenate([party[name] for party in parties]) for name in parties[0]
    }

    for metric in tiles[0]["reach"]:
        reach, best = queries[metric], None
        for tile, border in zip(tiles, np.concatenate(borders).T):
            going = np.flatnonzero(border <= reach)
            sides = queries["vector"][going].astype(float), tile["vectors"].astype(
                float
            )
            near = nearest_members(
                *sides, Members(*tile["members"]), k, metric, reach[going]
            )
            near = Neighbours(
                *[
                    column[near.distance <= reach[going[near.query]]]
                    for column in (going[near.query], *near[1:])
                ]
            )
            best = _nearest_of_both(best, near, k) if best else near
            reach = np.minimum(reach, _reach(best, len(reach), k))
        yield _lists(queries["pattern"], metric, best)


def _nearest_of_both(one: Neighbours, other: Neighbours, k: int) -> Neighbours:
    both = Neighbours(*map(np.concatenate, zip(one, other)))
    order = np.lexsort((both.row_id, both.distance.round(DECIMALS), both.query))
    return Neighbours(
        *[column[order[places(both.query[order]) < k]] for column in both]
    )


def _lists(patterns: np.ndarray, metric: str, near: Neighbours) -> dict:
    """Found rows as the columns of ``_LIST_TYPES``."""
    queries, starts = np.unique(near.query, return_index=True)
    entries = pa.StructArray.from_arrays(
        [near.distance, near.row_id, near.label], ["distance", "row_id", "label"]
    )
    neighbours = pa.ListArray.from_arrays(
        np.append(starts, len(entries)).astype(np.int32), entries
    )
    return {
        "pattern": patterns[queries],
        "metric": pa.repeat(metric, len(queries)),
        "neighbours": neighbours,
    }
