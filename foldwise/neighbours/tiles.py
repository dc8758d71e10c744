"""Points packed into tiles of bounded size.

A task compares one tile with a bounded set of queries and passes on at most ``k`` rows per query,
so pairs of rows are never emitted.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import arrow_schema, flattened, matrix
from foldwise.functions.distances import Members, Neighbours, nearest_members
from foldwise.functions.numbers import in_last_decimals
from foldwise.operators.skew import top_rows
from foldwise.session import shuffle_width

POINT = ("pattern", "label", "features", "first_ids", "asks")
FOUND_TYPES = "pattern bigint, distance double, row_id bigint, label int"


class Tile:
    """The packed points of one tile, as arrays with a row per pattern."""

    def __init__(self, packed: pa.ListScalar):
        points = pa.RecordBatch.from_struct_array(packed.values)
        self.patterns, first, owner = np.unique(
            points["pattern"].to_numpy(), return_index=True, return_inverse=True
        )
        self.vectors = matrix(points["features"])[first]
        point, ids = flattened(points["first_ids"])
        self.members = Members(
            owner[point], ids.to_numpy(), points["label"].fill_null(0).to_numpy()[point]
        )
        self.asking = np.unique(owner[points["asks"].to_numpy(zero_copy_only=False)])

    def nearest(
        self, queries: np.ndarray, k: int, metric: str = "euclidean"
    ) -> Neighbours:
        """Each query's ``k`` nearest rows of this tile."""
        return nearest_members(queries, self.vectors, self.members, k, metric)


def sample(
    points: DataFrame, count: int, keys: Sequence[str] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """The patterns and vectors of a repeatable random sample of at most ``count`` points."""
    drawn = (
        points.orderBy(F.xxhash64("pattern", *keys))
        .limit(count)
        .select("pattern", "features")
        .toArrow()
    )
    return drawn["pattern"].to_numpy(), matrix(
        drawn["features"], -1 if len(drawn) else 0
    )


def pack(points: DataFrame, tile_keys: Sequence[str]) -> DataFrame:
    """A row per tile, with its ``points``. The keys must bound a tile's size."""
    spread = points.repartition(shuffle_width(points.sparkSession), *tile_keys)
    return spread.groupBy(*tile_keys).agg(
        F.collect_list(F.struct(*POINT)).alias("points")
    )


def map_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    types: str,
    work: Callable[[dict], Iterator[dict]],
) -> DataFrame:
    """Apply ``work`` to each row of packed tiles. The columns it yields come back under the row's keys."""
    all_types = ", ".join(
        [*[f"{name} {kind}" for name, kind in tiles.select(*keys).dtypes], types]
    )
    schema = arrow_schema(all_types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                for columns in work(row):
                    length = len(next(iter(columns.values())))
                    repeated = {key: pa.repeat(row[key], length) for key in keys}
                    yield pa.RecordBatch.from_pydict(repeated | columns, schema)

    return tiles.mapInArrow(run, all_types)


def found(patterns: np.ndarray, near: Neighbours) -> dict:
    """The neighbours of the queries ``patterns``, as the columns of ``FOUND_TYPES``."""
    return {
        "pattern": patterns[near.query],
        "distance": near.distance,
        "row_id": near.row_id,
        "label": near.label,
    }


def closest(candidates: DataFrame, k: int, keys: Sequence[str] = ()) -> DataFrame:
    """Each pattern's ``k`` nearest among what the tiles found; the lowest id wins a tie."""
    return top_rows(
        candidates,
        [*keys, "pattern"],
        [in_last_decimals(F.col("distance")), "row_id"],
        k,
    )
