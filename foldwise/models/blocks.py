"""Apply a function to each block of points, cogrouped with the fit tasks that use that block."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import arrow_schema, to_matrix, shipped, spark_schema
from foldwise.models.training import FIT_KEYS, SPLIT_KEYS
from foldwise.operators.folds import MAX_INNER_FOLDS
from foldwise.session import get_shuffle_partitions

BLOCK_KEYS = [*SPLIT_KEYS, "block"]
SPLIT_SCHEMA = "dataset string, fold int, part int"
FIT_KEY_SCHEMA = f"{SPLIT_SCHEMA}, model string, candidate_no int"
# A node's path encodes the branches taken from the root: '0' for at or below the threshold, '1' for above.
# ``asked`` lists the features tested along that path.
NODE_SCHEMA = "path string, asked array<int>, answer_no int, threshold double, n_rows bigint, weights array<double>"

# The partial result of one fit on one block of points. Apart from the confusion counts, result fields are
# populated only for fits with ``keep`` set, and each model type populates only those that apply to it.
PARTIAL_RESULT_SCHEMA = f"""
    {FIT_KEY_SCHEMA},
    confusion array<struct<label: int, prediction: int, n_rows: bigint>>,
    converged boolean,
    patterns array<bigint>, predictions array<int>,
    coefs array<array<double>>, intercepts array<double>, objectives array<double>,
    gamma double, landmarks array<array<double>>,
    offset_patterns array<bigint>, offsets array<array<double>>,
    nodes array<struct<{NODE_SCHEMA}>>
"""


class Block:
    """A block of points as NumPy arrays with one row per pattern: ``features`` and per-class ``train`` counts.

    ``stats`` cover the whole split, so scaling and class weights are consistent across its blocks.
    """

    def __init__(self, points: pa.Table, stats: dict):
        self.points = points
        self.stats = stats
        self.classes = np.array(stats["classes"], dtype=np.int32)
        self.class_weights = stats["class_weights"]
        self.patterns, first_indices, self.owner = np.unique(
            points["pattern"].to_numpy(), return_index=True, return_inverse=True
        )
        self.features = to_matrix(points["features"], len(stats["means"]))[
            first_indices
        ]
        self.labels = points["label"].fill_null(0).to_numpy()

        n_train = points["n_train"].to_numpy()
        self._n_test = points["n_test"].to_numpy()
        train_mask = n_train > 0
        test_mask = self._n_test > 0
        self.train = np.zeros((len(self.patterns), len(self.classes)))
        self.train[
            self.owner[train_mask],
            np.searchsorted(self.classes, self.labels[train_mask]),
        ] = n_train[train_mask]
        self.tested = np.unique(self.owner[test_mask])
        self._scored = test_mask & points["label"].is_valid().to_numpy()

    @cached_property
    def scaled(self) -> np.ndarray:
        """The features standardized with the split's means and scales."""
        return (self.features - self.stats["means"]) / self.stats["scales"]

    def piece(self, task: dict, class_indices: np.ndarray) -> dict:
        """Build a fit's partial result from the predicted class index of each pattern."""
        labels, label_indices = np.unique(
            self.labels[self._scored], return_inverse=True
        )
        counts = np.zeros((len(labels), len(self.classes)), dtype=np.int64)
        np.add.at(
            counts,
            (label_indices, class_indices[self.owner[self._scored]]),
            self._n_test[self._scored],
        )
        result = {key: task[key] for key in FIT_KEYS}
        result["confusion"] = [
            (labels[i], self.classes[j], counts[i, j]) for i, j in np.argwhere(counts)
        ]
        if task["keep"]:
            result |= {
                "patterns": self.patterns[self.tested],
                "predictions": self.classes[class_indices[self.tested]],
            }
        return result


BlockFunction = Callable[[Block, list[dict]], Iterable[dict]]


def _parse_tasks(tasks: pa.Table) -> list[dict]:
    """Convert task rows to dicts. Lists of doubles, which can be long, become NumPy arrays."""
    columns = {}
    for field, column in zip(tasks.schema, tasks.columns):
        if pa.types.is_list(field.type) and field.type.value_type == pa.float64():
            columns[field.name] = [
                cell.values.to_numpy() if cell.is_valid else None for cell in column
            ]
        else:
            columns[field.name] = column.to_pylist()
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return [
        task
        | {"params": {pair["param"]: pair["choice"] for pair in task.get("params", ())}}
        for task in rows
    ]


def partition_by_slot(df: DataFrame, keys: Sequence[str] = BLOCK_KEYS) -> DataFrame:
    """Repartition ``df``, which must have ``keys`` and ``n_blocks``, by the ``slot`` assigned to each block.

    Blocks are small but CPU-intensive. Hash partitioning would skew some tasks and adaptive query execution
    would coalesce the rest, so a dataset's blocks, which have equal cost, are assigned round-robin.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    base_slot = F.hash(
        *[key for key in keys if key not in ("fold", "part", "block")]
    ).cast("bigint")
    split_index = F.when(F.col("part") == 0, F.col("fold")).otherwise(
        MAX_INNER_FOLDS * F.col("fold") + F.col("part")
    )
    slot = F.pmod(
        base_slot + split_index.cast("bigint") * F.col("n_blocks") + F.col("block"),
        n_partitions,
    ).cast("int")
    return df.withColumn("slot", slot).repartitionById(n_partitions, "slot")


def map_blocks(
    points: DataFrame,
    tasks: DataFrame,
    block_fn: BlockFunction,
    schema_ddl: str = PARTIAL_RESULT_SCHEMA,
    keys: Sequence[str] = BLOCK_KEYS,
) -> DataFrame:
    """Call ``block_fn`` with each block, even if empty, and its tasks. A task holds a split's stats and ``params``."""
    schema = arrow_schema(schema_ddl)

    @shipped
    def process_block(block_points: pa.Table, block_tasks: pa.Table) -> pa.Table:
        parsed_tasks = _parse_tasks(block_tasks)
        return pa.Table.from_pylist(
            (
                list(block_fn(Block(block_points, parsed_tasks[0]), parsed_tasks))
                if parsed_tasks
                else []
            ),
            schema,
        )

    # Tasks share lineage with the points, and a cogroup needs the columns of its two sides to be distinct.
    task_groups = partition_by_slot(
        explode_blocks(tasks.toDF(*tasks.columns)), keys
    ).groupBy("slot", *keys)
    cogrouped = (
        partition_by_slot(points, keys).groupBy("slot", *keys).cogroup(task_groups)
    )
    return cogrouped.applyInArrow(
        lambda left, right: process_block(left, right), spark_schema(schema_ddl)
    )


def map_single_block_splits(
    points: DataFrame, tasks: DataFrame, block_fn: BlockFunction
) -> DataFrame:
    """Run ``map_blocks`` with each split as a single block. The caller must check that each fits in one Spark task."""
    single_block_columns = {"n_blocks": F.lit(1), "block": F.lit(0)}
    return map_blocks(
        points.withColumns(single_block_columns),
        tasks.withColumns(single_block_columns),
        block_fn,
        keys=SPLIT_KEYS,
    )


def map_small_blocks(
    points: DataFrame, tasks: DataFrame, block_fn: BlockFunction
) -> DataFrame:
    """Like ``map_blocks``, but with one batch row per block, since per-group cogroup overhead outweighs a small fit."""
    schema = arrow_schema(PARTIAL_RESULT_SCHEMA)

    @shipped
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_points, task_table = (
                pa.Table.from_struct_array(column.values) for column in batch.columns
            )
            slices = (
                starmap(slice, pairwise(column.offsets.to_pylist()))
                for column in batch.columns
            )
            all_tasks, results = _parse_tasks(task_table), []
            for point_slice, task_slice in zip(*slices):
                block_tasks = all_tasks[task_slice]
                results += block_fn(
                    Block(all_points[point_slice], block_tasks[0]), block_tasks
                )
            yield pa.RecordBatch.from_pylist(results, schema)

    point_struct = F.struct(*points.drop(*BLOCK_KEYS, "n_blocks").columns)
    task_struct = F.struct(*tasks.columns, "block")
    combined = points.select(
        *BLOCK_KEYS, "n_blocks", point_struct.alias("points")
    ).unionByName(
        explode_blocks(tasks).select(
            *BLOCK_KEYS, "n_blocks", task_struct.alias("tasks")
        ),
        allowMissingColumns=True,
    )
    blocks = (
        partition_by_slot(combined)
        .groupBy("slot", *BLOCK_KEYS)
        .agg(*[F.collect_list(name).alias(name) for name in ("points", "tasks")])
    )
    return (
        blocks.filter(F.size("tasks") > 0)
        .select("points", "tasks")
        .mapInArrow(process_batches, spark_schema(PARTIAL_RESULT_SCHEMA))
    )


def explode_blocks(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``block``, from 0 to ``n_blocks - 1``."""
    return df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
