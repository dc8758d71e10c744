"""Distributed Newton-type solver that trains many models at once by aggregating per-block partial sums.

The blocks are cached once. In each pass the current iterates, which are model-sized, are sent to the
Spark tasks that hold the blocks. Each task pre-aggregates the objectives, gradients and Hessians of its
blocks; these are then summed per candidate and class pair to solve for the next step. A pass therefore
sends at most one Hessian per task and problem, regardless of the number of blocks, and keeps no per-point
state. All folds and parameter settings share the passes, so the pass count follows the iteration count.

As in a join, the iterates are broadcast if their estimated size is small and shuffled otherwise.
A split's blocks can also be the small side, when a few copies of them are smaller than the Hessians of one
pass. The split is then *gathered*: its problems are sharded across tasks that each hold a full copy, and no
partial sums are shuffled. If many splits have a single block, each is solved by the task that first holds it.
Every strategy uses the same blocks and the same order of operations, so the models are identical.
"""

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import (
    arrow_schema,
    group_reducer,
    shipped,
    spark_schema,
)
from foldwise.models.blocks import (
    PARTIAL_RESULT_SCHEMA,
    Block,
    map_blocks,
    map_small_blocks,
)
from foldwise.models.training import SPLIT_KEYS, TrainingData
from foldwise.session import pin, get_shuffle_partitions

# Maximum bytes of iterates and partial sums that one pass may broadcast and collect.
BROADCAST_BYTES = 32 << 20
# Gathered blocks are sent once rather than in every pass, so a split may be this multiple of the broadcast limit.
_GATHERED_BROADCASTS = 4
# Maximum bytes of derived matrices that a task caches between passes over gathered blocks.
_MAX_CACHED_BYTES = 192 << 20
# Problems vary widely in cost, so each core gets several shards to balance the load.
_SHARES_PER_CORE = 6
_ROWS_PER_BATCH = 64
_CODEC = "zstd"
# Shuffled passes run as stages of one job. After this many, iterates are checkpointed and finished fits set aside.
_PASSES_PER_JOB = 5
_JITTER = 1e-12
# Early stopping: a problem ends unconverged if its objective has not fallen by this fraction in this many passes.
_PROGRESS, _PATIENCE = 1e-7, 40
_INITIAL_STATE = {"passes": 0, "converged": False, "lowest": np.inf, "progressed_at": 0}
# An iterate routed to a ``lane``: the blocks of a split that share a slot (partition). Lanes have consecutive slots.
_ITERATE_SCHEMA = """slot int, split string, lane int, n_blocks int,
    candidate_no int, problem int, iterate binary, done boolean"""
_PARTIAL_SUMS_SCHEMA = f"{_ITERATE_SCHEMA}, sums binary"
_LANE_KEYS = ["slot", "split"]
_PROBLEM_KEYS = ["split", "candidate_no", "problem"]


def with_ones(features: np.ndarray) -> np.ndarray:
    """Append a column of ones for the intercept."""
    return np.column_stack([features, np.ones(len(features))])


def loss_weight(task: dict) -> float:
    """Return the validated parameter ``C``, the weight of the loss relative to the penalty."""
    weight = float(task["params"].get("C", 1))
    if not 0 < weight < np.inf:
        raise ValueError(f"C must be a positive number, not {weight}")
    return weight


def _lower_triangle_mask(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool)


def pack_derivatives(
    values: Iterable[float], gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack values, gradient and the symmetric Hessian's lower triangle into one array for summing over blocks."""
    return np.concatenate(
        [values, gradient, hessian[_lower_triangle_mask(len(hessian))]]
    )


def newton_step(totals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the values, Newton step and Newton decrement from summed ``pack_derivatives`` arrays."""
    n_lower = size * (size + 1) // 2
    values = totals[: -n_lower - size]
    gradient = totals[-n_lower - size : -n_lower]
    lower = totals[-n_lower:]
    if not np.isfinite(totals[len(values) :]).all():
        raise FloatingPointError("A fit failed: its derivatives are not finite.")
    hessian = np.empty((size, size))
    lower_mask = _lower_triangle_mask(size)
    hessian[lower_mask] = hessian.T[lower_mask] = lower
    # With very many rows the penalty is negligible relative to the sums; jitter keeps the Hessian invertible.
    hessian.flat[:: size + 1] += _JITTER * (1 + hessian.diagonal())
    step = -np.linalg.solve(hessian, gradient)
    return values, step, -gradient @ step


class Objective(ABC):
    """One block's contribution to a set of convex problems: one problem per task, or per task and class pair.

    An *iterate* is a namespace of plain values that includes the latest ``objective`` and a ``converged`` flag.
    """

    def __init__(self, block: Block, prepared: object):
        self.block, self.prepared = block, prepared

    @staticmethod
    def prepare(block: Block, todo: list[dict]) -> object:
        """Precompute any data that should be cached with the block."""

    @abstractmethod
    def starts(self, task: dict) -> list[dict]:
        """Return the initial iterate fields for each of a task's problems."""

    @abstractmethod
    def sums(self, task: dict, problem: int, iterate: SimpleNamespace) -> np.ndarray:
        """Return the block's partial sums at an iterate, packed by ``pack_derivatives``. Block 0 adds the penalty."""

    def trim(self, max_bytes: int) -> int:
        """Evict the data cached by ``sums`` if it exceeds ``max_bytes``, and return the bytes still cached."""
        return 0

    @staticmethod
    def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Merge the ``sums`` of two blocks."""
        return one + other

    @staticmethod
    @abstractmethod
    def advance(iterate: SimpleNamespace, totals: np.ndarray) -> None:
        """Update the iterate in place, or mark it as converged, given the sums over all blocks."""

    @abstractmethod
    def report(self, task: dict, solutions: list[SimpleNamespace]) -> dict:
        """Return the block's partial result for a task."""


# Iterator over a lane's blocks, each paired with its tasks keyed by candidate number.
_Lane = Iterator[tuple[Objective, dict[int, dict]]]


def fit_all(data: TrainingData, tasks: DataFrame, kind: type[Objective]) -> DataFrame:
    """Minimise an objective of type ``kind`` for each task and return the per-block partial results."""
    n_slots = get_shuffle_partitions(tasks.sparkSession)
    step = partial(_advance_iterate, kind, data.options.max_iterations)
    step_if_complete = partial(_step_if_complete, step)
    points = data.blocks()
    results = []
    is_single_block = F.col("n_blocks") == 1
    if data.n_split_classes >= _share_count(tasks) and data.stats.filter(
        is_single_block
    ).count() >= _share_count(tasks):
        solve_locally = partial(_solve_single_block, kind, step)
        results.append(
            map_small_blocks(
                points.filter(is_single_block),
                tasks.filter(is_single_block),
                solve_locally,
            )
        )
        points = points.filter(~is_single_block)
        tasks = tasks.filter(~is_single_block)
    packed_blocks = pin(_serialize_blocks(points, tasks, kind, n_slots))
    merge_sums = partial(_merge_partial_sums, kind.merge, step_if_complete, n_slots)
    steps = _SolverSteps(
        contribute=_make_lane_task(
            kind, partial(_compute_lane_sums, step_if_complete), _PARTIAL_SUMS_SCHEMA
        ),
        add_up=merge_sums,
        minimise=_make_gathered_task(kind, partial(_minimise, step, n_slots)),
        report=_make_lane_task(kind, _report_results, PARTIAL_RESULT_SCHEMA),
    )
    plan = _routes(packed_blocks)
    if plan.n_gathered:
        results.append(
            pin(
                _solve_gathered(
                    packed_blocks.filter(plan.is_gathered), plan.n_gathered, steps
                )
            )
        )
    if plan.n_spread or not results:
        distributed_df = packed_blocks.filter(~plan.is_gathered)
        initial_df = distributed_df.select(
            *_LANE_KEYS, F.col("block").alias("lane"), "n_blocks", F.inline("starts")
        )
        solve = _solve_broadcast if plan.traffic <= BROADCAST_BYTES else _solve_shuffled
        # If an executor is lost, its cached blocks are reloaded from the checkpoint.
        blocks = _partition_by_lane(distributed_df).persist()
        try:
            results.append(pin(solve(blocks, initial_df, steps)))
        finally:
            blocks.unpersist()
    return reduce(DataFrame.union, results)


class _SolverSteps(NamedTuple):
    """The map and reduce phases of a pass, the solver for gathered blocks, and the final ``report`` step."""

    contribute: Callable
    add_up: Callable
    minimise: Callable
    report: Callable


class _ExecutionPlan(NamedTuple):
    """Which splits are gathered, how many stay distributed across lanes, and the latter's bytes sent per pass."""

    is_gathered: Column
    n_gathered: int
    n_spread: int
    traffic: int


def _routes(packed_blocks: DataFrame) -> _ExecutionPlan:
    """Plan to gather the small splits. Multi-block splits stay distributed if their problems are both few and small."""
    split_sizes_df = packed_blocks.groupBy("split", "n_blocks", "n_problems").agg(
        F.sum("traffic").alias("traffic"),
        (F.sum("n_bytes") > _GATHERED_BROADCASTS * BROADCAST_BYTES).alias("heavy"),
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0))

    is_distributed = F.col("heavy") | (F.col("n_blocks") > 1)
    (
        n_splits,
        n_distributed,
        n_problems,
        distributed_traffic,
        large_splits,
        large_traffic,
    ) = split_sizes_df.agg(
        F.count("*"),
        F.count_if(is_distributed),
        sum_if("n_problems", is_distributed),
        sum_if("traffic", is_distributed),
        F.collect_list(F.when(F.col("heavy"), F.col("split"))),
        sum_if("traffic", F.col("heavy")),
    ).first()
    is_small = ~F.col("split").isin(large_splits)
    if distributed_traffic <= BROADCAST_BYTES and n_problems <= _share_count(
        packed_blocks
    ):
        return _ExecutionPlan(
            is_small & (F.col("n_blocks") == 1),
            n_splits - n_distributed,
            n_distributed,
            distributed_traffic,
        )
    return _ExecutionPlan(
        is_small, n_splits - len(large_splits), len(large_splits), large_traffic
    )


def _share_count(rows: DataFrame) -> int:
    return _SHARES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism


def _partition_by_lane(packed_blocks: DataFrame) -> DataFrame:
    n_slots = get_shuffle_partitions(packed_blocks.sparkSession)
    partitioned_df = packed_blocks.select(
        *_LANE_KEYS, "block", "content", "n_bytes"
    ).repartitionById(n_slots, "slot")
    return partitioned_df.sortWithinPartitions(*_LANE_KEYS, "block")


def _apply_to_lanes(
    blocks: DataFrame, work: Callable, iterates: DataFrame, types: str
) -> DataFrame:
    """Shuffle the iterates to their lanes and apply ``work`` to each lane."""
    by_lane = iterates.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), "slot"
    ).groupBy(*_LANE_KEYS)
    lane_iterates_df = by_lane.agg(
        F.collect_list(F.struct(*iterates.columns)).alias("visitors")
    )
    return blocks.join(lane_iterates_df.hint("merge"), _LANE_KEYS).mapInArrow(
        work, spark_schema(types)
    )


def _solve_single_block(
    kind: type[Objective], step: Callable, block: Block, todo: list[dict]
) -> list[dict]:
    """Solve all problems of a single-block split locally and return its partial results."""
    objective = kind(block, kind.prepare(block, todo))
    finished = []
    lane = [(objective, {task["candidate_no"]: task for task in todo})]
    for task in todo:
        for problem, fields in enumerate(objective.starts(task)):
            initial_row = {
                "slot": 0,
                "problem": problem,
                "iterate": _serialize_initial_iterate(fields),
                "done": False,
            }
            finished += _minimise(step, 1, lane, task | initial_row)
    return next(_report_results(iter(lane), finished))


def _solve_gathered(
    packed_blocks: DataFrame, n_splits: int, steps: _SolverSteps
) -> DataFrame:
    """Run all passes in one stage, replicating a split's blocks to each shard (``share``) of its problems."""
    target_shards = _share_count(packed_blocks)
    shards_per_split = -(-target_shards // n_splits)
    n_tasks = min(
        target_shards,
        _SHARES_PER_CORE * get_shuffle_partitions(packed_blocks.sparkSession),
    )
    replicated_df = (
        packed_blocks.withColumn(
            "n_shares", F.least("n_problems", F.lit(shards_per_split))
        )
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1)))
        .filter(F.col("n_shares") > 0)
        .repartitionById(
            n_tasks,
            F.pmod(F.hash("split").cast("bigint") + F.col("share"), n_tasks).cast(
                "int"
            ),
        )
        .sortWithinPartitions("split", "share", "block")
    )
    finished_df = replicated_df.mapInArrow(
        steps.minimise, spark_schema(_ITERATE_SCHEMA)
    )
    return _apply_to_lanes(
        _partition_by_lane(packed_blocks),
        steps.report,
        finished_df,
        PARTIAL_RESULT_SCHEMA,
    )


def _solve_broadcast(
    blocks: DataFrame, starts: DataFrame, steps: _SolverSteps
) -> DataFrame:
    """Solve by broadcasting the iterates and merging the sums on the driver, with one single-stage job per pass."""

    def map_lanes(work: Callable, iterates: list[dict], types: str) -> DataFrame:
        payload = pickle.dumps(_group_rows(iterates, _LANE_KEYS))
        return blocks.mapInArrow(
            lambda batches: work(batches, pickle.loads(payload)), spark_schema(types)
        )

    running = starts.toArrow().to_pylist()
    finished = []
    while running:
        lane_sums = (
            map_lanes(steps.contribute, running, _PARTIAL_SUMS_SCHEMA)
            .toArrow()
            .sort_by("lane")
            .to_pylist()
        )
        iterates = [
            row
            for rows in _group_rows(lane_sums, _PROBLEM_KEYS).values()
            for row in steps.add_up(iter(rows))
        ]
        finished += [row for row in iterates if row["done"]]
        running = [row for row in iterates if not row["done"]]
    return map_lanes(steps.report, finished, PARTIAL_RESULT_SCHEMA)


def _solve_shuffled(
    blocks: DataFrame, starts: DataFrame, steps: _SolverSteps
) -> DataFrame:
    """Solve any number of problems by shuffling the iterates, with two stages per pass. Blocks are not reshuffled."""
    map_lanes = partial(_apply_to_lanes, blocks)
    merge_sums = group_reducer(_PROBLEM_KEYS, "lane", steps.add_up, _ITERATE_SCHEMA)
    running, finished = starts, []
    while not (finished and running.isEmpty()):
        for _ in range(_PASSES_PER_JOB):
            running = merge_sums(
                map_lanes(steps.contribute, running, _PARTIAL_SUMS_SCHEMA)
            )
        iterates = pin(running)
        finished.append(iterates.filter("done"))
        running = iterates.filter("NOT done")
    return map_lanes(
        steps.report, reduce(DataFrame.union, finished), PARTIAL_RESULT_SCHEMA
    )


def _group_rows(rows: Iterable[dict], keys: list[str]) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def _serialize_initial_iterate(fields: dict) -> bytes:
    return pickle.dumps(SimpleNamespace(**_INITIAL_STATE, **fields))


def _serialize_blocks(
    points: DataFrame, tasks: DataFrame, kind: type[Objective], n_slots: int
) -> DataFrame:
    """Serialise each block to one row with its compressed ``content`` and uncompressed size ``n_bytes``.

    The first block of each lane also holds the initial iterates (``starts``) of all problems in its split
    and their estimated bytes per pass (``traffic``).
    """

    def serialize(block: Block, todo: list[dict]) -> Iterator[dict]:
        objective = kind(block, kind.prepare(block, todo))
        first_task = todo[0]
        starts, traffic = [], 0
        for task in todo:
            for problem, fields in enumerate(objective.starts(task)):
                starts.append(
                    (
                        task["candidate_no"],
                        problem,
                        _serialize_initial_iterate(fields),
                        False,
                    )
                )
                traffic += _estimate_shuffle_bytes(
                    max(map(np.size, fields.values())),
                    sends_sums=first_task["n_blocks"] > 1,
                )
        content = pickle.dumps(
            (
                block.points,
                {task["candidate_no"]: task for task in todo},
                objective.prepared,
            )
        )
        record = {
            "split": repr([first_task[key] for key in SPLIT_KEYS]),
            "n_problems": len(starts),
        }
        record |= {
            "content": pa.compress(content, _CODEC, asbytes=True),
            "n_bytes": len(content),
        }
        yield first_task | record | (
            {"starts": starts, "traffic": traffic}
            if first_task["block"] < n_slots
            else {}
        )

    schema = """slot int, split string, block int, n_blocks int, content binary, n_bytes bigint, n_problems int,
        traffic bigint, starts array<struct<candidate_no: int, problem: int, iterate: binary, done: boolean>>"""
    return map_blocks(points, tasks, serialize, schema)


def _estimate_shuffle_bytes(n_parameters: int, sends_sums: bool) -> int:
    """Return an upper bound on one problem's row size: keys, ten double vectors and optionally a Hessian triangle."""
    return 1024 + 80 * n_parameters + sends_sums * 4 * n_parameters**2


def _deserialize_block(
    kind: type[Objective], row: pa.StructScalar
) -> tuple[Objective, dict[int, dict]]:
    points, tasks, prepared = pickle.loads(
        pa.decompress(row["content"].as_buffer(), row["n_bytes"].as_py(), _CODEC)
    )
    return kind(Block(points, next(iter(tasks.values()))), prepared), tasks


def _make_gathered_task(kind: type[Objective], minimise: Callable) -> Callable:
    """Build a ``mapInArrow`` function that solves shards of gathered splits.

    Problems are assigned to shards round-robin, largest first.
    """
    schema = arrow_schema(_ITERATE_SCHEMA)

    def solve_shards(rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        for (split, shard), shard_rows in groupby(
            rows, lambda row: (row["split"].as_py(), row["share"].as_py())
        ):
            first_row = next(shard_rows)
            blocks = [
                _deserialize_block(kind, row) for row in chain([first_row], shard_rows)
            ]
            routing_fields = {
                "slot": first_row["slot"].as_py(),
                "split": split,
                "n_blocks": len(blocks),
            }
            initial_rows = sorted(
                first_row["starts"].as_py(), key=lambda x: -len(x["iterate"])
            )
            for initial_row in initial_rows[shard :: first_row["n_shares"].as_py()]:
                yield from minimise(blocks, routing_fields | initial_row)

    @shipped
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            solve_shards(row for batch in batches for row in batch.to_struct_array()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return process_partition


def _minimise(
    step: Callable, n_slots: int, blocks: list[tuple[Objective, dict]], row: dict
) -> Iterator[dict]:
    """Run all passes of one problem locally, summing lane by lane, and return the final iterate for each lane."""
    n_lanes = min(len(blocks), n_slots)
    merge = blocks[0][0].merge
    iterate = pickle.loads(row["iterate"])
    done = row["done"]
    while not done:
        cache_budget, totals = _MAX_CACHED_BYTES, None
        for lane in range(n_lanes):
            lane_sums = None
            for objective, tasks in blocks[lane::n_slots]:
                sums = objective.sums(
                    tasks[row["candidate_no"]], row["problem"], iterate
                )
                lane_sums = sums if lane_sums is None else merge(lane_sums, sums)
                cache_budget -= objective.trim(cache_budget)
            totals = lane_sums if totals is None else merge(totals, lane_sums)
        done = step(iterate, totals)
    for objective, _ in blocks:
        objective.trim(0)
    return _replicate_to_lanes(
        row | {"iterate": pickle.dumps(iterate), "done": True}, n_slots
    )


def _make_lane_task(kind: type[Objective], work: Callable, types: str) -> Callable:
    """Build a ``mapInArrow`` function that applies ``work`` to each lane and its broadcast or joined iterates."""
    schema = arrow_schema(types)
    deserialize = partial(_deserialize_block, kind)

    @shipped
    def process_partition(
        batches: Iterator[pa.RecordBatch], broadcast: dict | None = None
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for lane_key, lane in groupby(
            rows, lambda row: tuple(row[key].as_py() for key in _LANE_KEYS)
        ):
            first_row = next(lane)
            if iterates := (
                first_row["visitors"].as_py()
                if broadcast is None
                else broadcast.get(lane_key)
            ):
                for results in work(
                    map(deserialize, chain([first_row], lane)),
                    sorted(iterates, key=itemgetter("problem")),
                ):
                    yield pa.RecordBatch.from_pylist(results, schema)

    return process_partition


def _step_if_complete(
    step: Callable, row: dict, sums: np.ndarray, n_summed: int
) -> dict:
    """Take the step as soon as the sums cover all blocks, so that a complete Hessian is never shuffled."""
    if n_summed < row["n_blocks"]:
        return row | {"sums": sums.tobytes()}
    iterate = pickle.loads(row["iterate"])
    done = step(iterate, sums)
    return row | {"iterate": pickle.dumps(iterate), "done": done}


def _advance_iterate(
    kind: type[Objective], max_passes: int, iterate: SimpleNamespace, totals: np.ndarray
) -> bool:
    """Update the iterate and return whether it has converged, stalled or reached ``max_passes``."""
    kind.advance(iterate, totals)
    iterate.passes += 1
    if iterate.objective < iterate.lowest * (1 - _PROGRESS):
        iterate.lowest, iterate.progressed_at = iterate.objective, iterate.passes
    should_stop = iterate.passes >= min(max_passes, iterate.progressed_at + _PATIENCE)
    return iterate.converged or should_stop


def _compute_lane_sums(
    settle: Callable, lane: _Lane, rows: list[dict]
) -> Iterator[list[dict]]:
    """Aggregate the lane's partial sums for each running iterate. Only lane 0 forwards finished iterates."""
    results = [row for row in rows if row["done"] and row["lane"] == 0]
    totals = {}
    for n_summed, ((objective, tasks), next_block) in enumerate(
        pairwise(chain(lane, [None])), 1
    ):
        for i, row in enumerate(row for row in rows if not row["done"]):
            sums = objective.sums(
                tasks[row["candidate_no"]], row["problem"], pickle.loads(row["iterate"])
            )
            totals[i] = objective.merge(totals[i], sums) if i in totals else sums
            if next_block is None:
                results.append(settle(row, totals.pop(i), n_summed))
    yield results


def _merge_partial_sums(
    merge: Callable, settle: Callable, n_slots: int, rows: Iterator[dict]
) -> Iterator[dict]:
    first_row = next(rows)
    if (sums := first_row.pop("sums")) is not None:
        totals = reduce(
            merge, (np.frombuffer(row["sums"]) for row in rows), np.frombuffer(sums)
        )
        first_row = settle(first_row, totals, first_row["n_blocks"])
    return _replicate_to_lanes(first_row, n_slots)


def _replicate_to_lanes(row: dict, n_slots: int) -> Iterator[dict]:
    for lane in range(min(row["n_blocks"], n_slots)):
        yield row | {"lane": lane, "slot": (row["slot"] + lane) % n_slots}


def _report_results(lane: _Lane, rows: list[dict]) -> Iterator[list[dict]]:
    solutions = defaultdict(list)
    for row in rows:
        solutions[row["candidate_no"]].append(pickle.loads(row["iterate"]))
    for objective, tasks in lane:
        yield [
            {"converged": all(x.converged for x in iterates)}
            | objective.report(tasks[candidate_no], iterates)
            for candidate_no, iterates in solutions.items()
        ]
