"""Reproducible cross-validation folds.

Rows are shuffled by a seeded hash of ``row_id`` and assigned to folds round-robin, one class at a
time. Fold sizes therefore differ by at most one, both overall and per class, and the assignment
depends only on the ids, the labels and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numbers import weighted_count_if, integer_divide
from foldwise.operators.features import compute_training_class_sizes
from foldwise.operators.skew import SLICE_ROWS, lookup_join, estimate_partition_count
from foldwise.schema import STUDY_TARGET, TARGETS
from foldwise.session import get_shuffle_partitions

MAX_OUTER_FOLDS = 5
MAX_INNER_FOLDS = 3
OUTER_SEED = 42
INNER_SEED = 123

_FOLDS_REDUCED_WARNING = (
    "Inner folds cut from %d to %d: the smallest training class has %d rows."
)
_NOT_STRATIFIED_WARNING = (
    "Inner folds are not stratified: a training class has a single row."
)


def outer_fold_count(
    n_min: Column, max_folds: Column | int = MAX_OUTER_FOLDS
) -> Column:
    """Return the outer fold count, capped so that every fold gets a row of the smallest class."""
    return F.least(n_min, F.lit(max_folds)).cast("int")


def inner_fold_count(
    available_folds: Column, max_folds: Column | int = MAX_INNER_FOLDS
) -> Column:
    """Return the inner fold count: the lesser of ``available_folds`` and ``max_folds``, but at least two."""
    return F.greatest(F.lit(2), F.least(available_folds, F.lit(max_folds))).cast("int")


def with_shuffled_positions(
    rows: DataFrame,
    keys: Sequence[str],
    stratum: Column,
    seed: Column | int,
    key_size: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key, ordered by stratum and then by seeded hash.

    Also adds ``stratum_start``, ``stratum_size`` and ``n_min``, the size of the key's smallest stratum.
    To avoid sorting a whole stratum in one task, rows are numbered within slices of the hash range and
    offset by the row count of the preceding slices. The number of slices scales with the shuffle
    partition count and does not affect the positions.

    Optional size hints save work: keys with a small ``key_size`` are not sliced, and ``n_rows``
    determines the number of partitions for the sort.
    """
    slice_bits = (8 * get_shuffle_partitions(rows.sparkSession)).bit_length()
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col("row_id").cast("bigint"))
    hash_prefix = F.shiftright(row_hash, 64 - slice_bits)
    slice_id = (
        hash_prefix
        if key_size is None
        else F.when(key_size > SLICE_ROWS, hash_prefix).otherwise(0)
    )
    sliced_df = rows.withColumns({"_stratum": stratum, "_slice": slice_id})
    slice_keys = [*keys, "_stratum", "_slice"]

    offset_window = Window.partitionBy(*keys).orderBy("_stratum", "_slice")
    stratum_window = Window.partitionBy(*keys, "_stratum")
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.count("*").alias("_size"))
        .withColumn("_start", F.sum("_size").over(offset_window) - F.col("_size"))
        .withColumns(
            {
                "stratum_start": F.min("_start").over(stratum_window),
                "stratum_size": F.sum("_size").over(stratum_window),
            }
        )
        .withColumn("n_min", F.min("stratum_size").over(Window.partitionBy(*keys)))
    )
    # Hashes do not compress, so recompute them after the shuffle instead of shuffling them with the rows.
    position_in_slice = (
        F.row_number().over(Window.partitionBy(*slice_keys).orderBy(row_hash, "row_id"))
        - 1
    )
    partition_args = (
        [] if n_rows is None else [estimate_partition_count(rows.sparkSession, n_rows)]
    )
    # Repartition explicitly; otherwise the window would reuse any existing partitioning by key alone.
    positioned_df = (
        sliced_df.repartition(*partition_args, *slice_keys)
        .withColumn("position", position_in_slice)
        .join(offsets_df, slice_keys)
    )
    return positioned_df.select(
        *rows.columns,
        (F.col("_start") + F.col("position")).alias("position"),
        "stratum_start",
        "stratum_size",
        "n_min",
    )


def _round_robin_fold(n_folds: Column | int) -> Column:
    return (F.col("position") % n_folds + 1).cast("int")


def assign_stratified_folds(
    rows: DataFrame,
    keys: Sequence[str],
    max_folds: Column | int = MAX_OUTER_FOLDS,
    seed: Column | int = OUTER_SEED,
) -> DataFrame:
    """Add ``k_outer`` and ``fold``, along with the columns from ``with_shuffled_positions``.

    There are always at least two folds, so a key whose ``n_min`` is 1 has a class missing from one fold.
    """
    return (
        with_shuffled_positions(rows, keys, F.col("label"), seed)
        .withColumn(
            "k_outer", F.greatest(F.lit(2), outer_fold_count(F.col("n_min"), max_folds))
        )
        .withColumn("fold", _round_robin_fold(F.col("k_outer")))
    )


def assign_shuffled_folds(
    rows: DataFrame,
    keys: Sequence[str],
    n_folds: int,
    seed: Column | int,
    output_col: str = "fold",
) -> DataFrame:
    """Assign unstratified folds. Keys with fewer rows than folds cannot be split and are dropped."""
    positioned_df = with_shuffled_positions(rows, keys, F.lit(0), seed).filter(
        F.col("stratum_size") >= n_folds
    )
    return positioned_df.select(
        *rows.columns, _round_robin_fold(n_folds).alias(output_col)
    )


def summarize_classes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_examples``, ``n_classes`` and ``n_min`` (the smallest class size) per key."""
    return (
        rows.groupBy(*keys, "label")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_examples"),
            F.count("*").cast("int").alias("n_classes"),
            F.min("count").alias("n_min"),
        )
    )


def chosen_targets(studies: DataFrame) -> DataFrame:
    """Explode each study into one row per distinct ``target``, valid or not, defaulting to all targets."""
    requested_targets = F.when(
        F.size("targets") > 0, F.array_distinct(F.array_compact("targets"))
    )
    return studies.withColumn(
        "target", F.explode(F.coalesce(requested_targets, F.lit(list(TARGETS))))
    )


def plan_study_folds(studies: DataFrame, study_examples: DataFrame) -> DataFrame:
    """Compute the fold counts allowed by the data and configured limits for each study and target.

    If a target cannot be split, its fold counts are null and ``status`` gives the reason.
    """
    k_outer = outer_fold_count(
        F.col("n_min"), F.coalesce("max_outer_folds", F.lit(MAX_OUTER_FOLDS))
    )
    k_inner = inner_fold_count(
        k_outer, F.coalesce("max_inner_folds", F.lit(MAX_INNER_FOLDS))
    )
    status = (
        F.when(~F.col("target").isin(*TARGETS), "unknown_target")
        .when(F.col("n_min").isNull(), "no_examples")
        .when(k_outer < 2, "too_small")
        .otherwise("ok")
    )
    target_stats_df = chosen_targets(studies).join(
        summarize_classes(study_examples, STUDY_TARGET), list(STUDY_TARGET), "left"
    )
    return target_stats_df.select(
        *STUDY_TARGET,
        status.alias("status"),
        "n_min",
        F.when(status == "ok", k_outer).alias("k_outer"),
        F.when(status == "ok", k_inner).alias("k_inner"),
    )


def plan_inner_folds(
    counts: DataFrame, keys: Sequence[str], max_folds: Column | int = MAX_INNER_FOLDS
) -> DataFrame:
    """Derive ``k_inner``, ``stratified`` and ``message`` per training set from ``count_fold_classes`` output.

    A class with fewer rows than the requested folds reduces the fold count, and a single-row class
    disables stratification. ``message`` is set only in those two cases. ``n_train`` is the training set size.
    """
    min_class_size = F.col("smallest")
    requested_folds = inner_fold_count(F.col("n_folds"), max_folds)
    reduced_warning = F.format_string(
        _FOLDS_REDUCED_WARNING, requested_folds, min_class_size, min_class_size
    )
    message = F.when(min_class_size == 1, _NOT_STRATIFIED_WARNING).when(
        min_class_size < requested_folds, reduced_warning
    )
    return (
        compute_training_class_sizes(counts, keys)
        .groupBy(*keys, "n_folds", "fold")
        .agg(F.min("n_class").alias("smallest"), F.sum("n_class").alias("n_train"))
        .select(
            *keys,
            "fold",
            inner_fold_count(min_class_size, requested_folds).alias("k_inner"),
            (min_class_size > 1).alias("stratified"),
            message.alias("message"),
            "n_train",
        )
    )


def inner_folds(
    members: DataFrame,
    fold_plans: DataFrame,
    keys: Sequence[str],
    seed: Column | int = INNER_SEED,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign an ``inner_fold`` to every training row of each outer fold, for any outer fold assignment.

    The ``passthrough_cols`` of ``members`` are preserved, and ``seed`` may reference them.
    """
    plan_struct = F.struct(
        "fold",
        "k_inner",
        "stratified",
        F.col("message").isNotNull().alias("warned"),
        "n_train",
    )
    plans_by_key_df = fold_plans.groupBy(*keys).agg(
        F.collect_list(plan_struct).alias("schemes")
    )
    training_df = (
        lookup_join(
            members.select(
                *keys,
                *passthrough_cols,
                "row_id",
                "label",
                F.col("fold").alias("held_out_in"),
            ),
            plans_by_key_df,
            keys,
        )
        .select(
            *keys,
            *passthrough_cols,
            "row_id",
            "label",
            "held_out_in",
            F.inline("schemes"),
        )
        .filter(F.col("fold") != F.col("held_out_in"))
    )
    stratum = F.when(F.col("stratified"), F.col("label")).otherwise(0)
    fold_seed = F.col("fold").cast("bigint") + seed
    n_rows = fold_plans.agg(F.sum("n_train")).first()[0] or 0
    return with_shuffled_positions(
        training_df, [*keys, "fold"], stratum, fold_seed, F.col("n_train"), n_rows
    ).select(
        *keys,
        "fold",
        "row_id",
        "label",
        "k_inner",
        "stratified",
        "warned",
        _round_robin_fold(F.col("k_inner")).alias("inner_fold"),
        *passthrough_cols,
    )


def compute_expected_fold_class_counts(
    class_counts: DataFrame, keys: Sequence[str], max_folds: int = MAX_OUTER_FOLDS
) -> DataFrame:
    """Derive the ``count_fold_classes`` result for ``assign_stratified_folds`` from each label's ``count`` alone."""
    k_outer = outer_fold_count(
        F.min("count").over(Window.partitionBy(*keys)), max_folds
    )
    class_end = F.sum("count").over(Window.partitionBy(*keys).orderBy("label"))
    count_in_fold = _count_fold_positions_before(
        F.col("end"), F.col("fold")
    ) - _count_fold_positions_before(F.col("end") - F.col("count"), F.col("fold"))
    return (
        class_counts.withColumns({"k_outer": k_outer, "end": class_end})
        .withColumn("fold", F.explode(F.sequence(F.lit(1), "k_outer")))
        .select(*keys, "fold", "label", count_in_fold.alias("count"))
    )


def _count_fold_positions_before(position: Column, fold: Column | int) -> Column:
    """Count the positions below ``position`` that are assigned to ``fold``."""
    return integer_divide(position + F.col("k_outer") - fold, F.col("k_outer"))


def with_inner_folds(
    outer_folds_df: DataFrame,
    k_inner: Column,
    period: Column,
    max_folds: int,
    seed: int,
) -> DataFrame:
    """Add ``inner_folds``, one stratified inner fold per outer fold, to ``assign_stratified_folds`` output.

    ``k_inner`` lists the inner fold count for each outer fold, and ``period`` is a common multiple of
    those counts. The rows are already shuffled, so no second sort is needed: a row's index among a
    fold's training rows is derived from its position, and inner folds are assigned round-robin in that
    order. A full block of ``k_outer`` x ``period`` rows of a class is split evenly across the inner
    folds regardless of the starting fold, so each block starts at a pseudorandom fold seeded by
    ``seed`` plus the outer fold number.
    """
    position = F.col("position")
    stratum_start = F.col("stratum_start")
    block_start = position - (position - stratum_start) % F.col("_length")
    block_id = F.when(
        block_start + F.col("_length") <= stratum_start + F.col("stratum_size"),
        block_start,
    ).otherwise(-1)

    def assign_inner_fold(fold: int) -> Column:
        shifted_index = (
            F.hash(F.lit(seed + fold), "_run")
            + position
            - _count_fold_positions_before(position, fold)
        )
        return F.when(
            F.col("fold") != fold,
            F.pmod(shifted_index, F.get("_k_inner", fold - 1)).cast("int") + 1,
        )

    return (
        outer_folds_df.withColumns(
            {"_k_inner": k_inner, "_length": F.col("k_outer") * period}
        )
        .withColumn("_run", block_id)
        .withColumn(
            "inner_folds", F.array(*map(assign_inner_fold, range(1, max_folds + 1)))
        )
        .drop("_k_inner", "_length", "_run")
    )


def count_respondent_leakage(
    members: DataFrame, forms: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count, per key, held-out rows whose respondent leaks into training through a form in another fold."""
    respondents_df = forms.filter(F.col("respondent_id").isNotNull()).select(
        "row_id", "respondent_id"
    )
    spans_folds = F.col("respondent_id").isNotNull() & (F.min("fold") != F.max("fold"))
    n_leaked = weighted_count_if(F.col("crosses"))
    return (
        members.select(*keys, "row_id", "fold")
        .distinct()
        .join(respondents_df, "row_id", "left")
        .groupBy(*keys, "respondent_id")
        .agg(F.count("*").alias("n_rows"), spans_folds.alias("crosses"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if("crosses").alias("n_leaking_respondents"),
            n_leaked.alias("n_leaked"),
            (n_leaked / F.sum("n_rows")).alias("leaked_share"),
        )
    )


def expand_fold_roles(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each distinct member into one row per fold of its key, marked as 'test' or 'train'."""
    folds_by_key_df = (
        members.select(*keys, "fold")
        .distinct()
        .groupBy(*keys)
        .agg(F.collect_list("fold").alias("folds"))
    )
    distinct_members_df = members.select(
        *keys, "row_id", F.col("fold").alias("held_out_in")
    ).distinct()
    split_role = F.when(F.col("fold") == F.col("held_out_in"), "test").otherwise(
        "train"
    )
    return (
        lookup_join(distinct_members_df, folds_by_key_df, keys)
        .withColumn("fold", F.explode("folds"))
        .select(*keys, "fold", "row_id", split_role.alias("split_role"))
    )
