"""All tables of a model comparison, derived from its held-out predictions."""

import threading
from collections.abc import Callable, Collection, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import collect_ordered
from foldwise.operators import catalog, metrics, rankings, search, significance
from foldwise.session import run_concurrently, pin


def _table(build: Callable[["Comparison"], DataFrame]) -> property:
    """A table that is built on first use, and computed once if it is among the shared ones."""

    @wraps(build)
    def get(self: "Comparison") -> DataFrame:
        name = build.__name__
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._built:
                self._built[name] = (
                    pin(build(self)) if name in self._shared else build(self)
                )
        return self._built[name]

    return property(get)


class Comparison:
    """The tables that reports on one or many comparisons have in common.

    ``predictions`` has ``keys``, ``model``, ``row_id``, ``fold``, ``label`` and ``prediction``, once
    per model and row. ``search_log`` is needed only for the tables about tuning. Tables stay lazy,
    except those named in ``shared``, which are computed at once and side by side. A job lists there
    what several of its branches will read, so that the predictions behind them are scanned once.

    ``sliced_by`` names further columns by which the predictions are partitioned, and in which those of
    one row agree. Rows are then counted within the slices, and only their counts are shuffled.

    ``n_tasks`` sets how many tasks score the counts. Those compress so well that adaptive execution,
    going by bytes, would give a task more of them than it can sort in memory.
    """

    def __init__(
        self,
        predictions: DataFrame,
        keys: Sequence[str],
        specs: DataFrame,
        search_log: DataFrame | None = None,
        shared: Collection[str] = (),
        sliced_by: Sequence[str] = (),
        n_tasks: int | None = None,
    ):
        self.predictions = predictions
        self.keys = list(keys)
        self.specs = specs
        self.search_log = search_log
        self.sliced_by = list(sliced_by)
        self._shared = shared
        self._slice = [*keys, *sliced_by]
        self._by_key = [*keys] if n_tasks is None else [n_tasks, *keys]
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        run_concurrently(
            predictions.sparkSession,
            [partial(getattr, self, name) for name in sorted(shared)],
        )

    def _counted(
        self, count: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """What ``count`` finds in each slice, with its last column added up per comparison."""
        counts = count(self.predictions, self._slice)
        if self._slice == self.keys:
            return counts
        *cell, amount = counts.columns[len(self._slice) :]
        return (
            counts.repartition(*self._by_key)
            .groupBy(*self.keys, *cell)
            .agg(F.sum(amount).alias(amount))
        )

    @_table
    def outcomes(self) -> DataFrame:
        """Rows counted by what all models said of them. If shared, it feeds both ``confusion`` and ``verdicts``."""
        said = F.sort_array(
            F.collect_set(F.struct("model", "fold", "label", "prediction"))
        ).alias("said")
        by_row = self.predictions.groupBy(*self._slice, "row_id").agg(said)
        return by_row.groupBy(*self.keys, "said").agg(F.count("*").alias("n_rows"))

    @_table
    def confusion(self) -> DataFrame:
        """Rows per model, fold, label and prediction."""
        if "outcomes" in self._shared:
            cells = self.outcomes.select(*self.keys, F.inline("said"), "n_rows")
            return cells.groupBy(*cells.columns[:-1]).agg(
                F.sum("n_rows").alias("n_rows")
            )
        return self._counted(metrics.confusion_counts)

    @property
    def _confusion_by_key(self) -> DataFrame:
        """One shuffle here serves every grouping and window downstream, since all include the keys."""
        return self.confusion.repartition(*self._by_key)

    @_table
    def fold_scores(self) -> DataFrame:
        """The metrics of each model and fold."""
        return metrics.scores(self._confusion_by_key, [*self.keys, "model", "fold"])

    @_table
    def summary(self) -> DataFrame:
        """Per model: fold means and deviations, composite indexes and ``model_rank``."""
        indexed = metrics.with_composite_index(
            metrics.summarize_folds(self.fold_scores, self.keys), self.keys
        )
        return catalog.with_model_rank(indexed, self.specs)

    @_table
    def classes(self) -> DataFrame:
        """Per model and class, with folds pooled: margins, scores and confusion cells."""
        return metrics.pool_class_metrics(self._confusion_by_key, self.keys)

    @_table
    def supports(self) -> DataFrame:
        """Distinct rows per true label, over all models."""
        return self._counted(metrics.label_supports)

    @_table
    def shapes(self) -> DataFrame:
        """Per comparison: ``n_classes``, ``n_min``, ``k_outer`` and a ``caption`` listing the supports."""
        caption = F.array_join(
            collect_ordered(F.concat_ws(": ", "label", "support"), "label"), ", "
        )
        sizes = self.supports.groupBy(*self.keys).agg(
            F.count("*").cast("int").alias("n_classes"),
            F.min("support").alias("n_min"),
            caption.alias("caption"),
        )
        folds = self.fold_scores.groupBy(*self.keys).agg(
            F.size(F.collect_set("fold")).alias("k_outer")
        )
        return sizes.join(folds, self.keys)

    @_table
    def winners(self) -> DataFrame:
        """The winning setting of each model and fold."""
        return search.winners(
            search.summarize_searches(
                self.search_log, catalog.expand_grids(self.specs), self.keys
            )
        )

    @_table
    def bias(self) -> DataFrame:
        """Per model, its winning inner scores against its held-out scores."""
        return metrics.compute_tuning_bias(self.fold_scores, self.winners, self.keys)

    @_table
    def best(self) -> DataFrame:
        """The best model of each comparison."""
        return rankings.select_best_models(self.summary, self.keys)

    @_table
    def pairs(self) -> DataFrame:
        """Every two models with their fold differences."""
        return significance.build_model_pairs(self.fold_scores, self.keys, self.specs)

    @_table
    def verdicts(self) -> DataFrame:
        """Rows counted by which models got them right and wrong."""
        if "outcomes" in self._shared:
            return significance.aggregate_verdict_counts(self.outcomes, self.keys)
        return self._counted(significance.verdict_counts)

    @_table
    def tests(self) -> DataFrame:
        """Both paired tests for every two models."""
        return significance.run_paired_tests(self.pairs, self.verdicts, self.keys)

    def of_best_models(self, table: DataFrame) -> DataFrame:
        """The rows of ``table`` that belong to each comparison's best model."""
        return table.join(self.best, [*self.keys, "model"], "left_semi")
