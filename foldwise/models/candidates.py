"""The hyperparameter settings that a job will fit. They are small configuration data, so they are held on the driver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.batches import create_literal_df
from foldwise.models.registry import CLASSIFIERS
from foldwise.operators.catalog import expand_grids

MAX_CANDIDATES = 10_000


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter setting of one model. Empty ``params`` means the model's defaults."""

    model: str
    candidate_no: int = 1
    params: tuple[tuple[str, str], ...] = ()
    params_text: str = "default"

    def __post_init__(self):
        unknown = [
            param
            for param, _ in self.params
            if param not in CLASSIFIERS[self.model].params
        ]
        if unknown:
            raise ValueError(f"{self.model} has no parameter {', '.join(unknown)}")


def build_candidates(specs: DataFrame) -> list[Candidate]:
    """Expand the parameter grids in ``specs`` into candidates for the implemented models this library can train."""
    rows = (
        expand_grids(specs)
        .filter(F.col("model").isin(*CLASSIFIERS))
        .limit(MAX_CANDIDATES + 1)
        .collect()
    )
    if len(rows) > MAX_CANDIDATES:
        raise ValueError(f"The grids have more than {MAX_CANDIDATES} settings.")
    return [
        Candidate(model, candidate_no, tuple(map(tuple, params)), params_text)
        for model, candidate_no, params, params_text in sorted(rows)
    ]


def get_distinct_models(candidates: Sequence[Candidate]) -> list[str]:
    """Return the candidates' distinct model names, in order of first appearance."""
    return list(dict.fromkeys(candidate.model for candidate in candidates))


def create_candidates_df(
    spark: SparkSession, candidates: Sequence[Candidate]
) -> DataFrame:
    """Create a DataFrame with each candidate's ``model``, ``candidate_no`` and ``params_text``."""
    return create_literal_df(
        spark,
        map(vars, candidates),
        "model string, candidate_no int, params_text string",
    )
