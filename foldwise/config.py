"""The settings of an experiment."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from foldwise.models.training import TrainingOptions
from foldwise.operators import folds
from foldwise.operators.features import resolve_targets
from foldwise.operators.metrics import METRICS
from foldwise.schema import ANSWER_GROUPS, TARGETS


@dataclass(frozen=True)
class ValidationConfig:
    """How models are tuned and scored."""

    max_outer_folds: int = folds.MAX_OUTER_FOLDS
    max_inner_folds: int = folds.MAX_INNER_FOLDS
    outer_seed: int = folds.OUTER_SEED
    inner_seed: int = folds.INNER_SEED
    scoring: str = "f1_macro"

    def __post_init__(self):
        if self.max_outer_folds < 2:
            raise ValueError("Cross-validation needs at least two outer folds.")
        if self.scoring not in METRICS:
            raise ValueError(
                f"Unknown scoring {self.scoring!r}. Expected one of: {', '.join(METRICS)}"
            )


@dataclass(frozen=True)
class ExperimentConfig:
    """Which columns an experiment uses, how it validates, and which of its stages it runs.

    ``target_columns`` are all targets the table has, the finest first; ``targets`` chooses among them.
    """

    answer_groups: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: ANSWER_GROUPS
    )
    target_columns: Sequence[str] = TARGETS
    targets: Sequence[str] = ()
    validation: ValidationConfig = ValidationConfig()
    training: TrainingOptions = TrainingOptions()
    keep_estimators: bool = False
    resume: bool = False
    skip_profile: bool = False
    skip_analysis: bool = False
    skip_charts: bool = False

    def __post_init__(self):
        resolve_targets(self.targets, self.target_columns)

    @classmethod
    def from_toml(cls, path: str) -> "ExperimentConfig":
        """Read a file whose keys are these fields, with ``[validation]`` and ``[training]`` as sections."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        sections = {"validation": ValidationConfig, "training": TrainingOptions}
        return cls(
            **{
                name: sections[name](**value) if name in sections else value
                for name, value in values.items()
            }
        )

    @property
    def answers(self) -> list[str]:
        """The answer columns in form order."""
        return [answer for group in self.answer_groups.values() for answer in group]

    @property
    def chosen_targets(self) -> list[str]:
        """The targets to run."""
        return resolve_targets(self.targets, self.target_columns)

    @property
    def keeps_models(self) -> bool:
        """Whether fold models are saved; resuming depends on it."""
        return self.keep_estimators or self.resume

    @property
    def column_types(self) -> dict[str, str]:
        """The columns the labelled table must have."""
        identifiers = {"row_id": "bigint", "respondent_id": "bigint"}
        return (
            identifiers
            | dict.fromkeys(self.answers, "double")
            | dict.fromkeys(self.target_columns, "int")
        )
