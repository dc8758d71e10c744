"""End-to-end tests for running and resuming the experiment, the ablation, the follow-up analysis and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from foldwise import cli
from foldwise.operators.features import build_answer_features
from tests import plain


def _mean_fold_f1(predictions):
    return np.mean(
        [
            plain.macro_f1(fold_df.label, fold_df.prediction)
            for _, fold_df in predictions.groupby("fold")
        ]
    )


def _list_written_tables(output_dir):
    return {path.parent.parent.name for path in Path(output_dir).glob("*/*/_SUCCESS")}


def test_cli_runs_job_by_name(spark, awkward_dir, tmp_path):
    cli.main(["ablation_report", awkward_dir, str(tmp_path)])
    assert _list_written_tables(tmp_path) == {
        "comparison_lines",
        "best_f1",
        "variant_grid",
        "result",
    }
