"""Command-line interface. Run ``python -m foldwise``, or ``spark-submit`` with ``foldwise/__main__.py``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise import plans
from foldwise.config import ExperimentConfig
from foldwise.operators.catalog import build_standard_specs
from foldwise.operators.features import build_answer_features
from foldwise.plans.ablation import run_ablation
from foldwise.plans.experiment import run_experiment
from foldwise.plans.profiling import write_profile
from foldwise.plans.replay import replay_saved_run
from foldwise.selection.designs import pool_examples
from foldwise.session import build_session
from foldwise.sources.outputs import Output
from foldwise.sources.tables import DATASET_FORMATS, load_dataset, require_row_ids

_FLAG_HELP = {
    "skip_profile": "do not profile the table",
    "skip_analysis": "do not write the analysis tables",
    "skip_charts": "do not write the chart tables",
    "keep_estimators": "save each fold's model and test rows, and run the paired tests",
    "resume": "save after each target, and reuse what an earlier run has saved",
}


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``foldwise.plans`` functions that require only ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, func in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if (
                func.__module__ == module_info.name
                and not name.startswith("_")
                and _is_job(func)
            ):
                jobs[name] = func
    return jobs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldwise", description="Compare classifiers on a labelled table."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    single_table_commands = {
        "experiment": "Compare the models on any labelled table and write all reports.",
        "ablation": "Repeat the comparison with interactions, merged rare classes and both.",
        "replay": "Rebuild the predictions and paired tests of an experiment from the models it kept in OUT.",
        "profile": "Describe any labelled table without training.",
    }
    for name, description in single_table_commands.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("table", help="the labelled table")
        subparser.add_argument("out", help="the folder to write to")
        subparser.add_argument("--format", choices=DATASET_FORMATS, default="parquet")
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="CSV cells may hold line breaks; files are not split",
        )
        subparser.add_argument("--config", help="a TOML file of experiment settings")
        subparser.add_argument(
            "--targets", nargs="+", help="the targets to run; all by default"
        )
        subparser.add_argument(
            "--models",
            help="a Parquet table of models and grids; the standard six by default",
        )
        for flag, help_text in _FLAG_HELP.items() if name == "experiment" else ():
            subparser.add_argument(
                f"--{flag.replace('_', '-')}", action="store_true", help=help_text
            )
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument(
            "out",
            help="the folder to write to; the returned rows become its table 'result'",
        )
        subparser.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its main result table."""
    output = Output(spark, args.out)
    if "job" in args:
        job_kwargs = (
            {"out_dir": output.path}
            if "out_dir" in inspect.signature(args.job).parameters
            else {}
        )
        return output.store("result", args.job(spark, args.tables, **job_kwargs))

    config = (
        ExperimentConfig.from_toml(args.config) if args.config else ExperimentConfig()
    )
    overrides = {
        name: value
        for name in ("targets", *_FLAG_HELP)
        if (value := getattr(args, name, None))
    }
    config = replace(config, **overrides)
    column_types = config.column_types
    forms_df = load_dataset(
        spark,
        args.table,
        args.format,
        column_types,
        list(column_types),
        args.multi_line,
    )
    if args.command == "profile":
        return write_profile(forms_df, output, config.answers, config.chosen_targets)
    require_row_ids(forms_df)
    if args.command == "replay":
        return replay_saved_run(
            pool_examples(forms_df, config.chosen_targets, config.answers),
            build_answer_features(config.answers),
            output,
        )
    specs_df = (
        spark.read.parquet(args.models) if args.models else build_standard_specs(spark)
    )
    return (run_experiment if args.command == "experiment" else run_ablation)(
        forms_df, specs_df, config, output
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and print the first rows of its main result table."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    run(build_session(), args).show(50, truncate=40)
