"""Synthetic test tables covering the edge cases that their keys and types allow."""

from copy import deepcopy
from datetime import datetime, timedelta
from itertools import product

import numpy as np

from foldwise.schema import (
    ANSWER_GROUPS,
    ANSWERS,
    PREDICTION_TYPES,
    REQUIRED_COLUMNS,
    to_ddl,
)
from tests.samples import make_form, random_forms, write_forms, write_table

NAN, INF = float("nan"), float("inf")
_START_TIME = datetime(2025, 3, 30)
# Synthetic strings chosen to break quoting, delimiter splitting and partition directory names.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    '"',
    '""',
    'a,"b"\\',
    "\\N",
    "#x",
    "a\nb",
    "a\r\nb\r",
    "﻿記憶🙂\t",
    " x" * 9000,
    "a=b/c%20",
]
ESTIMATOR_CACHE_SCHEMA = """
    entry_id bigint, study_id bigint, target string, model string, saved_at timestamp_ntz,
    estimators array<struct<
        fold: int, classes: array<int>, means: array<double>, scales: array<double>,
        coefs: array<array<double>>, intercepts: array<double>,
        nodes: array<struct<answer_no: int, if_zero: int, if_one: int, n_rows: bigint, weights: array<double>>>
    >>
"""


def _make_forms():
    forms = random_forms(200, seed=5)
    for i, row in enumerate(forms):
        row["remark"] = _EDGE_CASE_STRINGS[i] if i < len(_EDGE_CASE_STRINGS) else None
        row["tested_at"] = _START_TIME + timedelta(hours=7 * i) if i % 7 else None
    duplicates = [row | {"row_id": 5000 + i} for i, row in enumerate(forms[:30])]
    return [
        *forms,
        *duplicates,
        make_form(-1, (INF, -0.0, 0.5, *[1] * 12), study_id=-7, gds=-3, gds_r1=0),
        make_form(2**62, (-0.0,) * 15, study_id=-7, gds=40, respondent_id=-(2**62)),
    ]


def _make_export_lines():
    header = ",".join(REQUIRED_COLUMNS)
    values = ["7", *["1"] * 21]

    def make_line(index, text):
        return ",".join([*values[:index], text, *values[index + 1 :]])

    numeric_edge_cases = [
        "",
        " 1.0\r",
        "-0",
        "-2.9",
        "1.",
        ".5",
        "+1",
        "1e3",
        "١",
        "1\n",
        "\t1",
        "9" * 9,
        "9" * 10,
        "9" * 18,
        "9" * 19,
    ]
    files = [
        [
            f"﻿{header}\r",
            None,
            "",
            " \r",
            ",",
            header,
            *[make_line(i, text) for i in (0, 3, 20) for text in numeric_edge_cases],
        ],
        [
            f"x,,gds,{','.join(REQUIRED_COLUMNS[::-1])},x,y",
            f"word,,5,{make_line(0, '3')},a,b",
        ],
        [header.upper(), make_line(0, "1")],
        [None, make_line(0, "1")],
        [header],
    ]
    rows = [
        (file_id, i + 1, text)
        for file_id, lines in enumerate(files)
        for i, text in enumerate(lines)
    ]
    return [
        dict(zip(("file_id", "line_no", "line_text"), row))
        for row in [*rows, *rows[::3], (9, 2, make_line(0, "1"))]
    ]


def _make_specs():
    grid = [
        {"param": "gamma", "choices": ["b", None, "a", "b"]},
        None,
        {"param": None, "choices": []},
        {"param": "C", "choices": ["1", "0.1"]},
    ]
    rows = [
        ("svm_rbf", -1, 'Radial, "r"\n', True, None, grid),
        ("svm_linear", 2, " padded ", True, None, grid[3:]),
        ("dummy", 2, "", True, None, None),
        ("tree", 3, "Tree", True, None, [{"param": "depth", "choices": None}]),
        ("knn", 4, "Near", False, "Off, yet it logged", []),
        ("forest", 5, "Forest", False, None, None),
    ]
    return [
        dict(
            zip(
                ("model", "model_order", "display_name", "implemented", "note", "grid"),
                row,
            )
        )
        for row in rows
    ]


_RUNS = [
    (
        1,
        "gds",
        dict.fromkeys(
            ("dummy", "svm_linear", "svm_rbf", "knn", "Zeta", "alpha"), range(1, 8)
        ),
    ),
    (
        1,
        "gds_r1",
        {"svm_linear": [1, 2], "svm_rbf": [3, 4], "tree": [2], "logistic": [1, 2, 3]},
    ),
    (1, "a=b/c,\n", {"": [1, 2], 'x"y': [1, 2]}),
    (-2, "gds", {"tree": [0]}),
    (3, "gds_r2", dict.fromkeys(("tree", "logistic"), range(1, 13))),
    (4, "gds", dict.fromkeys(("dummy", "svm_linear", "svm_rbf"), [1, 2, 3])),
]


def _make_predictions(rng):
    rows = []
    for study_id, target, models in _RUNS:
        for accuracy, (model, folds) in zip(
            np.linspace(0.2, 0.95, len(models)), models.items()
        ):
            for fold, i in product(folds, range(12)):
                label = (-1, 0, 10, 10)[i % 4] if i or fold != 2 else 77
                prediction = (
                    label
                    if study_id == 4 or rng.random() < accuracy
                    else (None, -1, 0, 10, 5)[rng.integers(5)]
                )
                logged_at = _START_TIME + timedelta(hours=int(rng.integers(500)))
                rows.append(
                    dict(
                        zip(
                            PREDICTION_TYPES,
                            (
                                study_id,
                                target,
                                model,
                                100 * fold + i,
                                fold,
                                label,
                                prediction,
                                logged_at,
                            ),
                        )
                    )
                )
    return [*rows, *rows[::7], rows[0] | {"model": "silent", "prediction": None}]


def _make_search_scores(rng):
    invalid_scores = [None, [], [0.5, None], [NAN], [INF, -INF], [INF]]
    rows = [
        {
            "study_id": study_id,
            "target": target,
            "model": model,
            "fold": fold,
            "candidate_no": candidate_no,
        }
        for study_id, target, models in _RUNS
        for model, folds in models.items()
        for fold, candidate_no in product(folds, range(8))
    ]
    for i, row in enumerate(rows):
        row["split_scores"] = (
            invalid_scores[i % 6]
            if i % 41 == 0
            else (rng.integers(1, 4, size=3) / 10).tolist()
        )
    return rows + rows[::5]


def _make_warnings(rng):
    messages = [
        None,
        "fork() noise",
        "Fork()",
        "same",
        "same ",
        "Same",
        *_EDGE_CASE_STRINGS[:10],
    ]
    return [
        {
            "warning_id": 2**60 - 3 * i,
            "study_id": (1, 1, 4, 99)[i % 4],
            "target": "gds",
            "model": ("svm_rbf", "alpha", "dummy")[i % 3],
            "fold": 1,
            "from_fit": bool(rng.random() < 0.7),
            "message": messages[rng.integers(len(messages))],
        }
        for i in range(200)
    ]


def _make_linear_estimator(rng, fold, classes, n_hyperplanes):
    coefs = rng.integers(-1, 2, size=(n_hyperplanes, 15)).astype(float).tolist()
    return {
        "fold": fold,
        "classes": classes,
        "means": [0.5] * 15,
        "scales": [0.5] * 15,
        "coefs": coefs,
        "intercepts": [0.0] * n_hyperplanes,
    }


def _make_tree_estimator(fold):
    nodes = [
        (15, 3, 2, 9, [4.0, 5.0]),
        (None, None, None, 2, [1.0, 1.0]),
        (1, 5, 4, 7, [3.0, 4.0]),
    ]
    nodes += [(None, None, None, 3, [3.0, 0.0]), (None, None, None, 4, [0.0, 4.0])]
    field_names = ("answer_no", "if_zero", "if_one", "n_rows", "weights")
    return {
        "fold": fold,
        "classes": [1, 3],
        "nodes": [
            dict(zip(field_names, node)) for node in (nodes if fold < 3 else nodes[1:2])
        ],
    }


def _corrupt_estimator(estimator, *path, value):
    corrupted = parent = deepcopy(estimator)
    for key in path[:-1]:
        parent = parent[key]
    parent[path[-1]] = value
    return corrupted


def make_cache_entries(rng):
    """Build valid cache entries for study 1, then one kind of corrupt entry per study from 10 onward."""
    linear = _make_linear_estimator(rng, 1, [1, 2, 3], 3)
    tree = _make_tree_estimator(1)
    entries = [
        (
            1,
            "gds",
            "logistic",
            [_make_linear_estimator(rng, fold, [1, 2, 3, 4], 4) for fold in (3, 1, 2)],
        ),
        (
            1,
            "gds",
            "svm_linear",
            [_make_linear_estimator(rng, fold, [1, 2, 3, 4], 6) for fold in (1, 2, 3)],
        ),
        (1, "gds", "tree", [_make_tree_estimator(fold) for fold in (3, 2)]),
        (
            1,
            "gds_r3",
            "logistic",
            [
                _corrupt_estimator(
                    _make_linear_estimator(rng, 1, [1, 3], 1),
                    "coefs",
                    value=[[0.0] * 15],
                )
            ],
        ),
        (1, "gds_r3", "tree", [_make_tree_estimator(3)]),
        (1, "other", "logistic", [_make_linear_estimator(rng, 2, [-1, 3], 1)]),
        (1, "gds", "knn", [linear]),
    ]
    corrupt_linear_estimators = [
        *[
            _corrupt_estimator(linear, "classes", value=value)
            for value in (None, [1], [2, 1, 3], [1, 1, 3], [1, None, 3])
        ],
        *[
            _corrupt_estimator(linear, "coefs", 1, value=value)
            for value in (None, [1.0] * 14, [NAN] * 15, [None] * 15)
        ],
        *[
            _corrupt_estimator(linear, name, 2, value=value)
            for name, value in (("scales", 0.0), ("means", INF), ("intercepts", None))
        ],
        _corrupt_estimator(linear, "fold", value=None),
        None,
    ]
    corrupt_trees = [
        *[
            _corrupt_estimator(tree, "nodes", value=value)
            for value in (
                None,
                [],
                tree["nodes"][:4],
                [*tree["nodes"], tree["nodes"][4]],
            )
        ],
        *[
            _corrupt_estimator(tree, "nodes", 2, name, value=value)
            for name, value in (("if_one", 5), ("if_one", 1), ("if_zero", None))
        ],
        *[
            _corrupt_estimator(tree, "nodes", 2, name, value=value)
            for name, value in (("answer_no", 16), ("n_rows", None))
        ],
        *[
            _corrupt_estimator(tree, "nodes", 1, "weights", value=value)
            for value in ([0.0, 0.0], [-1.0, 3.0], [1.0], None)
        ],
        _corrupt_estimator(tree, "nodes", 4, value=None),
    ]
    corrupt_logistic_entries = [
        ("logistic", estimators)
        for estimators in (
            None,
            [],
            [linear, linear],
            *[[estimator] for estimator in corrupt_linear_estimators],
        )
    ]
    for study_id, (model, estimators) in enumerate(
        [
            *corrupt_logistic_entries,
            *[("tree", [estimator]) for estimator in corrupt_trees],
        ],
        10,
    ):
        entries += [
            (study_id, "gds", model, [tree if model == "tree" else linear]),
            (study_id, "gds", model, estimators),
        ]
    rows = [
        dict(
            zip(("study_id", "target", "model", "estimators"), entry),
            saved_at=_START_TIME,
        )
        for entry in entries
    ]
    rows.append(
        rows[0] | {"saved_at": _START_TIME - timedelta(days=1), "estimators": None}
    )
    return [row | {"entry_id": i} for i, row in enumerate(rows)]


def _make_variant_scores(rng):
    keys = product(
        range(9),
        ("gds", "GDS"),
        ("BASE", "FE", "GROUP", "FE+GROUP", "fe", "BASE"),
        ("knn", "", 'a,"b"'),
    )
    scores = (None, NAN, INF, 0.1, 0.1, 0.2, 0.3, 1e-9, 0.1 + 0.2)
    rows = [
        dict(
            zip(("report_id", "target", "variant_name", "model"), key),
            line_no=-i,
            icn=scores[i % 9],
        )
        for i, key in enumerate(keys)
    ]
    sampled_rows = [
        row | {"f1_macro_mean": scores[rng.integers(9)]}
        for row in rows
        if rng.random() < 0.8
    ]
    return sampled_rows + sampled_rows[::4]


def write_edge_case_tables(data_dir):
    rng = np.random.default_rng(0)
    forms = _make_forms()
    fold_members = [
        {
            "study_id": study_id,
            "target": target,
            "row_id": row_id,
            "fold": 1 + row_id % n_folds,
        }
        for study_id, target, n_folds, n_rows in (
            (1, "gds", 4, 200),
            (1, "gds_r3", 3, 9),
            (1, "other", 2, 9),
            (2, "gds", 1, 5),
        )
        for row_id in (*[row["row_id"] for row in forms[:n_rows]], 123456)
    ]
    studies = [
        {
            "study_id": 1,
            "targets": ["gds", "gds", "GDS", " gds_r1", None, "gds_r3"],
            "max_outer_folds": 9,
            "max_inner_folds": 0,
        },
        {"study_id": 2, "targets": [], "max_outer_folds": 1},
        {"study_id": 3, "targets": [None]},
        {"study_id": -7},
        *[{"study_id": study_id, "targets": ["gds"]} for study_id in range(10, 45)],
    ]
    groups = [
        (answer, ANSWERS.index(answer) + 1, group)
        for group, answers in ANSWER_GROUPS.items()
        for answer in answers
    ]
    run_key_ddl = "study_id bigint, target string, model string, fold int"
    tables = {
        "export_lines": (
            _make_export_lines(),
            "file_id bigint, line_no bigint, line_text string",
        ),
        "model_specs": (
            _make_specs(),
            """model string, model_order int, display_name string, implemented boolean, note string,
            grid array<struct<param: string, choices: array<string>>>""",
        ),
        "heldout_predictions": (_make_predictions(rng), to_ddl(PREDICTION_TYPES)),
        "search_scores": (
            _make_search_scores(rng),
            f"{run_key_ddl}, candidate_no int, split_scores array<double>",
        ),
        "fit_warnings": (
            _make_warnings(rng),
            f"warning_id bigint, {run_key_ddl}, from_fit boolean, message string",
        ),
        "fold_members": (
            fold_members + fold_members[::6],
            "study_id bigint, target string, row_id bigint, fold int",
        ),
        "estimator_cache": (make_cache_entries(rng), ESTIMATOR_CACHE_SCHEMA),
        "studies": (
            [study | {"keep_estimators": study["study_id"] > 0} for study in studies],
            "study_id bigint, targets array<string>, max_outer_folds int, max_inner_folds int, keep_estimators boolean",
        ),
        "answer_groups": (
            [
                dict(zip(("answer", "answer_no", "group_name"), row))
                for row in [*groups[1:], ("extra", 16, "none")]
            ],
            "answer string, answer_no int, group_name string",
        ),
        "variant_scores": (
            _make_variant_scores(rng),
            """report_id bigint, line_no bigint, variant_name string, target string, model string,
            f1_macro_mean double, icn double""",
        ),
    }
    for name, (rows, schema) in tables.items():
        write_table(data_dir, name, rows, schema)
    return write_forms(data_dir, forms)
