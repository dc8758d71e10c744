"""Small synthetic datasets for the tests."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.functions.batches import arrow_schema
from foldwise.schema import ANSWERS, SCREENING_TYPES, TARGETS, to_ddl

_STAGE_LABELS_BY_TARGET = {
    "gds": (1, 2, 3, 4),
    "gds_r1": (1, 1, 2, 3),
    "gds_r2": (1, 2, 3, 3),
    "gds_r3": (1, 1, 3, 3),
    "gds_r4": (1, 2, 2, 3),
    "gds_r5": (1, 2, 2, 2),
}


def make_form(row_id, answers=(1,) * 15, **fields):
    """Build a form record. Unspecified fields are null, except the answers, ``study_id`` and ``received_at``."""
    received_at = datetime(2025, 1, 1) + timedelta(hours=row_id % 1000)
    return {
        "row_id": row_id,
        "study_id": 1,
        "received_at": received_at,
        **dict(zip(ANSWERS, answers)),
        **fields,
    }


def random_forms(n_rows, seed=0):
    """Generate forms whose answers worsen with the stage.

    About a third have identical answers. Some have missing or invalid answers, missing labels or a null respondent ID.
    """
    rng = np.random.default_rng(seed)
    forms = []
    for i, row_id in enumerate(rng.permutation(5 * n_rows)[:n_rows].tolist()):
        stage = int(rng.choice(4, p=[0.45, 0.3, 0.17, 0.08]))
        answers = (
            (rng.random(15) < np.linspace(0.97, 0.85, 15) - 0.2 * stage)
            .astype(float)
            .tolist()
        )
        if stage < 2 and i % 5 < 2:
            answers = [1.0] * 15
        answers[4] = 1.0
        if i % 17 == 0:
            answers[i % 15] = (None, float("nan"), 9.0)[i % 3]
        labels = (
            {
                target: classes[stage]
                for target, classes in _STAGE_LABELS_BY_TARGET.items()
            }
            if i % 9
            else {}
        )
        if i % 31 == 0:
            labels.pop(TARGETS[i % 6], None)
        forms.append(
            make_form(
                row_id,
                answers,
                study_id=max(1, i % 6 - 2),
                respondent_id=i // 2 if i % 13 else None,
                **labels,
            )
        )
    return forms


def write_table(data_dir, name, rows, schema_ddl):
    """Write rows to the Parquet table ``name`` and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(schema_ddl)),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)


def write_forms(data_dir, forms):
    return write_table(data_dir, "screenings", forms, to_ddl(SCREENING_TYPES))


def read_complete_forms(data_dir):
    """Read the complete forms in ``data_dir`` into a pandas DataFrame indexed by ``row_id``."""
    forms = pd.read_parquet(f"{data_dir}/screenings.parquet").set_index("row_id")
    return forms[forms[list(ANSWERS)].isin([0, 1]).all(axis=1)]


def get_answer_matrix(forms):
    return forms[list(ANSWERS)].to_numpy()


def build_training_set(forms, target):
    """Return the features, labels and row IDs of the forms with a non-null ``target``."""
    labelled = forms[forms[target].notna()]
    return (
        get_answer_matrix(labelled),
        labelled[target].to_numpy(int),
        labelled.index.to_numpy(),
    )


def random_vectors(n_rows, n_dims=64, n_classes=3, seed=0):
    """Generate clustered, labelled vectors with outliers and invalid rows. Every sixth vector duplicates the first."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(n_classes, size=n_rows)
    vectors = (
        rng.normal(size=(n_classes, n_dims))[labels] * 0.4
        + rng.normal(size=(n_rows, n_dims))
    ).astype("float32")
    vectors[::6] = vectors[0]
    vectors[200:203] *= 1e30
    ids = rng.permutation(3 * n_rows)[:n_rows]
    rows = [
        {"vec_id": int(i), "embedding": v.tolist(), "label": int(y)}
        for i, v, y in zip(ids, vectors, labels)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * (n_dims - 1),
        *[
            [1.0] * (n_dims - 1) + [invalid_value]
            for invalid_value in (None, float("nan"), float("inf"))
        ],
    ]
    rows += [
        {"vec_id": -1 - i, "embedding": vector, "label": 0}
        for i, vector in enumerate(invalid_vectors)
    ]
    rows.append({"vec_id": -99, "embedding": [1.0] * n_dims, "label": None})
    return rows, (vectors.astype(float), labels, ids)


def write_vectors(data_dir, rows):
    return write_table(
        data_dir, "embeddings", rows, "vec_id bigint, embedding array<float>, label int"
    )
