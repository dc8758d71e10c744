"""Column names and types for the screening data."""

# Answer columns of the cognitive test, in form order, grouped by cognitive domain.
ANSWER_GROUPS = {
    "time_orientation": ("day_ok", "month_ok", "year_ok", "season_ok"),
    "place_orientation": ("country_ok", "city_ok", "street_ok", "floor_ok"),
    "verbal_memory": ("forename_ok", "surname_ok", "waytype_ok", "roadname_ok"),
    "place_memory": ("number_ok", "town_ok", "province_ok"),
}
ANSWERS = tuple(answer for group in ANSWER_GROUPS.values() for answer in group)

# Target columns: the seven-level stage of cognitive decline, followed by its coarser groupings.
STAGE = "gds"
TARGETS = (STAGE, "gds_r1", "gds_r2", "gds_r3", "gds_r4", "gds_r5")

REQUIRED_COLUMNS = ("respondent_id", *ANSWERS, *TARGETS)

# The classifiers this library trains, in the order reports list them.
BASELINE = "dummy"
MODELS = (BASELINE, "logistic", "svm_linear", "svm_rbf", "tree", "knn")

# Composite key of a logged model comparison.
STUDY_TARGET = ("study_id", "target")

SCREENING_TYPES = {
    "row_id": "bigint",
    "study_id": "bigint",
    "respondent_id": "bigint",
    **dict.fromkeys(ANSWERS, "double"),
    **dict.fromkeys(TARGETS, "int"),
    "tested_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "remark": "string",
}

PREDICTION_TYPES = {
    "study_id": "bigint",
    "target": "string",
    "model": "string",
    "row_id": "bigint",
    "fold": "int",
    "label": "int",
    "prediction": "int",
    "logged_at": "timestamp_ntz",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in column_types.items()
    )
