"""Column names and types of the observation table, which has one row per patient measurement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.errors import MissingColumnError

PATIENT = "patient_num"
AGE = "age"
GENDER = "gender_name"
CODE = "observation_code"
VALUE = "obsv_value_numeric"
LABEL = "readmission_flg"

REQUIRED_TYPES = {
    PATIENT: "bigint",
    AGE: "int",
    GENDER: "string",
    CODE: "string",
    VALUE: "double",
    LABEL: "int",
}
SCORING_COLUMNS = (PATIENT, AGE, GENDER, CODE, VALUE)
TRAINING_COLUMNS = (*SCORING_COLUMNS, LABEL)
OPTIONAL_TYPES = {
    "patient_name": "string",
    "residence": "string",
    "condition_name": "string",
    "onset_date": "date",
    "observed_at": "timestamp_ntz",
    "days_since_discharge": "int",
}
OBSERVATION_COLUMNS = (*TRAINING_COLUMNS, *OPTIONAL_TYPES)

# Columns that precede the features in a feature table.
ROW_COLUMNS = (PATIENT, LABEL, AGE, GENDER)


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from the DataFrame."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"the input lacks {', '.join(missing)}; its columns are {', '.join(df.columns)}"
        )


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_observations(
    df: DataFrame,
    *,
    patient: str,
    age: str,
    gender: str,
    code: str,
    value: str,
    label: str | None = None,
    positive_label: int | str | bool = 1,
) -> DataFrame:
    """Map the given columns of an entity-attribute-value table to the observation schema.

    The patient key keeps its type. The label becomes 1 where it equals ``positive_label``,
    stays null where it is unknown, and is 0 otherwise.
    """
    require_columns(
        df, [patient, age, gender, code, value, *([label] if label else [])]
    )
    column_mapping = {AGE: age, GENDER: gender, CODE: code, VALUE: value}
    columns = [F.col(quoted(patient)).alias(PATIENT)]
    for target, source in column_mapping.items():
        columns.append(F.col(quoted(source)).cast(REQUIRED_TYPES[target]).alias(target))
    if label:
        columns.append(
            (F.col(quoted(label)) == positive_label).cast("int").alias(LABEL)
        )
    return df.select(*columns)
