"""Export feature rows as JSON Lines for an external model service.

Each line is ``{"patient_num": ..., "payload": {...}}``. The payload can be sent on its own without
the patient identifier, and the response can still be joined back to the patient.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitalspark.functions.arrays import round_elements
from vitalspark.operators.features import (
    PACKED_COLUMN,
    get_table_features,
    replace_feature_values,
    unpack_features,
)
from vitalspark.schema import GENDER, PATIENT
from vitalspark.sources.files import claim_export_folder

PAYLOAD_DECIMALS = 10


def with_payload(features_df: DataFrame) -> DataFrame:
    """Add a ``payload`` struct of all fields except the patient key, using exact feature names."""
    features = get_table_features(features_df)
    rounded = round_elements(F.col(PACKED_COLUMN), PAYLOAD_DECIMALS)
    unpacked_df = unpack_features(replace_feature_values(features_df, rounded))
    schema = unpacked_df.drop(PATIENT).schema
    non_feature_names = [
        name.upper() for name in features_df.drop(PATIENT, PACKED_COLUMN).columns
    ]
    names = [*non_feature_names, *(feature.name for feature in features)]
    payload_fields = [
        StructField(name, field.dataType) for name, field in zip(names, schema)
    ]
    return unpacked_df.withColumn(
        "payload", F.struct(*schema.names).cast(StructType(payload_fields))
    )


def write_payloads(features_df: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder`` with one JSON line per feature row."""
    claim_export_folder(features_df, folder)
    # The JSON writer rejects names that differ only in case, which ``to_json`` accepts.
    lines = with_payload(features_df).select(F.to_json(F.struct(PATIENT, "payload")))
    lines.write.mode("overwrite").text(folder)


def read_payload_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and explode each payload into one row per field."""
    payloads = spark.read.json(
        folder, schema=f"{PATIENT} bigint, payload map<string, string>", mode="FAILFAST"
    )
    is_text = F.col("member_name") == GENDER.upper()
    return payloads.select(
        PATIENT, F.explode("payload").alias("member_name", "text")
    ).select(
        PATIENT,
        "member_name",
        F.when(~is_text, F.col("text").cast("double")).alias("number_value"),
        F.when(is_text, F.col("text")).alias("text_value"),
    )
