"""Data quality checks to run on extracts and uploads before relying on a model built from them."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from vitalspark.functions.values import is_positive, is_valid_observation
from vitalspark.operators.features import LEAKAGE_MARKER
from vitalspark.operators.patients import count_record_variants
from vitalspark.operators.uploads import (
    OBJECT_KEY,
    STATUSES,
    get_latest_uploads,
    parse_uploads,
)
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import CODE, PATIENT, VALUE, quoted

EXTRACT = "extract_name"

_SKETCH_MERGE_GROUPS = 512


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the extracts into one DataFrame, tagging each row with its ``extract_name``."""
    tagged_dfs = (df.withColumn(EXTRACT, F.lit(name)) for name, df in extracts.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def profile_columns(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact counts of rows, missing values and distinct values per extract and column.

    Rows are unpivoted to one narrow row per column, with a value column for each data type. This
    takes one scan and shuffles only distinct values, whereas multiple distinct aggregations would
    replicate full rows. Distinct counts exclude missing values (null or NaN).
    """
    df = union_extracts(extracts)
    fields = [field for field in df.schema if field.name != EXTRACT]
    dtypes = list(dict.fromkeys(field.dataType for field in fields))
    value_names = [f"value_{index}" for index in range(len(dtypes))]

    def build_cell(index: int, field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, DoubleType | FloatType):
            value = F.when(~F.isnan(value), value)
        values = (
            value if dtype == field.dataType else F.lit(None).cast(dtype)
            for dtype in dtypes
        )
        aliased = (value.alias(name) for value, name in zip(values, value_names))
        return F.struct(
            F.lit(index).alias("column_no"), value.isNull().alias("missing"), *aliased
        )

    cells = F.array(*(build_cell(index, field) for index, field in enumerate(fields)))
    counts = (
        df.select(EXTRACT, F.inline(cells))
        .groupBy(EXTRACT, "column_no", "missing", *value_names)
        .count()
        .groupBy(EXTRACT, "column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("missing"), F.col("count"))).alias("missing_count"),
            F.count_if(~F.col("missing")).alias("distinct_count"),
        )
    )
    column_names = [field.name.lower() for field in fields]
    all_columns_df = create_local_dataframe(
        df.sparkSession,
        [(name, *column) for name in extracts for column in enumerate(column_names)],
        f"{EXTRACT} string, column_no int, column_name string",
    )
    return (
        all_columns_df.join(counts, [EXTRACT, "column_no"], "left")
        .drop("column_no")
        .fillna(0)
    )


def compute_code_coverage(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return measured patient counts and the zero-imputed fraction per extract and code."""
    df = union_extracts(extracts)
    usable_rows = F.col("usable_rows")
    code_counts = (
        df.where(F.col(CODE).isNotNull())
        .groupBy(EXTRACT, CODE, PATIENT)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid_observation()).alias("usable_rows"),
            F.bool_or(is_valid_observation() & (F.col(VALUE) == 0)).alias("has_zero"),
        )
        .groupBy(EXTRACT, CODE)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(usable_rows).alias("usable_rows"),
            F.count_if(usable_rows > 0).alias("measured_patients"),
            F.count_if(usable_rows == 1).alias("single_value_patients"),
            F.count_if("has_zero").alias("zero_value_patients"),
        )
    )
    cohort_sizes = (
        df.where(is_valid_observation())
        .groupBy(EXTRACT)
        .agg(F.count_distinct(PATIENT).alias("size"))
    )
    imputed_fraction = 1 - F.col("measured_patients") / F.col("size")
    joined_df = code_counts.join(cohort_sizes, EXTRACT, "left")
    return joined_df.withColumn("filled_share", imputed_fraction).drop("size")


def find_conflicting_patients(observations: DataFrame) -> DataFrame:
    """Find patients with conflicting ages, genders or labels, which fan out their feature rows."""
    has_conflict = (F.col("attribute_pairs") > 1) | (F.col("label_values") > 1)
    return count_record_variants(observations).where(has_conflict)


def find_dropped_patients(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Find patients who get no features or prediction because all their rows are invalid."""
    reason = (
        F.when(F.col(PATIENT).isNull(), "no_patient")
        .when(F.count(CODE) == 0, "no_code")
        .otherwise("no_value")
    )
    return (
        union_extracts(extracts)
        .groupBy(EXTRACT, PATIENT)
        .agg(
            F.count("*").alias("row_count"),
            reason.alias("reason"),
            F.max("observed_at").alias("last_observed_at"),
            F.bool_or(is_valid_observation()).alias("measured"),
        )
        .where(~F.col("measured"))
        .drop("measured")
    )


def screen_label_leakage(observations: DataFrame) -> DataFrame:
    """Compute the phi coefficient between each code's presence and a positive label."""
    patients = materialize(
        observations.groupBy(PATIENT)
        .agg(
            F.bool_or(is_positive()).alias("positive"),
            F.bool_or(is_valid_observation()).alias("measured"),
        )
        .where("measured")
    )
    class_counts = [
        F.count_if("positive").alias("positives_with"),
        F.count_if(~F.col("positive")).alias("negatives_with"),
    ]
    positives, negatives = patients.agg(*class_counts).first()
    patient_codes = (
        observations.where(is_valid_observation()).select(PATIENT, CODE).distinct()
    )
    code_counts = patient_codes.join(patients, PATIENT).groupBy(CODE).agg(*class_counts)

    positives_with = F.col("positives_with")
    negatives_with = F.col("negatives_with")
    num_with_code = (positives_with + negatives_with).cast("double")
    numerator = positives_with * float(negatives) - negatives_with * float(positives)
    marginal_product = (
        num_with_code
        * (positives + negatives - num_with_code)
        * float(positives * negatives)
    )
    return code_counts.select(
        CODE,
        F.col(CODE).contains(LEAKAGE_MARKER).alias("excluded"),
        positives_with,
        negatives_with,
        (positives - positives_with).alias("positives_without"),
        (negatives - negatives_with).alias("negatives_without"),
        F.try_divide(numerator, F.sqrt(marginal_product)).alias("phi"),
    )


def find_heavy_hitter_patients(
    observations: DataFrame, one_in_n: int = 1000
) -> DataFrame:
    """Find patients who account for at least ``1 / one_in_n`` of rows with a non-null patient key.

    Counts are exact: each task shuffles only one row per patient, so a sketch would save little.
    """
    non_null_df = observations.where(F.col(PATIENT).isNotNull())
    counts = non_null_df.groupBy(PATIENT).agg(F.count("*").alias("estimated_rows"))
    return counts.where(F.col("estimated_rows") * one_in_n >= non_null_df.count())


def estimate_value_quantiles(
    extracts: Mapping[str, DataFrame],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the valid values per extract and code.

    Uses KLL sketches, which are exact up to 16,384 values. Beyond that, each result is an observed
    value with a rank error of at most about 0.02%, and may vary by that much between runs.
    """
    sketch_size = 16_384
    sketches = (
        union_extracts(extracts)
        .where(is_valid_observation())
        .withColumn("merge_group", _assign_merge_group())
        .groupBy(EXTRACT, CODE, "merge_group")
        .agg(F.kll_sketch_agg_double(VALUE, sketch_size).alias("sketch"))
        .groupBy(EXTRACT, CODE)
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    values = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), values))
    return (
        sketches.withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .select("*", quantiles.alias("percentile_no", "quantile_value"))
        .select(EXTRACT, CODE, "percentile_no", "value_count", "quantile_value")
    )


def estimate_monthly_patient_counts(observations: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct patients per month and code, with all subtotals.

    Rows are pre-aggregated per patient because Spark would fall back to sort-based aggregation
    with this many sketches. Subtotals are sketch unions. A theta sketch is exact up to 16,384
    patients, accurate to about 1% beyond that, and unaffected by input order or duplicates.
    """
    lg_nom_entries = 14
    month = F.trunc(F.col("observed_at").cast("date"), "month").alias("month_start")
    return (
        observations.where(is_valid_observation() & F.col("observed_at").isNotNull())
        .groupBy(month, CODE, PATIENT)
        .agg(F.count("*").alias("row_count"))
        .withColumn("merge_group", _assign_merge_group())
        .groupBy("month_start", CODE, "merge_group")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_agg(PATIENT, lg_nom_entries).alias("sketch"),
        )
        .cube("month_start", CODE)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_nom_entries)).alias(
                "patients"
            ),
        )
    )


def _assign_merge_group() -> Column:
    """Return a per-partition salt so that no single task merges all the sketches of a hot key."""
    return F.spark_partition_id() % _SKETCH_MERGE_GROUPS


def validate_uploads(notifications: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's record counts by status and whether it is the current version."""
    # Add a null-status row per file so that files without records are included too.
    upload_ids = lines.select("upload_id").distinct()
    statuses = parse_uploads(lines).select("upload_id", "status")
    status_aggs = [
        F.count_if(F.col("status") == name).alias(f"{name}_lines") for name in STATUSES
    ]
    counts = (
        statuses.unionByName(upload_ids, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(*status_aggs)
    )
    latest_df = get_latest_uploads(notifications).select(
        "upload_id", F.lit(True).alias("is_current")
    )
    notified_df = (
        notifications.select("upload_id", *OBJECT_KEY)
        .distinct()
        .join(latest_df, "upload_id", "left")
    )
    return notified_df.join(counts, "upload_id", "full").fillna(0).fillna(False)
