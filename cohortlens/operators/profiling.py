"""Data profiling and integrity checks for staged and stored records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import any_of, explode_rows
from cohortlens.functions.measures import ratio
from cohortlens.functions.numerals import is_missing
from cohortlens.operators import cleaning
from cohortlens.operators.skew import hot_values
from cohortlens.operators.tallies import grand_totals, sum_or_zero
from cohortlens.runtime import broadcast_if_small
from cohortlens.schema import DOMAINS, FIELDS, REQUIRED_COLUMNS


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the table's shape."""
    names, dtypes = zip(*df.dtypes)
    counts = df.agg(
        F.array(*(F.count(f"`{name}`") for name in names)).alias("filled"),
        F.count("*").alias("row_count"),
    )
    return counts.select(
        F.posexplode("filled").alias("position", "non_null_count"), "row_count"
    ).select(
        "position",
        F.get(F.lit(list(names)), "position").alias("column_name"),
        F.get(F.lit(list(dtypes)), "position").alias("dtype"),
        "non_null_count",
        "row_count",
        F.lit(len(names)).alias("column_count"),
    )


def preview_rows(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``, or arbitrary rows if no order is given.

    A cutoff for the leading sort column is computed first, reading only that column. Filtering on the
    cutoff then lets the scan of the remaining columns skip most of the data.
    """
    if not order_by:
        return df.limit(num_rows)
    leading_col = F.col(order_by[0])
    cutoff = (
        df.select(leading_col)
        .orderBy(leading_col)
        .limit(num_rows)
        .agg(F.max(leading_col))
        .first()[0]
    )
    return (
        df.filter(leading_col.isNull() | (leading_col <= cutoff))
        .orderBy(*order_by)
        .limit(num_rows)
    )


def _count_duplicate_keys(patients: DataFrame) -> DataFrame:
    """Count total minus distinct keys. Packing 64 adjacent keys per bitmap shrinks the shuffle by up to 64x."""
    key_bit = F.expr("shiftleft(1L, CAST(patient_id & 63 AS INT))")
    buckets = patients.groupBy(F.shiftright("patient_id", 6))
    duplicate_counts = buckets.agg(
        (F.count("patient_id") - F.bit_count(F.bit_or(key_bit))).alias("repeats")
    )
    return duplicate_counts.agg(sum_or_zero("repeats").alias("repeats"))


def check_domains(patients: DataFrame) -> DataFrame:
    """Count violations of each code domain and of the required-field and unique-key constraints."""
    violations = {field: ~F.col(field).isin(*codes) for field, codes in DOMAINS.items()}
    violations["required_fields"] = any_of(map(F.isnull, REQUIRED_COLUMNS))
    counts = patients.agg(
        *(F.count_if(condition).alias(rule) for rule, condition in violations.items())
    )
    key_violations = _count_duplicate_keys(patients).select(
        F.lit("unique_key"), "repeats"
    )
    return counts.select(
        explode_rows({"rule": r, "violations": F.col(r)} for r in violations)
    ).union(key_violations)


def audit_load(records: DataFrame, group_col: str = "file_name") -> DataFrame:
    """Count incomplete, rejected and loaded records per source, plus a grand total row with a null source."""
    statuses = (cleaning.INCOMPLETE, cleaning.REJECTED, cleaning.LOADED)
    counts = cleaning.validate_records(records).groupBy(group_col, "status").count()
    rollup_rows = counts.withColumn(
        group_col, F.explode(F.array(group_col, F.lit(None)))
    )
    # Add an all-null row so the grand total is present even when the input is empty.
    rollup_rows = rollup_rows.unionByName(
        records.sparkSession.range(1).select(), allowMissingColumns=True
    )
    return rollup_rows.groupBy(group_col).agg(
        sum_or_zero("count").alias("rows_read"),
        *(
            sum_or_zero(F.when(F.col("status") == s, F.col("count"))).alias(f"rows_{s}")
            for s in statuses
        ),
    )


def missing_field_patterns(records: DataFrame) -> DataFrame:
    """Count records for each combination of missing fields. Complete records have an empty pattern."""
    field_bits = {field: 2**index for index, field in enumerate(FIELDS)}
    bitmask_sql = " + ".join(
        f"if({is_missing(field)}, {bit}, 0)" for field, bit in field_bits.items()
    )
    pattern_counts = records.groupBy(F.expr(bitmask_sql).alias("pattern")).agg(
        F.count("*").alias("row_count")
    )
    missing_names = (
        F.expr(f"if(pattern & {bit} > 0, '{field}', NULL)")
        for field, bit in field_bits.items()
    )
    return pattern_counts.select(
        F.concat_ws(",", *missing_names).alias("missing_fields"),
        F.bit_count("pattern").alias("field_count"),
        "row_count",
        ratio(
            "row_count", grand_totals(pattern_counts, "row_count")["row_count"]
        ).alias("fraction"),
    )


def repeated_loads(patients: DataFrame) -> DataFrame:
    """Find duplicate records, ignoring key and load time, and map each to its original record.

    Most duplicate groups are resolved with a window in a single shuffle. Skewed groups too large for
    that are aggregated and joined back to their records, by broadcast when possible. The fingerprint is
    used only to partition and sort; equality is always checked on the actual column values.
    """
    content_cols = [
        name for name in patients.columns if name not in ("patient_id", "created_at")
    ]
    fingerprint = F.xxhash64(*content_cols)
    hot_keys = hot_values(patients, fingerprint, patients.count())
    records = patients.select(
        "patient_id", fingerprint.alias("_fingerprint"), *content_cols
    )
    is_hot_key = F.col("_fingerprint").isin(hot_keys)

    duplicate_window = Window.partitionBy("_fingerprint", *content_cols)
    resolved = records.filter(~is_hot_key).select(
        "patient_id",
        F.min("patient_id").over(duplicate_window).alias("original_id"),
        F.count("*").over(duplicate_window).alias("copy_count"),
    )
    if hot_keys:
        skewed_records = records.filter(is_hot_key).select(
            "patient_id", F.struct(*content_cols).alias("content")
        )
        duplicate_groups = skewed_records.groupBy("content").agg(
            F.min("patient_id").alias("original_id"), F.count("*").alias("copy_count")
        )
        resolved = resolved.unionByName(
            skewed_records.join(broadcast_if_small(duplicate_groups), "content").drop(
                "content"
            )
        )
    return resolved.filter(F.col("patient_id") != F.col("original_id"))
