"""Disease rates by region of residence.

The address history grows with the population, so it is never assumed to be small. Unless their dates
are needed, records are pre-aggregated by subject before the join, which also reduces a skewed subject
to a few rows. Records with no matching address are grouped under a null region.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import AGE_GROUPS, age_group
from cohortlens.functions.columns import (
    ColumnOrName,
    explode_rows,
    first_matching_label,
)
from cohortlens.functions.measures import disease_fraction, has_disease, ratio
from cohortlens.operators.skew import with_stretch
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    build_agg_exprs,
    as_metric,
    disease_rate_by,
    sum_or_zero,
)
from cohortlens.operators.trends import with_rate_change

AREAS = ("Rural", "Urban", "Other")

_MAX_ARRAY_LENGTH = 2**31 - 1


def normalize_area_type(area_type: ColumnOrName = "area_type") -> Column:
    """Normalize to ``Rural`` or ``Urban``, ignoring case and padding. Any other value maps to ``Other``."""
    normalized = F.lower(F.trim(area_type))
    return first_matching_label(
        {"Rural": normalized == "rural", "Urban": normalized == "urban"}, "Other"
    ).alias("area")


def _latest_region() -> Column:
    """Return an aggregate expression for the latest region. Ties are broken by ascending name, nulls last."""
    newest_first = (-F.unix_date("valid_from")).alias("recency")
    return F.min(F.struct(newest_first, F.isnull("region").alias("unnamed"), "region"))[
        "region"
    ].alias("region")


def get_current_regions(geography: DataFrame) -> DataFrame:
    """Return the latest region for each subject."""
    return geography.groupBy("subject_id").agg(_latest_region())


def aggregate_by_region(
    patients: DataFrame,
    regions: DataFrame,
    dimension: ColumnOrName,
    levels: Sequence[str],
) -> DataFrame:
    """Count records and cases by region and dimension level, omitting empty combinations.

    ``regions`` must have one row per subject. The counts are also pivoted to one row per subject, so the
    join can reuse the partitioning of both sides and needs no extra shuffle.
    """
    records = patients.select(dimension, "subject_id", "target")
    dimension_name = records.columns[0]
    conditions = {}
    for index, level in enumerate(levels):
        conditions[f"patient_count_{index}"] = F.col(dimension_name) == level
        conditions[f"disease_count_{index}"] = (
            F.col(dimension_name) == level
        ) & has_disease()
    subject_counts = records.groupBy("subject_id").agg(
        *(F.count_if(condition).alias(c) for c, condition in conditions.items())
    )
    region_counts = (
        subject_counts.join(regions, "subject_id", "left")
        .groupBy("region")
        .agg(*(F.sum(c).alias(c) for c in conditions))
    )
    unpivot_expr = explode_rows(
        {
            dimension_name: level,
            **{metric: F.col(f"{metric}_{index}") for metric in COUNT_METRICS},
        }
        for index, level in enumerate(levels)
    )
    non_empty_groups = region_counts.select("region", unpivot_expr).filter(
        F.col("patient_count") > 0
    )
    return non_empty_groups.select(
        "region",
        dimension_name,
        *(as_metric(F.col(metric), metric) for metric in COUNT_METRICS),
    )


def regional_prevalence(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute each region's rural and urban disease rates and the gap between them."""

    def sum_for_area(metric: str, area: str) -> Column:
        return sum_or_zero(F.when(F.col("area") == area, F.col(metric)))

    def rate_for_area(area: str) -> Column:
        return ratio(
            sum_for_area("disease_count", area), sum_for_area("patient_count", area)
        )

    return (
        aggregate_by_region(
            patients, get_current_regions(geography), normalize_area_type(), AREAS
        )
        .groupBy("region")
        .agg(
            F.sum("patient_count").alias("patient_count"),
            sum_for_area("patient_count", "Rural").alias("rural_count"),
            sum_for_area("patient_count", "Urban").alias("urban_count"),
            rate_for_area("Rural").alias("rural_fraction"),
            rate_for_area("Urban").alias("urban_fraction"),
            (rate_for_area("Rural") - rate_for_area("Urban")).alias("gap"),
        )
    )


def age_standardized_prevalence(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute each region's crude disease rate and its rate standardized to the overall age distribution.

    The standardized rate is null if a region is missing an age group present in the full table.
    """
    strata = aggregate_by_region(
        patients, get_current_regions(geography), age_group(), AGE_GROUPS
    )
    age_group_size = F.sum("patient_count").over(Window.partitionBy("age_group"))
    region_totals = (
        strata.withColumn("band_size", age_group_size)
        .groupBy("region")
        .agg(
            *build_agg_exprs(strata, COUNT_METRICS),
            F.sum("band_size").alias("covered"),
            F.sum(F.col("band_size") * disease_fraction()).alias("expected_cases"),
        )
    )
    has_all_age_groups = F.col("covered") == patients.agg(F.count("*")).scalar()
    standardized_rate = F.when(has_all_age_groups, ratio("expected_cases", "covered"))
    return region_totals.select(
        "region",
        *COUNT_METRICS,
        disease_fraction(),
        standardized_rate.alias("standardized_fraction"),
    )


def _build_address_histories(geography: DataFrame) -> DataFrame:
    """Return one row per ``resident`` with parallel arrays of move dates (``days``) and ``regions``, in date order.

    Moves are first deduplicated by subject and date, so array length is bounded by the number of calendar days.
    """
    keys = ["subject_id", "valid_from"]
    address_changes = (
        geography.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.min("region").alias("region"))
    )
    sorted_changes = F.sort_array(F.collect_list(F.struct("valid_from", "region")))
    histories = address_changes.groupBy("subject_id").agg(sorted_changes.alias("moves"))
    return histories.selectExpr(
        "subject_id AS resident", "moves.valid_from AS days", "moves.region AS regions"
    )


def regional_trends(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute yearly disease rates by region, using each subject's region as of the observation date.

    Records are shuffled once and never sorted. Each is joined to its subject's single address history row,
    and its region is found by binary search. A range join would compare it with every address in that history.
    """
    records = patients.filter(F.isnotnull("observed_on")).select(
        "subject_id", "observed_on", "target"
    )
    # The resident column is never null. The null-safe join key forces Spark to reshuffle the histories, without
    # which it cannot split a skewed subject's records across tasks.
    join_condition = F.col("subject_id").eqNullSafe(F.col("resident"))
    joined = records.join(
        _build_address_histories(geography).hint("shuffle_hash"), join_condition, "left"
    )
    # _stretch is the number of address changes on or before the observation date.
    search_cols = {"_cuts": F.col("days"), "_at": F.date_add("observed_on", 1)}
    as_of_region = F.get("regions", F.col("_stretch") - 1)
    enriched = with_stretch(
        joined.withColumns(search_cols), _MAX_ARRAY_LENGTH
    ).withColumn("region", as_of_region)
    return with_rate_change(
        disease_rate_by(enriched, "region", F.year("observed_on").alias("year")),
        "region",
        "year",
    )


def population_coverage(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Count residents as of 31 December, examined residents and known cases per region and examination year.

    Unlike the other rates, these count subjects, including those never examined. A diagnosis counts from its
    year onward, regardless of later results. Both tables are pre-aggregated to years per subject before the join.
    """
    dated_records = patients.select(
        "subject_id", "target", F.year("observed_on").alias("year")
    ).dropna(subset="year")
    exam_years = F.lit(dated_records.agg(F.collect_set("year")).first()[0]).cast(
        "array<int>"
    )
    exam_histories = dated_records.groupBy("subject_id").agg(
        F.collect_set("year").alias("seen_in"),
        F.min(F.when(has_disease(), F.col("year"))).alias("ill_since"),
    )
    address_changes = geography.groupBy(
        "subject_id", F.year("valid_from").alias("since")
    ).agg(_latest_region())
    residence_periods = address_changes.withColumn(
        "left_in",
        F.lead("since").over(Window.partitionBy("subject_id").orderBy("since")),
    )
    residence_years = F.filter(
        exam_years,
        lambda year: (year >= F.col("since"))
        & (F.isnull("left_in") | (year < F.col("left_in"))),
    )
    return (
        residence_periods.join(exam_histories, "subject_id", "left")
        .withColumn("year", F.explode(residence_years))
        .groupBy("region", "year")
        .agg(
            F.count("*").alias("residents"),
            F.count_if(F.expr("array_contains(seen_in, year)")).alias("examined"),
            F.count_if(F.expr("seen_in IS NULL OR array_min(seen_in) > year")).alias(
                "never_examined"
            ),
            F.count_if(F.expr("ill_since <= year")).alias("known_cases"),
        )
        .selectExpr(
            "*",
            "examined / residents AS coverage",
            "1000 * known_cases / residents AS cases_per_1000",
        )
    )
