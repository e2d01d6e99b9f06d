"""Rank modifiable risk factors by the number of excess cases associated with them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.categories import age_decade
from cohortlens.functions.columns import explode_rows
from cohortlens.functions.measures import has_disease, ratio
from cohortlens.functions.risk import risk_factors
from cohortlens.operators.regions import get_current_regions
from cohortlens.operators.tallies import sum_or_zero
from cohortlens.runtime import create_local_df

MODIFIABLE_FACTORS = ("smoker", "obese", "high_cholesterol", "high_bp")


def _build_exposure_conditions() -> dict[str, Column]:
    """Build the conditions for counting each factor's exposed and unexposed records and cases."""
    conditions, factors = {}, risk_factors()
    for factor in MODIFIABLE_FACTORS:
        for group, in_group in (
            ("exposed", factors[factor]),
            ("unexposed", ~factors[factor]),
        ):
            conditions |= {
                f"{factor}_{group}": in_group,
                f"{factor}_{group}_cases": in_group & has_disease(),
            }
    return conditions


def _aggregate_factor_totals(factor: str) -> Column:
    """Aggregate a factor's totals across strata. Strata with no unexposed records add no excess cases."""
    exposed_count = F.col(f"{factor}_exposed")
    exposed_cases = F.col(f"{factor}_exposed_cases")
    expected_cases = exposed_count * ratio(
        f"{factor}_unexposed_cases", f"{factor}_unexposed"
    )
    return F.struct(
        F.lit(factor).alias("factor"),
        sum_or_zero(exposed_count).alias("exposed_count"),
        sum_or_zero(exposed_cases).alias("exposed_cases"),
        F.round(sum_or_zero(exposed_cases - expected_cases), 6).alias("excess_cases"),
    )


def prevention_priorities(patients: DataFrame, geography: DataFrame) -> DataFrame:
    """Rank modifiable risk factors by excess cases, overall and for each current region.

    Excess cases are the observed cases in the exposed group minus those expected at the unexposed rate for
    the same gender and age decade. Ties follow the order of ``MODIFIABLE_FACTORS``. Records are pre-aggregated
    by subject before the address join, and are scanned once for both scopes.
    """
    conditions = _build_exposure_conditions()
    stratum_keys = ["gender", "age_decade"]
    scope_keys = ["scope", "region"]
    sum_exprs = [F.sum(name).alias(name) for name in conditions]
    subjects = patients.groupBy("subject_id", "gender", age_decade())
    subjects = subjects.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    regional_counts = (
        subjects.join(get_current_regions(geography), "subject_id", "left")
        .groupBy("region", *stratum_keys)
        .agg(*sum_exprs)
    )

    scopes = explode_rows(
        [
            {"scope": "region", "region": F.col("region")},
            {"scope": "all", "region": None},
        ]
    )
    strata = (
        regional_counts.select(scopes, *stratum_keys, *conditions)
        .groupBy(*scope_keys, *stratum_keys)
        .agg(*sum_exprs)
    )
    # Add a placeholder row so the "all" scope is present even when the input is empty.
    placeholder_df = create_local_df(patients.sparkSession, [("all",)], "scope string")
    strata = strata.unionByName(placeholder_df, allowMissingColumns=True)
    factor_totals = strata.groupBy(*scope_keys).agg(
        F.array(*map(_aggregate_factor_totals, MODIFIABLE_FACTORS)).alias("verdicts")
    )
    sort_order = F.desc("excess_cases"), F.array_position(
        F.lit(list(MODIFIABLE_FACTORS)), F.col("factor")
    )
    priority = F.row_number().over(Window.partitionBy(*scope_keys).orderBy(*sort_order))
    return factor_totals.select(*scope_keys, F.inline("verdicts")).withColumn(
        "priority", priority
    )
