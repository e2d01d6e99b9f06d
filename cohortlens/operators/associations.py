"""Associations of risk factors and risk rules with the diagnosis. Each analysis takes one scan of the records."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import sum_columns, explode_rows
from cohortlens.functions.measures import has_disease, ratio
from cohortlens.functions.risk import (
    has_high_cholesterol_and_bp,
    has_elevated_cholesterol_or_bp,
    on_high_risk_list,
    risk_factors,
)
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    disease_rate_by,
    grand_totals,
    aggregate_metrics,
)

CORRELATED_FACTORS = (
    "age",
    "cholesterol",
    "resting_bp",
    "max_heart_rate",
    "oldpeak",
    "target",
)


def _build_contingency_tables(
    patients: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Build a 2x2 table of exposure against disease per condition, excluding records where it is null."""
    is_case = has_disease()
    tables = [
        F.struct(
            F.lit(name).alias(label_column),
            F.count_if(is_exposed).alias("exposed_count"),
            F.count_if(is_exposed & is_case).alias("exposed_cases"),
            F.count_if(~is_exposed).alias("unexposed_count"),
            F.count_if(~is_exposed & is_case).alias("unexposed_cases"),
        )
        for name, is_exposed in conditions.items()
    ]
    return (
        patients.agg(F.array(*tables).alias("tables"))
        .select(F.inline("tables"))
        .withColumns(
            {
                "exposed_others": F.col("exposed_count") - F.col("exposed_cases"),
                "unexposed_others": F.col("unexposed_count") - F.col("unexposed_cases"),
            }
        )
    )


def risk_factor_odds(patients: DataFrame) -> DataFrame:
    """Compute the relative risk and odds ratio of disease for each risk factor, excluding its null values."""
    relative_risk = ratio(
        ratio("exposed_cases", "exposed_count"),
        ratio("unexposed_cases", "unexposed_count"),
    )
    odds_ratio = ratio(
        F.col("exposed_cases").cast("double") * F.col("unexposed_others"),
        F.col("exposed_others").cast("double") * F.col("unexposed_cases"),
    )
    return (
        _build_contingency_tables(patients, "factor", risk_factors())
        .withColumns({"relative_risk": relative_risk, "odds_ratio": odds_ratio})
        .drop("exposed_others", "unexposed_others")
    )


def risk_rule_accuracy(patients: DataFrame) -> DataFrame:
    """Compute each risk rule's confusion matrix, sensitivity and specificity against the recorded diagnosis."""
    rules = {
        "high_risk_list": on_high_risk_list(),
        "high_risk_level": has_high_cholesterol_and_bp(),
        "medium_or_high_level": has_elevated_cholesterol_or_bp(),
    }
    flags = {name: rule.eqNullSafe(True) for name, rule in rules.items()}
    true_positives = F.col("exposed_cases")
    false_positives = F.col("exposed_others")
    false_negatives = F.col("unexposed_cases")
    true_negatives = F.col("unexposed_others")
    return _build_contingency_tables(patients, "rule", flags).select(
        "rule",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        false_negatives.alias("false_negatives"),
        true_negatives.alias("true_negatives"),
        ratio(true_positives, true_positives + false_negatives).alias("sensitivity"),
        ratio(true_negatives, true_negatives + false_positives).alias("specificity"),
    )


def risk_factor_combinations(
    patients: DataFrame, min_support_percent: float = 1
) -> DataFrame:
    """Return the disease rate and lift of each risk factor set found in at least ``min_support_percent`` of records.

    Each set of factors is encoded as a bitmask. Records are aggregated by mask, which leaves at most 256
    rows, and each of those rows counts towards all of its subsets.
    """
    factors = risk_factors()
    bits = {name: 2**index for index, name in enumerate(factors)}
    factor_mask = sum_columns(
        F.when(factors[name], bit).otherwise(0) for name, bit in bits.items()
    )
    counts_by_mask = aggregate_metrics(patients, [factor_mask.alias("held")])
    totals = grand_totals(counts_by_mask, *COUNT_METRICS)

    subset = F.col("subset")
    subsets = counts_by_mask.withColumn(
        "subset", F.explode(F.sequence(F.lit(0), "held"))
    )
    subsets = subsets.filter(
        (subset > 0) & (subset.bitwiseAND(F.col("held")) == subset)
    )
    factor_names = (
        F.when(subset.bitwiseAND(bit) > 0, name) for name, bit in bits.items()
    )
    return (
        disease_rate_by(subsets, "subset")
        .filter(
            F.col("patient_count") * 100
            >= totals["patient_count"] * min_support_percent
        )
        .select(
            F.concat_ws("+", *factor_names).alias("factors"),
            F.bit_count(subset).alias("factor_count"),
            *COUNT_METRICS,
            "disease_fraction",
            ratio(
                "disease_fraction",
                ratio(totals["disease_count"], totals["patient_count"]),
            ).alias("lift"),
        )
    )


def factor_correlations(
    patients: DataFrame, factors: Sequence[str] = CORRELATED_FACTORS
) -> DataFrame:
    """Compute Pearson's r for each pair of factors, over the records where both are non-null.

    Sums and cross-products are aggregated once per null pattern, and each pair sums the patterns in which
    both factors are present. That is several times faster than one ``corr`` per pair. Values are shifted
    by a reference record to avoid catastrophic cancellation in the variance when the mean is large.
    """
    offsets = patients.select(*factors).dropna().first() or dict.fromkeys(factors, 0)
    shifted = patients.select(
        *((F.col(f).cast("double") - float(offsets[f])).alias(f) for f in factors)
    )
    null_patterns = shifted.groupBy(*map(F.isnull, factors)).agg(
        F.count("*").alias("n"),
        *(
            F.struct(
                F.sum(f).alias("sum"), F.min(f).alias("min"), F.max(f).alias("max")
            ).alias(f)
            for f in factors
        ),
        *(
            F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}")
            for a, b in combinations_with_replacement(factors, 2)
        ),
    )
    # Add an all-null row so that every pair appears in the result even for empty input.
    null_patterns = null_patterns.unionByName(
        patients.sparkSession.range(1).select(), allowMissingColumns=True
    )
    pairs = null_patterns.select(
        "n",
        explode_rows(
            {
                "factor_a": a,
                "factor_b": b,
                "x": F.col(a),
                "y": F.col(b),
                "xx": F.col(f"{a}_{a}"),
                "yy": F.col(f"{b}_{b}"),
                "xy": F.col(f"{a}_{b}"),
            }
            for a, b in combinations(factors, 2)
        ),
    )

    def null_if_incomplete(name: str) -> Column:
        return F.when(F.isnotnull("xy"), F.col(name))

    n, x, y, xx, yy, xy = (
        F.sum(null_if_incomplete(name))
        for name in ("n", "x.sum", "y.sum", "xx", "yy", "xy")
    )
    x_varies, y_varies = (
        F.min(null_if_incomplete(f"{c}.min")) < F.max(null_if_incomplete(f"{c}.max"))
        for c in "xy"
    )
    r = ratio(n * xy - x * y, F.sqrt((n * xx - x * x) * (n * yy - y * y)))
    return pairs.groupBy("factor_a", "factor_b").agg(
        F.coalesce(n, F.lit(0)).alias("pair_count"),
        F.when(x_varies & y_varies, r).alias("pearson_r"),
    )
