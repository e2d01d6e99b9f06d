"""Disease associations for risk factors, rules and segments, and distributions of clinical measurements."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import associations, distributions, segments
from cohortlens.queries import sql_terms as sql
from cohortlens.sources.tables import read_patients

_FACTORS = {
    "age_over_50": "age > 50",
    "exercise_angina": "exercise_induced_angina = 1",
    "high_bp": "resting_bp > 140",
    "high_cholesterol": "cholesterol > 240",
    "high_sugar": "fasting_blood_sugar = 1",
    "male": "gender = 'Male'",
    "obese": "bmi >= 30",
    "smoker": "smoker = 1",
}

_SEGMENT = f"""{sql.AGE_GROUP} AS age_group, gender, {sql.BMI_CATEGORY} AS bmi_category,
    {sql.CHOLESTEROL_CATEGORY} AS cholesterol_category, smoker"""
_SEGMENT_RATES = (
    f"(SELECT {_SEGMENT}, {sql.RATES} FROM patients GROUP BY ALL HAVING count(*) >= 10)"
)


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric factors and the outcome."""
    return associations.factor_correlations(read_patients(spark, data_dir))


FACTOR_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS factor_a, '{b}' AS factor_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS pearson_r
    FROM patients WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(associations.CORRELATED_FACTORS, 2)
)


def risk_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk rule's confusion matrix, sensitivity and specificity against the recorded diagnosis."""
    return associations.risk_rule_accuracy(read_patients(spark, data_dir))


RISK_RULE_ACCURACY_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule,
        count(*) FILTER (flagged AND ill) AS true_positives,
        count(*) FILTER (flagged AND NOT ill) AS false_positives,
        count(*) FILTER (NOT flagged AND ill) AS false_negatives,
        count(*) FILTER (NOT flagged AND NOT ill) AS true_negatives,
        true_positives / nullif(true_positives + false_negatives, 0) AS sensitivity,
        true_negatives / nullif(true_negatives + false_positives, 0) AS specificity
    FROM (SELECT coalesce({condition}, false) AS flagged, target = 1 AS ill FROM patients)"""
    for rule, condition in {
        "high_risk_list": sql.ON_HIGH_RISK_LIST,
        "high_risk_level": f"{sql.RISK_LEVEL} = 'High Risk'",
        "medium_or_high_level": f"{sql.RISK_LEVEL} <> 'Low Risk'",
    }.items()
)


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative risk and odds ratio of disease for each of the eight risk factors."""
    return associations.risk_factor_odds(read_patients(spark, data_dir))


RISK_FACTOR_ODDS_SQL = " UNION ALL ".join(f"""SELECT '{factor}' AS factor,
        count(*) FILTER ({condition}) AS exposed_count,
        count(*) FILTER ({condition} AND target = 1) AS exposed_cases,
        count(*) FILTER (NOT {condition}) AS unexposed_count,
        count(*) FILTER (NOT {condition} AND target = 1) AS unexposed_cases,
        exposed_cases / nullif(exposed_count, 0) / nullif(unexposed_cases / nullif(unexposed_count, 0), 0)
            AS relative_risk,
        exposed_cases * (unexposed_count - unexposed_cases)
            / nullif((exposed_count - exposed_cases) * unexposed_cases, 0) AS odds_ratio
    FROM patients""" for factor, condition in _FACTORS.items())


def risk_factor_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disease rate and lift for each risk factor combination with at least 1% support."""
    return associations.risk_factor_combinations(read_patients(spark, data_dir))


RISK_FACTOR_COMBINATIONS_SQL = f"""
WITH RECURSIVE held AS (
    {" UNION ALL ".join(f"SELECT patient_id, target, '{factor}' AS factor FROM patients WHERE {condition}"
                        for factor, condition in _FACTORS.items())}
), combined AS (
    SELECT patient_id, target, factor, factor AS factors, 1 AS factor_count FROM held
    UNION ALL
    SELECT patient_id, held.target, held.factor, factors || '+' || held.factor, factor_count + 1
    FROM combined JOIN held USING (patient_id) WHERE held.factor > combined.factor
)
SELECT factors, factor_count, {sql.RATES},
    disease_fraction / (SELECT nullif({sql.CASE_COUNT}, 0) / count(*) FROM patients) AS lift
FROM combined GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(*) FROM patients)"""


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 segments by disease rate."""
    return segments.high_risk_segments(read_patients(spark, data_dir))


HIGH_RISK_SEGMENTS_SQL = f"""
SELECT row_number() OVER (
    ORDER BY disease_fraction DESC, patient_count DESC, {", ".join(segments.SEGMENT_KEYS)} NULLS FIRST
)::INT AS rank, *
FROM {_SEGMENT_RATES} ORDER BY rank LIMIT 20"""


def campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects whose latest visit is disease-free and in a segment with a disease rate lift of 1.5 or more."""
    return segments.campaign_list(read_patients(spark, data_dir))


CAMPAIGN_LIST_SQL = f"""
SELECT person.*, disease_fraction AS segment_fraction
FROM (SELECT subject_id, patient_id, {_SEGMENT} FROM {sql.LATEST_VISITS} WHERE target = 0) person
JOIN {_SEGMENT_RATES} segment
    ON {" AND ".join(f"person.{key} IS NOT DISTINCT FROM segment.{key}" for key in segments.SEGMENT_KEYS)}
WHERE 2 * disease_count * (SELECT count(*) FROM patients)
    >= 3 * patient_count * (SELECT {sql.CASE_COUNT} FROM patients)"""


def measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of each measure by disease status."""
    return distributions.measure_quartiles(read_patients(spark, data_dir))


MEASURE_QUARTILES_SQL = f"""
SELECT measure, target, count(*) AS value_count, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({" UNION ALL ".join(f"SELECT '{name}' AS measure, target, {name}::DOUBLE AS value FROM patients"
                          for name in distributions.MEASURES)})
WHERE value IS NOT NULL AND (measure <> 'cholesterol' OR value > 0) GROUP BY ALL"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measure by gender, for slider ranges and chart axes."""
    return distributions.approx_measure_quantiles(read_patients(spark, data_dir))
