"""Population-level queries by region and time period."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import distributions, prevention, regions, trends
from cohortlens.queries import sql_terms as sql
from cohortlens.queries.personal import RISK_PROGRESS_SQL
from cohortlens.sources.tables import read_patients, read_table


def _read_patients_and_geography(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_patients(spark, data_dir), read_table(spark, data_dir, "geography")


def regional_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rural and urban disease prevalence for each region."""
    return regions.regional_prevalence(*_read_patients_and_geography(spark, data_dir))


REGIONAL_PREVALENCE_SQL = f"""
SELECT region, count(*) AS patient_count,
    count(*) FILTER (area = 'Rural') AS rural_count, count(*) FILTER (area = 'Urban') AS urban_count,
    count(*) FILTER (area = 'Rural' AND target = 1) / nullif(rural_count, 0) AS rural_fraction,
    count(*) FILTER (area = 'Urban' AND target = 1) / nullif(urban_count, 0) AS urban_fraction,
    rural_fraction - urban_fraction AS gap
FROM (SELECT *, {sql.AREA} AS area FROM {sql.RECORDS_WITH_REGION}) GROUP BY region"""


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly disease prevalence by region of residence as of the observation date."""
    return regions.regional_trends(*_read_patients_and_geography(spark, data_dir))


REGIONAL_TRENDS_SQL = f"""
SELECT *, disease_fraction - lag(disease_fraction) OVER (PARTITION BY region ORDER BY year) AS change
FROM (
    SELECT region, year(observed_on)::INT AS year, {sql.RATES}
    FROM (SELECT * FROM patients WHERE observed_on IS NOT NULL) record
    ASOF LEFT JOIN (SELECT subject_id, valid_from, min(region) AS region FROM geography GROUP BY ALL) home
        ON record.subject_id = home.subject_id AND observed_on >= valid_from
    GROUP BY ALL)"""


def age_standardized_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease prevalence per region, standardized to the age distribution of the full table."""
    return regions.age_standardized_prevalence(
        *_read_patients_and_geography(spark, data_dir)
    )


AGE_STANDARDIZED_PREVALENCE_SQL = f"""
WITH cells AS (
    SELECT region, {sql.AGE_GROUP} AS band, {sql.RATES} FROM {sql.RECORDS_WITH_REGION} GROUP BY ALL
), weights AS (
    SELECT {sql.AGE_GROUP} AS band, count(*) / sum(count(*)) OVER () AS weight FROM patients GROUP BY 1
)
SELECT region, sum(cells.patient_count)::BIGINT AS patient_count,
    sum(cells.disease_count)::BIGINT AS disease_count,
    sum(cells.disease_count) / sum(cells.patient_count) AS disease_fraction,
    if(count(*) = (SELECT count(*) FROM weights), sum(weight * cells.disease_fraction), NULL)
        AS standardized_fraction
FROM cells JOIN weights USING (band) GROUP BY region"""


def prevalence_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease prevalence and its period-over-period change by year, quarter and month."""
    return trends.prevalence_over_time(read_patients(spark, data_dir))


PREVALENCE_OVER_TIME_SQL = f"""
SELECT *, disease_fraction - lag(disease_fraction) OVER (PARTITION BY grain ORDER BY period_start) AS change
FROM (
    SELECT grain, date_trunc(grain, observed_on)::DATE AS period_start, {sql.RATES}
    FROM (SELECT *, unnest(['year', 'quarter', 'month']) AS grain FROM patients WHERE observed_on IS NOT NULL)
    GROUP BY ALL)"""


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk level transitions between consecutive visits."""
    return trends.risk_transitions(read_patients(spark, data_dir))


RISK_TRANSITIONS_SQL = f"""
SELECT previous_risk_level AS from_level, risk_level AS to_level, count(*) AS transition_count,
    count(DISTINCT subject_id) AS subject_count,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_risk_level) AS fraction,
    sum(days_since_previous) / count(*) AS avg_days
FROM ({RISK_PROGRESS_SQL}) WHERE previous_patient_id IS NOT NULL GROUP BY 1, 2"""


def cohort_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning subjects and cumulative diagnoses for each entry-year cohort."""
    return trends.cohort_follow_up(read_patients(spark, data_dir))


COHORT_FOLLOW_UP_SQL = f"""
WITH people AS (
    SELECT subject_id, min(year(observed_on)) AS entered,
        min(year(observed_on)) FILTER (target = 1) AS diagnosed
    FROM {sql.VISITS} GROUP BY 1
), seen AS (
    SELECT entered, year(observed_on) AS year, count(DISTINCT subject_id) AS subjects_seen,
        count(DISTINCT subject_id) FILTER (target = 1) AS subjects_with_disease
    FROM {sql.VISITS} JOIN people USING (subject_id) GROUP BY 1, 2
)
SELECT entered::INT AS entry_year, (year - entered)::INT AS years_since, count(*) AS cohort_size,
    subjects_seen, subjects_with_disease, count(*) FILTER (diagnosed <= year) AS diagnosed_so_far
FROM seen JOIN people USING (entered) GROUP BY ALL"""


def disease_free_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier disease-free survival by risk level at the first visit."""
    return trends.disease_free_survival(read_patients(spark, data_dir))


_ENTRANTS = f"""
    SELECT first({sql.RISK_LEVEL} ORDER BY observed_on, patient_id) AS risk_level,
        bool_or(target = 1) AS onset, min(observed_on) AS first_on,
        coalesce(min(observed_on) FILTER (target = 1), max(observed_on)) AS end_on, (end_on - first_on)::INT AS days
    FROM {sql.VISITS} GROUP BY subject_id HAVING first(target ORDER BY observed_on, patient_id) = 0"""

DISEASE_FREE_SURVIVAL_SQL = f"""
WITH people AS ({_ENTRANTS}), steps AS (
    SELECT risk_level, days,
        (SELECT count(*) FROM people p WHERE p.risk_level = o.risk_level AND p.days >= o.days) AS at_risk,
        onsets
    FROM (SELECT risk_level, days, count(*) AS onsets FROM people WHERE onset GROUP BY ALL) o
)
SELECT *, product(1 - onsets / at_risk) OVER (PARTITION BY risk_level ORDER BY days) AS survival FROM steps"""


def disease_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidence per 1,000 person-years at risk, by calendar year and risk level at the first visit."""
    return trends.disease_incidence(read_patients(spark, data_dir))


DISEASE_INCIDENCE_SQL = f"""
SELECT year::INT AS year, risk_level, count(*) AS subject_count,
    sum(least(end_on, make_date(year + 1, 1, 1)) - greatest(first_on, make_date(year, 1, 1))) / 365.25 AS person_years,
    count(*) FILTER (onset AND year(end_on) = year) AS onsets, 1000 * onsets / nullif(person_years, 0) AS rate_per_1000
FROM (SELECT *, unnest(generate_series(year(first_on), year(end_on))) AS year FROM ({_ENTRANTS}))
GROUP BY 1, 2"""


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects by year and risk level, and overall."""
    return distributions.approx_distinct_subjects(read_patients(spark, data_dir))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resident counts, the fraction examined and known cases per 1,000, by region and year."""
    return regions.population_coverage(*_read_patients_and_geography(spark, data_dir))


POPULATION_COVERAGE_SQL = """
WITH homes AS (
    SELECT subject_id, region, year
    FROM geography JOIN (SELECT DISTINCT year(observed_on)::INT AS year FROM patients) ON year(valid_from) <= year
    QUALIFY row_number() OVER (PARTITION BY subject_id, year ORDER BY valid_from DESC, region NULLS LAST) = 1)
SELECT region, year, count(DISTINCT homes.subject_id) AS residents,
    count(DISTINCT homes.subject_id) FILTER (year(observed_on) = year) AS examined,
    count(*) FILTER (observed_on IS NULL) AS never_examined,
    count(DISTINCT homes.subject_id) FILTER (target = 1) AS known_cases,
    examined / residents AS coverage, 1000 * known_cases / residents AS cases_per_1000
FROM homes LEFT JOIN patients ON homes.subject_id = patients.subject_id AND year(observed_on) <= year
GROUP BY region, year"""


def prevention_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoking, obesity, cholesterol and blood pressure ranked by their excess cases, overall and per region."""
    return prevention.prevention_priorities(
        *_read_patients_and_geography(spark, data_dir)
    )


PREVENTION_PRIORITIES_SQL = f"""
WITH members AS (
    SELECT 'region' AS scope, * FROM {sql.RECORDS_WITH_REGION}
    UNION ALL BY NAME SELECT 'all' AS scope, * FROM patients
    UNION ALL BY NAME SELECT 'all' AS scope
), exposures AS (
    SELECT scope, region, gender, {sql.AGE_DECADE} AS age_decade, target, unnest([1, 2, 3, 4]) AS listed,
        unnest(['smoker', 'obese', 'high_cholesterol', 'high_bp']) AS factor,
        unnest([smoker = 1, bmi >= 30, cholesterol > 240, resting_bp > 140]) AS exposed
    FROM members
), strata AS (
    SELECT scope, region, factor, listed, count(*) FILTER (exposed) AS n,
        count(*) FILTER (exposed AND target = 1) AS cases, avg((target = 1)::INT) FILTER (NOT exposed) AS base_rate
    FROM exposures GROUP BY scope, region, factor, listed, gender, age_decade)
SELECT * EXCLUDE (listed),
    row_number() OVER (PARTITION BY scope, region ORDER BY excess_cases DESC, listed)::INT AS priority
FROM (
    SELECT scope, region, factor, listed, sum(n)::BIGINT AS exposed_count, sum(cases)::BIGINT AS exposed_cases,
        round(coalesce(sum(cases - n * base_rate), 0), 6) AS excess_cases
    FROM strata GROUP BY ALL)"""
