"""DuckDB SQL fragments shared across queries."""

from cohortlens.schema import FIELDS

FIELD_LIST = ", ".join(FIELDS)

AGE_GROUP = """CASE WHEN age < 40 THEN 'Under 40' WHEN age <= 50 THEN '40-50'
    WHEN age <= 60 THEN '51-60' ELSE 'Over 60' END"""
AGE_DECADE = "(floor(age / 10) * 10)::INT"
AGE_CATEGORY = "CASE WHEN age < 40 THEN 'Young' WHEN age <= 60 THEN 'Middle-aged' ELSE 'Senior' END"
CHEST_PAIN_CATEGORY = """CASE chest_pain_type WHEN 0 THEN 'Typical Angina' WHEN 1 THEN 'Atypical Angina'
    WHEN 2 THEN 'Non-anginal Pain' ELSE 'Asymptomatic' END"""
CHOLESTEROL_CATEGORY = (
    "if(cholesterol < 200, 'Normal', if(cholesterol < 240, 'Borderline High', 'High'))"
)
BP_CATEGORY = "if(resting_bp < 120, 'Normal', if(resting_bp < 140, 'Prehypertension', 'Hypertension'))"
BMI_CATEGORY = "if(bmi < 18.5, 'Underweight', if(bmi < 25, 'Normal', if(bmi < 30, 'Overweight', 'Obese')))"
RISK_LEVEL = """CASE WHEN cholesterol > 240 AND resting_bp > 140 THEN 'High Risk'
    WHEN cholesterol > 200 OR resting_bp > 120 THEN 'Medium Risk' ELSE 'Low Risk' END"""
ON_HIGH_RISK_LIST = "(cholesterol > 240 AND resting_bp > 140 AND age > 50)"
AREA = "CASE lower(trim(area_type, ' ')) WHEN 'rural' THEN 'Rural' WHEN 'urban' THEN 'Urban' ELSE 'Other' END"

CASE_COUNT = "count(*) FILTER (target = 1)"
COUNTS = f"count(*) AS patient_count, {CASE_COUNT} AS disease_count"
RATES = f"{COUNTS}, {CASE_COUNT} / count(*) AS disease_fraction"

VISITS = (
    "(SELECT * FROM patients WHERE subject_id IS NOT NULL AND observed_on IS NOT NULL)"
)
LATEST_VISITS = f"""(SELECT * FROM {VISITS}
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY observed_on DESC, patient_id DESC) = 1)"""
RECORDS_WITH_REGION = """(SELECT patients.*, region FROM patients LEFT JOIN (
    SELECT * FROM geography
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY valid_from DESC, region NULLS LAST) = 1
) USING (subject_id))"""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero to ``scale`` decimal places."""
    factor = 10**scale
    magnitude = f"(2 * abs({numerator})::HUGEINT * {factor} + {denominator}) // (2 * nullif({denominator}, 0))"
    return f"(sign({numerator}) * ({magnitude}))::DOUBLE / {factor}"


def mean(expr: str, scale: int) -> str:
    return rounded_ratio(f"sum({expr})", f"count({expr})", scale)


def percent_of(total: str) -> str:
    """Build SQL for a group's row count as a percentage of ``total``."""
    return rounded_ratio("100 * count(*)", total, 2)


KPIS = f"""count(patient_id) AS total_patients,
    {rounded_ratio(f"100 * {CASE_COUNT}", "count(patient_id)", 1)} AS disease_prevalence,
    {mean("age", 1)} AS avg_age,
    count(*) FILTER ({ON_HIGH_RISK_LIST}) AS high_risk_patients"""


def statistics_query(relation: str) -> str:
    return f"""
    SELECT gender, {AGE_DECADE} AS age_decade, count(*) AS total_patients, {CASE_COUNT} AS disease_count,
        {mean("cholesterol", 2)} AS avg_cholesterol, {mean("resting_bp", 2)} AS avg_bp,
        {mean("max_heart_rate", 2)} AS avg_heart_rate
    FROM {relation} GROUP BY ALL ORDER BY 2, 1"""


def is_missing(field: str) -> str:
    return f"coalesce(trim({field}, ' ') IN ('', 'NA', 'N/A', 'NaN', 'null'), true)"


def cast_to_stored_type(field: str) -> str:
    """Build SQL that converts a string field to its stored representation, or null if it is invalid."""
    trimmed = f"trim({field}, ' ')"
    is_zero = f"NOT regexp_matches({trimmed}, '[1-9]')"
    cast_expr = {
        "gender": rf"CASE WHEN {is_zero} THEN 'Female' WHEN {trimmed} SIMILAR TO '\+?0*1(\.0*)?' THEN 'Male' END",
        "target": f"if({is_zero} OR {trimmed} LIKE '-%', 0, 1)",
        "oldpeak": f"try_cast({trimmed} AS DECIMAL(3, 1))",
    }.get(field, f"try_cast(try_cast({trimmed} AS DECIMAL(18, 0)) AS INT)")
    return rf"CASE WHEN {trimmed} SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)' THEN {cast_expr} END"


IS_INCOMPLETE = "(" + " OR ".join(map(is_missing, FIELDS)) + ")"
FIRST_INVALID_FIELD = (
    "CASE "
    + " ".join(f"WHEN {cast_to_stored_type(f)} IS NULL THEN '{f}'" for f in FIELDS)
    + " END"
)


def valid_records_query(relation: str) -> str:
    """Build a subquery that casts string fields to their stored types and keeps only valid records."""
    cast_exprs = ", ".join(
        f"{cast_to_stored_type(field)} AS {field}" for field in FIELDS
    )
    all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in FIELDS)
    return f"(SELECT * FROM (SELECT * REPLACE ({cast_exprs}) FROM {relation}) WHERE {all_not_null})"


SPLIT_RAW_LINES = f"""(
    SELECT file_id, line_no, line, {", ".join(f"cells[{i}] AS {f}" for i, f in enumerate(FIELDS, 1))}
    FROM (SELECT DISTINCT file_id, line_no, line, string_split(line, ',') AS cells FROM raw_lines)
    WHERE len(cells) = {len(FIELDS)})"""

SELECTED_UPLOADS = rf"""(
    SELECT *, coalesce(list_has_all(names, {list(FIELDS)}), false) AS is_sound FROM (
        SELECT folder_id, file_name, string_split_regex(body, '\r?\n') AS lines,
            list_transform(
                string_split(regexp_replace(lines[1], '^' || chr(65279), ''), ','), lambda n: trim(n, ' ')
            ) AS names
        FROM (
            SELECT *, list_position(['revised.csv', 'staged.csv', 'backup.csv'], file_name) AS preference
            FROM upload_files)
        QUALIFY preference = min(preference) OVER (PARTITION BY folder_id)))"""
