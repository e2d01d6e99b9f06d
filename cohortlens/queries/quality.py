"""Data quality audits for deliveries, staged records and the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import consistency, deliveries, profiling
from cohortlens.queries import sql_terms as sql
from cohortlens.schema import DOMAINS, FIELDS, STORED_RECORD
from cohortlens.sources.tables import SCHEMAS, read_patients, read_table, table_path

_PROFILED_TABLES = ("staged_records", "patients")


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected input file and its validation status for each delivery folder."""
    return deliveries.audit_uploads(read_table(spark, data_dir, "upload_files"))


UPLOAD_AUDIT_SQL = f"""
SELECT folder_id, file_name,
    CASE WHEN file_name IS NULL THEN 'no_file' WHEN is_sound THEN 'ok' ELSE 'bad_header' END AS status,
    if(is_sound, len(names), NULL)::INT AS column_count,
    if(is_sound, len(filled), NULL) AS line_count,
    if(is_sound, len(list_filter(filled, lambda l: len(string_split(l, ',')) <> len(names))), NULL)
        AS malformed_count
FROM (SELECT DISTINCT folder_id FROM upload_files)
LEFT JOIN (
    SELECT *, list_filter(lines[2:], lambda l: trim(l, ' ') <> '') AS filled FROM {sql.SELECTED_UPLOADS}
) USING (folder_id)"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, rejected and loaded staged records, per file and in total."""
    return profiling.audit_load(read_table(spark, data_dir, "staged_records"))


LOAD_AUDIT_SQL = f"""
SELECT file_name, count(*) AS rows_read, count(*) FILTER (incomplete) AS rows_incomplete,
    count(*) FILTER (NOT incomplete AND fault IS NOT NULL) AS rows_rejected,
    count(*) FILTER (fault IS NULL) AS rows_loaded
FROM (SELECT file_name, {sql.IS_INCOMPLETE} AS incomplete, {sql.FIRST_INVALID_FIELD} AS fault FROM staged_records)
GROUP BY ROLLUP (file_name)"""


def missing_field_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged records by combination of missing fields, to show why the load drops rows."""
    return profiling.missing_field_patterns(
        read_table(spark, data_dir, "staged_records")
    )


MISSING_FIELD_PATTERNS_SQL = f"""
SELECT concat_ws(',', {", ".join(f"if({sql.is_missing(f)}, '{f}', NULL)" for f in FIELDS)}) AS missing_fields,
    {" + ".join(f"{sql.is_missing(f)}::INT" for f in FIELDS)} AS field_count,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS fraction
FROM staged_records GROUP BY 1, 2"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the stored table."""
    return profiling.table_shape(spark.read.parquet(table_path(data_dir, "patients")))


TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE patients))::INT AS column_count FROM patients"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and non-null counts of the staged and stored tables, using their on-disk schemas."""
    staged_profile, stored_profile = (
        profiling.column_profile(spark.read.parquet(table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in _PROFILED_TABLES
    )
    return staged_profile.union(stored_profile)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {position} AS position, '{column.name}' AS column_name,
        '{column.dataType.simpleString()}' AS dtype, count({column.name}) AS non_null_count,
        count(*) AS row_count, {len(SCHEMAS[table])} AS column_count FROM {table}"""
    for table in _PROFILED_TABLES
    for position, column in enumerate(SCHEMAS[table])
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten stored records, ordered by ``patient_id``."""
    return profiling.preview_rows(
        read_patients(spark, data_dir).select(*STORED_RECORD.names), 10, ["patient_id"]
    )


PREVIEW_ROWS_SQL = (
    f"SELECT patient_id, {sql.FIELD_LIST}, created_at FROM patients ORDER BY 1 LIMIT 10"
)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the domain, not-null and unique key constraints in the stored table."""
    return profiling.check_domains(read_patients(spark, data_dir))


CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, {violations} AS violations FROM patients"
    for rule, violations in {
        **{
            field: f"count(*) FILTER ({field} NOT IN {codes})"
            for field, codes in DOMAINS.items()
        },
        "required_fields": "count(*) FILTER (patient_id IS NULL OR age IS NULL OR gender IS NULL OR target IS NULL)",
        "unique_key": "count(patient_id) - count(DISTINCT patient_id)",
    }.items()
)


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate examinations that were reloaded under a new key."""
    return profiling.repeated_loads(read_patients(spark, data_dir))


REPEATED_LOADS_SQL = f"""
SELECT patient_id, min(patient_id) OVER copies AS original_id, count(*) OVER copies AS copy_count
FROM patients
WINDOW copies AS (PARTITION BY {sql.FIELD_LIST}, bmi, smoker, area_type, subject_id, observed_on)
QUALIFY patient_id <> original_id"""


def subject_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subjects with inconsistent gender, birth year or diagnosis history."""
    return consistency.find_subject_conflicts(read_patients(spark, data_dir))


SUBJECT_CONFLICTS_SQL = """
SELECT subject_id, count(*) AS record_count,
    count(DISTINCT gender) FILTER (gender IN ('Male', 'Female')) = 2 AS two_genders,
    max(year(observed_on) - age) - min(year(observed_on) - age) AS birth_year_spread,
    coalesce(max(observed_on) FILTER (target = 0) > min(observed_on) FILTER (target = 1), false) AS diagnosis_reverted
FROM patients WHERE subject_id IS NOT NULL
GROUP BY 1 HAVING two_genders OR birth_year_spread > 2 OR diagnosis_reverted"""


def chest_pain_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each staged file uses 0-based or 1-based chest pain codes."""
    return consistency.detect_chest_pain_coding(
        read_table(spark, data_dir, "staged_records")
    )


CHEST_PAIN_CODING_SQL = f"""
SELECT file_name, count(code) AS coded_count,
    count(*) FILTER (code = 0) AS zero_count, count(*) FILTER (code = 4) AS four_count,
    if(zero_count > 0, if(four_count > 0, 'mixed', 'from_0'), if(four_count > 0, 'from_1', 'unknown')) AS coding
FROM (SELECT file_name, {sql.cast_to_stored_type("chest_pain_type")} AS code FROM staged_records) GROUP BY 1"""


def geography_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects and records affected by each type of address history issue."""
    return consistency.audit_geography(
        read_patients(spark, data_dir), read_table(spark, data_dir, "geography")
    )


GEOGRAPHY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{issue}' AS issue, count(DISTINCT affected.subject_id) AS subject_count,
        count(patient_id) AS record_count
    FROM ({subjects}) affected LEFT JOIN patients ON affected.subject_id IS NOT DISTINCT FROM patients.subject_id"""
    for issue, subjects in {
        "no_subject": "SELECT NULL::BIGINT AS subject_id",
        "never_registered": """SELECT subject_id FROM patients WHERE subject_id IS NOT NULL
            EXCEPT SELECT subject_id FROM geography""",
        "registered_late": """SELECT subject_id FROM patients JOIN geography USING (subject_id)
            GROUP BY 1 HAVING min(valid_from) > min(observed_on)""",
        "two_regions_on_one_day": """SELECT DISTINCT subject_id FROM geography
            GROUP BY subject_id, valid_from HAVING count(DISTINCT region) > 1""",
        "current_region_unnamed": """SELECT subject_id FROM geography
            GROUP BY 1 HAVING first(region ORDER BY valid_from DESC, region NULLS LAST) IS NULL""",
        "never_examined": "SELECT subject_id FROM geography EXCEPT SELECT subject_id FROM patients",
    }.items()
)
