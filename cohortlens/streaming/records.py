"""Streaming jobs that append to record-level tables. Records are never dropped for arriving late."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.risk import on_high_risk_list
from cohortlens.models.risk import load_risk_model, score_records
from cohortlens.operators import cleaning
from cohortlens.operators.extracts import master_extract
from cohortlens.operators.lines import LINE_KEY, split_lines
from cohortlens.operators.visits import filter_valid_visits
from cohortlens.runtime import create_local_df
from cohortlens.schema import PATIENTS, RAW_LINES, STAGED_RECORDS
from cohortlens.sources.csv_files import CSV_OPTIONS
from cohortlens.streaming.feed import LARGE_STATE_CONF, Feed
from cohortlens.streaming.repeats import deduplicate_stream


def refresh_extract(feed: Feed, extract_dir: str, as_csv: bool = False) -> None:
    """Append newly arrived records to the master extract, as Parquet or CSV."""
    writer = master_extract(feed.read(PATIENTS)).writeStream.option("path", extract_dir)
    feed.run(
        writer.format("csv").options(**CSV_OPTIONS)
        if as_csv
        else writer.format("parquet")
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    return cleaning.stamp_created_at(
        cleaning.validate_records(split_lines(lines.select(*LINE_KEY, "line")))
    )


def stream_load_lines(feed: Feed, table_dir: str) -> None:
    """Deduplicate and validate incoming raw lines, and append them to the table with a load timestamp.

    The table is partitioned by ``status``, so loaded and quarantined lines are committed together. A line
    can be redelivered at any time, so the state store retains the key of every line seen: two integers
    per line, on disk.
    """
    validated_df = _validate_lines(
        deduplicate_stream(feed.read(RAW_LINES).drop("landed_at"), LINE_KEY)
    )
    feed.run(
        validated_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_dir),
        LARGE_STATE_CONF,
    )


def read_streamed_lines(
    spark: SparkSession, table_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records :func:`stream_load_lines` loaded and those it quarantined, with rejection reasons."""
    schema = _validate_lines(create_local_df(spark, [], RAW_LINES.toDDL())).schema
    validated_df = spark.read.schema(schema).parquet(table_dir)
    return cleaning.get_valid_records(validated_df), cleaning.get_rejected_records(
        validated_df
    )


def high_risk_alerts(feed: Feed, alerts_dir: str) -> None:
    """Append alerts for high-risk records as they arrive, at most one per subject and examination date."""
    dedup_keys = ["subject_id", "observed_on"]
    high_risk_df = filter_valid_visits(feed.read(PATIENTS)).filter(on_high_risk_list())
    alerts = deduplicate_stream(
        high_risk_df.select(*dedup_keys, "patient_id", "cholesterol", "resting_bp"),
        dedup_keys,
    )
    feed.run(
        alerts.writeStream.format("parquet").option("path", alerts_dir),
        LARGE_STATE_CONF,
    )


def live_risk_scoring(feed: Feed, model_dir: str, scores_dir: str) -> None:
    """Score each valid staged record with a saved model and append its disease probability."""
    valid_df = cleaning.get_valid_records(
        cleaning.validate_records(feed.read(STAGED_RECORDS))
    )
    scored_df = score_records(valid_df, load_risk_model(feed.spark, model_dir))
    scores = scored_df.select("record_no", "target", "probability")
    feed.run(scores.writeStream.format("parquet").option("path", scores_dir))
