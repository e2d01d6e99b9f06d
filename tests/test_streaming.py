"""Test that streaming results match the batch operators across restarts, replays and late-arriving data."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortlens import storage
from cohortlens.functions.risk import on_high_risk_list, risk_level
from cohortlens.models import risk
from cohortlens.operators import analyses, cleaning, extracts, regions, trends
from cohortlens.operators.lines import deduplicate_lines, split_lines
from cohortlens.operators.visits import get_latest_visits, filter_valid_visits
from cohortlens.runtime import create_local_df, settings
from cohortlens.sources.csv_files import read_csv
from cohortlens.sources.tables import read_patients, read_table
from cohortlens.streaming import figures, latest, records
from cohortlens.streaming.feed import Feed
from cohortlens.streaming.repeats import deduplicate_stream
from cohortlens.streaming.sinks import MergeSink
from tests.comparison import area_under_roc
from tests.rows import collect_row_counts, make_patients_df


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    (tmp_path / "landing").mkdir()
    return Feed(
        spark, f"{tmp_path}/landing", f"{tmp_path}/checkpoint", max_files_per_batch=1
    )


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture
def stored(spark, odd_tables):
    return read_patients(spark, odd_tables)


def write_feed_file(feed: Feed, arrow_table) -> Path:
    path = Path(feed.landing_dir) / f"{len(os.listdir(feed.landing_dir))}.parquet"
    temp_path = path.with_name("_writing")
    pq.write_table(arrow_table, temp_path)
    return temp_path.rename(path)


def delete_last_commit(feed: Feed) -> None:
    """Simulate a crash after a batch writes its output but before it commits to the checkpoint."""
    commits_dir = Path(feed.checkpoint_dir) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_replay_and_late_file(feed: Feed, df, job) -> None:
    """Run two batches, replay the second, process a file with a very old mtime, then rerun with no new data."""
    arrow_table = df.toArrow()
    chunk_size = arrow_table.num_rows // 3
    write_feed_file(feed, arrow_table[2 * chunk_size :])
    write_feed_file(feed, arrow_table[:chunk_size])
    job()
    delete_last_commit(feed)
    os.utime(
        write_feed_file(feed, arrow_table[chunk_size : 2 * chunk_size]), (10**9, 10**9)
    )
    job()
    job()


def test_refresh_extract_writes_each_record_exactly_once(spark, feed, stored, output):
    run_with_replay_and_late_file(
        feed, stored, lambda: records.refresh_extract(feed, output)
    )
    assert collect_row_counts(spark.read.parquet(output)) == collect_row_counts(
        extracts.master_extract(stored)
    )


def test_refresh_extract_does_not_rewrite_existing_files(spark, feed, output):
    file_snapshots = []
    for age in (30, 70):
        write_feed_file(feed, make_patients_df(spark, {"age": age}).toArrow())
        records.refresh_extract(feed, output, as_csv=True)
        file_snapshots.append(
            {(file, file.stat().st_mtime_ns) for file in Path(output).glob("*.csv")}
        )
    assert file_snapshots[0] < file_snapshots[1]
    assert collect_row_counts(
        spark.read.csv(output, header=True).select("age_group")
    ) == {("Under 40",): 1, ("Over 60",): 1}


def test_live_kpis_match_batch(spark, feed, stored, output):
    run_with_replay_and_late_file(feed, stored, lambda: figures.live_kpis(feed, output))
    assert collect_row_counts(spark.read.parquet(output)) == collect_row_counts(
        analyses.kpi_summary(stored)
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_merged_statistics_match_batch(spark, feed, stored, output):
    run_with_replay_and_late_file(
        feed, stored, lambda: figures.refresh_statistics(feed, output)
    )
    expected_df = extracts.statistics_extract(stored)
    assert (
        read_csv(spark, f"{output}/statistics", expected_df.schema).collect()
        == expected_df.collect()
    )


def test_live_monthly_prevalence_matches_batch(spark, feed, stored, output):
    run_with_replay_and_late_file(
        feed, stored, lambda: figures.live_monthly_prevalence(feed, output)
    )
    expected_df = trends.prevalence_over_time(stored, ["month"]).drop("grain", "change")
    assert collect_row_counts(
        spark.read.parquet(output).drop("late_count")
    ) == collect_row_counts(expected_df)


def test_late_count_uses_utc_regardless_of_session_time_zone(spark, feed, output):
    load_times = [
        datetime(2020, 1, 31, 23, 59, tzinfo=timezone.utc),
        datetime(2020, 2, 1, tzinfo=timezone.utc),
        None,
    ]
    write_feed_file(
        feed,
        make_patients_df(spark, *({"created_at": ts} for ts in load_times)).toArrow(),
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        figures.live_monthly_prevalence(feed, output)
    assert spark.read.parquet(output).collect() == [(date(2020, 1, 1), 3, 0, 0.0, 1)]


def test_live_regional_prevalence_matches_batch(
    spark, feed, stored, output, odd_tables
):
    geography_df = read_table(spark, odd_tables, "geography")
    run_with_replay_and_late_file(
        feed,
        stored,
        lambda: figures.live_regional_prevalence(feed, geography_df, output),
    )
    joined_df = stored.join(
        regions.get_current_regions(geography_df), "subject_id", "left"
    )
    expected_df = joined_df.groupBy("region", regions.normalize_area_type()).agg(
        F.count("*"), F.count_if(F.col("target") == 1)
    )
    assert collect_row_counts(
        spark.read.parquet(output).drop("disease_fraction")
    ) == collect_row_counts(expected_df)


def test_each_raw_line_is_loaded_or_quarantined_exactly_once(
    spark, feed, output, odd_tables
):
    lines_df = read_table(spark, odd_tables, "raw_lines")
    run_with_replay_and_late_file(
        feed, lines_df, lambda: records.stream_load_lines(feed, output)
    )
    streamed_dfs = records.read_streamed_lines(spark, output)
    for actual_df, expected_df in zip(
        streamed_dfs, cleaning.split_rejects(split_lines(deduplicate_lines(lines_df)))
    ):
        assert collect_row_counts(
            actual_df.where("created_at IS NOT NULL").drop("created_at")
        ) == collect_row_counts(expected_df)


def test_alerts_are_deduplicated_by_subject_and_day(spark, feed, stored, output):
    run_with_replay_and_late_file(
        feed, stored, lambda: records.high_risk_alerts(feed, output)
    )
    alerts_df = spark.read.parquet(output)
    high_risk_rows = collect_row_counts(
        filter_valid_visits(stored)
        .where(on_high_risk_list())
        .select(*alerts_df.columns)
    )
    assert collect_row_counts(alerts_df) <= high_risk_rows
    assert collect_row_counts(alerts_df.select("subject_id", "observed_on")) == Counter(
        {row[:2] for row in high_risk_rows}
    )


def test_deduplicate_stream_drops_most_duplicates_before_shuffle(spark, feed):
    skewed_df = spark.range(50_000).select(F.least("id", F.lit(9)).alias("key"), "id")
    write_feed_file(feed, skewed_df.toArrow())
    writer = (
        deduplicate_stream(feed.read(skewed_df.schema), ["key"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=feed.checkpoint_dir)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numRowsUpdated == 10
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 50


def test_keeps_latest_record_regardless_of_arrival_order(spark, feed, stored, output):
    run_with_replay_and_late_file(
        feed, stored, lambda: latest.live_latest_record(feed, output)
    )
    actual_df = latest.read_latest_records(spark, output)
    expected_df = get_latest_visits(
        stored, ["age", "cholesterol", "resting_bp", "bmi", "target"]
    )
    assert collect_row_counts(actual_df) == collect_row_counts(
        expected_df.select("*", risk_level()).select(*actual_df.columns)
    )


def test_upsert_rewrites_only_affected_buckets(spark, feed, output):
    def upsert(*changes, num_buckets=None):
        write_feed_file(feed, make_patients_df(spark, *changes).toArrow())
        latest.live_latest_record(feed, output, num_buckets)
        return set(latest.read_latest_records(spark, output).inputFiles())

    assert not upsert({"subject_id": None}, num_buckets=4)
    files_before = upsert(*({"subject_id": subject_id} for subject_id in range(40)))
    files_after = upsert({"subject_id": 3, "patient_id": 99})
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        4,
        3,
    )
    assert (
        latest.read_latest_records(spark, output)
        .where("subject_id = 3")
        .first()
        .patient_id
        == 99
    )
    with pytest.raises(ValueError, match="4 buckets"):
        upsert({}, num_buckets=5)


def test_small_batches_are_visible_immediately_but_merge_is_deferred(
    spark, feed, output, monkeypatch
):
    monkeypatch.setattr(latest, "_PARKING_SLOTS", 3)
    write_feed_file(
        feed,
        make_patients_df(
            spark, *({"subject_id": subject_id} for subject_id in range(20_000))
        ).toArrow(),
    )
    latest.live_latest_record(feed, output)
    was_merged = []
    for subject_id in range(5):
        files_before = set(Path(output).glob("current/*/*.parquet"))
        newer_record = {
            "subject_id": subject_id,
            "observed_on": date(2021, 1, 1),
            "age": 56,
        }
        stale_record = {"subject_id": 99, "observed_on": date(2019, 1, 1), "age": 54}
        write_feed_file(
            feed, make_patients_df(spark, newer_record, stale_record).toArrow()
        )
        latest.live_latest_record(feed, output)
        delete_last_commit(feed)
        latest.live_latest_record(feed, output)
        was_merged.append(files_before != set(Path(output).glob("current/*/*.parquet")))
        age_counts = collect_row_counts(
            latest.read_latest_records(spark, output).select("age")
        )
        assert age_counts == {(55,): 19_999 - subject_id, (56,): subject_id + 1}
    assert was_merged == [False, False, True, False, False]


def test_merge_sink_recovers_from_failed_state_or_output_write(
    spark, tmp_path, output, monkeypatch
):
    sink = MergeSink(
        output, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    batch_df = create_local_df(spark, [("a", 1)], "key string, n long")
    sink.merge(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "touch", lambda *_: 1 / 0)
        sink.merge(batch_df, 1)
    sink.merge(batch_df, 1)
    for file in Path(output).glob("*.parquet"):
        file.write_bytes(b"cut short on purpose")
    for replayed_batch_id in (1, 0):
        sink.merge(batch_df, replayed_batch_id)
        assert spark.read.parquet(output).collect() == [("a", 2)]


def test_live_risk_scoring_uses_saved_model(
    spark, feed, output, sample_tables, tmp_path
):
    model_dir = f"{tmp_path}/model"
    staged_df = read_table(spark, sample_tables, "staged_records")
    risk.train_risk_model(read_patients(spark, sample_tables), model_dir)
    run_with_replay_and_late_file(
        feed, staged_df, lambda: records.live_risk_scoring(feed, model_dir, output)
    )
    scores = spark.read.parquet(output)
    unlabelled_df = cleaning.split_rejects(staged_df)[0].drop("target")
    expected_df = risk.score_records(
        unlabelled_df, risk.load_risk_model(spark, model_dir)
    )
    assert collect_row_counts(scores.drop("target")) == collect_row_counts(
        expected_df.select("record_no", "probability")
    )
    scores = scores.toPandas()
    assert area_under_roc(scores.target, scores.probability) > 0.8
    assert scores.probability.mean() == pytest.approx(scores.target.mean(), abs=0.08)


def test_stream_keeps_running_with_trigger_interval(spark, feed, output):
    feed = replace(feed, interval="100 milliseconds")
    streams = feed.session.streams
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(figures.live_kpis, feed, output)
        while not (streams.active or future.done()):
            time.sleep(0.05)
        (query,) = streams.active
        try:
            for expected_total in (1, 2):
                write_feed_file(feed, make_patients_df(spark, {}).toArrow())
                # The first call can return early if a directory listing started before the file was written.
                query.processAllAvailable()
                query.processAllAvailable()
                assert (
                    spark.read.parquet(output).first().total_patients == expected_total
                )
        finally:
            query.stop()
        future.result()


def test_stream_failure_propagates_to_caller(feed, output):
    (Path(feed.landing_dir) / "broken.parquet").write_text(
        "made up for the test, and not Parquet"
    )
    with pytest.raises(StreamingQueryException):
        records.refresh_extract(feed, output)
