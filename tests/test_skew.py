"""Test that skewed keys are split across tasks without changing the results."""

import pytest
from pyspark.sql import functions as F

from cohortlens import runtime
from cohortlens.operators import personal, profiling, regions, segments
from cohortlens.sources.tables import read_patients
from tests.rows import collect_row_counts, column, make_patients_df

NUM_ROWS = 30_000


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame in which half of the rows share one key and one day."""
    is_hot_key = F.col("id") < NUM_ROWS / 2
    return spark.range(NUM_ROWS).select(
        F.when(is_hot_key, -1).otherwise(F.pmod(F.hash("id"), 3000)).alias("key"),
        F.when(is_hot_key, 0).otherwise(F.pmod(F.xxhash64("id"), 5)).alias("day"),
        F.xxhash64("id").alias("id"),
    )


def test_regional_trends_use_skew_join_for_hot_subject_id(spark, capsys):
    """Each record has an address change on its observation date, so it must resolve to that address's region."""
    skewed_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 7 = 0, id, -1) AS subject_id",
        "date_from_unix_date(int(id % 3000)) AS day",
        "string(id % 3) AS region",
        "1 AS target",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with runtime.settings(spark, skew_join_conf):
        records = skewed_df.withColumnRenamed("day", "observed_on")
        geography_df = skewed_df.withColumnRenamed("day", "valid_from")
        counts_df = regions.regional_trends(records, geography_df).select(
            "region", "year", "patient_count"
        )
        assert collect_row_counts(counts_df) == collect_row_counts(
            skewed_df.groupBy("region", F.year("day")).count()
        )
        counts_df.explain()
    assert "Join(skew=true)" in capsys.readouterr().out


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # Hashing skips nulls, so these two distinct records have the same hash.
    colliding_rows = [
        {"slope": 5, "num_major_vessels": None},
        {"slope": None, "num_major_vessels": 5},
    ]
    for copies in (2, 200):
        duplicates_df = profiling.repeated_loads(
            make_patients_df(spark, *colliding_rows * copies)
        )
        assert collect_row_counts(duplicates_df.drop("patient_id")) == {
            (1, copies): copies - 1,
            (2, copies): copies - 1,
        }


@pytest.mark.parametrize(
    "operator",
    [personal.peer_percentiles, segments.campaign_list, profiling.repeated_loads],
)
def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, odd_tables, monkeypatch, operator
):
    records = read_patients(spark, odd_tables)
    expected = collect_row_counts(operator(records))
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", -1)
    with runtime.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_row_counts(operator(records.repartition(5))) == expected
