"""Streaming jobs that keep aggregate metrics up to date.

None uses a watermark. The grouping keys have low cardinality, so state stays small and late records are
always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.measures import disease_fraction
from cohortlens.operators.analyses import kpi_summary
from cohortlens.operators.extracts import (
    STATISTICS_KEYS,
    STATISTICS_METRICS,
    format_statistics,
    aggregate_statistics,
)
from cohortlens.operators.regions import (
    AREAS,
    normalize_area_type,
    get_current_regions,
    aggregate_by_region,
)
from cohortlens.operators.tallies import (
    COUNT_METRICS,
    build_agg_exprs,
    disease_rate_by,
    aggregate_metrics,
)
from cohortlens.runtime import cached
from cohortlens.schema import PATIENTS
from cohortlens.sources.csv_files import write_csv
from cohortlens.streaming.feed import SMALL_STATE_CONF, Feed
from cohortlens.streaming.sinks import MergeSink, make_overwrite_sink

_SECONDS_PER_DAY = 86_400


def live_kpis(feed: Feed, output_dir: str) -> None:
    """Publish the four KPIs over all records received so far, after every batch."""
    kpis = kpi_summary(feed.read(PATIENTS))
    feed.run(
        kpis.writeStream.outputMode("complete").foreachBatch(
            make_overwrite_sink(output_dir)
        ),
        SMALL_STATE_CONF,
    )


def live_monthly_prevalence(feed: Feed, output_dir: str, grace_days: int = 30) -> None:
    """Publish the disease rate by examination month after every batch, updating past months.

    ``late_count`` is the number of records loaded more than ``grace_days`` UTC calendar days
    after their examination.
    """
    records = feed.read(PATIENTS).filter(F.isnotnull("observed_on"))
    first_late_day = F.unix_date("observed_on").cast("long") + grace_days + 1
    is_late = F.unix_seconds("created_at") >= first_late_day * _SECONDS_PER_DAY
    monthly_df = (
        records.groupBy(F.trunc("observed_on", "month").alias("month_start"))
        .agg(
            *build_agg_exprs(records, COUNT_METRICS),
            F.count_if(is_late).alias("late_count"),
        )
        .select("month_start", *COUNT_METRICS, disease_fraction(), "late_count")
    )
    feed.run(
        monthly_df.writeStream.outputMode("complete").foreachBatch(
            make_overwrite_sink(output_dir)
        ),
        SMALL_STATE_CONF,
    )


def refresh_statistics(feed: Feed, output_dir: str) -> None:
    """Incrementally merge new records into the statistics extract, without rereading older ones.

    Rounded means cannot be merged, so ``totals`` stores the exact counts and sums. The CSV in
    ``statistics`` is regenerated from them after every batch.
    """
    sink = MergeSink(
        f"{output_dir}/totals",
        feed.checkpoint_dir,
        lambda totals: aggregate_metrics(totals, STATISTICS_KEYS, STATISTICS_METRICS),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = sink.merge(aggregate_statistics(batch_df), batch_id)
        write_csv(format_statistics(totals), f"{output_dir}/statistics")

    input_cols = [
        "age",
        "gender",
        "cholesterol",
        "resting_bp",
        "max_heart_rate",
        "target",
    ]
    feed.run(
        feed.read(PATIENTS).select(*input_cols).writeStream.foreachBatch(merge_batch)
    )


def live_regional_prevalence(feed: Feed, geography: DataFrame, output_dir: str) -> None:
    """Publish the disease rate by region and area type after every batch.

    Each batch is pre-aggregated by subject before the join, which a streaming join could not do. Current
    addresses are resolved once per run.
    """
    sink = MergeSink(
        output_dir,
        feed.checkpoint_dir,
        lambda df: disease_rate_by(df, "region", "area"),
    )
    with cached(get_current_regions(geography), keep_partitioning=True) as regions:

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink.merge(
                aggregate_by_region(batch_df, regions, "area", AREAS).select(
                    "*", disease_fraction()
                ),
                batch_id,
            )

        feed.run(
            feed.read(PATIENTS)
            .select("subject_id", normalize_area_type(), "target")
            .writeStream.foreachBatch(merge_batch)
        )
