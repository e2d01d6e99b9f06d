"""Evaluate the discrimination and calibration of predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.measures import ratio

# Number of score bins per unit of log-odds. Binning only parallelises the ranking and does not affect the result.
_BINS_PER_LOG_ODDS = 256


def _score_bin() -> Column:
    """Return a bin index that is non-decreasing in the probability. Log-odds preserve resolution near 0 and 1."""
    epsilon = F.lit(1e-300)
    log_odds = F.ln(F.greatest("probability", epsilon)) - F.ln(
        F.greatest(1 - F.col("probability"), epsilon)
    )
    return F.floor(log_odds * _BINS_PER_LOG_ODDS).alias("range")


def score_report(scored_df: DataFrame, is_case: Column, by: Sequence[str]) -> DataFrame:
    """Return the record count, ROC AUC, and predicted and observed disease rates for each group.

    The AUC is the exact probability that a positive scores higher than a negative, with ties counting half. It is
    null if a group lacks either class. Tied scores are aggregated first, then ranked within narrow bins and
    combined using cumulative bin totals, which avoids sorting an entire group in a single task.
    """
    positives = F.col("cases").cast("double")
    negatives = F.col("others")
    score_counts_df = scored_df.groupBy(*by, "probability").agg(
        F.count_if(is_case).alias("cases"),
        F.count_if(~is_case).alias("others"),
        F.sum("probability").alias("expected"),
    )
    rank_in_bin = (
        F.sum(negatives).over(Window.partitionBy(*by, "range").orderBy("probability"))
        - negatives / 2
    )
    bins_df = (
        score_counts_df.select("*", _score_bin())
        .withColumn("wins", positives * rank_in_bin)
        .groupBy(*by, "range")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("cases", "others", "expected", "wins")
            )
        )
    )
    negatives_in_lower_bins = (
        F.sum(negatives).over(Window.partitionBy(*by).orderBy("range")) - negatives
    )
    record_count = F.sum("cases") + F.sum(negatives)
    pair_count = F.sum("cases").cast("double") * F.sum(negatives)
    return (
        bins_df.withColumn("wins", F.col("wins") + positives * negatives_in_lower_bins)
        .groupBy(*by)
        .agg(
            record_count.alias("record_count"),
            ratio(F.sum("wins"), pair_count).alias("auc"),
            ratio(F.sum("expected"), record_count).alias("mean_probability"),
            ratio(F.sum("cases"), record_count).alias("disease_fraction"),
        )
    )


def calibration(scored_df: DataFrame, is_case: Column, num_bins: int = 10) -> DataFrame:
    """Return predicted and observed disease rates per equal-width probability bin. They match if well calibrated."""
    bin_index = F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1))
    return (
        scored_df.groupBy((bin_index / num_bins).alias("band_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.avg("probability").alias("mean_probability"),
            F.avg(is_case.cast("int")).alias("disease_fraction"),
        )
        .orderBy("band_start")
    )
