"""Filter out documents whose text statistics are outliers for their language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.frames import join_on_id_and_hash
from cohortlens.llm.mcd import chi_square_quantile, fit_mcd, with_distances
from cohortlens.llm.text_statistics import text_statistics
from cohortlens.storage import materialize, scratch_folder

# Maps each feature expression to its standard deviation floor, below which differences are treated as noise.
# Log-transformed lengths and arcsine-square-root-transformed ratios are roughly normal for clean documents.
COORDINATES = {
    "ln(word_chars / n_words)": 0.03,
    "ln(n_words / n_lines)": 0.6,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    # The base rules cap this feature at pi / 4, so with a floor above 0.107 it could never exceed the distance limit.
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``outlier_chance`` is the distance limit's rejection rate on normally distributed points."""

    min_words: int = 50
    max_repeat_percent: int = 50
    outlier_chance: float = 1e-9
    support: float = 0.6
    min_group_size: int = 50

    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < max(self.min_words, 1)) | is_repetitive

    def distance_limit(self) -> float:
        return chi_square_quantile(1 - self.outlier_chance, len(COORDINATES)) ** 0.5


def _group_keys(group_cols: Sequence[str]) -> Column:
    """Return a document's group keys, from the most specific to the whole corpus. Null is a distinct key value."""
    key_parts = [F.struct(F.col(name).isNull(), F.col(name)) for name in group_cols]
    return F.array(
        *(
            F.xxhash64(F.lit(depth), *key_parts[:depth])
            for depth in range(len(key_parts), -1, -1)
        )
    )


def _evaluate_documents(
    docs: DataFrame,
    rules: QualityRules,
    group_cols: Sequence[str],
    id_col: str,
    text_col: str,
    scratch_dir: str,
) -> DataFrame:
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(text_col, _group_keys(group_cols)).alias("row_hash"),
        _group_keys(group_cols).alias("groups"),
        F.col(text_col).alias("text"),
    )
    stats = materialize(text_statistics(texts), scratch_dir).withColumn(
        "base_failed", rules.base_failed()
    )
    features = stats.withColumn(
        "point", F.when(~F.col("base_failed"), F.array(*map(F.expr, COORDINATES)))
    )
    distinct_points = materialize(
        features.filter("NOT base_failed").select("groups", "point").distinct(),
        scratch_dir,
    )
    points = distinct_points.select(F.explode("groups").alias("group"), "point")
    models = fit_mcd(
        points,
        list(COORDINATES.values()),
        scratch_dir,
        rules.support,
        rules.min_group_size,
    )

    candidate_groups = (
        distinct_points.select("groups")
        .distinct()
        .select("groups", F.posexplode("groups").alias("width", "group"))
    )
    selected_models = candidate_groups.join(models, "group").groupBy(
        F.col("groups")[0].alias("group")
    )
    selected_models = materialize(
        selected_models.agg(F.min_by("model", "width").alias("model")), scratch_dir
    )
    scored = with_distances(
        features.withColumn("group", F.col("groups")[0]),
        selected_models,
        len(COORDINATES),
        "left",
    )
    should_keep = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= rules.distance_limit(), F.lit(True)
    )
    distances = scored.withColumn("distance", F.sqrt(F.abs("squared_distance")))
    return distances.select(
        *stats.drop("groups").columns, "distance", should_keep.alias("kept")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_cols: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` counts, ``base_failed``, ``distance`` and ``kept`` for each row.

    A document fails the base rules if it is too short or too repetitive. The rest are converted to feature
    vectors, and a minimum covariance determinant model is fitted per group. The model is robust to outliers
    as long as the ``support`` fraction of the group is clean. Documents that pass the base rules are kept
    unless their Mahalanobis ``distance`` exceeds the limit. A group with too few distinct points falls back
    to its parent group's model (by default its language, then the corpus). If no model is available, the
    distance is null and only the base rules apply.

    Null and empty texts fail the base rules, and texts are never truncated. A null language or source
    forms its own group. Duplicate rows and texts within a group get the same result and count once in the fit.
    Points tied at the support boundary are all included. Ids are only passed through, and other columns
    are ignored. Texts are read once and never shuffled; only built-in functions are used.
    """
    with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        return materialize(
            _evaluate_documents(
                docs, rules, group_cols, id_col, text_col, scratch_dir
            ).drop("row_hash")
        )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_cols: Sequence[str] = ("lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Rows with null or duplicate ids are evaluated individually.
    """
    with scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        results = _evaluate_documents(
            docs, rules, group_cols, id_col, text_col, scratch_dir
        )
        rejected = materialize(results.filter("NOT kept").select("doc_id", "row_hash"))
    return join_on_id_and_hash(
        docs,
        id_col,
        F.xxhash64(text_col, _group_keys(group_cols)),
        rejected,
        "left_anti",
    )
