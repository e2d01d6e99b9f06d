"""Compare model types and hyperparameters on held-out subjects, and explain the best model by ablation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import explode_rows
from cohortlens.functions.measures import has_disease
from cohortlens.models.evaluation import score_report
from cohortlens.models.features import (
    ALL_FACTORS,
    FOLDS,
    encode,
    feature_terms,
    assign_fold,
)
from cohortlens.models.logistic import probability
from cohortlens.runtime import cached, run_concurrently, create_local_df

MAX_TRAINING_ROWS = 1_000_000

_VALIDATION_FOLD = FOLDS - 2
_TEST_FOLD = FOLDS - 1
_NOTHING = ""


@dataclass(frozen=True)
class ModelSelectionResult:
    """The best model with its preprocessing stages, and a ranking of the candidates and the factors.

    For a ``model`` row, ``auc`` is measured on the validation set and ``auc_loss`` is the gap to the
    best model. For a ``factor`` row, ``auc`` is the best model's test AUC with that factor ablated,
    and ``auc_loss`` is the resulting drop.
    """

    model: PipelineModel
    ranking: DataFrame


def default_candidates() -> dict[str, Estimator]:
    return {
        "logistic regression, light ridge": LogisticRegression(regParam=0.001),
        "logistic regression, strong ridge": LogisticRegression(regParam=0.3),
        "naive Bayes": NaiveBayes(modelType="gaussian"),
        "decision tree, depth 6": DecisionTreeClassifier(
            maxDepth=6, minInstancesPerNode=20, seed=0
        ),
        "random forest, 15 trees of depth 6": RandomForestClassifier(
            numTrees=15, maxDepth=6, seed=0
        ),
    }


def _assemble_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add one column per feature and assemble them into a ``features`` vector."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.withColumns(features))


def _build_preprocessing_stages() -> list[Transformer]:
    """Build the feature encoding as pipeline stages that can be saved with a model."""
    terms = feature_terms(*ALL_FACTORS)
    statement = f"SELECT *, {', '.join(f'{term} AS {name}' for name, term in terms.items())} FROM __THIS__"
    return [
        SQLTransformer(statement=statement),
        VectorAssembler(inputCols=list(terms), outputCol="features"),
    ]


def _build_training_data(records: DataFrame) -> DataFrame:
    """Convert the records to ``features`` and ``label`` columns, with Laplace smoothing.

    Smoothing adds one pseudo-record with null factors per class. That is negligible on a real table,
    and keeps every model type defined on one that is empty or has a single class.
    """
    pseudo_records = records.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("int").alias("target")
    )
    assembled = _assemble_features(
        records.unionByName(pseudo_records, allowMissingColumns=True),
        encode(*ALL_FACTORS),
    )
    # Declaring the two classes saves each candidate a pass to count them.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return assembled.select(
        "features", has_disease().cast("double").alias("label", metadata=label_metadata)
    )


def _fit(candidate: Estimator, training: DataFrame) -> Model:
    model = candidate.fit(training)
    if getattr(model, "hasSummary", False):
        # The training summary references the session, which is not serializable once an Observation
        # has been used on it. Drop the summary so that the model can always be sent to executors.
        model._java_obj.setSummary(training.sparkSession._jvm.scala.Option.empty())
    return model


def _add_probability_column(
    df: DataFrame, model: Model, name: str = "probability"
) -> DataFrame:
    if (
        isinstance(model, LogisticRegressionModel)
        and model.coefficientMatrix.numRows == 1
    ):
        # A native expression stays in whole-stage codegen and avoids building the feature vector.
        weights = [
            F.lit(float(weight))
            for weight in (model.intercept, *model.coefficients.toArray())
        ]
        return df.withColumn(
            name, probability(list(map(F.col, encode(*ALL_FACTORS))), weights)
        )
    output_params = {
        model.probabilityCol: "_chances",
        model.rawPredictionCol: "",
        model.predictionCol: "",
    }
    return (
        model.transform(df, output_params)
        .withColumn(name, vector_to_array("_chances")[1])
        .drop("_chances")
    )


def _compute_auc_by(scored: DataFrame, key: str) -> dict:
    return dict(score_report(scored, has_disease(), [key]).select(key, "auc").collect())


def _compute_model_aucs(
    records: DataFrame, models: Mapping[str, Model]
) -> dict[str, float | None]:
    """Compute every model's ROC AUC in a single scan."""
    df = _assemble_features(records, encode(*ALL_FACTORS))
    for index, model in enumerate(models.values()):
        df = _add_probability_column(df, model, f"p{index}")
    scores = explode_rows(
        {"model": name, "probability": F.col(f"p{i}")} for i, name in enumerate(models)
    )
    return _compute_auc_by(df.select("target", scores), "model")


def _compute_ablation_aucs(records: DataFrame, model: Model) -> dict[str, float | None]:
    """Compute the model's ROC AUC with each factor in turn set to its typical value, in a single scan."""
    variants = records.withColumns(encode(*ALL_FACTORS))
    variants = variants.withColumn(
        "hidden", F.explode(F.sequence(F.lit(0), F.lit(len(ALL_FACTORS))))
    )
    masked_features = {
        name: F.when(F.col("hidden") == index, 0.0).otherwise(F.col(name))
        for index, factor in enumerate(ALL_FACTORS, start=1)
        for name in encode(factor)
    }
    aucs = _compute_auc_by(
        _add_probability_column(_assemble_features(variants, masked_features), model),
        "hidden",
    )
    return {
        factor: aucs.get(index) for index, factor in enumerate([_NOTHING, *ALL_FACTORS])
    }


def _build_ranking_rows(
    kind: str, aucs: Mapping[str, float | None], baseline: float | None
) -> list[tuple]:
    return [
        (kind, rank, name, auc, None if auc is None else baseline - auc)
        for rank, (name, auc) in enumerate(aucs.items(), start=1)
    ]


def select_risk_model(
    patients: DataFrame,
    candidates: Mapping[str, Estimator] | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    concurrent_fits: int = 2,
) -> ModelSelectionResult:
    """Train every candidate, select the best, and rank the factors by ablation importance.

    The split is by subject, not by record: 60% training, 20% validation and 20% test. If the
    validation AUCs are tied or undefined, the first candidate is selected.

    Each running fit keeps a working copy of the training rows, so these are downsampled, by a hash of
    their key, to about ``max_training_rows``. All held-out records are always used.
    """
    spark, candidates = patients.sparkSession, candidates or default_candidates()
    fold = assign_fold(F.coalesce("subject_id", "patient_id"), FOLDS)
    train_records = patients.filter(fold < _VALIDATION_FOLD)
    sample_bucket = F.pmod(
        F.xxhash64(F.lit("training"), "patient_id"), max(train_records.count(), 1)
    )
    with cached(
        _build_training_data(train_records.filter(sample_bucket < max_training_rows))
    ) as training:
        # Populate the cache in parallel; the candidates start by fetching single partitions.
        training.count()
        fit_tasks = (
            partial(_fit, candidate, training) for candidate in candidates.values()
        )
        fitted = run_concurrently(spark, *fit_tasks, at_once=concurrent_fits)
    models = dict(zip(candidates, fitted))

    val_aucs = _compute_model_aucs(patients.filter(fold == _VALIDATION_FOLD), models)
    ranked_names = sorted(models, key=lambda name: -(val_aucs.get(name) or 0))
    best_model = models[ranked_names[0]]
    test_aucs = _compute_ablation_aucs(patients.filter(fold == _TEST_FOLD), best_model)
    ranked_factors = sorted(ALL_FACTORS, key=lambda factor: test_aucs.get(factor) or 0)

    rows = _build_ranking_rows(
        "model",
        {name: val_aucs.get(name) for name in ranked_names},
        val_aucs.get(ranked_names[0]),
    )
    rows += _build_ranking_rows(
        "factor",
        {name: test_aucs.get(name) for name in ranked_factors},
        test_aucs.get(_NOTHING),
    )
    ranking = create_local_df(
        spark, rows, "kind string, rank int, name string, auc double, auc_loss double"
    )
    return ModelSelectionResult(
        PipelineModel([*_build_preprocessing_stages(), best_model]), ranking
    )


def score_with_selected_model(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``probability`` predicted by a selected model, newly fitted or loaded, to each typed record.

    Only the model's own stages are applied. A null or missing factor is imputed with its typical value.
    """
    missing_columns = {
        factor: F.lit(None).cast("int")
        for factor in ALL_FACTORS
        if factor not in records.columns
    }
    scored = model.transform(records.withColumns(missing_columns))
    return scored.select(
        *records.columns, vector_to_array("probability")[1].alias("probability")
    )
