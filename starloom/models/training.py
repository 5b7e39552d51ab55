"""Train, save and evaluate linear models on coarse-grained order features."""

import uuid
from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop

from starloom.operators.joins import union_by_name
from starloom.reporting import logger, report
from starloom.runtime import pin_with_metrics
from starloom.sources.warehouse import Warehouse

# Orders before this year are used for training; orders from this year onward are scored.
FIRST_SCORED_YEAR = 2025

NUM_HASHED_FEATURES = 2**15
TOLERANCE = 1e-4
# Safety limit only: a fit that reaches it has not converged and logs a warning.
MAX_ITERATIONS = 1000

# Smoothing pseudo-count that shrinks each feature value's mean label towards the global mean.
PRIOR_EXAMPLES = 50
# Minimum fraction of the label variance that a feature must explain in the validation year.
MIN_EXPLAINED_VARIANCE = 0.001


def report_convergence(model_name: str, iterations: int) -> None:
    """Log a fit's iteration count and warn if it did not converge."""
    report(
        f"{model_name} fit",
        iterations=iterations,
        converged=iterations < MAX_ITERATIONS,
    )
    if iterations >= MAX_ITERATIONS:
        logger.warning("The %s fit stopped before it converged.", model_name)


def select_features(train_df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Select features whose target encoding from earlier years helps predict the last ``year``.

    All candidates are evaluated in one pass. If none qualifies, for example because there is too
    little history, all are returned.
    """
    candidates, train_df = list(candidates), train_df.dropna(subset="label")
    global_stats = train_df.agg(F.max("year"), avg("label"), var_pop("label"))
    validation_year, mean, variance = global_stats.first()
    if not variance:
        return candidates
    stack_args = ", ".join(f"'{name}', string({name})" for name in candidates)
    unpivoted = train_df.selectExpr(
        f"stack({len(candidates)}, {stack_args}) AS (feature, value)",
        f"if(year < {validation_year}, label - {mean}D, NULL) AS earlier",
        f"if(year = {validation_year}, label - {mean}D, NULL) AS later",
    )
    value_stats = unpivoted.groupBy("feature", "value").agg(
        expr(f"sum(earlier) / (count(earlier) + {PRIOR_EXAMPLES}) AS guess"),
        expr("sum(later) AS total"),
        expr("count(later) AS n"),
    )
    mse_reduction = expr("sum(guess * (2 * total - n * guess)) / sum(n)")
    gains = dict(value_stats.groupBy("feature").agg(mse_reduction).collect())
    selected = [
        name for name in candidates if gains[name] > MIN_EXPLAINED_VARIANCE * variance
    ]
    return selected or candidates


def fit_and_save(
    target: Warehouse,
    model_name: str,
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    candidates: Iterable[str],
) -> str:
    """Run ``select_features``, fit ``label``, save the model to a new path and return that path.

    Examples with identical features and label are aggregated into one weighted row, so the fit
    reads the data once and the optimiser's cost per iteration is independent of the input size.
    Feature hashing gives null and unseen values a weight of zero. Pseudo-observations of labels 0
    and 1, each weighted 0.5, smooth the fit and keep it defined when the training set is empty or
    has only one class.
    """
    features = select_features(train_df, candidates)
    report(f"{model_name} features", chosen=features)
    grouped = train_df.dropna(subset="label").groupBy(
        *features, expr("double(label) AS label")
    )
    prior = target.spark.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    weighted_df, metrics = pin_with_metrics(
        union_by_name([grouped.agg(expr("double(count(*)) AS weight")), prior]),
        cells=count("*"),
        examples=F.sum("weight"),
    )
    hasher = FeatureHasher(
        inputCols=features, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    estimator.setParams(
        weightCol="weight", regParam=1 / metrics["examples"], standardization=False
    )
    estimator.setParams(maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    model = Pipeline(stages=[hasher, estimator]).fit(weighted_df)
    report_convergence(model_name, model.stages[-1].summary.totalIterations)
    model_path = f"{target.location}/models/{model_name}/{uuid.uuid4().hex}"
    model.save(model_path)
    return model_path


def predict(model_path: str, df: DataFrame) -> DataFrame:
    """Load a saved model and apply it to a DataFrame that has its feature columns."""
    return PipelineModel.load(model_path).transform(df)


def positive_class_probability() -> Column:
    """Return a classifier's predicted probability of label 1."""
    return vector_to_array("probability")[1]


def evaluate_classifier(scored: DataFrame) -> dict:
    """Compute the exact ROC AUC, mean score and mean label over the labelled rows."""
    labelled = scored.dropna(subset="label")
    mean_score, mean_label = labelled.agg(avg("score"), avg("label")).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = None if mean_label in (None, 0, 1) else evaluator.evaluate(labelled)
    return {"auc": auc, "mean_score": mean_score, "mean_label": mean_label}
