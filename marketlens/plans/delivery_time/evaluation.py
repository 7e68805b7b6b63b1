"""Evaluate the models against each other and against the delivery date promised at checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.accuracy import regression_metrics
from marketlens.plans.delivery_time.features import (
    LABEL,
    PROMISED_DAYS,
    build_labelled_features,
)
from marketlens.plans.delivery_time.models import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
    fit_lasso,
    fit_linear,
    fit_ridge,
)
from marketlens.plans.delivery_time.preparation import Experiment
from marketlens.session import run_concurrently
from marketlens.sources.tables import Source, Tables

# Error tolerances, in days, within which a prediction counts as accurate.
TOLERANCES = (2, 3, 5)


def promise_baseline_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute regression metrics for the promised delivery date, the baseline that models must beat."""
    return regression_metrics(
        build_labelled_features(Tables(spark, source)),
        LABEL,
        PROMISED_DAYS,
        within=TOLERANCES,
    )


def delivery_model_run(
    spark: SparkSession, source: Source, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit all four models on the same training set, then evaluate them and the baseline on the same test set."""
    experiment = Experiment.from_source(spark, source)
    trainers = {
        "linear": fit_linear,
        "ridge": fit_ridge,
        "lasso": fit_lasso,
        "forest": lambda train_df: fit_forest(train_df, settings),
    }
    models = run_concurrently(spark, experiment.fit, trainers.values())
    predictions = experiment.test.withColumn(
        "promise", F.col(PROMISED_DAYS).cast("double")
    )
    for name, model in zip(trainers, models, strict=True):
        predictions = model.transform(predictions).withColumnRenamed("prediction", name)
    unpivoted = predictions.unpivot(
        LABEL, [*trainers, "promise"], "model", "prediction"
    )
    metrics = regression_metrics(unpivoted, LABEL, by=["model"], within=TOLERANCES)
    feature_row_count = experiment.rows.agg(F.count("*")).scalar().alias("feature_rows")
    metrics = metrics.withColumnRenamed("row_count", "test_rows").drop("mean_error")
    return metrics.select("model", feature_row_count, *metrics.columns[1:])


def delivery_residual_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the linear model's test residuals by predicted days, rounded down, as a tabular residual plot.

    Residuals whose bias or variance changes with the prediction show where a linear model fits poorly.
    """
    experiment = Experiment.from_source(spark, source)
    predictions = experiment.fit(fit_linear).transform(experiment.test)
    binned = predictions.withColumn("predicted_days", F.floor("prediction"))
    return regression_metrics(binned, LABEL, by=["predicted_days"]).drop("mse", "r2")
