"""Save the trained random forest and use it to score in-transit orders."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.sql_text import all_not_null
from marketlens.plans.delivery_time.features import (
    FEATURES,
    KEY,
    build_in_transit_features,
)
from marketlens.plans.delivery_time.models import (
    DEFAULT_FOREST,
    ForestSettings,
    fit_forest,
)
from marketlens.plans.delivery_time.preparation import Encoding, Experiment
from marketlens.sources.files import escape_glob, join_path
from marketlens.sources.scratch import materialize, scratch_path
from marketlens.sources.tables import Source, Tables


@dataclass(frozen=True)
class DeliveryModel:
    """The categorical encoding table and the fitted pipeline that scores encoded rows."""

    encoding: Encoding
    pipeline: PipelineModel

    def save(self, model_dir: str) -> None:
        self.encoding.levels.write.parquet(join_path(model_dir, "levels"))
        self.pipeline.save(join_path(model_dir, "pipeline"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> DeliveryModel:
        levels = spark.read.parquet(escape_glob(join_path(model_dir, "levels")))
        return cls(
            Encoding(levels), PipelineModel.load(join_path(model_dir, "pipeline"))
        )


def train_and_store(
    spark: SparkSession,
    source: Source,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Fit the random forest and save it, with its scaling and encoding, to a new directory."""
    experiment = Experiment.from_source(spark, source)
    forest = experiment.fit(partial(fit_forest, settings=settings))
    DeliveryModel(
        experiment.encoding, PipelineModel([*experiment.preprocessing.stages, forest])
    ).save(model_dir)


def score_rows(model: DeliveryModel, df: DataFrame) -> DataFrame:
    """Return each row's key, a ``scorable`` flag and, for scorable rows, ``predicted_days``.

    Null features are not imputed, so those rows get a null prediction. A missing feature column raises
    ``ValueError``. Rows with unseen categories or states are still scored.
    """
    if missing_features := [name for name in FEATURES if name not in df.columns]:
        raise ValueError(
            f"cannot score without the features {', '.join(missing_features)}"
        )
    flagged = materialize(
        df.selectExpr(*KEY, *FEATURES, f"{all_not_null(FEATURES)} AS scorable")
    )
    encoded = model.encoding.apply(flagged.filter("scorable"))
    scored = model.pipeline.transform(encoded).withColumnRenamed(
        "prediction", "predicted_days"
    )
    unscored = flagged.filter("NOT scorable").select(*KEY, "scorable")
    return scored.select(*KEY, "scorable", "predicted_days").unionByName(
        unscored, allowMissingColumns=True
    )


def score_shipped_orders(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Predict the days from purchase to delivery for every in-transit item, using a saved model.

    If ``model_dir`` is omitted, a model is first trained on the source's delivered orders and saved to scratch.
    """
    if model_dir is None:
        model_dir = scratch_path(spark, "model")
        train_and_store(spark, source, model_dir)
    return score_rows(
        DeliveryModel.load(spark, model_dir),
        build_in_transit_features(Tables(spark, source)),
    )
