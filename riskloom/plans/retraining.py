"""Retraining: a challenger on recent reports, judged against the served model before it replaces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, modeling
from ..operators.ranking import exact_auc
from ..schemas import FEATURE_COLUMNS
from ..sources import registry
from ..sources.sinks import write_fresh
from .dataset import artifact_path
from .training import boosted_artifacts, report_training_split


def registry_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model registry of a source folder lies."""
    return artifact_path(spark, data_dir, "registry")


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the last 30 days and promote it only if it beats the served model.

    Both models score the same held-out rows.  The challenger gets its own version in the
    registry with a record of the run; the served model's files are only read.
    """
    champion, served, _ = boosted_artifacts(spark, data_dir)
    champion_path = artifact_path(spark, data_dir, "boosted", "model")
    parts, split_path = report_training_split(spark, data_dir)
    challenger = modeling.fit(modeling.boosted_pipeline(), parts.where(F.col("split") == "train"))
    root = registry_path(spark, data_dir)
    number, version, path = registry.save_version(spark, root, challenger, split_path=split_path)

    test = parts.where(F.col("split") == "test")
    scored = modeling.fraud_probability(champion, test, keep=[*FEATURE_COLUMNS, "label"])
    scored = scored.withColumnRenamed("fraud_probability", "champion").drop("prediction")
    scored = write_fresh(modeling.fraud_probability(challenger, scored, keep=["label", "champion"]), "retraining_scores")
    auc = {name: exact_auc(scored, "label", column).first()["auc"]
           for name, column in (("champion", "champion"), ("challenger", "fraud_probability"))}
    promoted = None not in auc.values() and auc["challenger"] > auc["champion"]
    counts = parts.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test"),
                       F.count_if((F.col("split") == "test") & (F.col("label") == 1))).first()

    registry.record_run(
        spark, root, number, version,
        parameters={**modeling.BOOSTED_PARAMS, "seed": modeling.SEED, "champion": served, "split_path": split_path},
        metrics={f"{name}_auc": value for name, value in auc.items()} | {"train_rows": float(counts[0]), "test_rows": float(counts[1])},
        importance=dict(modeling.feature_importances(challenger)),
        confusion=[tuple(row) for row in evaluation.confusion_matrix(scored).collect()])
    registry.serve(spark, root, *((version, path) if promoted else (served, champion_path)))
    return spark.createDataFrame(
        [(*counts, auc["champion"], auc["challenger"], promoted)],
        "train_rows bigint, test_rows bigint, test_positives bigint, champion_auc double, challenger_auc double, promoted boolean")
