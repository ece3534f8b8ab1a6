"""Model training jobs: the served boosted model, the alternative forest and their reports.

The training rows are every stored window labelled by the exact global p95 of
``max_amount_1m`` (computed before the split), minus rows with a null or NaN
feature, split 80/20 per class with seed 42.  Each split is written to a
folder of its own and read back before fitting, which cuts the lineage; the
saved model records where its split lives, so later jobs score the same test
rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import evaluation, features as feature_ops, labels, modeling, outcomes, preprocessing
from ..operators import split as split_ops
from ..operators.ranking import exact_auc
from ..schemas import FEATURE_COLUMNS, FEATURE_STORE_COLUMNS
from ..sources import models as model_store
from ..sources import tables
from ..session import fresh_path
from ..sources.sinks import write_fresh, write_table
from . import features as features_plan
from .dataset import AS_OF, LOOKBACK_DAYS, artifact_path

MODEL_VERSION = "v1"


def _labelled_complete_split(feats: DataFrame, label_col: str = "label") -> tuple[DataFrame, str]:
    """Split complete rows on ``label_col`` and write the split to a folder of its own."""
    complete = labels.complete_rows(feats, FEATURE_COLUMNS)
    parts = split_ops.stratified_split(complete, label_col=label_col)
    path = fresh_path(feats.sparkSession, "training_split")
    return write_table(parts, path, partition_by=["split"]), path


def percentile_training_split(feats: DataFrame) -> tuple[float, DataFrame, str]:
    """Threshold, label and split stored windows; returns (threshold, written split, its path).

    An empty table, or one without a usable max amount, raises ``EmptyTrainingSetError``.
    """
    threshold = labels.exact_threshold(feats)
    labelled = labels.percentile_labels(feats.select(*FEATURE_STORE_COLUMNS), threshold)
    parts, path = _labelled_complete_split(labelled.drop("threshold"))
    return threshold, parts, path


def _quality(spark: SparkSession, parts: DataFrame, model: PipelineModel, threshold: float | None,
             label_col: str = "label", with_accuracy: bool = True) -> DataFrame:
    test = parts.where(F.col("split") == "test")
    # Written, because both measures read the scores.
    scored = write_fresh(modeling.fraud_probability(model.stages[-1], modeling.seen_alike(model, test, [label_col]),
                                                    keep=[label_col, "rows"]), "test_scores")
    auc = exact_auc(scored, label_col, "fraud_probability", weight_col="rows").select("auc")
    counts = parts.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "test") & (F.col(label_col) == 1)).alias("test_positives"))
    out = counts.crossJoin(auc)
    if threshold is not None:
        out = out.withColumn("threshold", F.lit(float(threshold)))
    if with_accuracy:
        acc = scored.agg(evaluation.accuracy(label_col, "prediction", weight_col="rows").alias("accuracy"))
        out = out.crossJoin(acc)
    return out


def train_boosted_on(spark: SparkSession, feats: DataFrame, root: str,
                     max_iter: int | None = None) -> tuple[DataFrame, PipelineModel, DataFrame]:
    """Label, split and fit the boosted model; save it to ``root/model`` tagged v1.

    Returns (one-row report, model, written split).
    """
    threshold, parts, split_path = percentile_training_split(feats)
    overrides = {"maxIter": max_iter} if max_iter else {}
    model = modeling.fit(modeling.boosted_pipeline(**overrides), parts.where(F.col("split") == "train"))
    model_store.save_model(spark, model, f"{root}/model", MODEL_VERSION, split_path=split_path)
    report = _quality(spark, parts, model, threshold).select(
        "train_rows", "test_rows", "test_positives", "threshold", "auc", "accuracy")
    return report, model, parts


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the served boosted model on percentile labels, report held-out quality, save it."""
    report, _, _ = train_boosted_on(spark, tables.feature_store(spark, data_dir),
                                    artifact_path(spark, data_dir, "boosted"))
    return write_fresh(report, "boosted_report")


def boosted_artifacts(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str, DataFrame]:
    """The saved boosted model, its version and its split; trains them when absent."""
    root = artifact_path(spark, data_dir, "boosted")
    if (not model_store.model_exists(spark, f"{root}/model")
            or not model_store.model_metadata(spark, f"{root}/model").get("split_path")):
        train_boosted(spark, data_dir)
    model, version = model_store.load_model(spark, f"{root}/model")
    split_path = model_store.model_metadata(spark, f"{root}/model")["split_path"]
    return model, version, spark.read.parquet(split_path)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted forest and report per-class precision, recall and F1 on test rows."""
    root = artifact_path(spark, data_dir, "forest")
    _, parts, split_path = percentile_training_split(tables.feature_store(spark, data_dir))
    train = parts.where(F.col("split") == "train")
    weights = split_ops.class_weights(train).select("label", "weight")
    # At most two rows: one weight per class.
    weighted = train.join(F.broadcast(weights), on="label")
    model = modeling.fit(modeling.forest_pipeline(), weighted, weight_col="weight")
    model_store.save_model(spark, model, f"{root}/model", MODEL_VERSION, split_path=split_path)
    test = parts.where(F.col("split") == "test")
    scored = model.stages[-1].transform(modeling.seen_alike(model, test, ["label"])).select(
        "label", "rows", F.col("prediction").cast("int").alias("prediction"))
    return evaluation.classification_report(scored, include_accuracy=False, weight_col="rows")


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out AUC of the boosted model after each round."""
    model, _, parts = boosted_artifacts(spark, data_dir)
    test = parts.where(F.col("split") == "test")
    alike = modeling.boosting_rounds(model, test, keep=["label"])
    per_round = alike.select("label", "rows", F.posexplode("probabilities").alias("round", "p"))
    curve = exact_auc(per_round.withColumn("round", F.col("round") + 1), "label", "p", group_cols=["round"], weight_col="rows")
    return curve.select(F.col("round").cast("int").alias("round"), F.col("auc").alias("test_auc"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted model, load it back with its tag and compare both on the test rows."""
    root = artifact_path(spark, data_dir, "roundtrip")
    _, model, parts = train_boosted_on(spark, tables.feature_store(spark, data_dir), root)
    loaded, version = model_store.load_model(spark, f"{root}/model")
    test = parts.where(F.col("split") == "test")
    # Each model cuts the rows into its own bins; rows alike in both are compared once.
    loaded_bins = [f"{c}_loaded" for c in modeling.BIN_COLUMNS]
    own = loaded.stages[0].copy().setOutputCols(loaded_bins).transform(test)
    seen = modeling.seen_alike(model, own, loaded_bins)
    seen = loaded.stages[1].copy().setInputCols(loaded_bins).setOutputCol("_loaded").transform(seen)
    a = model.stages[-1].copy().setProbabilityCol("_pa").setRawPredictionCol("_ra").setPredictionCol("_qa")
    b = loaded.stages[-1].copy().setFeaturesCol("_loaded").setProbabilityCol("_pb").setRawPredictionCol("_rb").setPredictionCol("_qb")
    both = b.transform(a.transform(seen))
    diff = F.abs(vector_to_array("_pa")[1] - vector_to_array("_pb")[1])
    return both.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                    F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff")) \
               .withColumn("model_version", F.lit(version))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total split gain of each model input, ranked."""
    model, _, _ = boosted_artifacts(spark, data_dir)
    pairs = modeling.feature_importances(model)
    df = spark.createDataFrame([(c, v, i) for i, (c, v) in enumerate(pairs)],
                               "feature string, importance double, _pos int")
    w = Window.orderBy(F.col("importance").desc(), F.col("_pos").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).drop("_pos")


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete stored window with the saved boosted model."""
    model, _, _ = boosted_artifacts(spark, data_dir)
    rows = labels.complete_rows(tables.feature_store(spark, data_dir), FEATURE_COLUMNS)
    return modeling.fraud_probability(model, rows, keep=["customer_id", "window_start", "max_amount_1m"])


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5,
                   max_iter: int = modeling.BOOSTED_PARAMS["maxIter"]) -> DataFrame:
    """Five-fold cross-validation of the boosted model over depth and learning rate.

    Returns one row per setting with its mean fold AUC and whether it won; the best
    model, fitted again on all training rows, is saved.  Test rows take no part.
    """
    _, _, parts = boosted_artifacts(spark, data_dir)
    root = artifact_path(spark, data_dir, "cross_validated")
    train = parts.where(F.col("split") == "train")
    pipe = modeling.boosted_pipeline(maxIter=max_iter)
    gbt = pipe.getStages()[-1]
    grid = (ParamGridBuilder().addGrid(gbt.maxDepth, [3, 6]).addGrid(gbt.stepSize, [0.1, 0.3]).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", weightCol=modeling.ROWS_WEIGHT)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", parallelism=4)
    # Every row gets its fold before alike rows are counted together.
    fold = F.pmod(F.xxhash64(F.lit(modeling.SEED), *train.columns), F.lit(folds)).cast("int")
    bins = modeling.feature_bins(train)
    fitted = cv.fit(modeling.alike_rows(train.withColumn("fold", fold), bins, keep=["label", "fold"]))
    model_store.save_model(spark, PipelineModel([bins, *fitted.bestModel.stages]), f"{root}/model", MODEL_VERSION)
    best = max(range(len(grid)), key=lambda i: fitted.avgMetrics[i])
    rows = [(int(pm[gbt.maxDepth]), float(pm[gbt.stepSize]), max_iter, folds,
             float(fitted.avgMetrics[i]), i == best) for i, pm in enumerate(grid)]
    return spark.createDataFrame(rows, "max_depth int, step_size double, max_iter int, folds int, "
                                       "mean_auc double, best boolean")


def report_training_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Split the complete rows of the lookback training table, labelled by fraud reports."""
    recent = preprocessing.lookback(tables.feature_store(spark, data_dir), AS_OF, LOOKBACK_DAYS)
    joined = outcomes.window_labels(recent, tables.fraud_reports(spark, data_dir))
    return _labelled_complete_split(joined.select(*FEATURE_STORE_COLUMNS, "label"))


def train_on_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted model on report-based labels of the lookback training table."""
    root = artifact_path(spark, data_dir, "reports_model")
    parts, split_path = report_training_split(spark, data_dir)
    model = modeling.fit(modeling.boosted_pipeline(), parts.where(F.col("split") == "train"))
    model_store.save_model(spark, model, f"{root}/model", MODEL_VERSION, split_path=split_path)
    return _quality(spark, parts, model, None, with_accuracy=False).select(
        "train_rows", "test_rows", "test_positives", "auc")


def end_to_end_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw messages: one-minute features, percentile labels, split, boosted model, report."""
    root = artifact_path(spark, data_dir, "end_to_end")
    feats = write_fresh(feature_ops.features_1m(features_plan.transactions(spark, data_dir)),
                        "end_to_end_features")
    report, _, _ = train_boosted_on(spark, feats, root)
    return report
