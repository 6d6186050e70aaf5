"""Lapse prediction: features per published policy, a distributed model
trained with Spark ML, and scoring of active policies for retention work."""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import whole_years_between
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date, new_output_dir, work_root
from lifeflow.sinks.parquet import (
    commit_version,
    current_version_path,
    new_version_path,
    overwrite,
    replace_partition,
)

FEATURE_COLUMNS = (
    "premium_amount", "tenure_days", "age_years", "payment_count", "paid_count",
    "returned_count", "returned_share", "days_since_last_payment",
)
# Features that may be NULL: the model sees 0 plus a "missing" indicator, so
# no row is dropped for a missing value.
NULLABLE_FEATURES = ("tenure_days", "age_years", "days_since_last_payment")
HOLDOUT_MODULUS = 5


def features(detail: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per published policy: label and model features as of ``as_of``."""
    policies = detail.select("policy_id", "policy_status", "premium_amount", "effective_date",
                             "date_of_birth", F.lit(as_of).alias("_as_of"))
    status = F.col("payment_status")
    # Payments are summed up before they meet the policies, so the master
    # policy's share of them is counted by many tasks.
    per_policy = (payments.where(F.col("policy_id").isNotNull() & (F.col("payment_date") <= F.lit(as_of)))
                  .groupBy("policy_id")
                  .agg(F.count(F.lit(1)).alias("payment_count"),
                       F.count_if(status == "PAID").alias("paid_count"),
                       F.count_if(status.isin("RETURNED", "BOUNCED")).alias("returned_count"),
                       F.max("payment_date").alias("_last")))
    joined = policies.join(per_policy, "policy_id", "left")
    zero = F.lit(0).cast("bigint")
    n = F.coalesce("payment_count", zero)
    returned = F.coalesce("returned_count", zero)
    return joined.select(
        "policy_id",
        F.when(F.col("policy_status") == "LAPSED", 1).otherwise(0).cast("int").alias("label"),
        "premium_amount",
        F.datediff("_as_of", "effective_date").cast("int").alias("tenure_days"),
        whole_years_between("date_of_birth", "_as_of").alias("age_years"),
        n.alias("payment_count"),
        F.coalesce("paid_count", zero).alias("paid_count"),
        returned.alias("returned_count"),
        F.when(n > 0, returned / n).otherwise(F.lit(0.0)).alias("returned_share"),
        F.datediff("_as_of", "_last").cast("int").alias("days_since_last_payment"),
    )


def lapse_features(spark: SparkSession, raw_dir: str, run_ts=None, as_of: dt.date | str | None = None,
        warehouse_dir: str | None = None) -> DataFrame:
    """Label and model features of every published policy as of ``as_of`` (default: the run date)."""
    s = Stages(spark, raw_dir, run_ts, warehouse_dir)
    return features(s.detail, s.deduped_payments, as_date(as_of, s.run_date))


def model_root(spark: SparkSession, raw_dir: str) -> str:
    """Where the models trained on one source folder are kept, newest version last."""
    return f"{work_root(spark)}/lifeflow/lapse-model-{zlib.crc32(raw_dir.rstrip('/').encode()):08x}"


def written_features(spark: SparkSession, stages: Stages) -> DataFrame:
    """The features of the run date, written once because a fit reads them many times."""
    path = new_output_dir(spark, "lapse-features")
    return spark.read.parquet(overwrite(features(stages.detail, stages.deduped_payments, stages.run_date), path))


def _model_input(df: DataFrame) -> DataFrame:
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS}
    missing = {f"{c}_missing": F.col(c).isNull().cast("double") for c in NULLABLE_FEATURES}
    return df.withColumns({**missing, **filled})


def _pipeline() -> Pipeline:
    inputs = list(FEATURE_COLUMNS) + [f"{c}_missing" for c in NULLABLE_FEATURES]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def is_holdout(policy_id: F.Column) -> F.Column:
    """Policies kept out of training to measure the model (one in five by key)."""
    return F.pmod(policy_id, F.lit(HOLDOUT_MODULUS)) == 0


def train(feature_rows: DataFrame, model_path: str) -> DataFrame:
    """Fit on the non-held-out policies, save the model, and report the
    held-out area under the ROC curve (computed distributed by Spark ML)."""
    data = _model_input(feature_rows).withColumn("label", F.col("label").cast("double"))
    train_rows = data.where(~is_holdout(F.col("policy_id")))
    test_rows = data.where(is_holdout(F.col("policy_id")))
    model = _pipeline().fit(train_rows)
    model.write().overwrite().save(model_path)
    scored = model.transform(test_rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    counts = data.agg(F.count_if(~is_holdout(F.col("policy_id"))).alias("train_rows"),
                      F.count_if(is_holdout(F.col("policy_id"))).alias("test_rows"))
    return counts.select("train_rows", "test_rows", F.lit(float(auc)).alias("test_auc"))


def lapse_model_training(spark: SparkSession, raw_dir: str, run_ts=None, model_path: str | None = None) -> DataFrame:
    """Train the lapse model, save it and report held-out quality.

    Without a ``model_path`` the model becomes the newest version under
    ``model_root``, where ``lapse_scoring`` finds it.
    """
    rows = written_features(spark, Stages(spark, raw_dir, run_ts))
    if model_path:
        return train(rows, model_path)
    version = new_version_path(model_root(spark, raw_dir))
    report = train(rows, version)
    commit_version(spark, version)
    return report


def score(feature_rows: DataFrame, detail: DataFrame, model_path: str) -> DataFrame:
    """Lapse probability of every active published policy."""
    active = detail.where(F.col("policy_status") == "ACTIVE").select("policy_id")
    rows = _model_input(feature_rows.join(active, "policy_id", "left_semi"))
    model = PipelineModel.load(model_path)
    return model.transform(rows).select(
        "policy_id", vector_to_array("probability")[1].alias("lapse_probability"))


def lapse_scoring(spark: SparkSession, raw_dir: str, run_ts=None, model_path: str | None = None,
                  out_dir: str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Score active policies and write the scores partitioned by processing date.

    The model is the one at ``model_path``, or else the newest that
    ``lapse_model_training`` saved for this source; only if there is none yet is
    one trained and saved first.
    """
    stages = Stages(spark, raw_dir, run_ts, warehouse_dir)
    feats = written_features(spark, stages)
    model_path = model_path or current_version_path(spark, model_root(spark, raw_dir))
    if model_path is None:
        model_path = new_version_path(model_root(spark, raw_dir))
        train(feats, model_path)
        commit_version(spark, model_path)
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "lapse-scores")
    root = layout.warehouse("lapse_scores")
    replace_partition(score(feats, stages.detail, model_path), root, "processing_date", stages.run_date)
    return (spark.read.parquet(root).where(F.col("processing_date") == F.lit(stages.run_date))
            .select("policy_id", "lapse_probability"))
