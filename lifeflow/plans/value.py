"""Customer value: the premium each customer will pay in the coming year.

A regression learns from the year before: what was known a year before the
forecast date, against what was paid since.  Payments are taken as they were
known on the day in question, so later postings and corrections change neither
the model nor a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifeflow.functions import utc_date
from lifeflow.plans import rules
from lifeflow.plans.layout import Layout
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date
from lifeflow.sinks.parquet import overwrite, replace_partition

# Days before the forecast date at which spans of payments begin.
SPANS = (90, 180, 365, 730)
FEATURES = (*(f"paid_{days}" for days in SPANS), "paid_ever", "payments", "policies", "paying_policies",
            "days_since_first", "days_since_last")


def known_payments(cleansed: DataFrame, day: dt.date) -> DataFrame:
    """Paid premiums as the books had them at the end of ``day``: nothing dated or posted later."""
    by_then = (utc_date(rules.version_time()) <= F.lit(day)) & (
        F.col("payment_date").isNull() | (F.col("payment_date") <= F.lit(day)))
    return paid(rules.latest_payments(cleansed.where(by_then)))


def paid(payments: DataFrame) -> DataFrame:
    return payments.where((F.col("payment_status") == "PAID") & F.col("payment_date").isNotNull())


def per_customer(payments: DataFrame, owners: DataFrame, *totals: Column) -> DataFrame:
    """Totals per policy, with the policy's customer: sums are made before the
    join, so a policy with a tenth of all payments is summed up by many tasks."""
    return payments.groupBy("policy_id").agg(*totals).join(owners, "policy_id")


def features(payments: DataFrame, owners: DataFrame, day: dt.date) -> DataFrame:
    """One row per customer with a payment by ``day``."""
    age = F.datediff(F.lit(day), "payment_date")
    policies = per_customer(
        payments, owners, F.sum("payment_amount").alias("paid_ever"), F.count(F.lit(1)).alias("payments"),
        F.max(age).alias("first"), F.min(age).alias("last"),
        *[F.sum(F.when(age < days, F.col("payment_amount")).otherwise(0.0)).alias(f"paid_{days}") for days in SPANS])
    return policies.groupBy("customer_id").agg(
        *[F.round(F.sum(c), 2).alias(c) for c in FEATURES[:len(SPANS) + 2]], F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col("last") < 365).alias("paying_policies"),
        F.max("first").alias("days_since_first"), F.min("last").alias("days_since_last"))


def premium_between(payments: DataFrame, owners: DataFrame, after: dt.date, until: dt.date, name: str) -> DataFrame:
    """What each customer paid after one day and until another."""
    dated = F.col("payment_date")
    return (per_customer(payments.where((dated > F.lit(after)) & (dated <= F.lit(until))), owners,
                         F.sum("payment_amount").alias("amount"))
            .groupBy("customer_id").agg(F.round(F.sum("amount"), 2).alias(name)))


def year_from(day: dt.date, years: int) -> dt.date:
    """The same day in another year; 29 February becomes the 28th."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def model_rows(rows: DataFrame) -> DataFrame:
    """Features on a scale of magnitudes, since premiums differ by orders of them."""
    return rows.withColumns({c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
                             for c in FEATURES})


def fit(rows: DataFrame, model_path: str) -> PipelineModel:
    """Learn ``label`` (a premium) from the features, and save the model."""
    labelled = model_rows(rows).withColumn("label", F.log1p(F.greatest("label", F.lit(0.0))))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="vector"),
                             RandomForestRegressor(featuresCol="vector", numTrees=40, maxDepth=4, seed=7)]).fit(labelled)
    model.write().overwrite().save(model_path)
    return model


def customer_value_forecast(spark: SparkSession, raw_dir: str, as_of: dt.date | str | None = None,
                            out_dir: str | None = None, warehouse_dir: str | None = None) -> DataFrame:
    """Forecast what each customer pays in the year after ``as_of``, next to
    what they did pay, as far as it is known.

    There is a row for each customer with a payment by ``as_of``.  The model and
    the forecasts are written under ``out_dir``.  With no payments to learn from, a
    customer is expected to pay what they paid in the last year.
    """
    as_of = as_date(as_of, dt.date(2025, 12, 31))
    layout = Layout(out_dir) if out_dir else Layout.fresh(spark, "customer-value")
    stages = Stages(spark, raw_dir, warehouse_dir=warehouse_dir)
    owners = stages.deduped_policies.where(F.col("customer_id").isNotNull()).select("policy_id", "customer_id")
    owners = spark.read.parquet(overwrite(owners, layout.state("policy_owners")))
    before = year_from(as_of, -1)
    known = known_payments(stages.cleansed_payments, as_of)
    learnt = (features(known_payments(stages.cleansed_payments, before), owners, before)
              .join(premium_between(known, owners, before, as_of, "label"), "customer_id", "left").fillna(0.0, "label"))
    # A fit reads its rows many times.  Their order is fixed, as the forest draws
    # by it: the same payments always give the same forecasts.
    learnt = (learnt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")
              .sortWithinPartitions("customer_id"))
    learnt = spark.read.parquet(overwrite(learnt, layout.state("value_training")))

    latest = paid(stages.deduped_payments)
    actual = premium_between(latest, owners, as_of, year_from(as_of, 1), "actual_premium")
    customers = (per_customer(latest.where(F.col("payment_date") <= F.lit(as_of)), owners, F.count(F.lit(1)))
                 .select("customer_id").distinct())
    rows = customers.join(features(known, owners, as_of), "customer_id", "left").join(actual, "customer_id", "left")
    if learnt.isEmpty():
        forecast = rows.withColumn("predicted_premium", F.greatest(F.coalesce("paid_365", F.lit(0.0)), F.lit(0.0)))
    else:
        model = fit(learnt, layout.state("value_model"))
        forecast = model.transform(model_rows(rows)).withColumn(
            "predicted_premium", F.greatest(F.expm1("prediction"), F.lit(0.0)))
    forecast = forecast.select("customer_id", "predicted_premium", F.coalesce("actual_premium", F.lit(0.0)).alias("actual_premium"))
    return spark.read.parquet(
        replace_partition(forecast, layout.warehouse("customer_value_forecast"), "as_of", as_of))
