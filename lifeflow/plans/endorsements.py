"""Policy endorsements (mid-term changes): landing reads and change reports.

The same change can land twice, on consecutive landing days; every report
counts a change once by its endorsement_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lifeflow.functions import utc_date
from lifeflow.operators.dedup import keep_first
from lifeflow.plans.stages import Stages
from lifeflow.session import as_date
from lifeflow.sinks.parquet import list_subfolders, partition_path, path_exists, replace_partitions
from lifeflow.sources.schemas import ENDORSEMENTS_RAW


class MissingLanding(RuntimeError):
    """The landing a run depends on has not arrived."""


def first_landing(endorsements: DataFrame) -> DataFrame:
    """One row per endorsement_id: the copy from the earliest landing."""
    ties = [c for c in endorsements.columns if c not in ("endorsement_id", "landing_date")]
    return keep_first(endorsements, ["endorsement_id"],
                      [F.col("landing_date").asc()] + [F.col(c).asc_nulls_last() for c in ties])


def premium_impact(endorsements: DataFrame) -> DataFrame:
    """Per policy: endorsements (each change once) and their net premium change."""
    changes = first_landing(endorsements.where(F.col("policy_id").isNotNull()))
    return (changes.groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("endorsement_count"),
                 F.coalesce(F.sum("premium_change"), F.lit(0.0)).alias("net_premium_change"),
                 F.max("update_timestamp").alias("last_change_at")))


def endorsement_premium_impact(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per policy: endorsements (each change once) and their net premium change."""
    return premium_impact(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).endorsements)


def normalized_type(c) -> F.Column:
    """Upper-case, trim spaces, inner spaces to '_' (' Add Rider' -> ADD_RIDER)."""
    return F.translate(F.trim(F.upper(c)), " ", "_")


def daily_counts(endorsements: DataFrame) -> DataFrame:
    """Distinct endorsements per UTC change date and normalised type."""
    return (endorsements
            .groupBy(utc_date("update_timestamp").alias("change_date"),
                     normalized_type(F.col("endorsement_type")).alias("endorsement_type"))
            .agg(F.count_distinct("endorsement_id").alias("endorsement_count")))


def endorsement_daily_counts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Distinct endorsements per UTC change date and normalised type."""
    return daily_counts(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).endorsements)


def land_by_date(endorsements: DataFrame, landings_dir: str) -> str:
    """Store rows in one folder per landing date, replacing the folders of those dates."""
    days = [row[0] for row in endorsements.select("landing_date").distinct().collect()]
    # Landings are many and small: a fixed number of tasks writes their folders side by side.
    tasks = int(endorsements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replace_partitions(endorsements.repartition(tasks, "landing_date"), landings_dir, "landing_date", days, even=False)


def read_landing(spark: SparkSession, landings_dir: str, landing: dt.date) -> DataFrame:
    """Rows of exactly one landing; no other landing's folder is opened."""
    path = partition_path(landings_dir, "landing_date", landing)
    if not path_exists(spark, path):
        raise MissingLanding(f"no landing for {landing}")
    columns = [f for f in ENDORSEMENTS_RAW if f.name != "landing_date"]
    rows = spark.read.schema(StructType(columns)).parquet(path).withColumn("landing_date", F.lit(landing))
    return rows.select(*ENDORSEMENTS_RAW.names)


def newest_landing(spark: SparkSession, landings_dir: str) -> dt.date:
    """The date of the last landing, from the names of the folders."""
    days = [name.removeprefix("landing_date=") for name in list_subfolders(spark, landings_dir)
            if name.startswith("landing_date=")]
    if not days:
        raise MissingLanding("no landing has arrived")
    return dt.date.fromisoformat(max(days))


def lagged_landing_read(spark: SparkSession, raw_dir: str, run_date: dt.date | str | None = None,
                        lag: int = 2, warehouse_dir: str | None = None, landings_dir: str | None = None) -> DataFrame:
    """For run date D, the landing of D minus ``lag`` days (T+2 by default).

    ``landings_dir`` is where the feed lands, one folder a day, and only that
    day's folder is read.  Without it the day's rows are picked from the
    imported endorsements.  Without a run date the newest landing is
    processed, i.e. D is the newest landing date plus ``lag``.
    """
    day = None if run_date is None else as_date(run_date, None) - dt.timedelta(days=lag)
    if landings_dir is not None:
        return read_landing(spark, landings_dir, day or newest_landing(spark, landings_dir))
    table = Stages(spark, raw_dir, warehouse_dir=warehouse_dir).endorsements
    day = day or table.agg(F.max("landing_date")).first()[0]
    rows = table.where(F.col("landing_date") == F.lit(day))
    if rows.isEmpty():
        raise MissingLanding(f"no landing for {day}")
    return rows


def landing_latency(endorsements: DataFrame, sla_days: int = 2) -> DataFrame:
    """Per landing day: rows landed, how many arrived within ``sla_days`` of
    the change (UTC dates), the largest and mean delay in days, and how many
    rows repeat a change that had already landed on an earlier day.

    The first landing of each change is a partial aggregation joined back by
    endorsement_id, so no change group is ever sorted as a whole.
    """
    first = endorsements.groupBy("endorsement_id").agg(F.min("landing_date").alias("_first_landing"))
    delay = F.datediff("landing_date", utc_date("update_timestamp"))
    return (endorsements.join(first, "endorsement_id")
            .groupBy("landing_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(delay <= sla_days).alias("within_sla_count"),
                 F.max(delay).alias("max_delay_days"),
                 F.avg(delay).alias("avg_delay_days"),
                 F.count_if(F.col("landing_date") > F.col("_first_landing")).alias("relanded_count")))


def landing_latency_report(spark: SparkSession, raw_dir: str, sla_days: int = 2,
        warehouse_dir: str | None = None) -> DataFrame:
    """How well each daily landing meets the T+2 delivery target."""
    return landing_latency(Stages(spark, raw_dir, warehouse_dir=warehouse_dir).endorsements, sla_days)
