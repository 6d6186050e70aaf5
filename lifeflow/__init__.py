"""lifeflow: a Spark-native daily warehouse for life-insurance policy data.

Raw extracts of policies, customers, payments, schedules, endorsements and the
coverage catalogue are cleansed, validated, deduplicated, joined and published
as date-partitioned Parquet tables that analysts query with Spark SQL.  Every
step is a DataFrame -> DataFrame function built from Spark's own expressions,
so Catalyst prunes columns, pushes filters into the Parquet scans and plans
joins and shuffles for the cluster it runs on.
"""

__version__ = "0.1.0"
