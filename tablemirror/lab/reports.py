"""Reports that mirror tables and query the copies with plain Spark to reduce load on the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.functions.times import month_start
from tablemirror.lab.dataset import create_empty_mirror, read_tables
from tablemirror.operators.joins import salted_join
from tablemirror.sources.catalog import read_by_name
from tablemirror.tables.database import Mirror


def _copy_and_read_tables(
    mirror: Mirror, data_dir: str, *names: str
) -> list[DataFrame]:
    """Copy tables into the mirror and read them back by name."""
    mirror.replace_tables(read_tables(mirror.spark, data_dir, names))
    return [read_by_name(mirror.spark, mirror.name, name) for name in names]


def mirror_site_report(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Count readings, specimens and flagged readings by collection site and month."""
    mirror = mirror or create_empty_mirror(spark)
    readings, specimens, sites = _copy_and_read_tables(
        mirror, data_dir, "readings", "specimens", "sites"
    )
    # Pre-aggregate per specimen to avoid join skew: the control specimen is a hot key.
    per_specimen = readings.groupBy(
        F.col("specimen_id").alias("id"),
        month_start(F.col("recorded_at")).alias("recorded_month"),
    ).agg(F.count("*").alias("n_readings"), F.count("flag").alias("n_flagged"))
    site_lookup = sites.select(
        F.col("id").alias("site"), F.col("id").alias("site_id"), "site_name"
    )
    specimen_sites = salted_join(
        specimens.selectExpr("id", "site_id AS site"), site_lookup, ["site"]
    )
    return (
        per_specimen.join(specimen_sites, "id", "left")
        .groupBy("site_id", "recorded_month", "site_name")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.count("id").alias("n_specimens"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )


MIRROR_SITE_REPORT_SQL = """
SELECT t.id AS site_id, date_trunc('month', recorded_at)::DATE AS recorded_month, site_name,
       count(*) AS n_readings, count(DISTINCT specimen_id) AS n_specimens, count(flag) AS n_flagged
FROM readings LEFT JOIN specimens s ON s.id = specimen_id LEFT JOIN sites t ON t.id = s.site_id
GROUP BY t.id, recorded_month, site_name
"""


def mirror_revenue_report(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Aggregate order count and revenue per nation. Revenue excludes non-finite prices."""
    mirror = mirror or create_empty_mirror(spark)
    orders, customer, nation = _copy_and_read_tables(
        mirror, data_dir, "orders", "customer", "nation"
    )
    price = F.col("o_totalprice")
    per_customer = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("*").alias("n_orders"),
        F.sum(F.when(F.abs(price) < float("inf"), price)).alias("revenue"),
    )
    agg_exprs = [F.sum("n_orders").alias("n_orders"), F.sum("revenue").alias("revenue")]
    per_nation = (
        per_customer.join(customer, "c_custkey").groupBy("c_nationkey").agg(*agg_exprs)
    )
    with_nation_name = per_nation.join(
        nation, F.col("c_nationkey") == F.col("n_nationkey")
    )
    return with_nation_name.groupBy("n_name").agg(*agg_exprs)


MIRROR_REVENUE_REPORT_SQL = """
SELECT n_name, count(*) AS n_orders, sum(o_totalprice) FILTER (isfinite(o_totalprice)) AS revenue
FROM orders JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey
GROUP BY n_name
"""
