"""Jobs that traverse specimen lineage: aliquots are split from parent specimens to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemirror.jobs import related
from tablemirror.lab.dataset import (
    FOREIGN_KEYS,
    get_or_seed_table,
    create_empty_mirror,
    get_export_path,
    read,
    read_tables,
)
from tablemirror.operators.hierarchy import compute_load_levels
from tablemirror.operators.joins import salted_join
from tablemirror.storage import Scratch
from tablemirror.tables.database import Mirror

SUBSET_STATUS = "in_testing"
WITHDRAWN = "withdrawn"


def parent_first_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each specimen's load level so parents load first; cycles are marked ``blocked``."""
    with Scratch(spark) as iteration_scratch:
        return Scratch(spark).save(
            compute_load_levels(read(spark, data_dir, "specimens"), iteration_scratch)
        )


PARENT_FIRST_LOAD_ORDER_SQL = """
WITH RECURSIVE levels AS (
    SELECT s.id, s.id AS root_id, 0 AS load_level
    FROM specimens s ANTI JOIN specimens p ON p.id = s.parent_id
    UNION ALL
    SELECT s.id, root_id, load_level + 1 FROM levels JOIN specimens s ON s.parent_id = levels.id
)
SELECT id, root_id, load_level, root_id IS NULL AS blocked
FROM specimens LEFT JOIN levels USING (id)
"""


def mirror_subset_closure(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Mirror the specimens in testing with their ancestors, subjects and readings.

    Returns each copied specimen with its distance from the nearest selected specimen, whether its
    subject was copied, and its reading count.
    """
    tables = read_tables(spark, data_dir, ("specimens", "subjects", "readings"))
    mirror = mirror or create_empty_mirror(spark)
    subset_filter = F.col("status") == SUBSET_STATUS
    closure = related.copy_subset(
        tables, FOREIGN_KEYS, "specimens", subset_filter, mirror, Scratch(spark)
    )

    specimens, subjects, readings = (mirror.table(name).read() for name in tables)
    subject_keys = subjects.select(
        F.col("id").alias("subject_id"), F.lit(True).alias("known")
    )
    enriched = closure.join(
        salted_join(specimens, subject_keys, ["subject_id"]), "id"
    ).select("id", "hops", F.col("known").isNotNull().alias("has_subject"))
    return related.count_dependents(enriched, readings, "specimen_id", "n_readings")


MIRROR_SUBSET_CLOSURE_SQL = """
WITH RECURSIVE walk AS (
    SELECT id, parent_id, subject_id, [id] AS trail FROM specimens WHERE status = 'in_testing'
    UNION ALL
    SELECT p.id, p.parent_id, p.subject_id, list_append(trail, p.id)
    FROM walk JOIN specimens p ON p.id = walk.parent_id WHERE NOT list_contains(trail, p.id)
)
SELECT id, (min(len(trail)) - 1)::INTEGER AS hops,
       EXISTS (FROM subjects u WHERE u.id = walk.subject_id) AS has_subject,
       (SELECT count(*) FROM readings WHERE specimen_id = walk.id) AS n_readings
FROM walk GROUP BY id, subject_id
"""


def cascade_delete(
    spark: SparkSession, data_dir: str, mirror: Mirror | None = None
) -> DataFrame:
    """Delete withdrawn subjects' specimens, cascading to aliquots, readings and properties.

    Returns each deleted specimen with its depth below a withdrawn subject's specimen and the
    number of readings and properties deleted with it.
    """
    mirror = mirror or create_empty_mirror(spark)
    snapshots = {
        name: get_or_seed_table(mirror, name, get_export_path(data_dir, name)).read()
        for name in ("specimens", "readings", "specimen_props")
    }

    withdrawn = read(spark, data_dir, "subjects").filter(F.col("consent") == WITHDRAWN)
    withdrawn = withdrawn.select(F.col("id").alias("subject_id"))
    roots = salted_join(snapshots["specimens"], withdrawn, ["subject_id"], "semi")
    deleted = related.cascade_delete(
        mirror, FOREIGN_KEYS, "specimens", roots, Scratch(spark)
    )

    deleted = related.count_dependents(
        deleted, snapshots["readings"], "specimen_id", "n_readings"
    )
    return related.count_dependents(
        deleted, snapshots["specimen_props"], "specimen_id", "n_props"
    )


CASCADE_DELETE_SQL = """
WITH RECURSIVE starts AS (
    SELECT s.id FROM specimens s JOIN subjects u ON u.id = s.subject_id WHERE consent = 'withdrawn'
), walk AS (
    SELECT id, 0 AS hops FROM starts
    UNION ALL
    SELECT s.id, hops + 1 FROM walk JOIN specimens s ON s.parent_id = walk.id
    WHERE s.id NOT IN (SELECT id FROM starts)
)
SELECT id, hops,
       (SELECT count(*) FROM readings WHERE specimen_id = walk.id) AS n_readings,
       (SELECT count(*) FROM specimen_props WHERE specimen_id = walk.id) AS n_props
FROM walk
"""
