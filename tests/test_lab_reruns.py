"""Tests for repeated and sequential runs of lab jobs against the same mirror."""

import pytest
from tablemirror.lab import changes, corrections, lineage, merges, readings
from tests.support import to_multiset


@pytest.mark.parametrize(
    "job",
    [
        merges.merge_upsert,
        merges.merge_soft_delete,
        merges.merge_newer_wins,
        merges.merge_apply_deletes,
        merges.merge_batches_with_quarantine,
        merges.high_water_mark_load,
        corrections.patch_validated,
        changes.deleted_row_sweep,
        readings.append_lookback,
        readings.partition_refresh,
        lineage.cascade_delete,
    ],
)
def test_job_is_idempotent(spark, odd_export, mirror, job):
    def run_and_snapshot():
        job(spark, odd_export, mirror)
        return {
            name: to_multiset(mirror.table(name).read())
            for name in mirror.table_names()
        }

    first_snapshot = run_and_snapshot()
    assert first_snapshot and run_and_snapshot() == first_snapshot
