"""Compare estimates with exact results and evaluate the change model on held-out data."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablemirror.lab import sizing
from tablemirror.plans.forecast import forecast_daily_row_counts
from tablemirror.plans.likelihood import ChangeModel
from tests.support import assert_matches_sql, to_multiset, data_dir, make_df, run_sql


@pytest.fixture(params=["large", "odd", "empty"])
def export(request):
    """Return an export path, using the largest instead of the default so sketches approximate."""
    if request.param == "large":
        return data_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_export")


def within_tolerance(exact, rel_tolerance):
    return pytest.approx(exact, rel=rel_tolerance, abs=2)


def read_column_values(export, table, column):
    return run_sql(export, f"SELECT {column} FROM {table}")[column].to_pylist()


def roc_auc(scores, labels):
    ranks, positives = scores.rank(), labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_key_candidates(spark, export):
    actual = sizing.approx_key_candidates(spark, export).collect()
    assert Counter(row.table_name for row in actual) == Counter(
        subjects=4, specimens=9, instrument_runs=4, readings=7
    )
    for row in actual:
        values = read_column_values(export, row.table_name, row.column_name)
        assert (row.n_rows, row.n_nulls) == (len(values), values.count(None))
        assert row.approx_distinct == within_tolerance(len(set(values) - {None}), 0.05)
        assert row.likely_key == (
            row.n_nulls == 0 and row.approx_distinct >= 0.95 * row.n_rows
        )


def test_hot_keys(spark, export):
    actual = sizing.approx_hot_keys(spark, export).collect()
    for table, columns in sizing.JOIN_COLUMNS.items():
        for column in columns:
            values = read_column_values(export, table, column)
            counts = Counter(value for value in values if value is not None)
            hot_keys = {r.key_value: r for r in actual if r[:2] == (table, column)}
            assert {
                v for v, n in counts.items() if n >= 0.01 * len(values)
            } <= hot_keys.keys()
            for value, row in hot_keys.items():
                assert counts[value] >= 0.005 * len(values)
                assert abs(row.approx_rows - counts[value]) <= 0.005 * len(values)
                assert row.table_rows == len(values)


def test_split_bounds(spark, export):
    actual = sorted(sizing.approx_split_bounds(spark, export).collect())
    for column in sizing.SPLIT_CANDIDATES:
        values = np.sort(
            [v for v in read_column_values(export, "readings", column) if v is not None]
        )
        bounds = [row for row in actual if row.column_name == column]
        assert [row.bound_no for row in bounds] == (
            list(range(1, 16)) if len(values) else []
        )
        assert [row.bound_value for row in bounds] == sorted(
            row.bound_value for row in bounds
        )
        for row in bounds:
            left_rank, right_rank = (
                values.searchsorted(row.bound_value, s) for s in ("left", "right")
            )
            assert row.n_values == len(values)
            assert left_rank < right_rank
            assert left_rank <= (row.bound_no / 16 + 0.005) * len(values)
            assert right_rank >= (row.bound_no / 16 - 0.005) * len(values)


def test_change_volume(spark, export):
    exact = run_sql(
        export,
        """SELECT date_trunc('month', r.collected_at)::DATE AS month,
                  count(*) FILTER (new) AS source_rows, count(*) FILTER (NOT new) AS mirror_rows,
                  count(DISTINCT r) FILTER (new) AS approx_source,
                  count(DISTINCT r) FILTER (NOT new) AS approx_mirror,
                  count(DISTINCT r) AS approx_union
           FROM (SELECT s AS r, true AS new FROM (SELECT * EXCLUDE (freezer) FROM specimens) s
                 UNION ALL SELECT p, false FROM specimens_prev p) GROUP BY ALL""",
    ).to_pylist()
    actual = {
        row[0]: row for row in sizing.approx_change_volume(spark, export).collect()
    }
    assert actual.keys() == {month["month"] for month in exact}
    for month in exact:
        row = actual[month["month"]]
        assert (row.source_rows, row.mirror_rows) == (
            month["source_rows"],
            month["mirror_rows"],
        )
        for column in ("approx_source", "approx_mirror", "approx_union"):
            assert row[column] == within_tolerance(month[column], 0.03)
        diff_count = 2 * row.approx_union - row.approx_source - row.approx_mirror
        assert row.approx_differing == max(diff_count, 0)


def test_distinct_rollup(spark, export):
    exact = run_sql(
        export,
        """SELECT date_trunc('month', recorded_at)::DATE AS month,
                  count(DISTINCT recorded_at::DATE) AS loads, count(*) AS n_rows,
                  list(DISTINCT specimen_id) AS specimens
           FROM readings GROUP BY ALL ORDER BY month""",
    ).to_pylist()
    actual = sorted(sizing.approx_distinct_rollup(spark, export).collect())
    cumulative_ids = set()
    for row, month in zip(actual, exact, strict=True):
        specimen_ids = set(month["specimens"]) - {None}
        cumulative_ids |= specimen_ids
        assert row[:3] == (month["month"], month["loads"], month["n_rows"])
        assert row.approx_specimens == within_tolerance(len(specimen_ids), 0.05)
        assert row.approx_specimens_to_date == within_tolerance(
            len(cumulative_ids), 0.05
        )


def test_change_model_labels_and_scores_every_example(spark, export):
    scored_df = sizing.change_likelihood_model(spark, export)
    assert scored_df.where("p_change IS NULL OR p_change NOT BETWEEN 0 AND 1").isEmpty()
    assert_matches_sql(
        scored_df.drop("p_change"),
        export,
        """SELECT p.id, p.id % 5 = 0 AS held_out, p IS DISTINCT FROM s AS changed
           FROM specimens_prev p
           LEFT JOIN (SELECT * EXCLUDE (freezer) FROM specimens) s ON s.id = p.id
           WHERE p.id IN (SELECT id FROM specimens_prev GROUP BY id HAVING count(*) = 1)""",
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_change_model_outperforms_status_baseline_on_held_out_rows(spark, scale):
    export = data_dir(scale)
    statuses = run_sql(
        export, "SELECT id, coalesce(status, '?') AS status FROM specimens_prev"
    )
    scored_pdf = (
        sizing.change_likelihood_model(spark, export)
        .toPandas()
        .merge(statuses.to_pandas())
    )
    train_pdf = scored_pdf[~scored_pdf.held_out]
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    baseline_scores = holdout_pdf.status.map(train_pdf.groupby("status").changed.mean())
    baseline_auc = roc_auc(
        baseline_scores.fillna(train_pdf.changed.mean()), holdout_pdf.changed
    )
    assert roc_auc(holdout_pdf.p_change, holdout_pdf.changed) > baseline_auc


def test_held_out_labels_do_not_leak_into_change_model(spark, given_export, tmp_path):
    for name, predicate in (("specimens_prev", "true"), ("specimens", "id % 5 <> 0")):
        df = spark.read.parquet(f"{given_export}/{name}.parquet")
        df.where(predicate).write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = [
        sizing.change_likelihood_model(spark, str(path))
        for path in (given_export, tmp_path)
    ]
    assert to_multiset(scores[0].select("id", "p_change")) == to_multiset(
        scores[1].select("id", "p_change")
    )
    assert to_multiset(scores[0].select("changed")) != to_multiset(
        scores[1].select("changed")
    )


def test_change_model_ignores_noise_and_falls_back_for_unseen_values(spark, scratch):
    train_df = spark.range(20_000).select(
        (F.col("id") % 2).alias("signal"),
        F.pmod(F.hash("id"), F.lit(10)).alias("noise"),
        (F.rand(seed=1) < 0.1 + 0.6 * (F.col("id") % 2)).alias("changed"),
    )
    model = ChangeModel.fit(train_df, ["signal", "noise"], scratch)
    assert model.features == ("signal",)
    scores = dict(
        model.score(make_df(spark, "signal bigint", [0], [1], [7], [None])).collect()
    )
    assert scores == pytest.approx({0: 0.1, 1: 0.7, 7: 0.4, None: 0.4}, abs=0.02)


@pytest.mark.parametrize("n_days", [13, 14, 17, 45])
def test_forecast_matches_least_squares_fit(spark, scratch, n_days):
    start_time = datetime(1969, 12, 20, 23, 59)
    counts = np.random.default_rng(n_days).integers(0, 4, (2, n_days))
    counts[0, [0, -1]] = 1
    rows = [
        (site, start_time + timedelta(days=day))
        for site, daily_counts in zip([None, ""], counts, strict=True)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    events_df = make_df(spark, "site string, at timestamp_ntz", *rows)
    actual = {
        row[:2]: row[2]
        for row in forecast_daily_row_counts(events_df, "site", "at", scratch).collect()
    }

    days = np.arange(n_days + 7)
    design_matrix = np.column_stack([pd.get_dummies(days % 7).to_numpy(float), days])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:n_days], counts.T)[0]
    expected = {
        (site, start_time.date() + timedelta(days=day)): fitted[day, site_index]
        for site_index, site in enumerate([None, ""])
        for day in range(n_days, n_days + 7)
    }
    assert actual == pytest.approx(expected if n_days >= 14 else {}, abs=1e-10)
