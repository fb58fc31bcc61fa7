"""Tests for the inner fit/test split, Kolmogorov-Smirnov distances and the fit/test report."""

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cutsmith.operators.selection import CLASSES
from cutsmith.operators.shape_distance import ks_distances
from cutsmith.operators.splitting import inner_split
from cutsmith.queries import analysis
from tests.support import NAN, near, collect_sorted_rows
from tests.test_training import ReferenceScorer, thresholds_of


def digest(row_id, seed=12345):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


def reference_ks_distance(values, weights, is_first):
    weight_sums = (
        pd.DataFrame({"a": weights * is_first, "b": weights * ~is_first})
        .groupby(values)
        .sum()
    )
    cdfs = weight_sums.cumsum() / weight_sums.sum()
    return (cdfs.a - cdfs.b).abs().max()


@pytest.mark.parametrize("digits", [15, 1])
def test_inner_split_assigns_lowest_digests_to_fit_set(spark, monkeypatch, digits):
    monkeypatch.setattr("cutsmith.operators.splitting.DIGEST_DIGITS", digits)
    df = spark.range(-1, 100).selectExpr(
        "id AS row_id", "'r' AS region", "IF(id < 0, 'lone', 'many') AS cls"
    )
    fit_rows = collect_sorted_rows(
        inner_split(df, 0.29, 12345).where("role = 'fit'"), "row_id"
    )
    assert fit_rows == sorted(
        (row_id,) for row_id in sorted(range(100), key=digest)[:29]
    )


def test_ks_distances_match_reference(spark):
    rng, n = np.random.default_rng(6), 4000
    values = {
        "spread": rng.normal(size=n),
        "narrow": 1 + rng.integers(0, 3000, n) * 2.0**-52,
        "extreme": rng.choice([-np.inf, -1e308, -5e-324, -0.0, 0.0, 1, np.inf, NAN], n),
        "one_sided": np.where(np.arange(n) % 3 == 0, NAN, 1.0),
    }
    weights = rng.choice([0, 0.5, 7], n)
    is_first = np.arange(n) % 3 == 0
    unpivoted = (
        pd.DataFrame(values)
        .assign(weight=weights, is_first=is_first)
        .melt(["weight", "is_first"])
    )
    actual = collect_sorted_rows(
        ks_distances(
            spark.createDataFrame(pa.table(unpivoted)), ["variable"], "is_first"
        )
    )
    expected_variables = ("extreme", "narrow", "spread")
    assert actual == near(
        [
            (name, reference_ks_distance(values[name], weights, is_first))
            for name in expected_variables
        ]
    )


def test_report_matches_reference_for_fit_and_test_sets(spark, data_dir):
    scorer = ReferenceScorer(data_dir)
    report = analysis.train_with_inner_test(spark, data_dir).toPandas()
    train = scorer.rows[scorer.rows.split == "train"].sort_values(
        "row_id", key=lambda ids: ids.map(digest)
    )
    groups = train.groupby(["region", "cls"]).row_id
    is_fit = groups.cumcount() < groups.transform("size") * 4 // 5

    for (region, cls, variable), group in report.groupby(["region", "cls", "variable"]):
        rows = train.loc[
            (train.region == region) & (train.cls == cls), [variable, "weight"]
        ].clip(lower=0)
        fit_mask = is_fit[rows.index]
        expected = [
            fit_mask.sum(),
            (~fit_mask).sum(),
            reference_ks_distance(rows[variable], rows.weight, fit_mask),
        ]
        assert group[
            ["n_fit", "n_test", "ks"]
        ].drop_duplicates().values.tolist() == near([expected])

    assert report.groupby(["region", "tag", "wp", "cls"]).ngroups == 2 * 4 * 4 * 2
    for (region, tag), working_points in report.groupby(["region", "tag"]):
        loosest_cuts = scorer.cuts[region, tag].loose
        for wp, group in reversed(list(working_points.groupby("wp"))):
            thresholds = thresholds_of(group[group.cls == "signal"])
            scores = group.groupby("cls").first().loc[list(CLASSES)]
            scorer.rows, reached = train[is_fit], scores.reached.all()
            scorer.assert_optimized(
                region,
                tag,
                thresholds,
                loosest_cuts,
                int(wp[2:]) / 100,
                list(scores.eff_fit),
                reached,
            )
            scorer.rows, loosest_cuts = train[~is_fit], thresholds
            assert list(scores.eff_test) == near(
                scorer.efficiencies(region, tag, thresholds, raised=True)
            )
