"""Tests for the skyline (Pareto front) of scored vectors, target-independent search and cut lookup."""

import numpy as np
import pandas as pd

from cutsmith.operators.skyline import best_at_targets, skyline
from cutsmith.plans import frontier
from cutsmith.queries import analysis
from cutsmith.runtime import literal_table
from cutsmith.settings import standard_settings
from cutsmith.sources.tables import CUT_VARIABLES_SCHEMA
from tests.support import assert_same_rows, near, collect_sorted_rows
from tests.test_training import ReferenceScorer, thresholds_of


def brute_force_pareto_front(scores):
    """Return the distinct non-dominated (eff_s, eff_b) pairs using pairwise comparison."""
    pairs = np.unique(np.round(scores, 10), axis=0)
    return [
        (s, b)
        for s, b in pairs.tolist()
        if ((pairs[:, 0] >= s) & (pairs[:, 1] <= b)).sum() == 1
    ]


def test_skyline_matches_brute_force_pareto_front(spark):
    rng = np.random.default_rng(4)
    eff_s = rng.choice([0.1, 0.5, 0.9], 3000) + rng.integers(0, 400, 3000) * 1e-7
    scores = pd.DataFrame(
        {
            "eff_s": eff_s,
            "eff_b": eff_s + rng.integers(0, 30, 3000) * 1e-7,
            "no": range(3000),
        }
    )
    scores["tag"] = scores.no % 2
    actual = (
        skyline(spark.createDataFrame(scores), ["tag"], "no")
        .toPandas()
        .round(10)
        .sort_values("eff_s")
    )
    deduplicated = scores.round(10).drop_duplicates(["tag", "eff_s", "eff_b"])
    assert set(actual.no) <= set(deduplicated.no)
    for tag, group in scores.groupby("tag"):
        assert list(
            zip(actual.eff_s[actual.tag == tag], actual.eff_b[actual.tag == tag])
        ) == brute_force_pareto_front(group.iloc[:, :2])


def test_best_at_targets_minimizes_background_efficiency_per_target(spark):
    frontier_df = literal_table(
        spark,
        [("t", 0.5, 0.1), ("t", 0.9, 0.4)],
        "tag string, eff_s double, eff_b double",
    )
    assert collect_sorted_rows(
        best_at_targets(frontier_df, ["tag"], [0, 0.5, 0.51, 1]),
        "target",
        "eff_b",
        "reached",
    ) == [
        (0, 0.1, True),
        (0.5, 0.1, True),
        (0.51, 0.4, True),
        (1, 0.4, False),
    ]


def test_search_recovers_known_box_cuts_and_lookup_reads_only_stored_frontier(
    spark, folder
):
    rng = np.random.default_rng(7)
    rows = [("background", *rng.random(2)) for _ in range(2000)]
    rows += [
        ("signal", rng.exponential(0.08), 1 - rng.exponential(0.08))
        for _ in range(2000)
    ]
    prepared_df = literal_table(spark, rows, "cls string, x double, y double")
    prepared_df = prepared_df.selectExpr("*", "'Barrel' AS region", "'train' AS split")
    cuts_df = literal_table(
        spark,
        [("t", "x", "less", 0, 1), ("t", "y", "greater", 0, 1)],
        CUT_VARIABLES_SCHEMA,
    )
    settings = standard_settings().override(
        regions=["Barrel"], frontier={"min_scans": 3, "min_gain": 0.01}
    )

    frontier_df = frontier.train_frontier(
        prepared_df.coalesce(1), cuts_df, settings, folder
    )
    rescored_df = frontier.scored_vectors(prepared_df.coalesce(3), cuts_df, settings)
    assert np.round(
        collect_sorted_rows(frontier_df, "eff_s", "eff_b"), 10
    ).tolist() == [
        list(pair)
        for pair in brute_force_pareto_front(
            collect_sorted_rows(rescored_df, "eff_s", "eff_b")
        )
    ]
    result_df = frontier.cuts_for_targets(
        frontier.read_frontier(spark, folder), [0.5, 0.9]
    )
    assert all(
        f"{folder}/frontier/region=Barrel/tag=t/" in path
        for path in result_df.inputFiles()
    )
    assert_same_rows(
        result_df,
        frontier.cuts_for_targets(
            skyline(rescored_df, ["region", "tag"], "vector_no"), [0.5, 0.9]
        ),
    )
    for row in result_df.collect():
        assert row.eff_b <= 1.2 * (0.08 * np.log(1 - row.target**0.5)) ** 2


def test_cuts_for_every_target_match_reference_and_are_no_worse_than_single_cuts(
    spark, data_dir
):
    scorer = ReferenceScorer(data_dir)
    target_cuts = analysis.cuts_for_any_target(spark, data_dir).toPandas()
    assert target_cuts.groupby(["region", "tag"]).ngroups == 8
    for (region, tag), group in target_cuts.groupby(["region", "tag"]):
        cuts = scorer.cuts[region, tag]
        scores = group.groupby("target_percent")[["eff_s", "eff_b", "reached"]].first()
        max_eff_s = scorer.efficiencies(region, tag, cuts.loose, raised=True)[0]
        single_cut_curves = scorer.lone_curves(region, tag, cuts.loose)
        assert scores.index.tolist() == list(range(1, 101)) and len(group) == 100 * len(
            cuts
        )
        assert len(brute_force_pareto_front(scores[["eff_s", "eff_b"]])) == len(
            scores[["eff_s", "eff_b"]].drop_duplicates()
        )
        for percent, eff_s, eff_b, reached in scores.itertuples():
            assert reached == (max_eff_s >= percent / 100) == (eff_s >= percent / 100)
            if reached:
                assert (
                    eff_b
                    <= single_cut_curves.background[
                        single_cut_curves.signal >= percent / 100
                    ].min()
                    + 0.008
                    + 1e-9
                )
            else:
                assert eff_s == near(max_eff_s)
        for percent in (1, 37, 70, 90, 100):
            thresholds = thresholds_of(group[group.target_percent == percent])
            scorer.assert_allowed(region, tag, thresholds, cuts.loose)
            assert scores.loc[percent].tolist()[:2] == near(
                scorer.efficiencies(region, tag, thresholds, raised=True)
            )
