"""Tests for candidate scoring and cut searches, checked against a pandas reference implementation."""

import json
from dataclasses import asdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutsmith.operators.blocks import FAN_IN, TrainingBlocks
from cutsmith.operators.genetic import GeneticSettings, evolve
from cutsmith.operators.optimizer import OptimizerSettings, minimize_background
from cutsmith.operators.rank_index import RankIndex
from cutsmith.operators.scoring import CUTS_PER_BATCH, passing_sums, score_candidates
from cutsmith.operators.search_space import Efficiencies, SearchSpace
from cutsmith.operators.selection import CLASSES
from cutsmith.plans import training as plans
from cutsmith.queries import preparation_sql, training, training_sql
from cutsmith.runtime import literal_table
from cutsmith.settings import standard_settings
from cutsmith.sources import wp_files
from cutsmith.sources.tables import CANDIDATES_SCHEMA, CUT_VARIABLES_SCHEMA
from tests.support import NAN, near, collect_sorted_rows, run_sql, session_setting


class ReferenceScorer:
    """Reference implementation that loads a data directory into pandas and evaluates thresholds on every row."""

    def __init__(self, data_dir):
        self.rows = pd.read_parquet(f"{data_dir}/prepared_electrons.parquet").fillna(
            {"weight": 1}
        )
        cuts = (
            run_sql(training_sql.CUT_BOUNDS, data_dir)
            .to_pandas()
            .merge(pd.read_parquet(f"{data_dir}/cut_variables.parquet"))
        )
        cuts["sign"] = np.where(cuts.direction == "less", 1, -1)
        cuts["loose"] = np.where(cuts.sign > 0, cuts.hi, cuts.lo)
        self.cuts = {
            key: pdf.set_index("variable")
            for key, pdf in cuts.groupby(["region", "tag"])
        }

    def efficiencies(self, region, tag, thresholds, split="train", raised=False):
        rows, pass_mask = self._passing(region, tag, thresholds, split, raised)
        return [
            rows.weight[pass_mask & (rows.cls == cls)].sum()
            / rows.weight[rows.cls == cls].sum()
            for cls in CLASSES
        ]

    def best_lone_tightening(self, region, tag, loosest, target):
        curves = self.lone_curves(region, tag, loosest)
        return curves.background[curves.signal >= target].min()

    def lone_curves(self, region, tag, loosest):
        rows, pass_mask = self._passing(region, tag, loosest, "train", raised=True)
        normalized_weights = pd.DataFrame(
            {
                cls: rows.weight
                * (rows.cls == cls)
                / rows.weight[rows.cls == cls].sum()
                for cls in CLASSES
            }
        )
        return pd.concat(
            normalized_weights[pass_mask].groupby(rows[name] * sign).sum().cumsum()
            for name, sign in self.cuts[region, tag].sign.items()
        )

    def assert_allowed(self, region, tag, thresholds, loosest):
        cuts = self.cuts[region, tag]
        assert sorted(thresholds.index) == sorted(cuts.index)
        assert thresholds[cuts.index].between(cuts.lo, cuts.hi).all()
        assert ((thresholds - loosest) * cuts.sign <= 0).all()

    def assert_optimized(
        self, region, tag, thresholds, loosest, target, scores, target_reached
    ):
        self.assert_allowed(region, tag, thresholds, loosest)
        assert scores == near(self.efficiencies(region, tag, thresholds, raised=True))
        assert target_reached == (
            self.efficiencies(region, tag, loosest, raised=True)[0] >= target
        )
        if target_reached:
            assert scores[0] >= target
            assert (
                scores[1]
                <= self.best_lone_tightening(region, tag, loosest, target) + 1e-9
            )
        else:
            assert thresholds.to_dict() == near(loosest.to_dict())

    def _passing(self, region, tag, thresholds, split, raised):
        rows = self.rows[
            (self.rows.region == region) & (self.rows.split == split)
        ].copy()
        variables = list(thresholds.index)
        if raised:
            rows[["weight", *variables]] = rows[["weight", *variables]].clip(lower=0)
        return rows, (
            (rows[variables] - thresholds) * self.cuts[region, tag].sign < 0
        ).all(axis=1)


def thresholds_of(rows):
    return rows.set_index("variable").threshold


def make_unit_search_space(*variables):
    n_variables = len(variables)
    return SearchSpace(
        "r",
        "t",
        variables,
        np.ones(n_variables),
        np.zeros(n_variables),
        np.ones(n_variables),
    )


@pytest.fixture(scope="module")
def boxed(spark):
    """Return synthetic rows and cut variables: background fills the unit square; signal has x < 0.3 and y > 0.5."""
    rng = np.random.default_rng(7)
    rows = [("background", *rng.random(2)) for _ in range(3000)]
    rows += [
        ("signal", 0.3 * rng.random(), rng.uniform(0.5, 1)) for _ in range(3000)
    ] + [("signal", NAN, None)] * 10
    indexed_rows = (
        (i, "Barrel", "valid" if i % 4 == 0 else "train", *row)
        for i, row in enumerate(rows)
    )
    prepared_df = literal_table(
        spark,
        indexed_rows,
        "row_id bigint, region string, split string, cls string, x double, y double",
    )
    variables = [("box", "x", "less", None, None), ("box", "y", "greater", None, None)]
    return prepared_df.coalesce(2), literal_table(
        spark, variables, CUT_VARIABLES_SCHEMA
    )


def test_rank_index_scores_match_direct_comparisons(spark):
    rng = np.random.default_rng(5)
    values = [-np.inf, -0.0, 0.0, np.inf, NAN, *rng.normal(size=300)]
    pdf = pd.DataFrame(rng.choice(values, (70_000, 2)), columns=["x", "y"]).assign(
        region="r", cls="signal", void=NAN
    )
    pdf["weight"] = rng.normal(1, 1, len(pdf))
    space = SearchSpace(
        "r", "t", ("y", "x"), np.array([-1.0, 1.0]), np.zeros(2), np.ones(2)
    )
    limits = (
        np.vstack(
            [
                rng.choice(values[5:], (60, 2)),
                rng.normal(size=(9, 2)),
                [[0, 0], [-9, 9]],
            ]
        )
        * space.signs
    )
    requests = [
        Efficiencies(make_unit_search_space("void"), np.ones((1, 1))),
        Efficiencies(space, limits),
    ]
    with (
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70000"),
        RankIndex(
            spark.createDataFrame(pa.table(pdf)).coalesce(1), ["r"], ["void", "x", "y"]
        ) as index,
    ):
        nan_column_efficiencies, efficiencies = index.measure(requests)
    pass_mask = (pdf[["y", "x"]].to_numpy() * space.signs < limits[:, None, :]).all(
        axis=2
    )
    assert not nan_column_efficiencies.any() and efficiencies[0] == near(
        pass_mask @ pdf.weight / pdf.weight.sum()
    )


def test_genetic_working_points_reach_targets_with_rank_index(
    spark, plain_dir, monkeypatch
):
    monkeypatch.setattr("cutsmith.operators.genetic.N_GEN_RANGE", (2, 3))
    reference = ReferenceScorer(plain_dir)
    n_cores = spark.sparkContext.defaultParallelism
    partition_bytes = (
        Path(plain_dir, "prepared_electrons.parquet").stat().st_size // n_cores
    )
    with session_setting(
        spark, "spark.sql.files.maxPartitionBytes", str(partition_bytes)
    ):
        trained_pdf = training.train_genetic_on_target(spark, plain_dir).toPandas()
    for (region, wp), wp_pdf in trained_pdf.groupby(["region", "wp"]):
        scores = wp_pdf[["train_eff_s", "train_eff_b"]].iloc[0].tolist()
        assert scores == near(
            reference.efficiencies(region, "iso", thresholds_of(wp_pdf))
        )
        assert scores[0] >= int(wp[2:]) / 100


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    n_candidates=st.integers(1, 140),
    n_features=st.integers(0, 4),
    seed=st.integers(0, 10**6),
)
def test_bitmask_sums_match_direct_comparisons(n_candidates, n_features, seed):
    rng = np.random.default_rng(seed)
    features = rng.choice([-np.inf, -1, 0, 0.5, 1, np.inf, NAN], (n_features, 50))
    limits = rng.choice([-1, 0, 0.5, 2, NAN], (n_candidates, n_features))
    weights = rng.normal(size=50)
    pass_mask = ((features < limits[:, :, None]) | np.isnan(limits)[:, :, None]).all(
        axis=1
    )
    assert passing_sums(features, limits, weights)[0] == near(pass_mask @ weights)


def test_scoring_uses_strict_inequalities_and_returns_one_row_per_candidate(spark):
    rows = [("r", "signal", x, 1) for x in (0.1, 0.2, 0.3, NAN)] + [
        ("r", "background", 0.1, -1),
        ("r", "background", 9, 3),
    ]
    candidates = {
        1: ("r", [("x", "less", 0.2)]),
        2: ("r", [("x", "greater", 0.2)]),
        3: ("r", [("x", "greater", 0.1), ("x", "less", 0.3), ("x", "less", 5)]),
        4: ("r", [("x", "less", NAN), ("x", "greater", np.inf), ("x", "less", None)]),
        5: ("r", []),
        6: ("elsewhere", [("x", "less", 1)]),
    }
    candidates_df = literal_table(
        spark,
        ((i, region, "t", cuts) for i, (region, cuts) in candidates.items()),
        CANDIDATES_SCHEMA,
    )
    scores_df = score_candidates(
        literal_table(
            spark, rows, "region string, cls string, x double, weight double"
        ),
        candidates_df,
    )
    expected = [
        (1, 1, 0.25, -0.5, None),
        (2, 1, 0.25, 1.5, 0.25 / 1.5**0.5),
        (3, 1, 0.25, 0, 0.25 / 1e-9**0.5),
    ]
    expected += [(4, 4, 1, 1, 1), (5, 4, 1, 1, 1), (6, 0, 0, 0, 0)]
    assert collect_sorted_rows(
        scores_df, "candidate_id", "n_signal_passed", "eff_s", "eff_b", "fom"
    ) == near(expected)


def test_scores_candidates_across_multiple_batches(spark):
    n_candidates = 3 * CUTS_PER_BATCH
    df = spark.range(0, 70_000, 1, 1).selectExpr(
        "'r' AS region", "'signal' AS cls", "1D AS weight", "id AS x"
    )
    cuts_expr = "array(struct('x' AS variable, 'less' AS direction, 5D * id AS threshold)) AS cuts"
    scores_df = score_candidates(
        df,
        spark.range(n_candidates).selectExpr(
            "id AS candidate_id", "'r' AS region", "'t' AS tag", cuts_expr
        ),
    )
    assert collect_sorted_rows(
        scores_df, "candidate_id", "n_signal_passed", "n_signal_used"
    ) == [(i, 5 * i, 70_000) for i in range(n_candidates)]


@pytest.mark.parametrize("splits_per_task", [1, 16])
def test_partition_sums_are_merged_in_tasks_or_by_tree_aggregation(
    spark, monkeypatch, splits_per_task
):
    monkeypatch.setattr("cutsmith.operators.blocks.SPLITS_PER_TASK", splits_per_task)
    df = spark.range(0, 1000, 1, 2 * FAN_IN + 1).selectExpr(
        "'r' AS region", "'signal' AS cls", "2D AS weight", "id AS x"
    )
    with TrainingBlocks(df, ["r"], ["x"]) as blocks:
        (efficiencies,) = blocks.measure(
            [Efficiencies(make_unit_search_space("x"), np.array([[250.0], [2000.0]]))]
        )
    assert efficiencies.tolist() == [[0.25, 1], [0, 0]]


def test_optimizer_finds_cuts_when_values_span_narrow_range(spark):
    values = np.linspace(0.5, 0.500001, 200)
    rows = [
        ("r", "signal" if i < 100 else "background", 1, x) for i, x in enumerate(values)
    ]
    df = literal_table(
        spark, rows, "region string, cls string, weight double, x double"
    )
    with TrainingBlocks(df, ["r"], ["x"]) as blocks:
        result = blocks.run(
            {
                "all": minimize_background(
                    make_unit_search_space("x"), 1.0, OptimizerSettings(), seed=1
                )
            }
        )["all"]
    assert (result.eff_s, result.eff_b) == (1, 0)


def test_genetic_search_is_never_worse_than_loosest_cuts(spark):
    rows = [("r", "signal", 1, 1 - 1e-12), ("r", "background", 1, 0)]
    df = literal_table(
        spark, rows, "region string, cls string, weight double, x double"
    )
    with TrainingBlocks(df, ["r"], ["x"]) as blocks:
        final_generation = blocks.run(
            {
                "only": evolve(
                    make_unit_search_space("x"), GeneticSettings(5, 2, 0, 0), seed=1
                )
            }
        )["only"]
    assert final_generation.fom.max() == near(1) and len(final_generation.history) == 3


def test_training_recovers_known_signal_box_and_writes_working_points(
    spark, boxed, folder
):
    config = standard_settings().override(
        regions=["Barrel", "Endcap"], targets=[1.0, 0.9]
    )
    trained_pdf = (
        plans.train_working_points(*boxed, config, folder)
        .toPandas()
        .set_index(["region", "wp", "variable"])
    )
    assert trained_pdf.reached.groupby(["region", "wp"]).all().tolist() == [
        False,
        True,
        False,
        False,
    ]
    result = trained_pdf.loc["Barrel", "WP90", "x"]
    assert result.train_eff_b < 0.9 * 0.15 * 1.1 and result.eff_val == pytest.approx(
        0.9, abs=0.04
    )

    points_df = wp_files.read_files(
        spark, {("box", "Barrel"): f"{folder}/box/Barrel.json"}
    )
    x, y = (trained_pdf.threshold["Barrel", "WP90", name] for name in "xy")
    assert collect_sorted_rows(
        points_df.where("wp = 'WP90'"), "target_eff", "cuts"
    ) == [(0.9, [("x", -1e30, x), ("y", y, 1e30)])]
    entry = json.loads(Path(folder, "box", "Barrel.json").read_text())["WP90"]
    assert (entry["eff_val"], entry["rej_val"]) == (result.eff_val, result.rej_val)
    assert entry["bounds_used"]["x"][0] <= x <= entry["bounds_used"]["x"][1]
    with pytest.raises(ValueError, match="other data or settings"):
        plans.train_working_points(*boxed, config.override(search_seed=1), folder)


def test_capped_training_ignores_validation_rows(boxed, tmp_path):
    prepared_df, variables_df = boxed
    config = standard_settings().override(
        regions=["Barrel"],
        targets=[0.8],
        training_caps={"signal": 500, "background": 500},
    )
    with_validation, train_only = (
        collect_sorted_rows(
            plans.train_working_points(df, variables_df, config, str(tmp_path / name)),
            "threshold",
            "train_eff_s",
        )
        for name, df in (
            ("all", prepared_df),
            ("train", prepared_df.where("split = 'train'")),
        )
    )
    assert with_validation == train_only
    assert 400 * with_validation[0][1] == near(round(400 * with_validation[0][1]))


def test_thresholds_are_independent_of_weight_summation_order(boxed, tmp_path):
    prepared_df, variables_df = boxed
    weighted_df = prepared_df.selectExpr("*", "1.1 + sin(row_id) AS weight")
    config = standard_settings().override(
        regions=["Barrel"], targets=[0.9, 0.6], genetic={"n_gen": 8}
    )
    results = [
        (
            collect_sorted_rows(
                plans.trade_off_curves(df, variables_df, config),
                "target",
                "variable",
                "threshold",
            ),
            collect_sorted_rows(
                plans.genetic_search(df, variables_df, config, 0.9, str(tmp_path)),
                "member",
                "threshold",
                "picked",
            ),
        )
        for df in (weighted_df, weighted_df.repartition(7))
    ]
    assert results[0] == results[1]


def test_search_with_tuned_settings_reproduces_selected_thresholds(boxed, tmp_path):
    config = standard_settings().override(regions=["Barrel"], genetic_targets=[0.9])
    trained_df = plans.train_genetic_working_points(*boxed, config, str(tmp_path))
    tuned_settings = json.loads((tmp_path / "box" / "Barrel.json").read_text())["WP90"][
        "search_settings"
    ]
    rerun_df = plans.genetic_search(
        *boxed, config.override(genetic=tuned_settings), 0.9, str(tmp_path)
    )
    assert collect_sorted_rows(
        rerun_df.where("picked"), "variable", "threshold"
    ) == collect_sorted_rows(trained_df, "variable", "threshold")
    history = pd.read_csv(tmp_path / "history.csv")
    assert history.generation.tolist() == list(range(tuned_settings["n_gen"] + 1))
    assert history.mean_fom.iloc[-1] > history.mean_fom.iloc[0]


def test_working_points_are_nested_and_training_resumes_after_restart(spark, data_dir):
    reference = ReferenceScorer(data_dir)
    trained_pdf = training.train_working_points(spark, data_dir).toPandas()
    assert len(trained_pdf) == 4 * sum(map(len, reference.cuts.values()))
    for (region, tag), group_pdf in trained_pdf.groupby(["region", "tag"]):
        loosest = reference.cuts[region, tag].loose
        for percent in (95, 90, 80, 70):
            wp_pdf = group_pdf[group_pdf.wp == f"WP{percent}"]
            thresholds = thresholds_of(wp_pdf)
            first_row = wp_pdf.iloc[0]
            scores = [first_row.train_eff_s, first_row.train_eff_b]
            reference.assert_optimized(
                region,
                tag,
                thresholds,
                loosest,
                percent / 100,
                scores,
                first_row.reached,
            )
            assert [first_row.eff_val, 1 - first_row.rej_val] == near(
                reference.efficiencies(region, tag, thresholds, "valid")
            )
            loosest = thresholds

    resumed_pdf = training.resume_training(spark, data_dir).toPandas()
    assert (
        len(resumed_pdf.merge(trained_pdf[trained_pdf.tag == "no_iso"]))
        == len(resumed_pdf)
        == (trained_pdf.tag == "no_iso").sum()
    )
    assert dict(zip(resumed_pdf.wp, resumed_pdf.written_by_run)) == {
        "WP95": 1,
        "WP90": 1,
        "WP80": 2,
        "WP70": 2,
    }


def test_trade_off_curves_increase_monotonically_with_target(spark, data_dir):
    reference = ReferenceScorer(data_dir)
    curves = (
        training.optimize_at_efficiency(spark, data_dir)
        .toPandas()
        .sort_values("target_percent")
    )
    assert (
        len(curves) == 2 * 10 * 4
        and curves.groupby("region").eff_b.is_monotonic_increasing.all()
    )
    for (region, percent), point_pdf in curves.groupby(["region", "target_percent"]):
        first_row = point_pdf.iloc[0]
        loosest = reference.cuts[region, "calo"].loose
        scores = [first_row.eff_s, first_row.eff_b]
        reference.assert_optimized(
            region,
            "calo",
            thresholds_of(point_pdf),
            loosest,
            percent / 100,
            scores,
            first_row.reached,
        )


def test_final_generation_scores_match_reference(spark, plain_dir):
    reference = ReferenceScorer(plain_dir)
    population_pdf = training.genetic_cut_search(spark, plain_dir).toPandas()
    assert len(population_pdf) == 2 * 40 * 8
    for region, region_pdf in population_pdf.groupby("region"):
        loosest = reference.cuts[region, "iso"].loose
        for _, member_pdf in region_pdf.groupby("member"):
            reference.assert_allowed(region, "iso", thresholds_of(member_pdf), loosest)
            eff_s, eff_b = reference.efficiencies(
                region, "iso", thresholds_of(member_pdf)
            )
            assert list(member_pdf.iloc[0][["eff_s", "eff_b", "fom"]]) == near(
                [eff_s, eff_b, eff_s / (eff_b + 1e-9) ** 0.5]
            )
        ranked_pdf = region_pdf.assign(
            gap=abs(region_pdf.eff_s - 0.9), demerit=-region_pdf.fom
        ).sort_values(["gap", "eff_b", "demerit", "member"])
        assert set(region_pdf.member[region_pdf.picked]) == {ranked_pdf.member.iloc[0]}
        eff_s, eff_b = reference.efficiencies(region, "iso", loosest)
        assert region_pdf.fom.max() > eff_s / eff_b**0.5


def test_tuning_flags_trial_with_highest_rejection(spark, plain_dir):
    reference = ReferenceScorer(plain_dir)
    trials_pdf = training.tune_cut_search(spark, plain_dir).toPandas()
    param_ranges = dict(
        zip(asdict(GeneticSettings()), [(30, 150), (30, 100), (0.4, 0.9), (0.1, 0.6)])
    )
    assert len(trials_pdf) == 2 * 5 * 8 and all(
        trials_pdf[name].between(*bounds).all() for name, bounds in param_ranges.items()
    )
    for region, region_pdf in trials_pdf.groupby("region"):
        assert len(region_pdf[list(param_ranges)].drop_duplicates()) == 5
        assert set(region_pdf.trial[region_pdf.best]) == {
            region_pdf.groupby("trial").rejection.max().idxmax()
        }
        for _, trial_pdf in region_pdf.groupby("trial"):
            scores = [trial_pdf.eff_s.iloc[0], 1 - trial_pdf.rejection.iloc[0]]
            assert scores == near(
                reference.efficiencies(region, "iso", thresholds_of(trial_pdf))
            )


def test_genetic_working_points_are_nested(spark, plain_dir):
    reference = ReferenceScorer(plain_dir)
    trained_pdf = training.train_working_points_genetic(spark, plain_dir).toPandas()
    assert len(trained_pdf) == 2 * 3 * 8
    for region, region_pdf in trained_pdf.groupby("region"):
        points = [
            region_pdf[region_pdf.wp == name] for name in ("WP90", "WP80", "WP70")
        ]
        ordered_thresholds = [
            reference.cuts[region, "iso"].loose,
            *map(thresholds_of, points),
        ]
        for wp_pdf, (loosest, thresholds) in zip(points, pairwise(ordered_thresholds)):
            first_row = wp_pdf.iloc[0]
            reference.assert_allowed(region, "iso", thresholds, loosest)
            assert [first_row.train_eff_s, first_row.train_eff_b] == near(
                reference.efficiencies(region, "iso", thresholds)
            )
            assert [first_row.eff_val, 1 - first_row.rej_val] == near(
                reference.efficiencies(region, "iso", thresholds, "valid")
            )


def test_genetic_training_runs_final_search_and_supports_target_objective(
    boxed, tmp_path, monkeypatch
):
    search_settings = []
    monkeypatch.setattr(
        plans,
        "propose_settings",
        lambda *_: [GeneticSettings(30, 6), GeneticSettings(40, 12)],
    )
    monkeypatch.setattr(
        plans, "evolve", lambda *args: search_settings.append(args[1]) or evolve(*args)
    )
    config = standard_settings().override(
        regions=["Barrel"], genetic_targets=[0.6], genetic_objective="target"
    )
    result = plans.train_genetic_working_points(*boxed, config, str(tmp_path)).first()
    assert len(search_settings) == 3 and search_settings[2] == GeneticSettings(
        result.pop_size, result.n_gen
    )
    assert (
        result.reached
        and 0.6 <= result.train_eff_s < 0.7
        and result.train_eff_b < 0.7 * 0.15
    )


def test_missed_target_is_logged(boxed, folder, caplog):
    plans.train_working_points(
        *boxed, standard_settings().override(regions=["Barrel"], targets=[1.0]), folder
    )
    assert "WP100" in caplog.text and "misses its target" in caplog.text


def test_optimizer_iterates_while_improvement_exceeds_min_gain():
    rng, variables = np.random.default_rng(3), "abcd"
    class_columns = [
        dict(zip(variables, rng.random((4, 3000)) ** power)) for power in (3, 1)
    ]

    def run_optimizer(min_gain):
        optimizer = minimize_background(
            make_unit_search_space(*variables),
            0.6,
            OptimizerSettings(1, min_gain),
            seed=1,
        )
        response = None
        for n_scans in range(1000):
            try:
                request = optimizer.send(response)
            except StopIteration as stop:
                return n_scans, stop.value.eff_b
            response = np.array(
                [
                    request.sums(columns, np.ones(3000)) / 3000
                    for columns in class_columns
                ]
            )

    (early_stop_scans, early_stop_eff_b), (converged_scans, converged_eff_b) = (
        run_optimizer(min_gain=1),
        run_optimizer(min_gain=0),
    )
    assert (
        early_stop_scans == 1
        and 2 < converged_scans < 50
        and converged_eff_b < early_stop_eff_b
    )


def test_claimed_and_measured_efficiencies_match_reference(spark, plain_dir):
    reference = ReferenceScorer(plain_dir)
    comparison_pdf = training.check_claimed_efficiencies(spark, plain_dir).toPandas()
    raw_pdf = pd.read_parquet(f"{plain_dir}/electrons.parquet").drop(columns="npu")
    campaign_pdf = (
        run_sql(preparation_sql.PREPARED_WITHOUT_SPLIT, plain_dir)
        .to_pandas()
        .merge(raw_pdf, on="row_id")
    )
    assert len(comparison_pdf) == 4 * sum(map(len, reference.cuts.values()))
    for (region, tag), group_pdf in comparison_pdf.groupby(["region", "tag"]):
        bounds = reference.cuts[region, tag].copy()
        rows = campaign_pdf[campaign_pdf.region == region]
        for percent in (95, 90, 80, 70):
            cuts = (
                group_pdf[group_pdf.wp == f"WP{percent}"]
                .set_index("variable")
                .loc[bounds.index]
            )
            first_row = cuts.iloc[0]
            thresholds = cuts.hi.where(bounds.sign > 0, cuts.lo)
            assert cuts[["bound_lo", "bound_hi"]].values.tolist() == near(
                bounds[["lo", "hi"]].values.tolist()
            )
            assert [first_row.eff_val, 1 - first_row.rej_val] == near(
                reference.efficiencies(region, tag, thresholds, "valid")
            )
            passing_weights = rows.weight * (
                rows[cuts.index].ge(cuts.lo) & rows[cuts.index].le(cuts.hi)
            ).all(axis=1)
            eff_b, eff_s = (
                passing_weights.groupby(rows.cls).sum()
                / rows.weight.groupby(rows.cls).sum()
            )
            assert [first_row.d_eff, first_row.d_rej] == near(
                [eff_s - first_row.eff_val, 1 - eff_b - first_row.rej_val]
            )
            assert [first_row.n_background, first_row.n_signal] == rows.groupby(
                "cls"
            ).size().tolist()
            bounds["lo"] = bounds.lo.where(bounds.sign > 0, cuts.lo)
            bounds["hi"] = bounds.hi.where(bounds.sign < 0, cuts.hi)


def test_capped_queries_downsample_groups_above_cap(spark, tmp_path):
    df = spark.range(160_000).selectExpr(
        "id AS row_id",
        "'Barrel' AS region",
        "'train' AS split",
        "IF(id < 150000, 'signal', 'background') AS cls",
        "1D + id % 3 AS weight",
        "id / 160000 AS x",
    )
    df.write.parquet(f"{tmp_path}/prepared_electrons.parquet")
    candidates = ((i, "Barrel", "t", [("x", "less", i / 20)]) for i in range(21))
    literal_table(spark, candidates, CANDIDATES_SCHEMA).write.parquet(
        f"{tmp_path}/cut_candidates.parquet"
    )

    sampled_df = training.capped_sample(spark, str(tmp_path)).distinct()
    assert collect_sorted_rows(
        sampled_df.groupBy("cls", "n_drawn", "role").count()
    ) == [
        ("background", 10_000, "fit", 8_000),
        ("background", 10_000, "test", 2_000),
        ("signal", 100_000, "fit", 80_000),
        ("signal", 100_000, "test", 20_000),
    ]
    approx_pdf, exact_pdf = (
        query(spark, str(tmp_path)).toPandas().set_index("candidate_id")
        for query in (training.score_candidates_approx, training.score_candidates)
    )
    assert set(zip(approx_pdf.n_signal_used, approx_pdf.n_background_used)) == {
        (100_000, 10_000)
    }
    max_abs_error = (
        (approx_pdf[["eff_s", "eff_b"]] - exact_pdf[["eff_s", "eff_b"]]).abs().max()
    )
    assert 0 < max_abs_error.eff_s < 0.02 and max_abs_error.eff_b < 1e-12
