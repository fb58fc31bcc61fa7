"""Tests for count-based quantiles and the exact dataset splits that use them."""

import numpy as np
import pandas as pd
import pytest

from cutsmith.operators.quantiles import weighted_quantiles, quantiles
from cutsmith.operators.splitting import (
    cap_rows,
    capped_sample,
    number_rows,
    split_rows,
)
from cutsmith.queries import calibration, calibration_sql, training, training_sql
from cutsmith.runtime import literal_table
from cutsmith.sources.splits import INDEX_COLUMN, read_mixed_split
from tests.support import NAN, near, collect_sorted_rows, run_sql, session_setting


def make_groups_df(spark, **sizes):
    rows = [
        (region, "signal", 1_000_003 * i - 77)
        for region, size in sizes.items()
        for i in range(size)
    ]
    return literal_table(spark, rows, "region string, cls string, row_id bigint")


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    samples = {
        "textbook": [1, 2, 3, 10],
        "single": [-4.5],
        "ties and zeros": rng.integers(-2, 3, 500) * 0.25,
        "wide": rng.normal(size=3_000) * 10.0 ** rng.integers(-300, 300, 3_000),
        "crowded in one cell": 1 + rng.random(40_000) * 1e-9,
    }
    rows = [
        (name, float(value))
        for name, values in samples.items()
        for value in [*values, NAN, np.inf]
    ]
    probabilities = {"least": 0.0, "low": 0.001, "high": 0.9, "greatest": 1.0}
    actual = quantiles(
        literal_table(spark, rows, "name string, value double"), ["name"], probabilities
    ).collect()
    assert len(actual) == len(samples)
    for name, n, *values in actual:
        assert n == len(samples[name])
        assert values == pytest.approx(
            np.quantile(samples[name], list(probabilities.values())), rel=1e-14
        )


def test_weighted_quantiles_distinguish_integers_beyond_double_precision(spark):
    values = sorted(
        [2**62 + offset for offset in range(40)]
        + [2**62 + 2**40 * step for step in range(1, 30)]
    )
    df = literal_table(
        spark,
        (("g", value, 1) for value in values),
        "name string, value bigint, weight bigint",
    )
    result_df = weighted_quantiles(
        df,
        ["name"],
        ["reached >= 17", "reached >= 55", "reached > total"],
        subdivisions=4,
    )
    assert collect_sorted_rows(result_df, "goal_no", "value") == [
        (0, values[16]),
        (1, values[54]),
    ]


def test_weighted_quantiles_include_null_values_in_total_weight(spark):
    rows = [("g", 1, 0), ("g", 2, 3), ("g", 2, 1), ("g", 5, 4), ("g", None, 2)]
    df = literal_table(spark, rows, "name string, value double, weight double")
    predicates = [
        f"reached / total >= {fraction}" for fraction in (0.4, 0.41, 0.8, 0.81)
    ]
    assert collect_sorted_rows(
        weighted_quantiles(df, ["name"], predicates), "goal_no", "value"
    ) == [(0, 2), (1, 5), (2, 5)]


@pytest.mark.parametrize(
    ("train_ratio", "n_valid"),
    [(0.8, [1, 2, 202]), (0.7, [1, 4, 303]), (1, [0, 0, 0]), (0, [1, 10, 1009])],
)
def test_split_sizes_are_exact(spark, train_ratio, n_valid):
    result = split_rows(
        make_groups_df(spark, a=1, b=10, c=1009), train_ratio, seed=42
    ).toPandas()
    assert len(result) == 1020
    assert (result.split == "valid").groupby(result.region).sum().tolist() == n_valid


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_groups_df(spark, a=500)
    baseline = collect_sorted_rows(split_rows(df, 0.8, seed=42), "row_id", "split")
    assert (
        collect_sorted_rows(
            split_rows(df.repartition(5), 0.8, seed=42), "row_id", "split"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(split_rows(df, 0.8, seed=43), "row_id", "split") != baseline
    )
    unshuffled = [
        split
        for _, split in collect_sorted_rows(
            split_rows(df, 0.8, seed=None), "row_id", "split"
        )
    ]
    assert (
        unshuffled
        == ["train"] * 400 + ["valid"] * 100
        != [split for _, split in baseline]
    )


def test_capped_samples_have_exact_sizes_and_are_uniform(spark):
    df = make_groups_df(spark, lone=1, small=7, exact=1000, large=20_000)
    row_limits = {"signal": 1000}
    sampled = capped_sample(df, row_limits, 0.8, seed=5).toPandas()
    sizes = sampled.groupby("region").agg(
        n=("role", "size"),
        said=("n_drawn", "max"),
        fit=("role", lambda roles: sum(roles == "fit")),
    )
    assert sizes.T.to_dict("list") == {
        "lone": [1, 1, 0],
        "small": [7, 7, 5],
        "exact": [1000, 1000, 800],
        "large": [1000, 1000, 800],
    }
    for _, group in sampled[sampled.region == "large"].groupby("role"):
        assert group.row_id.mean() == pytest.approx(1e10, rel=0.15)
    assert collect_sorted_rows(
        cap_rows(df, row_limits, seed=5), "region", "row_id"
    ) == sorted(zip(sampled.region, sampled.row_id))


def test_row_numbers_continue_across_partitions(spark):
    df = make_groups_df(spark, a=3, b=5000, c=40).repartition(3)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered = number_rows(df, ["region"], "row_id").toPandas()
    assert numbered.row_no.tolist() == numbered.groupby("region").row_id.rank().tolist()
    assert (
        numbered.group_size.tolist()
        == numbered.groupby("region").row_id.transform("size").tolist()
    )


def assert_within_rank_error(estimate, values, probability, tolerance):
    sorted_values, n = np.sort(values), len(values)
    ranks = np.clip(
        [
            np.floor((probability - tolerance) * n),
            np.ceil((probability + tolerance) * n) + 1,
        ],
        1,
        n,
    ).astype(int)
    assert sorted_values[ranks[0] - 1] <= estimate <= sorted_values[ranks[1] - 1]


def test_approximate_contours_are_within_rank_error(spark, data_dir):
    cells = (
        run_sql(calibration_sql.HADRONIC_ENERGIES, data_dir)
        .to_pandas()
        .groupby(["slice_no", "bin"])
        .y
    )
    estimates = (
        calibration.profile_quantile_approx(spark, data_dir)
        .toPandas()
        .sort_values("level")
    )
    assert len(estimates) == 3 * cells.ngroups
    for cell, contours in estimates.groupby(["slice_no", "bin"]):
        assert contours.contour.is_monotonic_increasing and set(contours.n) == {
            len(cells.get_group(cell))
        }
        for row in contours.itertuples():
            assert_within_rank_error(
                row.contour, cells.get_group(cell), row.level / 100, 0.001
            )


def test_approximate_cut_bounds_are_within_rank_error(spark, data_dir):
    groups = (
        run_sql(training_sql.SIGNAL_VALUES, data_dir)
        .to_pandas()
        .groupby(["region", "tag", "variable"])
    )
    bounds = training.cut_bounds_approx(spark, data_dir).collect()
    assert len(bounds) == groups.ngroups
    for row in bounds:
        group = groups.get_group(row[:3])
        assert row.n == len(group)
        assert_within_rank_error(row.q_low, group.value, 0.001, 0.0001)
        assert_within_rank_error(row.q_high, group.value, 0.999, 0.0001)
        assert row.lo == near(pd.Series([group.min_value.max(), row.q_low, 0]).max())
        assert row.hi == near(pd.Series([group.max_value.max(), row.q_high]).min())


@pytest.mark.parametrize("seed", [None, 42])
def test_split_sizes_are_exact_with_duplicate_row_ids(spark, seed):
    df = make_groups_df(spark, few=1, more=9).selectExpr(
        "*", "explode(sequence(1, 7)) AS copy"
    )
    sizes = collect_sorted_rows(
        split_rows(df, 0.8, seed).groupBy("region", "split").count()
    )
    assert sizes == [
        ("few", "train", 5),
        ("few", "valid", 2),
        ("more", "train", 50),
        ("more", "valid", 13),
    ]


def test_read_mixed_split_merges_partition_schemas_by_name(spark, tmp_path):
    partitions = {
        "region=1/split=valid/cls=signal": {
            "weight": [2.0],
            "pt": [10.0],
            INDEX_COLUMN: [7],
        },
        "region=1/split=valid/cls=background": {"pt": [20.0]},
        "region=2/split=train/cls=signal": {"pt": [30.0], "other": [1]},
    }
    for partition_dir, columns in partitions.items():
        (tmp_path / partition_dir).mkdir(parents=True)
        pd.DataFrame(columns).to_parquet(tmp_path / partition_dir / "rows.parquet")
    validation_df = read_mixed_split(spark, str(tmp_path), "valid")
    assert sorted(validation_df.columns) == ["cls", "pt", "region", "split", "weight"]
    assert collect_sorted_rows(validation_df, "region", "cls", "pt", "weight") == [
        ("1", "background", 20, None),
        ("1", "signal", 10, 2),
    ]
    with pytest.raises(FileNotFoundError, match="region folders"):
        read_mixed_split(spark, f"{tmp_path}/nowhere", "valid")
