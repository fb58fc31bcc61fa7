"""Tests for bin edges and histograms, using NumPy as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutsmith.functions.binning import Binning
from cutsmith.operators.histograms import (
    combinations,
    densities,
    histograms,
    summed_file_densities,
)
from cutsmith.runtime import literal_table
from tests.support import NAN, near, collect_sorted_rows

BINNINGS = [
    Binning.equal(0, 0.2, 20),
    Binning.equal(-3, 3, 50),
    Binning.equal(0.02, 0.08, 40),
    Binning.equal(5, 6, 1),
    Binning.from_edges([0, 5, 10, 20, 40, 60, 80, 100, 200]),
]


def make_boundary_values(binning):
    edges = np.array(binning.edges)
    return np.concatenate(
        [
            edges,
            np.nextafter(edges, -np.inf),
            np.nextafter(edges, np.inf),
            [-np.inf, np.inf, 1e308],
        ]
    )


def assert_bins_like_numpy(spark, binning):
    values = make_boundary_values(binning)
    edges = np.array(binning.edges)
    bin_exprs = [
        binning.nearest("x"),
        binning.index("x"),
        binning.index("x", closed=False),
    ]
    actual = (
        literal_table(spark, zip([*values, NAN, None]), "x double")
        .selectExpr(*bin_exprs)
        .collect()
    )
    nearest_bins = np.clip(np.digitize(values, edges) - 1, 0, binning.n_bins - 1)
    expected = [
        (
            bin_idx,
            bin_idx if edges[0] <= x <= edges[-1] else None,
            bin_idx if edges[0] <= x < edges[-1] else None,
        )
        for x, bin_idx in zip(values, nearest_bins)
    ]
    assert list(map(tuple, actual)) == [
        *expected,
        (None, None, None),
        (None, None, None),
    ]


@pytest.mark.parametrize("binning", BINNINGS)
def test_boundary_value_bins_match_numpy(spark, binning):
    assert_bins_like_numpy(spark, binning)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    start=st.floats(-1e3, 1e3), length=st.floats(1e-3, 1e3), n_bins=st.integers(1, 300)
)
def test_equal_width_binning_matches_numpy(spark, start, length, n_bins):
    binning = Binning.equal(start, start + length, n_bins)
    assert list(binning.edges) == list(np.linspace(start, start + length, n_bins + 1))
    assert_bins_like_numpy(spark, binning)


def test_three_item_config_is_parsed_as_range_unless_edges_are_explicit():
    assert Binning.from_config([0, 1, 2]).edges == (0, 0.5, 1)
    assert Binning.from_config({"edges": [0, 1, 2]}).edges == (0, 1, 2)
    assert Binning.from_config([0, 1, 2, 4]).edges == (0, 1, 2, 4)


@pytest.mark.parametrize(
    "spec", [[1], [1, 1], [0, 1, 0], [1, 0, 4], [0, 1, 2.5], [0, 2, 1, 3]]
)
def test_invalid_binning_configs_are_rejected(spec):
    with pytest.raises(ValueError):
        Binning.from_config(spec)


def test_mixed_binnings_in_one_scan_match_numpy(spark):
    axes = {f"Detector.v{i}": binning for i, binning in enumerate(BINNINGS)}
    values = np.concatenate([make_boundary_values(binning) for binning in BINNINGS])
    df = literal_table(spark, zip(values), "x double").selectExpr(
        "0.5D AS weight", *(f"x AS `{name}`" for name in axes)
    )
    expected = [
        (name, bin_idx, count, count / 2)
        for name, binning in axes.items()
        for bin_idx, count in enumerate(np.histogram(values, binning.edges)[0])
    ]
    assert collect_sorted_rows(histograms(df, [], axes)) == expected


def test_densities_integrate_to_one_and_include_empty_groups(spark):
    points = zip([-1, 0, 0.5, 1, 2, 4, 5, NAN], [1, 1, 2, 1, 3, 1, 1, 9])
    df = literal_table(
        spark,
        (("full", *point) for point in points),
        "cls string, x double, weight double",
    )
    result_df = densities(
        df,
        combinations(spark, cls=["full", "void"]),
        {"x": Binning.from_edges([0, 1, 2, 4])},
    )
    assert collect_sorted_rows(
        result_df, "cls", "bin", "center", "n", "sum_w", "density"
    ) == [
        ("full", 0, 0.5, 2, 3, 0.375),
        ("full", 1, 1.5, 1, 1, 0.125),
        ("full", 2, 3.0, 2, 4, 0.25),
        *(
            ("void", bin_idx, center, 0, 0, None)
            for bin_idx, center in enumerate([0.5, 1.5, 3.0])
        ),
    ]


def test_summed_densities_normalize_per_file_and_skip_files_without_positive_weight(
    spark,
):
    points = [
        (1, 0.5, 100),
        (1, 1.5, 300),
        (2, 1.5, 1),
        (3, 0.5, 0),
        (4, 7, 1),
        (5, 0.5, -1),
    ]
    df = literal_table(
        spark,
        (("a", *point) for point in points),
        "cls string, file int, x double, weight double",
    )
    result_df = summed_file_densities(
        df, combinations(spark, cls=["a"]), ["file"], {"x": Binning.equal(0, 3, 3)}
    )
    assert collect_sorted_rows(result_df, "bin", "n_files") == [(0, 2), (1, 2), (2, 2)]
    assert [
        density for _, density in collect_sorted_rows(result_df, "bin", "density_sum")
    ] == near([0.25, 1.75, 0])
