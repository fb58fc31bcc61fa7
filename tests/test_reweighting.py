"""Tests for histogram ratio maps and the weights derived from them."""

import numpy as np
import pytest

from cutsmith.functions.binning import Binning
from cutsmith.operators.reweighting import (
    class_spectra,
    reweight_by_region,
    with_cells,
    with_factor,
    with_range_cells,
)
from cutsmith.plans.spectra import merge_spectra, read_spectra
from cutsmith.runtime import literal_table
from tests.support import NAN, near, collect_sorted_rows

GRID = {"x": Binning.equal(0, 3, 3)}
SCHEMA = "region string, cls string, x double, weight double"


@pytest.mark.parametrize("empty", [0.0, 1.0])
def test_out_of_range_rows_are_not_counted_but_use_nearest_bin_factor(spark, empty):
    signal = [(0.5, 6), (2.5, 5), (-9, 100)]
    background = [(-1, 1), (0.5, 3), (1.5, 2), (2.5, 0), (7, 1), (None, 1)]
    rows = [("r", "signal", *row) for row in signal] + [
        ("r", "background", *row) for row in background
    ]
    binned_df = with_cells(literal_table(spark, rows, SCHEMA), GRID)
    factors = collect_sorted_rows(
        with_factor(
            binned_df, class_spectra(binned_df, ["x_bin"], "weight"), "signal", empty
        ),
        "cls",
        "x",
        "factor",
    )
    assert [factor for *_, factor in factors] == [2, 2, 0, empty, empty, empty, 1, 1, 1]


def test_reweighted_background_matches_signal_histogram_per_region(spark):
    rng = np.random.default_rng(3)
    rows = [
        (region, cls, scale * rng.random() ** power, rng.random(), rng.uniform(0.5, 2))
        for region, scale in (("near", 1), ("far", 50))
        for cls, power in (("signal", 1), ("background", 1.5))
        for _ in range(500)
    ]
    n_bins = {"x": 4, "y": 3}
    df = literal_table(
        spark, rows, "region string, cls string, x double, y double, weight double"
    )
    for _, region_rows in (
        reweight_by_region(with_range_cells(df, n_bins), n_bins, "signal")
        .toPandas()
        .groupby("region")
    ):
        edges = np.histogramdd(region_rows[["x", "y"]].to_numpy(), (4, 3))[1]
        background_hist, signal_hist = (
            np.histogramdd(
                class_rows[["x", "y"]].to_numpy(), edges, weights=class_rows.new_weight
            )[0]
            for _, class_rows in region_rows.groupby("cls")
        )
        assert background_hist == near(signal_hist)
        assert (region_rows[region_rows.cls == "signal"].factor == 1).all()


def test_zero_width_range_is_widened(spark):
    rows = [
        ("r", "signal", 2, 1),
        ("r", "signal", NAN, 1),
        ("r", "signal", np.inf, 1),
        ("void", "signal", None, 1),
    ]
    assert collect_sorted_rows(
        with_range_cells(literal_table(spark, rows, SCHEMA), {"x": 40}), "x_bin"
    ) == [(20,), *[(None,)] * 3]


def test_merge_spectra_is_idempotent_per_batch_id(spark, folder):
    def make_batch(*values):
        return literal_table(
            spark,
            (("signal", x, 0.5) for x in values),
            "cls string, x double, sample_weight double",
        )

    merge_results = [
        merge_spectra(batch_df, GRID, folder, batch_id)
        for batch_id, batch_df in (
            ("none", make_batch()),
            ("a", make_batch(0, 0, 9)),
            ("b", make_batch(0, 3)),
            ("a", make_batch(0, 0, 9)),
        )
    ]
    assert merge_results == [True, True, True, False]
    assert collect_sorted_rows(read_spectra(spark, folder)) == [
        ("signal", 0, 3, 1.5),
        ("signal", 2, 1, 0.5),
    ]
    with pytest.raises(ValueError, match="another grid"):
        merge_spectra(make_batch(1), {"x": Binning.equal(0, 6, 3)}, folder, "c")
