"""Tests for class selection, region assignment, file limits and derived columns."""

import pytest

from cutsmith.operators.columns import (
    MissingColumnError,
    define_variables,
    get_required_definitions,
    dependency_waves,
    clip_negatives,
    with_default_weight,
)
from cutsmith.operators.selection import assign_regions, load_samples, select_classes
from cutsmith.runtime import literal_table
from cutsmith.sources.tables import CATALOG_SCHEMA
from tests.support import NAN, collect_sorted_rows


@pytest.fixture
def catalog(spark):
    rows = [
        ("both", "signal", 0.5, 1),
        ("both", "background", 2.0, 5),
        ("free", "signal", 1.0, -1),
    ]
    return literal_table(spark, rows, CATALOG_SCHEMA)


def test_sample_in_both_classes_gets_per_class_weights(spark, catalog):
    rows = [
        (1, "both", 1, 20),
        (2, "both", 0, 20),
        (3, "Both", 1, 20),
        (4, "both", 1, NAN),
        (5, "both", NAN, 20),
    ]
    electrons_df = literal_table(
        spark, rows, "row_id int, sample_name string, status double, pt float"
    )
    selected_df = select_classes(
        electrons_df,
        catalog,
        {"signal": "status = 1 AND PT > 10", "background": "status != 1"},
    )
    assert collect_sorted_rows(selected_df, "row_id", "cls", "sample_weight") == [
        (1, "signal", 0.5),
        (2, "background", 2.0),
    ]


def test_null_or_nan_fails_only_its_own_comparison(spark):
    df = literal_table(
        spark,
        [(1, NAN, 5), (2, NAN, 0), (3, None, 5), (4, 5, 5)],
        "row_id int, a double, b double",
    )
    regions_df = assign_regions(
        df,
        {"either": "a > 1 OR b > 1", "both": "a > 1 AND b > 1", "it's \\ ${all}": ""},
    )
    row_ids_by_region = {
        name: [
            row_id
            for region, row_id in collect_sorted_rows(regions_df, "region", "row_id")
            if region == name
        ]
        for name in ("either", "both", "it's \\ ${all}")
    }
    assert row_ids_by_region == {
        "either": [1, 3, 4],
        "both": [4],
        "it's \\ ${all}": [1, 2, 3, 4],
    }


def test_file_limit_keeps_all_rows_of_lowest_file_ids(spark, catalog):
    rows = [
        (1, "both", 9),
        (2, "both", -4),
        (3, "both", -4),
        (4, "free", 1),
        (5, "free", 2),
    ]
    electrons_df = literal_table(
        spark, rows, "row_id int, sample_name string, file_id bigint"
    )
    assert collect_sorted_rows(
        load_samples(electrons_df, catalog, {"signal": "", "background": ""}),
        "cls",
        "row_id",
    ) == [
        *(("background", row_id) for row_id in (1, 2, 3)),
        *(("signal", row_id) for row_id in (2, 3, 4, 5)),
    ]


def test_definitions_apply_in_order_and_never_produce_nan(spark):
    df = literal_table(spark, [(4, 2), (NAN, 2), (4, 0)], "x double, `Pileup.n` double")
    definitions = {
        "half": "try_divide(x, `Pileup.n`)",
        "x": "x + 1",
        "sum": "HALF + x",
        "big": "sum > 6",
    }
    assert collect_sorted_rows(
        define_variables(df, definitions), "half", "x", "sum", "big"
    ) == [
        (2, 5, 7, True),
        (None, 5, None, None),
        (None, None, None, None),
    ]
    assert list(get_required_definitions(["sum"], {**definitions, "other": "1"})) == [
        "half",
        "x",
        "sum",
    ]


def test_independent_definitions_are_batched_unless_they_overwrite_an_input():
    definitions = {
        "e": "pt",
        "rel": "iso / e",
        "free": "1",
        "iso": "0",
        "last": "rel + iso",
        "early": "ee",
    }
    assert dependency_waves(definitions) == [
        ["e", "free", "early"],
        ["rel", "iso"],
        ["last"],
    ]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="derived variables.*hcaliso"):
        define_variables(spark.range(1), {"rel": "hcaliso / id"})


def test_fills_default_weights_and_clips_negatives(spark):
    df = literal_table(
        spark,
        [(1, -2, -1), (2, NAN, NAN), (3, None, None), (4, 0, 9999)],
        "no int, weight double, x double",
    )
    clipped_df = clip_negatives(with_default_weight(df), ["weight", "x"])
    assert collect_sorted_rows(clipped_df) == [
        (1, 0, 0, 2),
        (2, 1, None, 0),
        (3, 1, None, 0),
        (4, 0, 9999, 0),
    ]
    assert collect_sorted_rows(with_default_weight(spark.range(1))) == [(0, 1.0)]
