"""Tests for working-point files and the upload registry. All upload bodies, including malformed ones, are synthetic."""

import datetime
import json
from pathlib import Path

import pytest

from cutsmith.operators.working_points import WORKING_POINTS_SCHEMA
from cutsmith.plans.training_report import compare_claims
from cutsmith.plans.uploads import (
    cut_windows,
    merge_uploads,
    get_latest_applicable_points,
    read_registry,
)
from cutsmith.runtime import literal_table
from cutsmith.sources.store import TableStore
from cutsmith.sources.tables import CUT_VARIABLES_SCHEMA, Tables
from cutsmith.sources.wp_files import (
    TARGET_KEY,
    parse_in_python,
    parse_uploads,
    read_files,
    write_files,
)
from tests.support import NAN, collect_sorted_rows

VALID_BODY = '{"a": {"cuts": {"x": 1}}}'
INVALID_BODIES = [
    None,
    " ",
    "[]",
    "null",
    VALID_BODY[:-1],
    VALID_BODY + "}",
    VALID_BODY + ", 1] and more",
    '{"a": {"window_cuts": {"x": "[1, 2]"}}}',
    VALID_BODY.replace('"', "'"),
    '{"a": {"cuts": {"x": NaN}}}',
    '{"a": {"cuts": {"x": "1"}}}',
    '{"a": {"cuts": {"x": true}}}',
    '{"a": {"cuts": null}}',
    '{"a": {"window_cuts": null, "cuts": {"x": 1}}}',
    '{"a": {"window_cuts": {"x": [1]}}}',
    '{"a": {"window_cuts": {"x": [null, 1]}}}',
    '{"a": {"window_cuts": {"x": [1, 2, 3]}}}',
    '{"a": {"cuts": {"x": 1}}, "b": {}}',
    '{"a": "{\\"cuts\\": {}}"}',
    '{"\\ud800": {"cuts": {}}}',
]


def make_uploads_df(spark, *rows):
    """Build an uploads DataFrame from (upload_id, source, day, body) tuples."""
    timestamped_rows = [
        (upload_id, source, "r", datetime.datetime(2025, 3, day), body)
        for upload_id, source, day, body in rows
    ]
    return literal_table(
        spark,
        timestamped_rows,
        "upload_id bigint, source string, region string, saved_at timestamp, body string",
    )


def test_invalid_uploads_are_fully_quarantined(spark, folder):
    assert (
        cut_windows(
            make_uploads_df(
                spark, *((i, "s", 3, body) for i, body in enumerate(INVALID_BODIES))
            ),
            folder,
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(folder).filter("reason != ''"), "upload_id", "body"
    ) == list(enumerate(INVALID_BODIES))


def test_standard_bodies_parse_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr("cutsmith.sources.wp_files.with_parsed", None)
    numbers = [0.1 + 0.2, 5e-324, -1e30, 2**70 + 1, 123456789.12345679]
    entries = {
        "é": {"cuts": {"off": None}},
        "b": {TARGET_KEY: 1, "window_cuts": {str(n): [0, n] for n in numbers}},
    }
    (parsed,) = parse_uploads(
        make_uploads_df(spark, (1, "s", 3, json.dumps(entries)))
    ).collect()
    assert parsed.points == [
        ("b", 1, sorted((str(n), 0, float(n)) for n in numbers)),
        ("é", None, []),
    ]


def test_spark_and_python_parsers_agree_on_all_stored_uploads(spark, data_dir):
    uploads_df = Tables(spark, data_dir).wp_files
    columns = ("upload_id", "points", "reason", "body")
    assert collect_sorted_rows(
        parse_uploads(uploads_df), *columns
    ) == collect_sorted_rows(parse_in_python(uploads_df), *columns)


def test_cut_windows_handles_both_formats_ranking_and_duplicate_keys(spark, folder):
    body = f"""{{
        "twice": {{"broken": true}},
        "é loose": {{"{TARGET_KEY}": "0.1", "cuts": {{"x": 1, "off": null, "x": 2}}}},
        "Z": {{"cuts": {{}}}},
        "twice": {{"{TARGET_KEY}": 1, "window_cuts": {{"X": [-1, 0.1]}}, "cuts": "ignored"}}}}"""
    windows_df = cut_windows(make_uploads_df(spark, (1, "s", 3, body)), folder)
    assert collect_sorted_rows(
        windows_df, "wp_rank", "wp", "target_eff", "variable", "lo", "hi"
    ) == [
        (1, "twice", 1, "X", -1, 0.1),
        (3, "é loose", None, "x", -1e30, 2),
    ]


def test_files_round_trip_exactly_and_are_overwritten_on_rerun(spark, folder):
    source = "../_tuned/é (v2)"
    high_precision_bound = 0.1 + 0.2
    variables_df = literal_table(
        spark, [("t", "r9", "greater", None, None)], CUT_VARIABLES_SCHEMA
    )
    points = [
        (
            source,
            "Barrel+Endcap",
            'say "hi"',
            0.9,
            [("x", None, high_precision_bound), ("r9", 5e-324, None), ("y", 0, 1e30)],
        ),
        (source, "Barrel+Endcap", "uncut", NAN, []),
    ]
    write_files(
        literal_table(spark, [(*points[0][:2], "old", 1, [])], WORKING_POINTS_SCHEMA),
        variables_df,
        folder,
    )
    paths = write_files(
        literal_table(spark, points, WORKING_POINTS_SCHEMA), variables_df, folder
    )

    (output_path,) = Path(folder).glob("*/*.json")
    assert json.loads(output_path.read_text()) == {
        'say "hi"': {
            TARGET_KEY: 0.9,
            "window_cuts": {
                "x": [-1e30, high_precision_bound],
                "r9": [5e-324, 1e30],
                "y": [0, 1e30],
            },
            "cuts": {"x": high_precision_bound, "r9": 5e-324, "y": None},
        },
        "uncut": {"window_cuts": {}, "cuts": {}},
    }
    assert collect_sorted_rows(
        read_files(spark, paths), "source", "wp", "target_eff"
    ) == [
        (source, 'say "hi"', 0.9),
        (source, "uncut", None),
    ]


def test_finite_bounds_beyond_open_bound_sentinels_are_preserved(spark, folder):
    points = [
        (
            "",
            "r",
            "wide",
            None,
            [("x", -3e38, 2e30), ("y", float("-inf"), float("inf"))],
        )
    ]
    empty_variables_df = literal_table(spark, [], CUT_VARIABLES_SCHEMA)
    paths = write_files(
        literal_table(spark, points, WORKING_POINTS_SCHEMA), empty_variables_df, folder
    )
    assert collect_sorted_rows(read_files(spark, paths), "source", "cuts") == [
        ("", [("x", -3e38, 2e30), ("y", -1e30, 1e30)])
    ]


def test_metadata_is_preserved_and_entries_without_reported_metrics_are_evaluated(
    spark, tmp_path, folder
):
    expected_metadata = {
        "eff_val": 0.75,
        "rej_val": 0.5,
        "bounds_used": {"x": [0, 4]},
        "note": {"by": ["night shift"]},
    }
    (tmp_path / "r.json").write_text(
        json.dumps(
            {"a": {"cuts": {"x": 1}, **expected_metadata}, "b": {"cuts": {"x": 2}}}
        )
    )
    published_df = read_files(spark, {("s", "r"): f"{tmp_path}/r.json"})
    assert [
        json.loads(metadata)
        for _, metadata in collect_sorted_rows(published_df, "wp", "metadata")
    ] == [expected_metadata, {}]
    rows = [("r", "signal", 1, 1), ("r", "signal", 1, 2), ("r", "background", 1, 2)]
    campaign_df = literal_table(
        spark, rows, "region string, cls string, weight double, x double"
    )
    comparison_rows = collect_sorted_rows(
        compare_claims(campaign_df, published_df, folder),
        "wp",
        "bound_hi",
        "eff_s",
        "d_eff",
        "d_rej",
    )
    assert comparison_rows == [("a", 4, 0.5, -0.25, 0.5), ("b", None, 1, None, None)]


def test_read_files_raises_on_invalid_file_and_returns_empty_for_no_files(
    spark, tmp_path
):
    (tmp_path / "r.json").write_text("")
    with pytest.raises(
        ValueError, match="source 's' for region 'r': the body is empty"
    ):
        read_files(spark, {("s", "r"): f"{tmp_path}/r.json"})
    assert read_files(spark, {}).count() == 0


def test_missing_file_error_includes_source(spark, folder):
    with pytest.raises(FileNotFoundError, match="'tuned' for region 'Endcap'"):
        read_files(spark, {("tuned", "Endcap"): f"{folder}/Endcap.json"})


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_registry_merge_is_order_independent_and_idempotent(spark, folder, order):
    batches = [
        [
            (1, "tie", 5, VALID_BODY),
            (2, "emptied", 9, "{}"),
            (3, "kept", 9, "oops"),
            (4, "never", 3, None),
        ],
        [
            (5, "tie", 5, '{"b": {"cuts": {"x": 1, "y": 2}}, "c": {"cuts": {}}}'),
            (6, "emptied", 3, VALID_BODY),
            (7, "kept", 3, VALID_BODY),
        ],
    ]
    for batch_index in order:
        merge_uploads(make_uploads_df(spark, *batches[batch_index]), folder)
    registry = collect_sorted_rows(
        read_registry(spark, folder), "source", "upload_id", "n_wps", "n_cuts"
    )
    assert registry == [("emptied", 2, 0, 0), ("kept", 7, 1, 1), ("tie", 5, 2, 2)]
    assert collect_sorted_rows(
        TableStore(spark, folder).read("quarantine"), "upload_id"
    ) == [(3,), (4,)]


def test_newer_uploads_that_cannot_be_applied_are_reported(spark, folder):
    bodies = ["oops", VALID_BODY, "{}", VALID_BODY.replace("x", "X"), None]
    latest_points_df = get_latest_applicable_points(
        make_uploads_df(
            spark, *((i, "s", i + 1, body) for i, body in enumerate(bodies))
        ),
        ["x"],
        folder,
    )
    assert collect_sorted_rows(latest_points_df, "upload_id", "wp") == [(1, "a")]
    skipped_uploads = collect_sorted_rows(
        spark.read.parquet(folder), "upload_id", "reason"
    )
    assert skipped_uploads == [
        (2, "no cuts"),
        (3, "unknown variables: X"),
        (4, "the body is empty"),
    ]
