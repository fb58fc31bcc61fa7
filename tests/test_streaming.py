"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cutsmith.functions.binning import Binning
from cutsmith.operators.profiles import Profile
from cutsmith.runtime import literal_table
from cutsmith.settings import standard_settings
from cutsmith.sources.correction_files import read_correction_set
from cutsmith.sources.tables import (
    CATALOG_SCHEMA,
    ELECTRONS_SCHEMA,
    EVENTS_SCHEMA,
    Tables,
)
from cutsmith.streaming import ingest, monitors
from tests.support import (
    NAN,
    assert_same_rows,
    electron,
    make_event,
    make_events_df,
    near,
    make_particle,
    collect_sorted_rows,
    session_setting,
)


def append_and_run_stream(df, schema, start_query, base_dir):
    """Append one file to the landing directory and run the stream from its checkpoint until it has caught up."""
    df.coalesce(1).write.mode("append").parquet(f"{base_dir}/landing")
    start_query(
        ingest.follow(df.sparkSession, f"{base_dir}/landing", schema), base_dir
    ).awaitTermination()


def make_monitor_starter(aggregate):
    return lambda stream_df, output_dir: monitors.start_monitor(
        aggregate(stream_df), output_dir
    )


def test_deduplicates_across_restarts_and_keeps_late_events(spark, folder):
    first_event = make_event(1, [electron(), electron()], day=28)
    late_event = make_event(2, [electron()], sample="other", day=3)
    for batch in (
        [first_event, first_event],
        [first_event, make_event(1, [electron()], attempt=2), late_event],
    ):
        append_and_run_stream(
            make_events_df(spark, *batch), EVENTS_SCHEMA, ingest.start_ntuple, folder
        )
    output_rows = collect_sorted_rows(
        ingest.read_ntuple(spark, folder),
        "event_id",
        "attempt",
        "electron_idx",
        "sample_name",
    )
    assert output_rows == [
        (1, 1, 0, "peak"),
        (1, 1, 1, "peak"),
        (1, 2, 0, "peak"),
        (2, 1, 0, "other"),
    ]
    assert Path(folder, "electrons", "sample_name=other").is_dir()
    assert "RocksDB" in Path(folder, "checkpoint", "offsets", "1").read_text()
    assert spark.conf.get(ingest.STATE_STORE, None) is None


def test_monitor_consumes_labelling_stream_output(spark, tmp_path, folder):
    append_and_run_stream(
        make_events_df(spark, make_event(1, [electron()], [make_particle()])),
        EVENTS_SCHEMA,
        ingest.start_ntuple,
        folder,
    )
    electrons_df = ingest.follow(spark, f"{folder}/electrons", ELECTRONS_SCHEMA)
    catalog_df = literal_table(spark, [("peak", "signal", 0.5, None)], CATALOG_SCHEMA)
    pt_histogram_df = monitors.raw_histograms(
        electrons_df, catalog_df, standard_settings(), ["pt"]
    )
    monitors.start_monitor(pt_histogram_df, str(tmp_path)).awaitTermination()
    snapshot_df = monitors.read_monitor(spark, str(tmp_path))
    assert collect_sorted_rows(snapshot_df) == [("Barrel", "signal", "pt", 6, 1, 0.5)]


def test_daily_counts_deduplicate_events_across_batches_and_use_utc(spark, folder):
    batches = [
        [make_event(1, [electron()], rho=10), make_event(2, None, day=20, rho=NAN)],
        [make_event(1, attempt=2, rho=20), make_event(3, rho=None)],
    ]
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        for batch in batches:
            append_and_run_stream(
                make_events_df(spark, *batch),
                EVENTS_SCHEMA,
                make_monitor_starter(monitors.daily_event_counts),
                folder,
            )
    assert collect_sorted_rows(monitors.read_monitor(spark, folder)) == [
        ("peak", datetime.date(2025, 3, 3), 3, 2, 1, 15),
        ("peak", datetime.date(2025, 3, 20), 1, 1, 0, None),
    ]


@pytest.mark.parametrize(
    "summary", [monitors.raw_histograms, monitors.daily_efficiency]
)
def test_electron_monitors_match_batch_aggregation(spark, plain_dir, folder, summary):
    tables = Tables(spark, plain_dir)

    def aggregate(electrons_df):
        return summary(electrons_df, tables.sample_catalog, standard_settings())

    for batch_filter in ("written_at >= '2025-03-15'", "written_at < '2025-03-15'"):
        append_and_run_stream(
            tables.electrons.filter(batch_filter),
            ELECTRONS_SCHEMA,
            make_monitor_starter(aggregate),
            folder,
        )
    expected_df = aggregate(tables.electrons)
    assert_same_rows(monitors.read_monitor(spark, folder), expected_df)


def test_monitor_retains_latest_snapshots_and_uses_on_heap_state_store(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(monitors, "KEPT_SNAPSHOTS", 2)
    spark.range(3, numPartitions=3).write.parquet(f"{folder}/landing")
    stream_df = ingest.follow(spark, f"{folder}/landing", "id long", files_per_batch=1)
    monitors.start_monitor(stream_df.groupBy().count(), folder).awaitTermination()
    assert collect_sorted_rows(monitors.read_monitor(spark, folder)) == [(3,)]
    assert len(list(Path(folder, "snapshots").iterdir())) == 2
    assert "RocksDB" not in Path(folder, "checkpoint", "offsets", "0").read_text()


def test_corrections_are_republished_and_batch_retry_is_idempotent(
    spark, folder, monkeypatch
):
    schema = "eta double, rho double, iso double"
    definitions = {
        "area": Profile(
            "rho", "iso", Binning.from_edges([0, 1]), Binning.equal(0, 2, 2)
        )
    }

    def run_batch(*points):
        df = literal_table(spark, ((0, *point) for point in points), schema)
        append_and_run_stream(
            df,
            schema,
            lambda stream_df, output_dir: monitors.start_calibration(
                stream_df, definitions, output_dir
            ),
            folder,
        )
        return {
            name: correction.factors
            for name, correction in read_correction_set(
                spark, f"{folder}/corrections.json"
            ).items()
        }

    assert run_batch((0.1, 1)) == {}
    assert run_batch((1.9, 3)) == {"area": near((2,))}
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "write_correction_set", None)
        run_batch((1.0, 5))
    assert run_batch() == {"area": near((3,))}
    assert collect_sorted_rows(monitors.read_calibration(spark, folder)) == near(
        [("area", 0, 3, 2, 3)]
    )
