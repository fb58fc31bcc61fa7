"""Streaming aggregations for monitoring. They use no watermarks, so late data is always counted."""

import json
import uuid
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cutsmith.functions.numeric import nan_to_null
from cutsmith.functions.sql import aliased_columns
from cutsmith.operators.columns import with_columns
from cutsmith.operators.event_studies import length
from cutsmith.operators.histograms import histograms
from cutsmith.operators.profiles import Profiles, mean_profiles
from cutsmith.operators.selection import assign_regions
from cutsmith.operators.validation import pass_counts
from cutsmith.plans.calibration import (
    CORRECTION_SET,
    as_step_functions,
    fit_lines,
    slice_fits,
)
from cutsmith.plans.identification import apply_default_working_points
from cutsmith.plans.preparation import classified
from cutsmith.settings import Settings
from cutsmith.sources import files
from cutsmith.sources.correction_files import write_correction_set
from cutsmith.streaming.ingest import AVAILABLE_NOW, Trigger, restartable

RAW_VARIABLES = ("pt", "eta", "hovere", "sigmaietaieta", "npu")
# Snapshots are retained for this many micro-batches so that active readers have time to finish.
KEPT_SNAPSHOTS = 10

_FITS_SCHEMA = (
    "correction string, slice_no int, n_rows bigint, n_points int, slope double"
)


def with_written_day(rows: DataFrame) -> DataFrame:
    """Add ``written_day``, the UTC date of ``written_at``, regardless of the session time zone."""
    return with_columns(
        rows,
        written_day="date_from_unix_date(int(floor(unix_seconds(written_at) / 86400)))",
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Compute row, distinct event and electron counts and mean rho per sample and day.

    Streaming does not support distinct counts, so one marker row per deduplicated event is unioned in and counted.
    """
    dated = with_written_day(events)
    group_keys = ["sample_name", "written_day"]
    rows = dated.select(
        *group_keys,
        *aliased_columns(
            is_marker="false", n_reco=length("reco.pt"), rho=nan_to_null("ambient.rho")
        ),
    )
    markers = (
        dated.select(*group_keys, "event_id")
        .dropDuplicates()
        .select(*group_keys, *aliased_columns(is_marker="true"))
    )
    aggregations = aliased_columns(
        n_rows="count_if(NOT is_marker)",
        n_events="count_if(is_marker)",
        n_electrons="sum(n_reco)",
        mean_rho="avg(rho)",
    )
    return (
        rows.unionByName(markers, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*aggregations)
    )


def raw_histograms(
    electrons: DataFrame,
    catalog: DataFrame,
    settings: Settings,
    variables: Sequence[str] = RAW_VARIABLES,
) -> DataFrame:
    """Compute sample-weighted histograms per region and class for inspected variables that need no calibration."""
    rows = assign_regions(
        classified(electrons, catalog, settings), settings.region_predicates
    )
    axes = {name: settings.inspected[name] for name in variables}
    return histograms(
        rows, ["region", "cls"], axes, n="count(*)", sum_w="sum(sample_weight)"
    )


def daily_efficiency(
    electrons: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the default working point's counts and efficiency per day, region and class."""
    evaluated = apply_default_working_points(
        with_written_day(electrons), catalog, settings
    )
    return pass_counts(evaluated, ["written_day", "region", "cls"], "sample_weight")


def start_monitor(
    aggregated_df: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Write a full snapshot of the aggregate after each micro-batch and point ``<folder>/CURRENT`` to it.

    Replaying a batch after a failure is idempotent because it writes the same values. Of the snapshots written by this
    run, only the latest ``KEPT_SNAPSHOTS`` are retained.
    """
    snapshot_paths = deque()

    def publish_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = f"snapshots/{batch_id:010d}-{uuid.uuid4().hex}"
        batch_df.hint("rebalance").write.parquet(f"{folder}/{snapshot}")
        files.write_text(batch_df.sparkSession, f"{folder}/CURRENT", snapshot)
        snapshot_paths.append(f"{folder}/{snapshot}")
        if len(snapshot_paths) > KEPT_SNAPSHOTS:
            files.remove_temp_folder(batch_df.sparkSession, snapshot_paths.popleft())

    with restartable(aggregated_df, folder, trigger) as writer:
        return writer.outputMode("complete").foreachBatch(publish_snapshot).start()


def read_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Read a monitor's current snapshot, ignoring older ones."""
    return spark.read.parquet(f"{folder}/{files.read_text(spark, f'{folder}/CURRENT')}")


def start_calibration(
    signal: DataFrame,
    definitions: Profiles,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refit corrections after every batch and replace ``<folder>/corrections.json``.

    The state is one running mean per profile bin, so the corrections must be independent mean profiles.
    """
    if any(profile.statistic != "mean" for profile in definitions.values()):
        raise ValueError(
            "only corrections with the statistic 'mean' can be fitted on a stream"
        )

    def refit(profiles: DataFrame, _batch_id: int) -> None:
        spark = profiles.sparkSession
        points = profiles.selectExpr(
            "variable", "slice_no", "center AS x", "mean_y AS y", "n AS n_rows"
        )
        fits = slice_fits(fit_lines(points), definitions)
        write_correction_set(
            spark, as_step_functions(fits, definitions), f"{folder}/{CORRECTION_SET}"
        )
        files.write_text(
            spark,
            f"{folder}/fits.json",
            "".join(f"{json.dumps(fit._asdict())}\n" for fit in fits),
        )

    with restartable(mean_profiles(signal, definitions), folder, trigger) as writer:
        return writer.outputMode("complete").foreachBatch(refit).start()


def read_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fit results for the latest correction set published by ``start_calibration``."""
    return spark.read.schema(_FITS_SCHEMA).json(f"{folder}/fits.json")
