"""Queries for working point files, the upload registry and threshold tables."""

from pyspark.sql import DataFrame, SparkSession

from cutsmith.operators.thresholds import one_sided_thresholds
from cutsmith.operators.validation import HeldOut, roc_points
from cutsmith.operators.working_points import POINT, WorkingPoints
from cutsmith.plans import uploads
from cutsmith.plans.validation import write_threshold_tables
from cutsmith.runtime import new_scratch_path
from cutsmith.sources import wp_files
from cutsmith.sources.tables import Tables


def read_working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cut windows of all valid uploads, in either file format, and quarantine invalid uploads."""
    return uploads.cut_windows(
        Tables(spark, data_dir).wp_files, new_scratch_path(spark, "quarantine")
    )


def write_working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON file per source and region, and return the cuts read back from those files."""
    tables = Tables(spark, data_dir)
    paths = wp_files.write_files(
        tables.working_points,
        tables.cut_variables,
        new_scratch_path(spark, "working-points"),
    )
    cuts_df = wp_files.read_files(spark, paths).selectExpr("*", "inline(cuts)")
    return cuts_df.selectExpr(
        "source",
        "region",
        "wp",
        "variable",
        "target_eff",
        "lo",
        "hi",
        "thresholds[variable] AS threshold",
    )


def upsert_working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order uploads into a registry of the latest file per source and region."""
    uploads_df = Tables(spark, data_dir).wp_files
    registry_dir = new_scratch_path(spark, "registry")
    for parity in (0, 1):
        uploads.merge_uploads(
            uploads_df.filter(f"pmod(upload_id, 2) = {parity}"), registry_dir
        )
    return uploads.read_registry(spark, registry_dir).drop("points")


def validate_uploaded_wps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each region's latest applicable nightly upload on the validation set."""
    tables = Tables(spark, data_dir)
    validation_set = HeldOut.of(tables.prepared_electrons)
    variables = [
        name
        for name, dtype in tables.prepared_electrons.dtypes
        if dtype == "double" and name != "weight"
    ]
    nightly_df = tables.wp_files.filter("source = 'nightly'").filter(
        tables.wp_files["region"].isin(list(validation_set.regions))
    )
    latest_df = uploads.get_latest_applicable_points(
        nightly_df, variables, new_scratch_path(spark, "passed-over")
    )
    roc_df = roc_points(validation_set, WorkingPoints.of(latest_df)).join(
        latest_df, list(POINT)
    )
    return roc_df.selectExpr(
        "region", "wp", "upload_id", "size(cuts) AS n_cuts", "eff_s", "eff_b"
    )


def wp_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored cut windows to one-sided thresholds, with each working point's standard label."""
    tables = Tables(spark, data_dir)
    thresholds_df = one_sided_thresholds(tables.working_points, tables.cut_variables)
    return thresholds_df.select(
        "source",
        "region",
        "wp",
        "variable",
        "direction",
        "threshold",
        "label",
        "wp_number",
    )


def wp_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate each region's upper thresholds by variable, source and working point, and also write them as CSV."""
    return write_threshold_tables(
        Tables(spark, data_dir).working_points, new_scratch_path(spark, "thresholds")
    )
