"""Validate uploaded working-point files and track the latest one for each source and region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import aliased_columns, string_array
from cutsmith.operators.columns import with_columns
from cutsmith.runtime import materialize_summary
from cutsmith.sources.store import TableStore
from cutsmith.sources.wp_files import parse_uploads

_UPLOAD_COLUMNS = ("source", "region", "upload_id", "saved_at")


def cut_windows(uploads: DataFrame, quarantine_path: str) -> DataFrame:
    """Return one row per cut of each valid upload, and write invalid uploads to ``quarantine_path`` with a reason."""
    parsed = parse_uploads(uploads)
    _get_invalid_uploads(parsed).write.parquet(quarantine_path)
    return (
        parsed.selectExpr(
            "upload_id", "source", "region", "posexplode(points) AS (place, point)"
        )
        .selectExpr("*", "place + 1 AS wp_rank", "inline(point.cuts)")
        .select(
            "upload_id",
            "source",
            "region",
            "point.wp",
            "variable",
            "wp_rank",
            "point.target_eff",
            "lo",
            "hi",
        )
    )


def merge_uploads(uploads: DataFrame, folder: str) -> None:
    """Upsert a batch into the registry, keeping the latest valid upload for each source and region.

    Invalid uploads are written once to the store's ``quarantine`` table. The result is independent of batch order.
    """
    store = TableStore(uploads.sparkSession, folder)
    parsed = parse_uploads(uploads)
    candidates = parsed.filter("reason IS NULL").select(*_UPLOAD_COLUMNS, "points")
    rejected = _get_invalid_uploads(parsed)
    if store.latest:
        candidates = candidates.unionByName(store.read_latest("registry"))
        rejected = rejected.join(store.read("quarantine"), "upload_id", "left_anti")
    store.commit(
        store.write(
            {"registry": _get_latest_uploads(candidates), "quarantine": rejected}
        )
    )


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current upload for each source and region, with its ``points`` and its working-point and cut counts."""
    registry = TableStore(spark, folder).read_latest("registry")
    return with_columns(
        registry, n_wps="size(points)", n_cuts="size(flatten(points.cuts))"
    )


def get_latest_applicable_points(
    uploads: DataFrame, variables: Sequence[str], report_path: str
) -> DataFrame:
    """Return the working points and ``upload_id`` of the latest applicable upload for each source and region.

    An upload is applicable if it is valid, has at least one cut, and cuts only on ``variables``. Newer uploads that
    were skipped are written to ``report_path`` with the reason.
    """
    cut_variables = "flatten(points.cuts).variable"
    unknown_variables = f"array_except({cut_variables}, {string_array(variables)})"
    reason = f"""CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN size({cut_variables}) = 0 THEN 'no cuts'
        WHEN size({unknown_variables}) > 0 THEN concat('unknown variables: ', array_join({unknown_variables}, ', ')) END"""
    validated = with_columns(parse_uploads(uploads), reason=reason)
    latest = materialize_summary(
        _get_latest_uploads(validated.filter("reason IS NULL"))
    )
    active_versions = latest.select(
        "source", "region", *aliased_columns(in_use="struct(saved_at, upload_id)")
    )
    is_newer = "in_use IS NULL OR struct(saved_at, upload_id) > in_use"
    validated.join(active_versions, ["source", "region"], "left").filter(
        is_newer
    ).select(*_UPLOAD_COLUMNS, "reason").write.parquet(report_path)
    return latest.selectExpr("source", "region", "upload_id", "inline(points)")


def _get_invalid_uploads(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        *_UPLOAD_COLUMNS, "reason", "body"
    )


def _get_latest_uploads(valid_uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each source and region.

    Uses an aggregate rather than a window so that a source with many uploads is reduced before the shuffle.
    """
    latest_agg = aliased_columns(
        newest="max_by(struct(upload_id, saved_at, points), struct(saved_at, upload_id))"
    )
    return (
        valid_uploads.groupBy("source", "region")
        .agg(*latest_agg)
        .select("source", "region", "newest.*")
    )
