"""Publish validation reports for a set of working points."""

from functools import partial

from pyspark.sql import DataFrame

from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import aliased_columns
from cutsmith.operators import validation
from cutsmith.operators.columns import require_columns
from cutsmith.operators.thresholds import threshold_table
from cutsmith.operators.validation import HeldOut
from cutsmith.operators.working_points import WorkingPoints
from cutsmith.runtime import collect_bounded, run_concurrently
from cutsmith.settings import Settings
from cutsmith.sources import files
from cutsmith.sources.tables import write_table

Reports = dict[str, DataFrame]


def validate_working_points(
    prepared: DataFrame, points: WorkingPoints, settings: Settings, folder: str
) -> Reports:
    """Check that the columns used by the cuts and settings exist, then run ``write_reports`` on the validation split."""
    _check_columns(prepared, points, settings)
    regions = [
        region
        for (region,) in collect_bounded(
            points.table.select("region").distinct(), "regions"
        )
    ]
    return write_reports(HeldOut.of(prepared, regions), points, settings, folder)


def write_reports(
    validation_set: HeldOut, points: WorkingPoints, settings: Settings, folder: str
) -> Reports:
    """Write every report by region, list the regions without data in ``skipped_regions.csv``, and return the reports.

    One aggregation of the rows feeds them all.
    """
    grid = settings.validation_reweighting
    spark = validation_set.rows.sparkSession
    _check_columns(validation_set.rows, points, settings)
    if grid:
        validation_set = validation_set.reweighted(
            grid, settings.validation_reweight_to
        )
    aggregates = validation.full_tally(
        validation_set, points, settings.monitored, settings.studied
    ).computed()
    reports = {
        "roc_points": validation.roc_points(validation_set, points, aggregates),
        "efficiency_curve": validation.efficiency_curves(
            validation_set, points, settings.monitored, aggregates
        ),
        "nminus1_efficiency": validation.nminus1_curves(
            validation_set, points, settings.monitored, aggregates
        ),
        "nminus1_distribution": validation.nminus1_distributions(
            validation_set, points, settings.studied, aggregates
        ),
        "cut_distribution": validation.cut_distributions(
            validation_set, points, settings.studied, aggregates
        ),
    }
    write_tasks = {
        name: partial(write_table, table, f"{folder}/{name}", ["region"])
        for name, table in reports.items()
    }
    write_tasks["thresholds"] = partial(
        write_threshold_tables, points.table, f"{folder}/thresholds"
    )
    written_reports = run_concurrently(spark, write_tasks)
    files.write_csv(
        spark,
        f"{folder}/skipped_regions.csv",
        [[name] for name in ("region", *validation_set.skipped)],
    )
    return written_reports


def write_threshold_tables(working_points: DataFrame, folder: str) -> DataFrame:
    """Write each region's upper bounds to ``<region>.csv`` with four decimal places, and return the unrounded table."""

    def csv_row_expr(first_field: str, cell_expr: str) -> str:
        return f"concat_ws(',', {first_field}, sort_array(collect_list(struct(column_no, {cell_expr} AS cell))).cell)"

    table = threshold_table(working_points)
    formatted_bound = (
        f"nvl(IF({is_finite('hi')}, format_number(hi, '0.0000'), string(hi)), '')"
    )
    header = csv_row_expr("'variable'", _csv_field("concat(source, '/', wp)"))
    line = csv_row_expr(_csv_field("variable"), formatted_bound)
    lines = table.groupBy("region", "variable").agg(
        *aliased_columns(header=header, line=line)
    )
    body = "concat_ws('\\n', max(header), sort_array(collect_list(struct(variable, line))).line)"
    files.write_documents(
        lines.groupBy("region").agg(*aliased_columns(body=body)),
        ["region"],
        folder,
        ".csv",
    )
    return table


def _csv_field(value: str) -> str:
    return f"""IF({value} RLIKE '[",\\r\\n]', concat('"', replace({value}, '"', '""'), '"'), {value})"""


def _check_columns(df: DataFrame, points: WorkingPoints, settings: Settings) -> None:
    points.check(df)
    require_columns(df, settings.validation_reweighting, "validation_reweighting")
    require_columns(df, [*settings.monitored, *settings.studied], "histogram variables")
