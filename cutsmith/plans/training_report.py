"""Report on trained working points using held-out rows, and check their reported metrics against other data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.functions.binning import Binning
from cutsmith.functions.numeric import sum_where
from cutsmith.functions.sql import aliased_columns, quote, text
from cutsmith.operators.columns import with_columns, with_default_weight
from cutsmith.operators.histograms import density, histograms, fill_missing_bins
from cutsmith.operators.selection import CLASSES
from cutsmith.operators.validation import efficiencies
from cutsmith.operators.working_points import POINT, WorkingPoints
from cutsmith.runtime import literal_table
from cutsmith.sources import files
from cutsmith.sources.tables import read_table, write_table

SHAPES = "cut_shapes"
SHAPES_SCHEMA = """
    region string, tag string, wp string, variable string, bin int, direction string, threshold double, center double,
    density_signal double, density_background double"""


def write_training_report(
    prepared: DataFrame,
    trained: DataFrame,
    cut_variables: DataFrame,
    binnings: Mapping[tuple[str, str], Binning],
    folder: str,
) -> None:
    """Write ``cut_shapes`` partitioned by region and tag, and a ``<tag>/<region>.roc.csv`` per working-point file.

    For each (tag, variable) in ``binnings``, the shapes are the pre-cut densities of both classes on the validation
    split, joined to every learned threshold. They are computed in a single scan, and variable sets that use the same
    binning for a variable share its histogram.
    """
    _write_roc_points(trained, folder)
    if not binnings:
        return
    histogram_specs = dict.fromkeys(
        (variable, binning) for (_, variable), binning in binnings.items()
    )
    axis_by_spec = {
        spec: f"shape_{axis_no}" for axis_no, spec in enumerate(histogram_specs)
    }
    axes = {axis: binning for (_, binning), axis in axis_by_spec.items()}
    valid = with_default_weight(prepared.filter("split = 'valid'"))
    axis_values = with_columns(
        valid, **{axis: quote(variable) for (variable, _), axis in axis_by_spec.items()}
    )
    bin_weights = histograms(
        axis_values,
        ["region"],
        axes,
        **{cls: sum_where(f"cls = {text(cls)}", "weight") for cls in CLASSES},
    )

    axis_lookup = (
        (tag, variable, axis_by_spec[variable, binning])
        for (tag, variable), binning in binnings.items()
    )
    axis_lookup = literal_table(
        prepared.sparkSession, axis_lookup, "tag string, variable string, axis string"
    )
    cuts = trained.join(cut_variables, ["tag", "variable"]).join(
        axis_lookup, ["tag", "variable"]
    )
    densities = aliased_columns(
        axis="variable",
        **{f"density_{cls}": density(["region"], cls) for cls in CLASSES},
    )
    shapes = fill_missing_bins(
        trained.select("region").distinct(), bin_weights, axes
    ).select("region", "bin", "center", *densities)
    columns = StructType.fromDDL(SHAPES_SCHEMA).names
    write_table(
        cuts.join(shapes, ["region", "axis"]).select(*columns),
        f"{folder}/{SHAPES}",
        ["region", "tag"],
    )


def read_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shapes written by ``write_training_report``; the result is empty if no variable had a binning."""
    if not files.exists(spark, f"{folder}/{SHAPES}"):
        return literal_table(spark, [], SHAPES_SCHEMA)
    return read_table(
        spark,
        f"{folder}/{SHAPES}",
        StructType.fromDDL(SHAPES_SCHEMA),
        ["region", "tag"],
    )


def compare_claims(df: DataFrame, published: DataFrame, path: str) -> DataFrame:
    """Evaluate working points from ``wp_files.read_files`` on weighted rows and compare with their reported metrics.

    Returns one row per cut, also written partitioned by region: its window, its search bounds, the reported ``eff_val``
    and ``rej_val``, the measured values, and the differences ``d_eff`` and ``d_rej`` (measured minus reported). Values
    that are missing from a file or cannot be measured on ``df`` are null.
    """
    measured = efficiencies(df, WorkingPoints.of(published))
    reported_expr = "from_json(metadata, 'eff_val double, rej_val double, bounds_used map<string, array<double>>')"
    cuts = published.join(measured, list(POINT), "left").selectExpr(
        "*", "inline(cuts)", f"{reported_expr} AS claims"
    )
    comparison = cuts.select(
        *POINT,
        *("variable", "lo", "hi", "target_eff", "claims.eff_val", "claims.rej_val"),
        *aliased_columns(
            bound_lo="get(claims.bounds_used[variable], 0)",
            bound_hi="get(claims.bounds_used[variable], 1)",
        ),
        *aliased_columns(
            n_signal="nvl(n_signal, 0)", n_background="nvl(n_background, 0)"
        ),
        *("eff_s", "rejection"),
        *aliased_columns(
            d_eff="eff_s - claims.eff_val", d_rej="rejection - claims.rej_val"
        ),
    )
    return write_table(comparison, path, ["region"])


def _write_roc_points(trained: DataFrame, folder: str) -> None:
    points = (
        "sort_array(collect_set(struct(1 - rej_val AS eff_b, eff_val AS eff_s, wp)))"
    )
    line = "concat_ws(',', p.wp, string(p.eff_b), string(p.eff_s))"
    lines = f"array('wp,eff_b,eff_s') || transform({points}, p -> {line})"
    documents = trained.groupBy("tag", "region").agg(
        *aliased_columns(body=f"array_join({lines}, '\\n')")
    )
    files.write_documents(documents, ["tag", "region"], folder, ".roc.csv")
