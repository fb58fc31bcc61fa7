"""Queries that evaluate stored working points on the validation set and apply them to select electrons."""

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.binning import Binning
from cutsmith.functions.sql import aliased_columns
from cutsmith.operators import reweighting, validation
from cutsmith.operators.corrections import load_step_functions
from cutsmith.operators.histograms import combinations
from cutsmith.operators.selection import BACKGROUND, SIGNAL
from cutsmith.operators.validation import HeldOut
from cutsmith.operators.working_points import POINT, WorkingPoints
from cutsmith.plans import identification
from cutsmith.plans import validation as reports
from cutsmith.runtime import new_scratch_path
from cutsmith.settings import standard_settings
from cutsmith.sources.tables import Tables

# Number of equal-width bins over each region's data range, for reweighting validation background to signal.
RANGE_BINS = {"pt": 40, "eta": 40}


def default_wp_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal and background efficiency of the default working point in each region."""
    tables = Tables(spark, data_dir)
    scored_df = identification.apply_default_working_points(
        tables.electrons, tables.sample_catalog, standard_settings()
    )
    return validation.pass_counts(scored_df, ["region", "cls"], "sample_weight")


def validate_working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all validation reports for every working point and return the ROC points."""
    tables = Tables(spark, data_dir)
    report_dir = new_scratch_path(spark, "reports")
    points = WorkingPoints.of(tables.working_points)
    return reports.validate_working_points(
        tables.prepared_electrons, points, standard_settings(), report_dir
    )["roc_points"]


def validate_with_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight signal to the background pt-eta spectrum, write all reports and return the efficiency curves."""
    tables = Tables(spark, data_dir)
    report_dir = new_scratch_path(spark, "reports")
    settings = standard_settings().override(
        validation_reweighting={"pt": [0, 200, 40], "eta": [-2.5, 2.5, 40]},
        validation_reweighted=SIGNAL,
        validation_reweight_to=BACKGROUND,
    )
    points = WorkingPoints.of(tables.working_points)
    report_dfs = reports.validate_working_points(
        tables.prepared_electrons, points, settings, report_dir
    )
    curves_df = report_dfs["efficiency_curve"].join(
        report_dfs["roc_points"], list(POINT)
    )
    overall_eff_cols = aliased_columns(eff_overall="IF(cls = 'signal', eff_s, eff_b)")
    return curves_df.select(
        *POINT,
        "cls",
        "variable",
        "bin",
        "total_w",
        "passed_w",
        "eff",
        *overall_eff_cols
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each working point's signal and background efficiency without writing reports."""
    return validation.roc_points(*_load_validation_inputs(spark, data_dir))


def reweighted_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC points before and after reweighting validation background to the signal pt-eta spectrum."""
    return validation.reweighted_roc_points(
        *_load_validation_inputs(spark, data_dir), RANGE_BINS
    )


def efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each working point's efficiency and its uncertainty as a function of pt, pile-up and eta."""
    return validation.efficiency_curves(
        *_load_validation_inputs(spark, data_dir), standard_settings().monitored
    )


def nminus1_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute N-1 efficiency curves, removing each cut in turn to show which one causes an efficiency loss."""
    return validation.nminus1_curves(
        *_load_validation_inputs(spark, data_dir), standard_settings().monitored
    )


def nminus1_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each studied variable's distribution over the rows that pass all other cuts of a working point."""
    return validation.nminus1_distributions(
        *_load_validation_inputs(spark, data_dir), standard_settings().studied
    )


def cut_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each studied variable's per-class distribution before cuts, with every working point's threshold."""
    return validation.cut_distributions(
        *_load_validation_inputs(spark, data_dir), standard_settings().studied
    )


def efficiency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each working point's efficiency on a pt-eta grid to find localized inefficiencies."""
    grid = {name: standard_settings().monitored[name] for name in ("pt", "eta")}
    return validation.efficiency_maps(*_load_validation_inputs(spark, data_dir), grid)


def cut_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the individual, cumulative and N-1 efficiency of every cut in each working point."""
    return validation.cut_flows(*_load_validation_inputs(spark, data_dir))


def wp_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-electron decisions for each pair of working points in a region to check nesting and agreement."""
    return validation.overlaps(*_load_validation_inputs(spark, data_dir))


def overtraining_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each working point's efficiency on the training and validation splits."""
    tables = Tables(spark, data_dir)
    return validation.overtraining(
        tables.prepared_electrons, WorkingPoints.of(tables.working_points)
    )


def cut_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inclusive and strict pass flags for each validation electron and every working point in its region."""
    tables = Tables(spark, data_dir)
    scored_df = WorkingPoints.of(tables.working_points).apply(
        tables.prepared_electrons.filter("split = 'valid'")
    )
    return scored_df.select(
        "row_id", "source", "wp", "n_failed", "passes", "passes_strict", "only_failed"
    )


def select_electrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tuned identification to all electrons above 10 GeV, and write those that pass a working point."""
    tables = Tables(spark, data_dir)
    points = WorkingPoints.of(tables.working_points.filter("source = 'tuned_iso'"))
    electrons_df = tables.electrons.filter("pt > 10 AND NOT isnan(pt)")
    corrections = load_step_functions(tables.corrections)
    output_dir = new_scratch_path(spark, "selected")
    selected_df = identification.select_electrons(
        electrons_df, corrections, points, standard_settings(), output_dir
    )
    return selected_df.select(
        "row_id", "sample_name", "region", "n_passed", "passed", "tightest"
    )


def reweight_map_nd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation signal-to-background weight ratio on a pt-eta grid spanning each region's data."""
    validation_set = HeldOut.of(Tables(spark, data_dir).prepared_electrons)
    binned_df = reweighting.with_range_cells(validation_set.rows, RANGE_BINS)
    spectra_df = reweighting.class_spectra(
        binned_df, ["region", *reweighting.cell_columns(RANGE_BINS)], "weight"
    )
    cells_df = reweighting.fill_missing_cells(
        combinations(spark, region=validation_set.regions), spectra_df, RANGE_BINS
    )
    return cells_df.select(
        "*", *aliased_columns(ratio=reweighting.cell_factor(SIGNAL, empty=0.0))
    )


def apply_reweight_nd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight validation background to the signal's joint pt, eta and pile-up spectrum in each region."""
    grid = {
        "pt": Binning.equal(0, 200, 20),
        "eta": Binning.equal(-2.5, 2.5, 10),
        "npu": Binning.equal(0, 100, 10),
    }
    binned_df = reweighting.with_cells(
        HeldOut.of(Tables(spark, data_dir).prepared_electrons).rows, grid
    )
    reweighted_df = reweighting.reweight_by_region(binned_df, grid, SIGNAL)
    return reweighted_df.select("row_id", "region", "cls", "factor", "new_weight")


def _load_validation_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[HeldOut, WorkingPoints]:
    tables = Tables(spark, data_dir)
    return HeldOut.of(tables.prepared_electrons), WorkingPoints.of(
        tables.working_points
    )
