"""Queries that build weighted train/validation datasets from flat electrons, plus diagnostic histograms."""

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import aliased_columns
from cutsmith.operators import reweighting, splitting
from cutsmith.operators.corrections import load_step_functions
from cutsmith.operators.describe import describe_columns
from cutsmith.operators.event_studies import FILE_KEY
from cutsmith.operators.histograms import combinations, summed_file_densities
from cutsmith.operators.selection import (
    BACKGROUND,
    CLASSES,
    SIGNAL,
    assign_regions,
    load_samples,
    region_yields,
)
from cutsmith.plans import preparation, spectra
from cutsmith.queries.calibration import corrected_electrons
from cutsmith.runtime import new_scratch_path
from cutsmith.settings import standard_settings
from cutsmith.sources.tables import Tables


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flat electron table: data type, missing count, range and first value."""
    return describe_columns(Tables(spark, data_dir).electrons)


def scan_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each catalogued sample's electrons with the sample weight, up to the configured file limit."""
    tables = Tables(spark, data_dir)
    samples_df = load_samples(
        tables.electrons, tables.sample_catalog, dict.fromkeys(CLASSES, "")
    )
    return samples_df.select(
        "row_id", "cls", *FILE_KEY, "sample_weight", "status", "pt", "eta"
    )


def class_region_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selected electron yields per sample in every defined region, including overlapping regions."""
    tables = Tables(spark, data_dir)
    return region_yields(
        _classified_electrons(tables),
        tables.sample_catalog,
        standard_settings().region_definitions,
    )


def pt_eta_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each class's sample-weighted pt-eta histogram, before region filtering."""
    selected_df = _classified_electrons(Tables(spark, data_dir))
    return reweighting.cell_histogram(
        selected_df, standard_settings().reweight_grid, "sample_weight"
    )


def merge_histogram_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored pt-eta histograms: write the first three weeks, merge the rest, and skip the replayed batch."""
    selected_df = _classified_electrons(Tables(spark, data_dir))
    output_dir = new_scratch_path(spark, "spectra")
    before_cutoff = "written_at < TIMESTAMP '2025-03-24 00:00:00Z'"
    for batch_id, condition in (
        ("early", before_cutoff),
        ("late", f"NOT {before_cutoff}"),
        ("late", f"NOT {before_cutoff}"),
    ):
        spectra.merge_spectra(
            selected_df.filter(condition),
            standard_settings().reweight_grid,
            output_dir,
            batch_id,
        )
    return spectra.read_spectra(spark, output_dir)


def reweight_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-cell factors that reweight each class to the other's pt-eta spectrum."""
    grid = standard_settings().reweight_grid
    binned_df = reweighting.with_cells(
        _classified_electrons(Tables(spark, data_dir)), grid
    )
    nonempty_cells_df = reweighting.class_spectra(
        binned_df, reweighting.cell_columns(grid), "sample_weight"
    )
    cells_df = reweighting.fill_missing_cells(
        combinations(spark),
        nonempty_cells_df,
        {name: axis.n_bins for name, axis in grid.items()},
    )
    factor_cols = aliased_columns(
        signal_factor=reweighting.cell_factor(BACKGROUND, empty=1.0),
        background_factor=reweighting.cell_factor(SIGNAL, empty=1.0),
    )
    return cells_df.select("*", *factor_cols)


def reweight_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight signal to the background pt-eta spectrum and return each selected electron's cell and weight."""
    return _cell_weights(Tables(spark, data_dir), BACKGROUND)


def reweight_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight background to the signal pt-eta spectrum and return each selected electron's cell and weight."""
    return _cell_weights(Tables(spark, data_dir), SIGNAL)


def reweight_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pt and eta distributions of reweighted signal and background in each region."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    weighted_df = preparation.weighted_electrons(
        tables.electrons, tables.sample_catalog, settings
    )
    axes = {name: settings.inspected[name] for name in settings.reweight_grid}
    return preparation.reweighting_closure(weighted_df, settings.regions, axes)


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and validation sets, and return each written row's group, weight and derived variables."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    corrections = load_step_functions(tables.corrections)
    output_dir = new_scratch_path(spark, "prepared")
    prepared_df = preparation.prepare_datasets(
        tables.electrons, tables.sample_catalog, corrections, settings, output_dir
    )
    return prepared_df.select(
        "row_id", "region", "cls", "split", "weight", *settings.variables
    )


def inspect_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-region histograms of 26 raw and corrected variables for reweighted signal and background."""
    weighted_df = _weighted_with_id_variables(Tables(spark, data_dir))
    return preparation.inspect_distributions(
        weighted_df, standard_settings(), new_scratch_path(spark, "inspection")
    )


def histogram_file_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-file densities of the inspected variables, weighting every input file equally."""
    weighted_df = _weighted_with_id_variables(Tables(spark, data_dir))
    settings = standard_settings()
    groups_df = combinations(spark, region=settings.regions, cls=CLASSES)
    return summed_file_densities(weighted_df, groups_df, FILE_KEY, settings.inspected)


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random train/validation split with exact sizes, stratified by region and class."""
    settings = standard_settings()
    df = _region_assignments(Tables(spark, data_dir))
    return splitting.split_rows(df, settings.train_ratio, settings.split_seed).select(
        *df.columns, "split"
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number rows in record order within each region and class, and assign the last 20% to validation."""
    df = _region_assignments(Tables(spark, data_dir))
    return splitting.split_with_row_numbers(df, standard_settings().train_ratio).select(
        *df.columns, "row_no", "split"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and validation rows in the prepared dataset."""
    return splitting.split_summary(Tables(spark, data_dir).prepared_electrons)


def _classified_electrons(tables: Tables) -> DataFrame:
    return preparation.classified(
        tables.electrons, tables.sample_catalog, standard_settings()
    )


def _region_assignments(tables: Tables) -> DataFrame:
    return assign_regions(
        _classified_electrons(tables), standard_settings().region_predicates
    ).select("row_id", "region", "cls")


def _cell_weights(tables: Tables, target_class: str) -> DataFrame:
    settings = standard_settings().override(reweight_to=target_class)
    weighted_df = preparation.weighted_electrons(
        tables.electrons, tables.sample_catalog, settings
    )
    return weighted_df.select("row_id", "region", "cls", "pt_bin", "eta_bin", "weight")


def _weighted_with_id_variables(tables: Tables) -> DataFrame:
    return preparation.weighted_electrons(
        corrected_electrons(tables), tables.sample_catalog, standard_settings()
    )
