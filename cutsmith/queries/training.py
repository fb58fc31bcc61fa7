"""Queries for threshold training on the train split: input preparation, candidate scoring and cut optimization."""

from pyspark.sql import DataFrame, SparkSession

from cutsmith.operators import scoring, search_space, splitting
from cutsmith.operators.columns import clip_negatives, with_default_weight
from cutsmith.operators.selection import CLASSES
from cutsmith.operators.skyline import skyline
from cutsmith.operators.thresholds import name_targets
from cutsmith.plans import training
from cutsmith.plans.preparation import weighted_electrons
from cutsmith.plans.training_report import compare_claims
from cutsmith.queries.calibration import corrected_electrons
from cutsmith.runtime import collect_bounded, materialize, new_scratch_path
from cutsmith.settings import standard_settings
from cutsmith.sources import wp_files
from cutsmith.sources.tables import Tables

# Maximum rows per region and class in a training sample.
SAMPLE_CAPS = dict.fromkeys(CLASSES, 100_000)
# Cut variables for the standard electron ID with isolation.
ISO_VARIABLES = (
    "hovere_calibrated",
    "relecalisowithea",
    "reltrackiso",
    "relhcalisowithea",
    "sigmaietaieta",
    "abs_detain",
    "abs_dphiin",
    "abs_ooemoop",
)

_CANDIDATE = ("candidate_id", "region", "tag")
_PERFORMANCE = ("train_eff_s", "train_eff_b", "eff_val", "rej_val")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows as the optimizer sees them: cut variables and weight with negative values raised to 0."""
    train_df = _get_training_rows(Tables(spark, data_dir))
    value_cols = ("weight", *ISO_VARIABLES)
    clipped_df = clip_negatives(
        train_df.filter(train_df["region"].isin(*standard_settings().regions)),
        value_cols,
    )
    return clipped_df.select("row_id", "region", "cls", *value_cols, "n_raised")


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a capped random sample per region and class, and split it into a fit set and an inner test set."""
    train_df = _get_training_rows(Tables(spark, data_dir))
    settings = standard_settings()
    sampled_df = splitting.capped_sample(
        train_df, SAMPLE_CAPS, settings.train_ratio, settings.search_seed
    )
    return sampled_df.select("row_id", "region", "cls", "role", "n_drawn")


def cut_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cut variable's search range from the exact tail quantiles of the training signal."""
    tables = Tables(spark, data_dir)
    return search_space.cut_bounds(_get_training_rows(tables), tables.cut_variables)


def cut_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search ranges in one scan, using approximate quantiles with at most 0.01% rank error."""
    tables = Tables(spark, data_dir)
    return search_space.cut_bounds(
        _get_training_rows(tables), tables.cut_variables, rank_error=0.0001
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass counts, efficiencies and figure of merit per candidate threshold vector on all training rows."""
    scores_df = _score_training_candidates(Tables(spark, data_dir))
    return scores_df.select(
        *_CANDIDATE, "n_signal_passed", "n_background_passed", "eff_s", "eff_b", "fom"
    )


def score_candidates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's efficiencies from a capped sample, so scoring cost stays bounded as the data grows."""
    tables = Tables(spark, data_dir)
    sampled_df = splitting.cap_rows(
        _get_training_rows(tables), SAMPLE_CAPS, standard_settings().search_seed
    )
    scores_df = scoring.score_candidates(sampled_df, tables.cut_candidates)
    return scores_df.select(
        *_CANDIDATE, "n_signal_used", "n_background_used", "eff_s", "eff_b"
    )


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate closest to each target signal efficiency."""
    return scoring.best_candidates(
        _score_training_candidates(Tables(spark, data_dir)),
        name_targets(standard_settings().targets),
    )


def efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the lowest background efficiency in each 1% signal efficiency bin."""
    return scoring.efficiency_frontier(
        _score_training_candidates(Tables(spark, data_dir))
    )


def unbeaten_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal candidates by signal and background efficiency, keeping the first on ties."""
    scores_df = _score_training_candidates(Tables(spark, data_dir)).select(
        *_CANDIDATE, "eff_s", "eff_b"
    )
    return skyline(materialize(scores_df), ["region", "tag"], "candidate_id")


def single_cut_at_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each variable's tightest single cut per target, to show which variables reject the most background."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    train_df = _get_training_rows(tables)
    clipped_df = clip_negatives(
        train_df, [name for name, data_type in train_df.dtypes if data_type == "double"]
    )
    return search_space.single_cuts(
        clipped_df,
        tables.cut_variables,
        settings.regions,
        name_targets(settings.targets),
    )


def optimize_at_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calorimeter variables' trade-off curve: minimum background at 50%, 55%, ... 95% signal efficiency."""
    tables = Tables(spark, data_dir)
    settings = standard_settings().override(
        tags=["calo"], targets=[percent / 100 for percent in range(50, 100, 5)]
    )
    return training.trade_off_curves(
        tables.prepared_electrons, tables.cut_variables, settings
    ).selectExpr(
        "region",
        "int(round(100 * target)) AS target_percent",
        "variable",
        "threshold",
        "eff_s",
        "eff_b",
        "reached",
    )


def train_working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train nested working points that minimize background at four signal efficiencies, per region and variable set."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    output_dir = new_scratch_path(spark, "training")
    trained_df = training.train_working_points(
        tables.prepared_electrons, tables.cut_variables, settings, output_dir
    )
    return trained_df.drop("written_by_run")


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ``no_iso`` variable set in two runs: stop after two targets, then resume from the saved files."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "training")
    settings = standard_settings().override(tags=["no_iso"])
    first_run_settings = settings.override(targets=settings.targets[:2])
    training.train_working_points(
        tables.prepared_electrons, tables.cut_variables, first_run_settings, output_dir
    )
    trained_df = training.train_working_points(
        tables.prepared_electrons, tables.cut_variables, settings, output_dir
    )
    return trained_df.select(
        "region", "wp", "variable", "written_by_run", "threshold", "eff_val", "rej_val"
    )


def genetic_cut_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a genetic search for cuts that maximize S/sqrt(B), and flag the individual nearest 90% signal efficiency."""
    tables = Tables(spark, data_dir)
    settings = standard_settings().override(tags=["iso"])
    output_dir = new_scratch_path(spark, "evolution")
    return training.genetic_search(
        tables.prepared_electrons, tables.cut_variables, settings, 0.9, output_dir
    ).drop("tag")


def tune_cut_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the genetic search over five trials, and flag the best background rejection near 90% signal efficiency."""
    tables = Tables(spark, data_dir)
    settings = standard_settings().override(tags=["iso"], n_trials=5)
    return training.tune_genetic_search(
        tables.prepared_electrons, tables.cut_variables, settings, 0.9
    ).drop("tag")


def train_working_points_genetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train nested working points with the genetic search, tuning its hyperparameters for each target."""
    return _train_genetic_points(Tables(spark, data_dir), "merit")


def train_genetic_on_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train working points with the genetic search, minimizing background subject to each target signal efficiency."""
    return _train_genetic_points(Tables(spark, data_dir), "target")


def check_claimed_efficiencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish working points, then check their reported efficiencies against a newly prepared campaign."""
    tables = Tables(spark, data_dir)
    settings = standard_settings()
    output_dir = new_scratch_path(spark, "training")
    trained_df = training.train_working_points(
        tables.prepared_electrons, tables.cut_variables, settings, output_dir
    )
    file_keys = collect_bounded(
        trained_df.select("tag", "region").distinct(), "working-point files"
    )
    published = wp_files.read_files(
        spark, {tuple(key): wp_files.file_path(output_dir, *key) for key in file_keys}
    )
    campaign_df = weighted_electrons(
        corrected_electrons(tables), tables.sample_catalog, settings
    )
    return compare_claims(
        campaign_df, published, new_scratch_path(spark, "claims")
    ).withColumnRenamed("source", "tag")


def _train_genetic_points(tables: Tables, objective: str) -> DataFrame:
    settings = standard_settings().override(tags=["iso"], genetic_objective=objective)
    output_dir = new_scratch_path(tables.spark, "training")
    trained_df = training.train_genetic_working_points(
        tables.prepared_electrons, tables.cut_variables, settings, output_dir
    )
    return trained_df.select(
        "region",
        "wp",
        "variable",
        "threshold",
        "pop_size",
        "n_gen",
        "cxpb",
        "mutpb",
        *_PERFORMANCE,
    )


def _get_training_rows(tables: Tables) -> DataFrame:
    return with_default_weight(tables.prepared_electrons.filter("split = 'train'"))


def _score_training_candidates(tables: Tables) -> DataFrame:
    return scoring.score_candidates(_get_training_rows(tables), tables.cut_candidates)
