"""Train working points for all regions and variable sets together, so that the searches share each scan."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple
from itertools import product
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import is_in
from cutsmith.operators.blocks import Search, TrainingBlocks
from cutsmith.operators.columns import clip_negatives, with_columns, with_default_weight
from cutsmith.operators.genetic import GeneticSettings, evolve, propose_settings
from cutsmith.operators.optimizer import Selection, minimize_background
from cutsmith.operators.rank_index import RankIndex
from cutsmith.operators.search_space import Efficiencies, SearchSpace, search_spaces
from cutsmith.operators.splitting import capped_sample, inner_split
from cutsmith.operators.thresholds import name_targets
from cutsmith.operators.working_points import OPEN_BOUND
from cutsmith.runtime import literal_table
from cutsmith.settings import Settings
from cutsmith.sources import files, wp_files

log = logging.getLogger(__name__)

_GENETIC_COLUMNS = "pop_size int, n_gen int, cxpb double, mutpb double"

# For one target, returns each search space's best selection and any extra metadata to store in its working-point file.
SearchStrategy = Callable[
    [TrainingBlocks, Sequence[SearchSpace], float],
    list[tuple[Selection, dict[str, Any]]],
]


class Trial(NamedTuple):
    """One tuning trial: its hyperparameters and the individual selected by the search."""

    settings: GeneticSettings
    pick: Selection


def train_working_points(
    prepared: DataFrame, cut_variables: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Train nested working points that minimize background efficiency at each of ``settings.targets``.

    Each point is checkpointed to ``<folder>/<tag>/<region>.json`` as soon as it is found, and a later run on the same
    folder resumes from those files. Returns one row per region, tag, working point and variable.
    """

    def optimize_cuts(
        blocks: TrainingBlocks, spaces: Sequence[SearchSpace], target: float
    ) -> list:
        optimizer_settings = settings.optimizer
        seed = settings.search_seed
        selections = blocks.run(
            {
                space: minimize_background(space, target, optimizer_settings, seed)
                for space in spaces
            }
        )
        return [(selection, {}) for selection in selections.values()]

    train, spaces = train_rows_and_spaces(prepared, cut_variables, settings)
    blocks = training_blocks(optimizer_rows(train, spaces, settings), spaces)
    return _train_nested(
        blocks,
        prepared,
        spaces,
        settings.targets,
        settings.search_seed,
        optimize_cuts,
        folder,
    ).drop("tuned")


def train_genetic_working_points(
    prepared: DataFrame, cut_variables: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Like ``train_working_points``, but use a genetic search tuned for each of ``settings.genetic_targets``.

    After tuning, a final search with the best trial's hyperparameters produces the working point. The "merit" objective
    optimizes the figure of merit and may miss the target; the "target" objective meets the target whenever possible.
    """

    def tune_and_search(
        blocks: TrainingBlocks, spaces: Sequence[SearchSpace], target: float
    ) -> list:
        trials_by_space = _run_trials(blocks, spaces, target, settings)
        best_settings = {
            space: trials[_best_trial_index(trials)].settings
            for space, trials in trials_by_space.items()
        }
        populations = blocks.run(
            {
                space: _evolve(space, tuned, settings, target)
                for space, tuned in best_settings.items()
            }
        )
        return [
            (populations[space].pick(target), {"search_settings": asdict(tuned)})
            for space, tuned in best_settings.items()
        ]

    train, spaces = train_rows_and_spaces(prepared, cut_variables, settings)
    blocks = _genetic_blocks(train, spaces)
    trained = _train_nested(
        blocks,
        prepared,
        spaces,
        settings.genetic_targets,
        settings.search_seed,
        tune_and_search,
        folder,
    )
    return trained.select("*", "tuned.*").drop("tuned")


def trade_off_curves(
    prepared: DataFrame, cut_variables: DataFrame, settings: Settings
) -> DataFrame:
    """Find the thresholds that minimize background at each of ``settings.targets``, independently and without nesting.

    A target reuses the cuts of a higher target if they pass less background, so ``eff_b`` is non-decreasing.
    """
    train, spaces = train_rows_and_spaces(prepared, cut_variables, settings)
    searches = {
        (space, target): minimize_background(
            space, target, settings.optimizer, settings.search_seed
        )
        for space in spaces
        for target in settings.targets
    }
    with training_blocks(optimizer_rows(train, spaces, settings), spaces) as blocks:
        selections = blocks.run(searches)
    rows = []
    for space, target in searches:
        candidates = [
            selections[space, other]
            for other in sorted(settings.targets)
            if other >= target
        ]
        best = min(candidates, key=lambda selection: selection.eff_b)
        metrics = (best.eff_s, best.eff_b, best.eff_s >= target)
        rows += [
            (space.region, space.tag, target, *cut, *metrics)
            for cut in space.thresholds(best.limits).items()
        ]
    columns = "target double, variable string, threshold double, eff_s double, eff_b double, reached boolean"
    return literal_table(
        prepared.sparkSession, rows, f"region string, tag string, {columns}"
    )


def genetic_search(
    prepared: DataFrame,
    cut_variables: DataFrame,
    settings: Settings,
    target: float,
    folder: str,
) -> DataFrame:
    """Return the final generation of a search per region and tag; ``picked`` flags the member nearest the target.

    Writes the maximum and mean figure of merit of each generation to ``<folder>/history.csv``.
    """
    train, spaces = train_rows_and_spaces(prepared, cut_variables, settings)
    with _genetic_blocks(train, spaces) as blocks:
        populations = blocks.run(
            {
                space: _evolve(space, settings.genetic, settings, target)
                for space in spaces
            }
        )
    rows = []
    history = [("region", "tag", "generation", "max_fom", "mean_fom")]
    for space, pop in populations.items():
        history += [
            (space.region, space.tag, generation, *fom_stats)
            for generation, fom_stats in enumerate(pop.history)
        ]
        selected_index = pop.nearest(target)
        for member, (limits, eff_s, eff_b, fom) in enumerate(
            zip(pop.limits, pop.eff_s, pop.eff_b, pop.fom)
        ):
            metrics = (
                eff_s,
                eff_b,
                fom if np.isfinite(fom) else None,
                member == selected_index,
            )
            rows += [
                (space.region, space.tag, member, *cut, *metrics)
                for cut in space.thresholds(limits).items()
            ]
    files.write_csv(prepared.sparkSession, f"{folder}/history.csv", history)
    columns = "member int, variable string, threshold double, eff_s double, eff_b double, fom double, picked boolean"
    return literal_table(
        prepared.sparkSession, rows, f"region string, tag string, {columns}"
    )


def tune_genetic_search(
    prepared: DataFrame, cut_variables: DataFrame, settings: Settings, target: float
) -> DataFrame:
    """Run ``settings.n_trials`` hyperparameter trials; ``best`` flags the one with the highest background rejection."""
    train, spaces = train_rows_and_spaces(prepared, cut_variables, settings)
    with _genetic_blocks(train, spaces) as blocks:
        trials_by_space = _run_trials(blocks, spaces, target, settings)
    rows = [
        (space.region, space.tag, trial_no, variable, *astuple(params), threshold)
        + (selection.eff_s, 1 - selection.eff_b, trial_no == _best_trial_index(trials))
        for space, trials in trials_by_space.items()
        for trial_no, (params, selection) in enumerate(trials)
        for variable, threshold in space.thresholds(selection.limits).items()
    ]
    columns = f"variable string, {_GENETIC_COLUMNS}, threshold double, eff_s double, rejection double, best boolean"
    return literal_table(
        prepared.sparkSession, rows, f"region string, tag string, trial int, {columns}"
    )


def train_rows_with_roles(prepared: DataFrame, settings: Settings) -> DataFrame:
    """Return the train split, or its capped sample, with ``role`` set to 'fit' for search rows and 'test' otherwise."""
    train = with_default_weight(prepared.filter("split = 'train'"))
    if settings.training_caps:
        fit_ratio = (
            settings.inner_ratio if settings.inner_test else settings.train_ratio
        )
        return capped_sample(
            train, settings.training_caps, fit_ratio, settings.search_seed
        )
    if settings.inner_test:
        return inner_split(train, settings.inner_ratio, settings.search_seed)
    return with_columns(train, role="'fit'")


def train_rows_and_spaces(
    prepared: DataFrame, cut_variables: DataFrame, settings: Settings
) -> tuple[DataFrame, list[SearchSpace]]:
    """Return the 'fit' rows and the search spaces, whose bounds are computed from the full train split."""
    if settings.tags:
        cut_variables = cut_variables.filter(is_in("tag", settings.tags))
    floor = 0.0 if settings.non_negative else None
    spaces = search_spaces(
        prepared.filter("split = 'train'"), cut_variables, settings.regions, floor
    )
    return train_rows_with_roles(prepared, settings).filter("role = 'fit'"), spaces


def training_blocks(rows: DataFrame, spaces: Sequence[SearchSpace]) -> TrainingBlocks:
    """Build training blocks for the regions and variables of the given search spaces."""
    return TrainingBlocks(
        rows, sorted({space.region for space in spaces}), _variables(spaces)
    )


def optimizer_rows(
    train: DataFrame, spaces: Sequence[SearchSpace], settings: Settings
) -> DataFrame:
    """Clip negative weights to 0, and likewise the cut variables if ``settings.non_negative`` is set.

    Weights are always clipped because the optimizer assumes that loosening a cut never reduces the passing weight.
    """
    return clip_negatives(
        train, ["weight", *(_variables(spaces) if settings.non_negative else ())]
    )


def _genetic_blocks(rows: DataFrame, spaces: Sequence[SearchSpace]) -> TrainingBlocks:
    """Build a rank index, or plain training blocks if there are fewer partitions than the default parallelism.

    The index adds some planning overhead to every job, which is not worthwhile for small inputs.
    """
    if rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism:
        return training_blocks(rows, spaces)
    return RankIndex(
        rows, sorted({space.region for space in spaces}), _variables(spaces)
    )


def _variables(spaces: Sequence[SearchSpace]) -> list[str]:
    return sorted({name for space in spaces for name in space.variables})


def _evolve(
    space: SearchSpace, genetic: GeneticSettings, settings: Settings, target: float
) -> Search:
    return evolve(
        space,
        genetic,
        settings.search_seed,
        target if settings.genetic_objective == "target" else None,
    )


def _run_trials(
    blocks: TrainingBlocks,
    spaces: Sequence[SearchSpace],
    target: float,
    settings: Settings,
) -> dict[SearchSpace, list[Trial]]:
    candidates = propose_settings(
        settings.n_trials,
        np.random.default_rng([settings.search_seed, round(1e6 * target)]),
    )
    populations = blocks.run(
        {
            trial: _evolve(*trial, settings, target)
            for trial in product(spaces, candidates)
        }
    )
    return {
        space: [
            Trial(params, populations[space, params].pick(target))
            for params in candidates
        ]
        for space in spaces
    }


def _best_trial_index(trials: Sequence[Trial]) -> int:
    return int(np.argmin([trial.pick.cost[0] for trial in trials]))


def _train_nested(
    train_blocks: TrainingBlocks,
    prepared: DataFrame,
    spaces: Sequence[SearchSpace],
    targets: Sequence[float],
    seed: int,
    search_strategy: SearchStrategy,
    folder: str,
) -> DataFrame:
    """Train targets from loosest to tightest, using each result as the loose bound of the next search."""
    spark = prepared.sparkSession
    states = [_NestedSearchState(spark, folder, space, seed) for space in spaces]
    run_no = 1 + max(
        (entry["run"] for state in states for entry in state.entries.values()),
        default=0,
    )
    valid = with_default_weight(prepared.filter("split = 'valid'"))

    with train_blocks, training_blocks(valid, spaces) as valid_blocks:
        for name, target in name_targets(targets).items():
            pending = [state for state in states if name not in state.entries]
            results = search_strategy(
                train_blocks, [state.space for state in pending], target
            )
            requests = [
                Efficiencies(state.space, best.limits[None, :])
                for state, (best, _) in zip(pending, results)
            ]
            for state, (best, metadata), validation_effs in zip(
                pending, results, valid_blocks.measure(requests)
            ):
                state.store(
                    name, target, best, validation_effs[:, 0], run=run_no, **metadata
                )
            for state in states:
                state.descend(name)

    output_fields = (
        "train_eff_s",
        "train_eff_b",
        "eff_val",
        "rej_val",
        "reached",
        "run",
        "search_settings",
    )
    rows = [
        (
            state.space.region,
            state.space.tag,
            name,
            *cut,
            *map(entry.get, output_fields),
        )
        for state in states
        for name, entry in state.read().items()
        for cut in entry["cuts"].items()
    ]
    schema = f"""region string, tag string, wp string, variable string, threshold double,
        train_eff_s double, train_eff_b double, eff_val double, rej_val double, reached boolean,
        written_by_run int, tuned struct<{_GENETIC_COLUMNS}>"""
    return literal_table(spark, rows, schema)


class _NestedSearchState:
    """Tracks the working-point file of one region and tag, and the remaining search ``space`` for its next point."""

    def __init__(
        self, spark: SparkSession, folder: str, space: SearchSpace, seed: int
    ) -> None:
        self._spark = spark
        self._path = wp_files.file_path(folder, space.tag, space.region)
        self._seed = seed
        self.space = space
        self.entries = self.read()

    def read(self) -> dict[str, Mapping[str, Any]]:
        """Read the stored entries, or return an empty dict if the file does not exist."""
        return (
            json.loads(files.read_text(self._spark, self._path))
            if files.exists(self._spark, self._path)
            else {}
        )

    def store(
        self,
        name: str,
        target: float,
        best: Selection,
        validation_effs: np.ndarray,
        **metadata: Any,
    ) -> None:
        """Add a working point to the file, leaving each cut window open on its unconstrained side."""
        if best.eff_s < target:
            log.warning(
                "%s in %s misses its target: it keeps %.1f%% of the signal",
                name,
                self._path,
                100 * best.eff_s,
            )
        cuts = self.space.thresholds(best.limits)
        windows = {
            variable: [-OPEN_BOUND, threshold] if sign > 0 else [threshold, OPEN_BOUND]
            for (variable, threshold), sign in zip(cuts.items(), self.space.signs)
        }
        self.entries[name] = {
            wp_files.TARGET_KEY: target,
            "window_cuts": windows,
            "cuts": cuts,
            "train_eff_s": best.eff_s,
            "train_eff_b": best.eff_b,
            "eff_val": float(validation_effs[0]),
            "rej_val": float(1 - validation_effs[1]),
            "reached": best.eff_s >= target,
            "bounds_used": self.space.bounds(),
            "seed": self._seed,
            **metadata,
        }
        files.write_text(
            self._spark, self._path, json.dumps(self.entries, indent=2, allow_nan=False)
        )

    def descend(self, name: str) -> None:
        """Restrict the search space to a stored working point, which must have the same search bounds and seed."""
        entry = self.entries[name]
        if (entry["bounds_used"], entry["seed"]) != (self.space.bounds(), self._seed):
            raise ValueError(
                f"{name} in {self._path} was trained on other data or settings; use a new folder"
            )
        self.space = self.space.within(self.space.limits(entry["cuts"]))
