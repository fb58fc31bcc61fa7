"""A genetic algorithm that searches for the thresholds maximising signal / sqrt(background).

Selection, crossover and mutation operate on only a few hundred values. The expensive step is scoring each generation
on all rows, which Spark does for all regions and trials in a single job.
"""

from dataclasses import dataclass

import numpy as np

from cutsmith.operators.blocks import Search
from cutsmith.operators.optimizer import Selection
from cutsmith.operators.scoring import BACKGROUND_FLOOR, RANKING_DECIMALS
from cutsmith.operators.search_space import Efficiencies, SearchSpace

# Genetic operators: individuals per tournament, how far blend crossover may extend beyond the parents, and, for a
# mutated individual, the per-threshold mutation probability and standard deviation as a fraction of the range.
TOURNAMENT_SIZE = 3
BLEND_ALPHA = 0.5
GENE_MUTATION_PROBABILITY = 0.3
MUTATION_WIDTH = 0.05

# Inclusive sampling ranges for hyperparameter tuning.
POP_SIZE_RANGE = (30, 150)
N_GEN_RANGE = (30, 100)
CXPB_RANGE = (0.4, 0.9)
MUTPB_RANGE = (0.1, 0.6)


@dataclass(frozen=True)
class GeneticSettings:
    """Population size, generation count, crossover probability per pair and mutation probability per individual."""

    pop_size: int = 40
    n_gen: int = 50
    cxpb: float = 0.6
    mutpb: float = 0.3


@dataclass(frozen=True, eq=False)
class Population:
    """The final generation of a search, with the (max, mean) figure of merit of every generation."""

    limits: np.ndarray
    eff_s: np.ndarray
    eff_b: np.ndarray
    history: list[tuple[float | None, float | None]]
    aimed: bool = False

    @property
    def fom(self) -> np.ndarray:
        return figure_of_merit(self.eff_s, self.eff_b)

    def nearest(self, target: float) -> int:
        """Return the index of the individual closest to the target signal efficiency.

        Ties are broken by lowest background, then highest figure of merit, then lowest index. If the search had a
        target (``aimed``), only a shortfall counts as distance.
        """
        distance = (
            np.maximum(target - self.eff_s, 0)
            if self.aimed
            else np.abs(self.eff_s - target)
        )
        return int(
            np.lexsort(np.round([-self.fom, self.eff_b, distance], RANKING_DECIMALS))[0]
        )

    def pick(self, target: float) -> Selection:
        """Return the limits and efficiencies of the ``nearest`` individual."""
        idx = self.nearest(target)
        return Selection(
            self.limits[idx], float(self.eff_s[idx]), float(self.eff_b[idx])
        )


def figure_of_merit(eff_s: np.ndarray, eff_b: np.ndarray) -> np.ndarray:
    """Return signal / sqrt(background), or -inf where negative weights make it undefined."""
    radicand = eff_b + BACKGROUND_FLOOR
    return np.divide(
        eff_s,
        np.sqrt(np.abs(radicand)),
        out=np.full_like(eff_s, -np.inf),
        where=radicand > 0,
    )


def evolve(
    space: SearchSpace,
    settings: GeneticSettings,
    seed: int,
    target: float | None = None,
) -> Search:
    """Evolve a uniformly sampled population and return the final ``Population``. Deterministic for given arguments.

    Fitness is the figure of merit. With a ``target``, individuals are ranked by background efficiency instead, and
    those below the target signal efficiency rank last, ordered by shortfall. If the loosest limits outperform the
    entire final generation, they replace its worst individual.
    """

    def compute_fitness(eff_s: np.ndarray, eff_b: np.ndarray) -> np.ndarray:
        if target is None:
            return figure_of_merit(eff_s, eff_b)
        return np.where(eff_s >= target, np.exp(-eff_b), eff_s - target)

    rng = space.random_stream(seed)
    limits = _clip_to_bounds(
        rng.uniform(
            space.tight, space.loose, (settings.pop_size, len(space.variables))
        ),
        space,
    )
    if target is not None:
        limits[0] = space.loose
    efficiencies = yield Efficiencies(space, np.vstack([limits, space.loose]))
    scores = efficiencies[:, :-1]
    baseline_scores = efficiencies[:, -1:]
    history = [_max_and_mean(figure_of_merit(*scores))]

    for generation in range(1, settings.n_gen + 1):
        parents = _tournament_select(compute_fitness(*scores), rng)
        offspring = _clip_to_bounds(
            _mutate(
                _blend_crossover(limits[parents], settings.cxpb, rng),
                space,
                settings.mutpb,
                rng,
            ),
            space,
        )
        if target is not None:
            # Elitism: keep the fittest individual so the search cannot fall below a target it has already reached.
            parents[0] = compute_fitness(*scores).round(RANKING_DECIMALS).argmax()
            offspring[0] = limits[parents[0]]
        changed = (offspring != limits[parents]).any(axis=1)
        limits, scores = offspring, scores[:, parents]
        if changed.any():
            scores[:, changed] = yield Efficiencies(space, limits[changed])
        fitness = compute_fitness(*scores)
        if (
            generation == settings.n_gen
            and fitness.max() < compute_fitness(*baseline_scores)[0]
        ):
            limits[fitness.argmin()], scores[:, fitness.argmin()] = (
                space.loose,
                baseline_scores[:, 0],
            )
        history.append(_max_and_mean(figure_of_merit(*scores)))
    return Population(limits, *scores, history, aimed=target is not None)


def propose_settings(n_trials: int, rng: np.random.Generator) -> list[GeneticSettings]:
    """Sample hyperparameters for each tuning trial uniformly from the allowed ranges."""
    return [
        GeneticSettings(
            pop_size=int(rng.integers(*POP_SIZE_RANGE, endpoint=True)),
            n_gen=int(rng.integers(*N_GEN_RANGE, endpoint=True)),
            cxpb=float(rng.uniform(*CXPB_RANGE)),
            mutpb=float(rng.uniform(*MUTPB_RANGE)),
        )
        for _ in range(n_trials)
    ]


def _tournament_select(fitness: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    candidates = rng.integers(len(fitness), size=(len(fitness), TOURNAMENT_SIZE))
    return candidates[
        np.arange(len(fitness)),
        fitness.round(RANKING_DECIMALS)[candidates].argmax(axis=1),
    ]


def _blend_crossover(
    limits: np.ndarray, probability: float, rng: np.random.Generator
) -> np.ndarray:
    """Apply blend crossover to adjacent pairs, moving their thresholds towards or past each other by equal steps."""
    n_paired = len(limits) // 2 * 2
    diff = limits[1:n_paired:2] - limits[0:n_paired:2]
    step = (
        diff
        * rng.uniform(-BLEND_ALPHA, 1 + BLEND_ALPHA, diff.shape)
        * (rng.random((len(diff), 1)) < probability)
    )
    offspring = limits.copy()
    offspring[0:n_paired:2] += step
    offspring[1:n_paired:2] -= step
    return offspring


def _mutate(
    limits: np.ndarray, space: SearchSpace, probability: float, rng: np.random.Generator
) -> np.ndarray:
    mask = (rng.random((len(limits), 1)) < probability) & (
        rng.random(limits.shape) < GENE_MUTATION_PROBABILITY
    )
    return limits + mask * rng.normal(
        0, MUTATION_WIDTH * (space.loose - space.tight), limits.shape
    )


def _clip_to_bounds(limits: np.ndarray, space: SearchSpace) -> np.ndarray:
    return np.clip(limits, space.tight, space.loose)


def _max_and_mean(fom: np.ndarray) -> tuple[float | None, float | None]:
    finite_fom = fom[np.isfinite(fom)]
    return (
        (float(finite_fom.max()), float(finite_fom.mean()))
        if len(finite_fom)
        else (None, None)
    )
