"""Find the thresholds that minimise background at a target signal efficiency.

Each iteration scans all rows once for a few probes (candidate threshold vectors). For every probe and variable, it
measures the efficiency curve of that variable's threshold with the others held fixed. Every point on these curves is
an exactly scored threshold vector, and the best one that meets the target is kept. The product of the curves also
predicts the effect of changing several thresholds at once, which is used to choose the next probes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from cutsmith.operators.blocks import Columns, Search
from cutsmith.operators.scoring import RANKING_DECIMALS
from cutsmith.operators.search_space import SearchSpace

# Thresholds evaluated per variable and scan: across its useful range, and around its best single cut.
SPREAD_POINTS = 128
ZOOM_POINTS = 32
# Trade-off rates to try: the relative background rejection required per unit of relative signal loss.
LAGRANGE_MULTIPLIERS = np.geomspace(0.05, 500, 80)
# Efficiency floor for predictions, so that an empty tail does not produce an infinite gain.
MIN_EFFICIENCY = 1e-6


@dataclass(frozen=True)
class OptimizerSettings:
    """Probe count and stopping criteria for each target.

    The first ``min_scans`` scans also refine the threshold grid, which may not improve the result immediately. After
    that, the search stops once a scan lowers the background efficiency by at most ``min_gain``.
    """

    min_scans: int = 5
    min_gain: float = 0.0005
    n_probes: int = 6


@dataclass(frozen=True, eq=False)
class Selection:
    """Upper limits in a search space, with their efficiencies on the rows used for the search."""

    limits: np.ndarray
    eff_s: float
    eff_b: float

    @property
    def cost(self) -> tuple[float, float]:
        """Sort key that prefers lower background efficiency, then higher signal efficiency."""
        return round(self.eff_b, RANKING_DECIMALS), -round(self.eff_s, RANKING_DECIMALS)


@dataclass(frozen=True, eq=False)
class EfficiencyCurves:
    """A measurement whose [p, v, k] entry is the efficiency of probe p with variable v's limit at ``grid[v, k]``."""

    space: SearchSpace
    probes: np.ndarray
    grid: np.ndarray

    @property
    def region(self) -> str:
        return self.space.region

    @property
    def shape(self) -> tuple[int, ...]:
        return (len(self.probes), *self.grid.shape)

    def sums(self, columns: Columns, weights: np.ndarray) -> np.ndarray:
        features = self.space.features(columns)
        passes_loosest = (features < self.space.loose[:, None]).all(axis=0)
        passes_tightest = (features < self.grid[:, :1]).all(axis=0)
        needs_binning = passes_loosest & ~passes_tightest
        features, row_weights = (
            features.compress(needs_binning, axis=1),
            weights[needs_binning],
        )

        n_points = self.grid.shape[1]
        bin_indices = [
            np.searchsorted(points, values, side="right")
            for points, values in zip(self.grid, features)
        ]
        histograms = np.empty(self.shape)
        for probe, probe_histograms in zip(self.probes, histograms):
            fails = features >= probe[:, None]
            n_failed = fails.sum(axis=0, dtype=np.int16)
            for fails_cut, bin_idx, histogram in zip(
                fails, bin_indices, probe_histograms
            ):
                histogram[:] = np.bincount(
                    bin_idx, row_weights * (n_failed == fails_cut), n_points
                )[:n_points]
        return weights[passes_tightest].sum() + histograms.cumsum(axis=2)


def minimize_background(
    space: SearchSpace, target: float, settings: OptimizerSettings, seed: int
) -> Search:
    """Search for the best ``Selection`` with ``eff_s >= target``; return the loosest if it also misses the target.

    Every scan probes the loosest limits, so the result is never worse than tightening a single cut.
    """
    rng = space.random_stream(seed)
    grid, probes, best = initial_grid(space), space.loose[None, :], None
    for scan_no in count(1):
        grid = np.sort(np.hstack([grid, probes.T]), axis=1)
        signal, background = yield EfficiencyCurves(space, probes, grid)
        if best is None:
            best = Selection(
                space.loose, float(signal[0, 0, -1]), float(background[0, 0, -1])
            )
            if best.eff_s < target:
                break

        results = list(zip(probes, signal, background))
        candidates = [_best_single_move(grid, *result, target) for result in results]
        ranked = sorted(
            (candidate.cost, probe_idx)
            for probe_idx, candidate in enumerate(candidates)
            if candidate
        )
        top_indices = [probe_idx for _, probe_idx in ranked[:2]] or [0]
        prev_best = best
        best = min(
            best,
            candidates[top_indices[0]] or best,
            key=lambda selection: selection.cost,
        )
        if (
            scan_no >= settings.min_scans
            and not prev_best.cost[0] - best.cost[0] > settings.min_gain
        ):
            break

        proposals = []
        for i in range(settings.n_probes - 2):
            n_free = (
                len(space.variables)
                if i == 0
                else rng.integers(2, max(len(space.variables), 2) + 1)
            )
            free_vars = rng.permutation(len(space.variables))[:n_free]
            proposals.append(
                joint_move(
                    grid, *results[top_indices[i % len(top_indices)]], free_vars, target
                )
            )
        probes = np.array([space.loose, best.limits, *proposals])
        grid = np.array(
            [
                _refine_grid_points(points, curve, target)
                for points, curve in zip(grid, signal[0])
            ]
        )
    return best


def initial_grid(space: SearchSpace) -> np.ndarray:
    """Build a linear grid with log-spaced points at both ends; outliers can widen a range by orders of magnitude."""
    log_spaced = np.geomspace(1e-8, 1, SPREAD_POINTS)
    fractions = np.concatenate(
        [np.linspace(0, 1, SPREAD_POINTS), log_spaced, 1 - log_spaced]
    )
    tight = space.tight[:, None]
    loose = space.loose[:, None]
    return np.clip(tight + fractions * (loose - tight), tight, loose)


def _refine_grid_points(
    points: np.ndarray, signal: np.ndarray, target: float
) -> np.ndarray:
    """Return points evenly spaced in signal efficiency over the range where a single cut meets the target."""
    crossing = np.clip(np.searchsorted(signal, target), 1, len(points) - 1)
    levels = np.linspace(min(target, signal[-1]), signal[-1], SPREAD_POINTS)
    # Round positions to 1/256 of a step so that floating-point error in the sums does not affect the thresholds.
    positions = np.interp(
        levels, signal.round(RANKING_DECIMALS), np.arange(len(points))
    )
    positions = np.append(
        np.rint(positions * 256) / 256, np.linspace(crossing - 1, crossing, ZOOM_POINTS)
    )
    return np.clip(
        np.interp(positions, np.arange(len(points)), points), points[0], points[-1]
    )


def _best_single_move(
    grid: np.ndarray,
    probe: np.ndarray,
    signal: np.ndarray,
    background: np.ndarray,
    target: float,
) -> Selection | None:
    """Return the best point on a probe's curves that meets the target, or None. Ties keep the loosest point."""
    variable_idx, point_idx = np.nonzero(signal >= target)
    if not len(point_idx):
        return None
    eff_s = signal[variable_idx, point_idx]
    eff_b = background[variable_idx, point_idx]
    best_idx = np.lexsort(
        (-point_idx, -eff_s.round(RANKING_DECIMALS), eff_b.round(RANKING_DECIMALS))
    )[0]
    limits = probe.copy()
    limits[variable_idx[best_idx]] = grid[variable_idx[best_idx], point_idx[best_idx]]
    return Selection(limits, float(eff_s[best_idx]), float(eff_b[best_idx]))


def joint_move(
    grid: np.ndarray,
    probe: np.ndarray,
    signal: np.ndarray,
    background: np.ndarray,
    free_vars: np.ndarray,
    target: float,
) -> np.ndarray:
    """Jointly move the limits of ``free_vars`` to their predicted optimum, assuming their effects are independent.

    At the optimum, every cut trades signal for background at the same rate. This picks the lowest such rate (Lagrange
    multiplier) at which the predicted signal efficiency still meets the target.
    """
    log_s = np.log(signal[free_vars] + MIN_EFFICIENCY)
    log_b = np.log(background[free_vars] + MIN_EFFICIENCY)
    gains = (LAGRANGE_MULTIPLIERS[:, None, None] * log_s - log_b).round(
        RANKING_DECIMALS - 2
    )
    best_idx = grid.shape[1] - 1 - gains[:, :, ::-1].argmax(axis=2)

    current_log_s = log_s[0, np.searchsorted(grid[free_vars[0]], probe[free_vars[0]])]
    predicted_log_s = current_log_s + (
        log_s[np.arange(len(free_vars)), best_idx] - current_log_s
    ).sum(axis=1)
    feasible = np.flatnonzero(predicted_log_s >= np.log(target + MIN_EFFICIENCY))
    limits = probe.copy()
    limits[free_vars] = grid[free_vars, best_idx[feasible[0] if len(feasible) else -1]]
    return limits
