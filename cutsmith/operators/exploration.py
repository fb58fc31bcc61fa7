"""Search for the Pareto frontier of signal versus background efficiency, without a fixed target.

The search has two parts that share scans. The first samples each cut individually, finely enough that no single cut
can do much better than a scored threshold vector. The second optimises all cuts jointly, starting from probes spread
along the current frontier.
"""

from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from cutsmith.operators.blocks import Search
from cutsmith.operators.optimizer import EfficiencyCurves, joint_move, initial_grid
from cutsmith.operators.scoring import RANKING_DECIMALS
from cutsmith.operators.search_space import SearchSpace

# Thresholds evaluated per variable and scan: for each probe, and across all gaps in a single-cut curve.
PROBE_POINTS, GAP_POINTS = 192, 2048
# Signal efficiencies over which the frontier's background efficiency is averaged to check for convergence.
_CONVERGENCE_LEVELS = np.linspace(0.01, 1, 100)


@dataclass(frozen=True)
class FrontierSettings:
    """Resolution and stopping criteria for a frontier search.

    Each scan probes ``n_levels`` signal efficiencies. After ``min_scans``, the search stops once a scan lowers the mean
    background efficiency by at most ``min_gain``. Regardless of convergence, no single cut beats the frontier's
    background efficiency at the same signal efficiency by more than ``lone_cut_gap``.
    """

    n_levels: int = 8
    min_scans: int = 8
    min_gain: float = 0.0002
    lone_cut_gap: float = 0.008


@dataclass(frozen=True, eq=False)
class ScoredCuts:
    """Vectors of upper limits, one per row, with their signal and background efficiencies."""

    limits: np.ndarray
    eff_s: np.ndarray
    eff_b: np.ndarray

    @classmethod
    def on_curves(
        cls, curves: EfficiencyCurves, signal: np.ndarray, background: np.ndarray
    ) -> Self:
        """Return the Pareto-optimal points on the measured curves."""
        pareto_idx = _pareto_indices(signal.ravel(), background.ravel())
        probe_idx, variable_idx, point_idx = np.unravel_index(pareto_idx, curves.shape)
        limits = curves.probes[probe_idx]
        limits[np.arange(len(pareto_idx)), variable_idx] = curves.grid[
            variable_idx, point_idx
        ]
        return cls(limits, signal.ravel()[pareto_idx], background.ravel()[pareto_idx])

    @classmethod
    def best_of(cls, results: list[Self]) -> Self:
        """Merge several results into one Pareto frontier, sorted by ascending signal efficiency."""
        limits, eff_s, eff_b = map(
            np.concatenate,
            zip(*((cuts.limits, cuts.eff_s, cuts.eff_b) for cuts in results)),
        )
        pareto_idx = _pareto_indices(eff_s, eff_b)
        return cls(limits[pareto_idx], eff_s[pareto_idx], eff_b[pareto_idx])

    def reaching(self, levels: np.ndarray) -> np.ndarray:
        """Return the index of the first vector that reaches each signal efficiency, or the last index if none does."""
        return np.searchsorted(self.eff_s.round(RANKING_DECIMALS), levels).clip(
            max=len(self.eff_s) - 1
        )


def scan_single_cuts(space: SearchSpace, settings: FrontierSettings) -> Search:
    """Score the loosest vector, tighten one limit at a time, and return the ``ScoredCuts`` of each scan.

    The interval between adjacent limits is subdivided if their background efficiencies differ by more than
    ``lone_cut_gap``, unless they have the same signal efficiency or are consecutive floating-point values.
    """
    results, sampled_curves = [], [np.empty((0, 3))] * len(space.variables)
    pending = [
        np.unique([*points, loose])
        for points, loose in zip(initial_grid(space), space.loose)
    ]
    while n_points := max(map(len, pending)):
        grid = np.array(
            [
                np.append(row, [loose] * (n_points - len(row)))
                for row, loose in zip(pending, space.loose)
            ]
        )
        curves = EfficiencyCurves(space, space.loose[None, :], grid)
        signal, background = yield curves
        results.append(ScoredCuts.on_curves(curves, signal, background))
        measured = np.stack(
            [
                grid,
                signal[0].round(RANKING_DECIMALS),
                background[0].round(RANKING_DECIMALS),
            ],
            axis=2,
        )
        sampled_curves = [
            np.unique(np.vstack(parts), axis=0)
            for parts in zip(sampled_curves, measured)
        ]
        pending = [
            _subdivide_gaps(*curve.T, settings.lone_cut_gap) for curve in sampled_curves
        ]
    return results


def optimise_cuts_jointly(
    space: SearchSpace, settings: FrontierSettings, seed: int
) -> Search:
    """Improve the frontier at all signal efficiencies at once and return the ``ScoredCuts`` of each scan.

    Each scan samples a few new efficiency levels and probes the current best vector at each. It also probes the joint
    moves predicted from the curves of the previous scan's best vectors.
    """
    rng = space.random_stream(seed)
    results = []
    area = np.inf
    points = initial_grid(space)
    best_limits = np.tile(space.loose, (settings.n_levels, 1))
    proposals = []
    for scan_no in count(1):
        probes, inverse = np.unique(
            [space.loose, *best_limits, *proposals], axis=0, return_inverse=True
        )
        curves = EfficiencyCurves(
            space, probes, np.sort(np.hstack([points, probes.T]), axis=1)
        )
        signal, background = yield curves
        results.append(ScoredCuts.on_curves(curves, signal, background))
        frontier = ScoredCuts.best_of(results)
        prev_area = area
        area = (
            frontier.eff_b[frontier.reaching(_CONVERGENCE_LEVELS)]
            .mean()
            .round(RANKING_DECIMALS)
        )
        if scan_no >= settings.min_scans and prev_area - area <= settings.min_gain:
            return results

        # Sample more densely near the maximum signal efficiency, where the background changes fastest.
        losses = (
            (np.arange(settings.n_levels) + rng.random(settings.n_levels))
            / settings.n_levels
        ) ** 2
        levels, free_vars = frontier.eff_s[-1].round(RANKING_DECIMALS) * (
            1 - losses
        ), np.arange(len(space.variables))
        proposals = [
            joint_move(
                curves.grid, probes[idx], signal[idx], background[idx], free_vars, level
            )
            for idx, level in zip(inverse[1:], levels)
        ]
        best_limits, offset = frontier.limits[frontier.reaching(levels)], rng.random()
        points = np.array(
            [
                _sample_limits(*curve, offset)
                for curve in zip(curves.grid, signal[inverse[0]])
            ]
        )


def _pareto_indices(eff_s: np.ndarray, eff_b: np.ndarray) -> np.ndarray:
    """Return Pareto-optimal indices by ascending signal efficiency. Ties keep the last, the loosest on a curve."""
    signal = eff_s.round(RANKING_DECIMALS)
    background = eff_b.round(RANKING_DECIMALS)
    order = np.lexsort((-np.arange(len(signal)), background, -signal))
    running_min = np.minimum.accumulate(background[order])
    return order[np.diff(running_min, prepend=np.inf) < 0][::-1]


def _subdivide_gaps(
    limits: np.ndarray, signal: np.ndarray, background: np.ndarray, max_gap: float
) -> np.ndarray:
    """Return new limits in a curve's gaps. Evenly spaced bit patterns close any gap in a few scans, even near 0."""
    ordinals = np.sign(limits).astype(np.int64) * np.abs(limits).view(np.int64)
    gaps = np.flatnonzero(
        (np.diff(background) > max_gap)
        & (np.diff(signal) > 0)
        & (ordinals[:-1] + 1 < ordinals[1:])
    )
    n_parts = max(GAP_POINTS // max(len(gaps), 1), 2)
    bounds = zip(ordinals[gaps].tolist(), ordinals[gaps + 1].tolist())
    new_ordinals = np.unique(
        [
            low + (high - low) * i // n_parts
            for low, high in bounds
            for i in range(1, n_parts)
        ]
    )
    return np.sign(new_ordinals) * np.abs(new_ordinals).astype(np.int64).view(
        np.float64
    )


def _sample_limits(points: np.ndarray, signal: np.ndarray, offset: float) -> np.ndarray:
    """Sample limits by single-cut signal loss, most densely where the loss is small, and include both endpoints."""
    losses = ((np.arange(PROBE_POINTS) + offset) / PROBE_POINTS) ** 3
    eff_s = signal.round(RANKING_DECIMALS)
    # Round positions to 1/256 of a step so that floating-point error in the sums does not affect the thresholds.
    positions = (
        np.rint(
            np.interp(eff_s[-1] * (1 - losses), eff_s, np.arange(len(points))) * 256
        )
        / 256
    )
    return np.interp(
        [0, *positions, len(points) - 1], np.arange(len(points)), points
    ).clip(points[0], points[-1])
