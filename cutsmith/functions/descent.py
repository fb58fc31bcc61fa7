"""One non-linear least-squares iteration as a SQL expression, so the fit state can be stored in a table.

Uses Levenberg-Marquardt with variable projection (Golub and Pereyra, 1973): the linear parameters are re-solved before
a step in the non-linear ones is accepted or rejected. A fit of ``A1 * pow(x, A2)`` therefore follows the minimum sum
of squares for each exponent, avoiding slow convergence along the curved valley formed by its two parameters.
"""

import re
from dataclasses import dataclass
from itertools import combinations_with_replacement

from cutsmith.functions.numeric import NAN, is_finite, safe_divide
from cutsmith.functions.sql import array, let

# A fit has converged once the next step's relative change to the fitted values is below STEP_TOLERANCE,
# or below STALL_TOLERANCE if rounding error prevents that step from improving the fit.
STEP_TOLERANCE, STALL_TOLERANCE = 1e-9, 1e-7
# Relative differences below this tolerance are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
# Step size for central differences, relative to the parameter's magnitude.
FINITE_DIFFERENCE_STEP = 1e-5
# A parameter is held fixed if its pivot (the fraction of its effect that is independent of the others) is below this.
MIN_PIVOT = 1e-13
# Pivot assumed for such a parameter, to distinguish a redundant parameter from a diverging one.
_ASSUMED_PIVOT = 1e-6
# A fit is abandoned once its steps have been damped by this factor without improvement.
_MAX_DAMPING = 1e12

# Evaluation at a parameter vector: the normal equations scaled to a unit diagonal, the factors (`units`) that convert
# their solution to parameter changes, the predicted `sse` reduction of a full step, and the fitted values' magnitude.
_POSITION_SCHEMA = """struct<parameters: array<double>, system: array<array<double>>, units: array<double>,
    sse: double, gain: double, size: double>"""
_STATE_SCHEMA = f"""struct<trial: array<double>, widths: array<double>, may_project: boolean, best: {_POSITION_SCHEMA},
    damping: double, overreach: double, n_steps: int, converged: boolean, finished: boolean>"""


@dataclass(frozen=True)
class LevenbergMarquardt:
    """SQL builder for a model fit. Reads the state from the ``fit`` column and a data point (x, y) from ``point``.

    ``linear`` holds the indices of parameters that appear linear. It guides the search but not the convergence test.
    """

    expression: str
    parameters: tuple[str, ...]
    linear: tuple[int, ...]
    max_steps: int

    def start(self) -> str:
        """Return the initial fit state, with all parameters set to 1."""
        ones, step_sizes = (
            f"array_repeat({value}D, {len(self.parameters)})"
            for value in (1, FINITE_DIFFERENCE_STEP)
        )
        return f"CAST(struct({ones}, {step_sizes}, true, NULL, 0D, 1D, 0, false, false) AS {_STATE_SCHEMA})"

    def terms(self) -> list[str]:
        """Return one point's central difference for each trial parameter, followed by its residual.

        Undefined model values yield NaN so that they invalidate the trial; a sum would silently skip nulls.
        """
        differences = (
            f"({self._value(i, '+')} - {self._value(i, '-')}) / 2"
            for i in range(len(self.parameters))
        )
        return [
            f"coalesce(double({term}), {NAN})"
            for term in (*differences, f"point.y - {self._value()}")
        ]

    def pairs(self) -> list[tuple[int, int]]:
        """Return the index pairs of ``terms`` whose products must be summed over each group's points."""
        return list(combinations_with_replacement(range(len(self.parameters) + 1), 2))

    def advance(self, sums: str) -> str:
        """Return the next fit state, given the summed products of ``pairs`` at the trial parameters."""
        k = len(self.parameters)
        wins_tiebreak = f"now.sse <= fit.best.sse * (1 + {ROUNDING_TOLERANCE}) AND now.gain < fit.best.gain"
        is_better = f"now IS NOT NULL AND (fit.best IS NULL OR now.sse < fit.best.sse * (1 - {ROUNDING_TOLERANCE}) OR {wins_tiebreak})"
        state = self._judged()
        if 0 < len(self.linear) < k:
            # Skip the projection near the minimum, where the step leaves the linear parameters almost optimal.
            should_project = f"now IS NOT NULL AND (NOT better OR -projected[{k}][{k}] > 1e-6 * now.size * now.size)"
            carried_fields = "fit.best, fit.damping, fit.overreach, fit.n_steps + 1"
            projected_state = _cast_state(
                f"struct(trial, {_difference_step_sizes('now')}, false, {carried_fields}, false, fit.n_steps + 1 >= {self.max_steps})",
                trial=_apply_step("now", _step("now", "projected", k)),
            )
            projected = self._solved("now.system", "0D", only_linear=True)
            state = let(
                f"IF(fit.may_project AND {should_project}, {projected_state}, {state})",
                projected=projected,
            )
        return let(state, now=self._position(sums), better=is_better)

    def errors(self, n_points: str) -> str:
        """Return the standard errors, or null if the normal equations are singular or no degrees of freedom remain."""
        k = len(self.parameters)
        variance = f"IF(sqrt(fit.best.sse) > {ROUNDING_TOLERANCE} * fit.best.size, fit.best.sse / ({n_points} - {k}), 0D)"
        is_full_rank = " AND ".join(_is_solved("inverse", i) for i in range(k))
        errors = array(
            f"sqrt(-inverse[{i}][{i}] * {variance}) * fit.best.units[{i}]"
            for i in range(k)
        )
        return let(
            f"IF({n_points} > {k} AND {is_full_rank}, {errors}, NULL)",
            inverse=self._solved("fit.best.system", "0D"),
        )

    def _value(self, param_index: int | None = None, sign: str = "") -> str:
        """Evaluate the model at the trial parameters, optionally perturbing one by its finite-difference step."""
        substitutions = {
            name: f"fit.trial[{i}]" for i, name in enumerate(self.parameters)
        } | {"x": "point.x"}
        if param_index is not None:
            substitutions[self.parameters[param_index]] = (
                f"(fit.trial[{param_index}] {sign} fit.widths[{param_index}])"
            )
        return f"({re.sub(r'(?i)\b(x|a\d+)\b', lambda match: substitutions[match[0].lower()], self.expression)})"

    def _position(self, sums: str) -> str:
        """Build the trial's position struct from the sums, or null if any sum is not finite."""
        k = len(self.parameters)
        pair_index = {pair: i for i, pair in enumerate(self.pairs())}
        norms = array([*(f"sqrt(sums[{pair_index[i, i]}])" for i in range(k)), "1D"])

        def scale_entry(i: int, j: int) -> str:
            product = (
                "0D" if i == j == k else f"sums[{pair_index[min(i, j), max(i, j)]}]"
            )
            return safe_divide(product, f"norms[{i}] * norms[{j}]", "0D")

        unsolved_terms = (
            f"IF({_is_solved('solved', i)}, 0D, pow(solved[{i}][{k}], 2))"
            for i in range(k)
        )
        sensitivities = (
            f"abs(fit.trial[{i}]) * norms[{i}] / fit.widths[{i}]" for i in range(k)
        )
        position = f"""struct(
            fit.trial,
            system,
            {array(safe_divide(f"fit.widths[{i}]", f"norms[{i}]") for i in range(k))},
            sums[{pair_index[k, k]}],
            ({" + ".join(unsolved_terms)}) / {_ASSUMED_PIVOT} - solved[{k}][{k}],
            greatest({", ".join(sensitivities)}, sqrt(sums[{pair_index[k, k]}])))"""
        system = array(
            array(scale_entry(i, j) for j in range(k + 1)) for i in range(k + 1)
        )
        typed_position = let(
            f"CAST({position} AS {_POSITION_SCHEMA})",
            norms=norms,
            system=system,
            solved=self._solved("system", "0D"),
        )
        return let(
            f"IF(forall(sums, total -> {is_finite('total')}), {typed_position}, NULL)",
            sums=sums,
        )

    def _judged(self) -> str:
        """Accept the trial if it is ``better``, then compute the next trial from the best position so far.

        Steps in non-linear parameters are capped at ``max(abs(parameter), 1)`` to avoid overshooting onto a plateau.
        The negligible step that signals convergence is still evaluated, so the errors match the final parameters.
        """
        k = len(self.parameters)
        relative_steps = [
            f"abs(step[{i}]) / greatest(abs(best.parameters[{i}]), 1D)"
            for i in self._non_linear()
        ]
        within_tolerance = f"best.gain <= pow(IF(better, {STEP_TOLERANCE}, {STALL_TOLERANCE}) * best.size, 2)"
        should_abort = f"best IS NULL OR damping > {_MAX_DAMPING}D OR fit.n_steps + 1 >= {self.max_steps}"
        status_fields = f"fit.n_steps + 1, converged, fit.converged OR converged AND NOT better OR {should_abort}"
        return _cast_state(
            f"struct(trial, {_difference_step_sizes('best')}, NOT converged, best, damping, overreach, {status_fields})",
            best="IF(better, now, fit.best)",
            converged=f"fit.converged OR ({within_tolerance}) IS TRUE",
            damping="IF(better, fit.damping / 3, 2 * (1 + fit.damping) * fit.overreach - 1)",
            step=let(
                _step("best", "solved", k),
                solved=self._solved("best.system", "damping"),
            ),
            overreach=f"array_max({array(['1D', *relative_steps])})",
            trial=_apply_step("best", "transform(step, change -> change / overreach)"),
        )

    def _solved(self, system: str, damping: str, only_linear: bool = False) -> str:
        """Apply the sweep operator (Goodnight, 1979) to the normal equations, linear parameters first and undamped.

        The last column holds the solution, its last entry the negated gain, and the rest the negated inverse.
        """
        factors = dict.fromkeys(self.linear, "1D")
        if not only_linear:
            factors |= dict.fromkeys(self._non_linear(), f"1 + {damping}")
        pivots = array(
            f"struct({i} AS no, {factor} AS factor)" for i, factor in factors.items()
        )
        entry_expr = """CASE WHEN i = p.no AND j = p.no THEN -1 / d WHEN i = p.no OR j = p.no THEN cell / d
            ELSE cell - line[p.no] * m[p.no][j] / d END"""
        swept = let(
            f"transform(m, (line, i) -> transform(line, (cell, j) -> {entry_expr}))",
            d="m[p.no][p.no] * p.factor",
        )
        return f"aggregate({pivots}, {system}, (m, p) -> IF(m[p.no][p.no] > {MIN_PIVOT}, {swept}, m))"

    def _non_linear(self) -> list[int]:
        return [i for i in range(len(self.parameters)) if i not in self.linear]


def _cast_state(state: str, **bindings: str) -> str:
    return let(f"CAST({state} AS {_STATE_SCHEMA})", **bindings)


def _is_solved(swept: str, param_index: int) -> str:
    return f"{swept}[{param_index}][{param_index}] < -{MIN_PIVOT}"


def _step(position: str, swept: str, k: int) -> str:
    return array(
        f"IF({_is_solved(swept, i)}, {swept}[{i}][{k}] * {position}.units[{i}], 0D)"
        for i in range(k)
    )


def _apply_step(position: str, step: str) -> str:
    """Add the step to the parameters, snapping to 0 any that cancel to within the finite-difference error."""
    update_expr = "IF(abs(a + change) > 1e-9 * abs(a), a + change, 0D)"
    return f"zip_with({position}.parameters, {step}, (a, change) -> {update_expr})"


def _difference_step_sizes(position: str) -> str:
    """Return a step size per ``trial`` parameter that slightly changes the fitted values, even for one near 0."""
    min_scale = f"IF({position}.size * unit > 0, least({position}.size * unit, 1D), 1D)"
    return f"zip_with(trial, {position}.units, (a, unit) -> {FINITE_DIFFERENCE_STEP} * greatest(abs(a), {min_scale}))"
