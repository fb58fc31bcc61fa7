"""Add correction factor columns defined as step functions of |eta|."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cutsmith.functions.binning import Binning
from cutsmith.functions.sql import choose, number
from cutsmith.operators.columns import resolving, with_columns
from cutsmith.runtime import collect_bounded


@dataclass(frozen=True)
class StepFunction:
    """Piecewise-constant function equal to ``factors[i]`` on the half-open interval ``[edges[i], edges[i + 1])``."""

    edges: tuple[float, ...]
    factors: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.factors) + 1:
            raise ValueError(
                f"{len(self.factors)} factors need {len(self.factors) + 1} edges, got {len(self.edges)}"
            )

    def at(self, value: str) -> str:
        """Return a SQL expression for the factor at ``value``. Out-of-range values use the nearest bin."""
        return choose(Binning(self.edges).nearest(value), map(number, self.factors))


Corrections = Mapping[str, StepFunction | None]


def load_step_functions(table: DataFrame) -> dict[str, StepFunction]:
    """Collect a (correction, edges, factors) table into step functions keyed by correction name."""
    rows = collect_bounded(table, "corrections", limit=1_000)
    return {
        row.correction: StepFunction(tuple(row.edges), tuple(row.factors))
        for row in sorted(rows)
    }


def apply_corrections(rows: DataFrame, corrections: Corrections) -> DataFrame:
    """Add one column per correction, looked up by |eta| without a join. A None correction produces a null column."""
    lookups = {
        name: step_fn.at("abs(eta)") if step_fn else number(None)
        for name, step_fn in corrections.items()
    }
    with resolving("corrections"):
        return with_columns(rows, **lookups)
