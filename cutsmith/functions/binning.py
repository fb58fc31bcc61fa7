"""Bin definitions and SQL expressions that assign values to bins.

Lower edges are inclusive. Values are compared against the exact doubles in ``edges``: ``width_bucket`` rounds
differently and misassigns values that lie exactly on an edge, which is common for quantised detector readings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from cutsmith.functions.numeric import is_present
from cutsmith.functions.sql import choose, number


@dataclass(frozen=True)
class Binning:
    """Bins defined by strictly increasing edges; ``step`` is set for uniform bins."""

    edges: tuple[float, ...]
    step: float | None = None

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or not all(
            low < high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"bin edges must be two or more strictly rising numbers, got {self.edges}"
            )

    @classmethod
    def equal(cls, start: float, stop: float, n_bins: int) -> Self:
        """Create uniform bins from ``start`` to ``stop``."""
        if n_bins < 1 or n_bins != int(n_bins):
            raise ValueError(
                f"the number of bins must be a positive whole number, got {n_bins}"
            )
        step = (stop - start) / n_bins
        return cls((*(start + i * step for i in range(int(n_bins))), float(stop)), step)

    @classmethod
    def from_edges(cls, edges: Sequence[float]) -> Self:
        """Create bins from explicit edges."""
        return cls(tuple(map(float, edges)))

    @classmethod
    def from_config(cls, spec: Sequence[float] | Mapping[str, Sequence[float]]) -> Self:
        """Parse ``[start, stop, n_bins]``, a list of edges of any other length, or ``{"edges": [...]}``."""
        if isinstance(spec, Mapping):
            return cls.from_edges(spec["edges"])
        return cls.equal(*spec) if len(spec) == 3 else cls.from_edges(spec)

    @property
    def n_bins(self) -> int:
        return len(self.edges) - 1

    @property
    def centers(self) -> list[float]:
        return [(low + high) / 2 for low, high in pairwise(self.edges)]

    def contains(self, value: str, *, closed: bool = True) -> str:
        """Check whether the value falls in any bin; the last edge is inclusive if ``closed``."""
        return _in_range(value, number(self.edges[0]), number(self.edges[-1]), closed)

    def index(self, value: str, *, closed: bool = True) -> str:
        """Return the zero-based bin index, or null if the value is missing or out of range."""
        return f"IF({self.contains(value, closed=closed)}, {self._locate(value)}, NULL)"

    def nearest(self, value: str) -> str:
        """Return the bin index clamped to the valid range, or null if the value is missing."""
        return f"IF({is_present(value)}, {self._locate(value)}, NULL)"

    def _locate(self, value: str) -> str:
        if self.step is not None:
            return uniform_bin_index(
                value, number(self.edges[0]), number(self.step), str(self.n_bins)
            )
        return self._bisect(value, 0, self.n_bins)

    def _bisect(self, value: str, low: int, high: int) -> str:
        if high - low == 1:
            return str(low)
        mid = (low + high) // 2
        left_expr = self._bisect(value, low, mid)
        right_expr = self._bisect(value, mid, high)
        return f"IF({value} < {number(self.edges[mid])}, {left_expr}, {right_expr})"


Axes = Mapping[str, Binning]


def uniform_bin_index(value: str, start: str, step: str, n_bins: str) -> str:
    """Return the clamped uniform bin index by finding the nearest lower edge and comparing the value against it."""
    edge_index = f"least(greatest(rint(({value} - {start}) / {step}), 0), {n_bins} - 1)"
    return f"greatest(int({edge_index}) - int({value} < {start} + {edge_index} * {step}), 0)"


def in_axis_range(
    binnings: Sequence[Binning], axis_index: str, value: str, *, closed: bool = True
) -> str:
    """Apply ``Binning.contains`` to long-format rows, where the ``axis_index`` column selects the binning."""
    start = choose(axis_index, (number(binning.edges[0]) for binning in binnings))
    stop = choose(axis_index, (number(binning.edges[-1]) for binning in binnings))
    return _in_range(value, start, stop, closed)


def axis_bin_index(binnings: Sequence[Binning], axis_index: str, value: str) -> str:
    """Return the bin index of a value that satisfies ``in_axis_range``.

    All uniform binnings share one expression that looks up its constants by axis, so the generated code stays small
    enough for the JVM to compile regardless of how many variables are binned.
    """
    start = choose(axis_index, (number(binning.edges[0]) for binning in binnings))
    step = choose(axis_index, (number(binning.step) for binning in binnings))
    n_bins = choose(axis_index, (number(binning.n_bins) for binning in binnings))
    bin_index = (
        uniform_bin_index(value, start, step, n_bins)
        if any(binning.step for binning in binnings)
        else "NULL"
    )
    for nonuniform_binning in dict.fromkeys(
        binning for binning in binnings if binning.step is None
    ):
        matching_axes = ", ".join(
            str(i)
            for i, binning in enumerate(binnings)
            if binning == nonuniform_binning
        )
        bin_index = f"IF({axis_index} IN ({matching_axes}), {nonuniform_binning.nearest(value)}, {bin_index})"
    return bin_index


def _in_range(value: str, start: str, stop: str, closed: bool) -> str:
    return f"({value} >= {start} AND {value} {'<=' if closed else '<'} {stop})"
