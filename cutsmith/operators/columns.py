"""Derived columns, and schema validation that fails a job before it reads any data."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cutsmith.functions.numeric import nan_to_null, non_negative
from cutsmith.functions.sql import referenced_names, quote


class MissingColumnError(ValueError):
    """Raised when a cut, predicate or definition references a column that does not exist."""


def require_columns(rows: DataFrame, names: Iterable[str], context: str) -> None:
    """Raise ``MissingColumnError`` if any of the named columns is missing. Names must match exactly."""
    missing = sorted(set(names) - set(rows.columns), key=str)
    if missing:
        raise MissingColumnError(
            f"{context}: no such column: {', '.join(map(str, missing))}"
        )


@contextmanager
def resolving(context: str) -> Iterator[None]:
    """Re-raise Spark's unresolved column errors as ``MissingColumnError``, naming the config section at fault."""
    try:
        yield
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        name = error.getMessageParameters()["objectName"]
        raise MissingColumnError(f"{context}: no such column: {name}") from error


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, all evaluated against the input row."""
    if not expressions:
        return rows
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def replace_nans_with_null(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Cast the floating-point columns in ``names`` to double and replace their NaNs with null."""
    float_columns = {
        name for name, dtype in rows.dtypes if dtype in ("float", "double")
    }
    return with_columns(
        rows,
        **{name: nan_to_null(quote(name)) for name in names if name in float_columns},
    )


def define_variables(rows: DataFrame, definitions: Mapping[str, str]) -> DataFrame:
    """Add derived columns from SQL expressions in order, so later ones can reference earlier ones. NaNs become null."""
    with resolving("derived variables"):
        for level in dependency_waves(definitions):
            rows = replace_nans_with_null(
                with_columns(rows, **{name: definitions[name] for name in level}), level
            )
    return rows


def dependency_waves(definitions: Mapping[str, str]) -> list[list[str]]:
    """Group the names of ordered definitions into the fewest dependency levels, each computable in one projection.

    A definition comes after its dependencies, and never before an earlier one that reads the column it overwrites.
    """
    depths: dict[str, int] = {}
    levels: dict[int, list[str]] = {}
    for name, expression in definitions.items():
        required_depths = [
            depths[dependency] + 1
            for dependency in referenced_names(expression, depths)
        ]
        reader_depths = [
            depth
            for earlier, depth in depths.items()
            if referenced_names(definitions[earlier], [name])
        ]
        depths[name] = max([0, *required_depths, *reader_depths])
        levels.setdefault(depths[name], []).append(name)
    return list(levels.values())


def get_required_definitions(
    names: Iterable[str], definitions: Mapping[str, str]
) -> dict[str, str]:
    """Return the definitions that the given columns transitively depend on, in their original order."""
    required = set(names)
    for name in reversed(list(definitions)):
        if name in required:
            required.update(referenced_names(definitions[name], definitions))
    return {
        name: expression for name, expression in definitions.items() if name in required
    }


def with_default_weight(rows: DataFrame) -> DataFrame:
    """Default ``weight`` to 1 if the column is missing or its value is null or NaN."""
    return with_columns(
        rows,
        weight=(
            f"coalesce({nan_to_null('weight')}, 1D)"
            if "weight" in rows.columns
            else "1D"
        ),
    )


def clip_negatives(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Clip negative values in the given columns to 0, and record the number clipped per row in ``n_raised``."""
    names = list(names)
    n_clipped = " + ".join(f"IF({quote(name)} < 0, 1, 0)" for name in names)
    return with_columns(
        rows, n_raised=n_clipped, **{name: non_negative(quote(name)) for name in names}
    )
