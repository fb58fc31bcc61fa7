"""Helpers for safely quoting identifiers and formatting literals in Spark SQL."""

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal. Spark substitutes an unescaped ``${name}`` even inside quotes."""
    return "'" + re.sub(r"\\|'|(?<=\$)\{", r"\\\g<0>", value) + "'"


def number(value: float | None) -> str:
    """Build a double literal with full precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals, typed as ``array<string>`` even when empty."""
    return f"CAST({array(map(text, values))} AS array<string>)"


def double_array(columns: Iterable[str]) -> str:
    """Build an array of the named columns cast to double."""
    return (
        f"CAST({array(f'double({quote(name)})' for name in columns)} AS array<double>)"
    )


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for a string column, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(text, values))
    return f"{column} IN ({literals})" if literals else "false"


def choose(index: str, options: Iterable[str]) -> str:
    """Select the option at a zero-based index, or null if the index is out of bounds."""
    return f"get({array(options)}, {index})"


def explode_strings(values: Iterable[str]) -> str:
    """Explode the given strings into one row each."""
    return f"explode({string_array(values)})"


def let(body: str, /, **bindings: str) -> str:
    """Bind named values for use in ``body``. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [
        expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def referenced_names(expression: str, names: Iterable[str]) -> list[str]:
    """Return the names that appear in the expression as whole words, matched case-insensitively as in Spark."""
    return [
        name
        for name in names
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", expression, re.IGNORECASE)
    ]
