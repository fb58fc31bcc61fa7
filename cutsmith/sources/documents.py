"""Strict validation of JSON documents stored in a ``body`` column.

Typical documents are parsed in the JVM as variants. Variants cannot represent duplicate keys or unpaired surrogates, or
report why a document is invalid, so rejected documents are validated in Python, in Arrow batches on the executors.
"""

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cutsmith.functions.sql import let, text

_SURROGATE = r"\\u[dD][89a-fA-F]"


class InvalidDocumentError(ValueError):
    """Raised when a document, or part of one, does not match the expected format."""


def strict_variant(body: str) -> str:
    """Build SQL that parses JSON to a variant, or null for invalid JSON, duplicate keys or surrogate escapes.

    Spark ignores trailing content after a JSON value. To detect it, the text is wrapped in an array and followed by its
    own hash as a sentinel.
    """
    pair = f"try_cast(try_parse_json(concat('[', {body}, ',', xxhash64({body}), ']')) AS array<variant>)"
    is_valid = f"try_cast(get(pair, 1) AS bigint) = xxhash64({body}) AND {body} NOT RLIKE {text(_SURROGATE)}"
    return let(f"IF({is_valid}, pair[0], NULL)", pair=pair)


def members(variant: str) -> str:
    """Build SQL that casts a variant object to a map of variants, or null for any other type."""
    return f"try_cast({variant} AS map<string, variant>)"


def strict_number(variant: str) -> str:
    """Build SQL that casts a numeric variant to double. Other types yield null, even castable strings and booleans."""
    return f"IF(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({variant} AS double), NULL)"


def load_json_object(body: str | None) -> dict[str, Any]:
    """Parse a JSON object, reading all numbers as floats. Duplicate keys keep their last value."""
    if body is None or not body.strip():
        raise InvalidDocumentError("the body is empty")
    try:
        document = json.loads(body, parse_int=float, parse_constant=_reject_constant)
    except (json.JSONDecodeError, RecursionError) as error:
        raise InvalidDocumentError(f"not valid JSON: {error}") from error
    if not isinstance(document, dict):
        raise InvalidDocumentError("not a JSON object")
    return document


def is_number_list(value: Any) -> bool:
    """Return whether a parsed value is a list containing only numbers."""
    return isinstance(value, list) and all(isinstance(item, float) for item in value)


def validate_name(name: Any) -> str:
    """Validate that a parsed name is a UTF-8 encodable string and return it.

    JSON escapes can produce unpaired surrogates, which a string column cannot store.
    """
    try:
        return name.encode().decode()
    except (AttributeError, UnicodeEncodeError) as error:
        raise InvalidDocumentError(f"not a name: {name!a}") from error


def with_parsed(
    documents: DataFrame,
    parse: Callable[[str | None], Any],
    column: str,
    data_type: str,
) -> DataFrame:
    """Parse ``body`` into ``column`` using ``parse``. Only invalid documents keep their body and get a ``reason``."""
    result_schema = StructType.fromDDL(f"{column} {data_type}, reason string")
    arrow_type = to_arrow_type(result_schema)

    def try_parse(body: str | None) -> tuple:
        try:
            return parse(body), None
        except InvalidDocumentError as error:
            return None, str(error)

    @arrow_udf(result_schema)
    def parse_batch(bodies: pa.Array) -> pa.Array:
        encoded = bodies.dictionary_encode(null_encoding="encode")
        return pa.array(
            [try_parse(body) for body in encoded.dictionary.to_pylist()], arrow_type
        ).take(encoded.indices)

    parsed = documents.withColumn("outcome", parse_batch("body"))
    return parsed.selectExpr(
        "* EXCEPT (body, outcome)",
        "outcome.*",
        "IF(outcome.reason IS NULL, NULL, body) AS body",
    )


def _reject_constant(constant: str) -> None:
    raise InvalidDocumentError(f"not valid JSON: {constant} is not a number")
