"""Read and write JSON correction sets (schema version 2), with one clamped binning of |eta| per correction."""

import json
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutsmith.operators.corrections import Corrections, StepFunction
from cutsmith.runtime import materialize
from cutsmith.sources import files
from cutsmith.sources.documents import (
    InvalidDocumentError,
    validate_name,
    is_number_list,
    load_json_object,
    with_parsed,
)

SCHEMA_VERSION = 2

_ENTRIES_TYPE = "array<struct<correction: string, edges: array<double>, factors: array<double>, fault: string>>"


def write_correction_set(
    spark: SparkSession, corrections: Corrections, path: str
) -> None:
    """Create or overwrite a correction set. Corrections with no bins are skipped, as the schema cannot represent them."""
    entries = [
        {
            "name": name,
            "version": 1,
            "inputs": [{"name": "eta", "type": "real", "description": ""}],
            "output": {"name": name, "type": "real"},
            "data": {
                "nodetype": "binning",
                "input": "eta",
                "edges": step_function.edges,
                "content": step_function.factors,
                "flow": "clamp",
            },
        }
        for name, step_function in corrections.items()
        if step_function
    ]
    document = {"schema_version": SCHEMA_VERSION, "corrections": entries}
    files.write_text(spark, path, json.dumps(document, indent=2, allow_nan=False))


def read_correction_set(spark: SparkSession, path: str) -> dict[str, StepFunction]:
    """Read the corrections in a file, raising ``InvalidDocumentError`` if any is invalid."""
    corrections = {}
    for index, (name, edges, factors, error_message) in enumerate(
        _parse_entries(files.read_text(spark, path))
    ):
        if error_message:
            raise InvalidDocumentError(f"correction {index} of {path}: {error_message}")
        corrections[name] = StepFunction(tuple(edges), tuple(factors))
    return corrections


def parse_correction_bins(archive_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse a DataFrame of (set_id, body) into one row per bin of each valid correction.

    Malformed documents and invalid corrections are written to ``quarantine_path`` with a rejection reason.
    """
    entries_df = (
        materialize(with_parsed(archive_df, _parse_entries, "entries", _ENTRIES_TYPE))
        .selectExpr(
            "set_id",
            "reason",
            "body",
            "posexplode_outer(entries) AS (correction_no, entry)",
        )
        .selectExpr(
            "set_id",
            "correction_no",
            "entry.*",
            "coalesce(reason, entry.fault) AS reason",
            "body",
        )
    )
    entries_df.filter("reason IS NOT NULL").select(
        "set_id", "correction_no", "reason", "body"
    ).write.parquet(quarantine_path)
    return entries_df.selectExpr(
        "*", "posexplode(factors) AS (bin, factor)"
    ).selectExpr(
        "set_id",
        "correction_no",
        "correction",
        "bin",
        "edges[bin] AS eta_min",
        "edges[bin + 1] AS eta_max",
        "factor",
    )


def _parse_entries(body: str | None) -> list[tuple]:
    """Return (name, edges, factors, error message) for each correction. An invalid entry does not affect the others."""
    document = load_json_object(body)
    if document.get("schema_version") != SCHEMA_VERSION:
        raise InvalidDocumentError(f"schema_version is not {SCHEMA_VERSION}")
    if not isinstance(document.get("corrections"), list):
        raise InvalidDocumentError("no list of corrections")
    entries = []
    for raw_entry in document["corrections"]:
        try:
            entries.append((*_parse_step_function(raw_entry), None))
        except InvalidDocumentError as error:
            entries.append((None, None, None, str(error)))
    return entries


def _parse_step_function(raw_entry: Any) -> tuple[str, list[float], list[float]]:
    data = raw_entry.get("data") if isinstance(raw_entry, dict) else None
    if not isinstance(data, dict) or (data.get("nodetype"), data.get("flow")) != (
        "binning",
        "clamp",
    ):
        raise InvalidDocumentError("not a clamped binning")
    edges = data.get("edges")
    content = data.get("content")
    if (
        not is_number_list(edges)
        or len(edges) < 2
        or any(low >= high for low, high in pairwise(edges))
    ):
        raise InvalidDocumentError(
            "the edges are not two or more strictly rising numbers"
        )
    if not is_number_list(content) or len(content) != len(edges) - 1:
        raise InvalidDocumentError("the content is not one number per bin")
    return validate_name(raw_entry.get("name")), edges, content
