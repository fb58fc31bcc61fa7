"""Read and write working-point files: JSON objects that map each name to its target efficiency and cuts.

Two cut formats are supported. ``window_cuts`` maps variables to [lo, hi]. If it is absent, ``cuts`` maps each variable
to an upper bound, or to null for no cut.
"""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.numeric import is_finite
from cutsmith.functions.sql import let, aliased_columns, number, text
from cutsmith.operators.columns import with_columns
from cutsmith.operators.thresholds import one_sided_thresholds
from cutsmith.operators.working_points import CUTS_TYPE, OPEN_BOUND, POINT
from cutsmith.runtime import literal_table, materialize, materialize_summary
from cutsmith.sources import files
from cutsmith.sources.documents import (
    InvalidDocumentError,
    validate_name,
    is_number_list,
    load_json_object,
    members,
    strict_number,
    strict_variant,
    with_parsed,
)

# JSON key that holds an entry's target efficiency.
TARGET_KEY = "eff_selected_from_tmva"

_POINT_FIELDS = f"wp: string, target_eff: double, cuts: {CUTS_TYPE}"

FilePaths = Mapping[tuple[str, str], str]


def file_path(folder: str, source: str, region: str) -> str:
    """Return the path of the published file for a source and region."""
    return f"{folder}/{files.file_name(source)}/{files.file_name(region)}.json"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload into ``points`` (wp, target_eff, cuts) by ascending target, or set ``reason`` if it is invalid.

    Cuts are sorted by variable name, and only invalid uploads keep their ``body``. Results are materialized eagerly, so
    parsing runs once. Python workers start only if the SQL parser rejects some bodies, and process only those.
    """
    parsed = with_columns(
        uploads,
        points=f"explode(array({_parse_points_sql('body')}))",
        reason="string(NULL)",
    )
    parsed = materialize(with_columns(parsed, body="IF(points IS NULL, body, NULL)"))
    unparsed = parsed.filter("points IS NULL").drop("points", "reason")
    if unparsed.isEmpty():
        return parsed
    return parsed.filter("points IS NOT NULL").unionByName(
        materialize(parse_in_python(unparsed))
    )


def parse_in_python(uploads: DataFrame) -> DataFrame:
    """Parse uploads in Python. This is the fallback for ``parse_uploads`` and handles any body."""

    def parse(body: str | None) -> list[tuple]:
        return [
            (wp, target, sorted(cuts))
            for wp, target, cuts in _parse_points(load_json_object(body))
        ]

    return with_parsed(uploads, parse, "points", f"array<struct<{_POINT_FIELDS}>>")


def write_files(
    working_points: DataFrame, cut_variables: DataFrame, folder: str
) -> FilePaths:
    """Create or overwrite one file per source and region, containing both cut formats, and return their paths."""
    # Missing and infinite bounds cannot be written as JSON numbers; finite bounds are written unchanged.
    lo, hi = (
        f"IF({is_finite(bound)}, {bound}, nvl(signum({bound}), {default_sign}) * {number(OPEN_BOUND)})"
        for bound, default_sign in (("lo", -1), ("hi", 1))
    )
    cuts = (
        one_sided_thresholds(working_points, cut_variables)
        .groupBy(*POINT)
        .agg(
            *aliased_columns(
                own=f"sort_array(collect_list(struct(step, variable, array({lo}, {hi}) AS window, threshold)))"
            )
        )
    )
    entry = f"""struct(
        IF({is_finite("target_eff")}, target_eff, NULL) AS {TARGET_KEY},
        nvl(map_from_arrays(own.variable, own.window), map()) AS window_cuts,
        nvl(map_from_arrays(own.variable, own.threshold), map()) AS cuts)"""
    sorted_entries = f"array_sort(collect_list(struct(wp, {entry})), (a, b) -> IF(a.wp < b.wp, -1, int(a.wp > b.wp)))"
    documents = (
        working_points.join(cuts, list(POINT), "left")
        .groupBy("source", "region")
        .agg(
            *aliased_columns(
                body=f"to_json(map_from_entries({sorted_entries}), map('pretty', 'true', 'ignoreNullFields', 'true'))"
            )
        )
    )
    return files.write_documents(documents, ["source", "region"], folder, ".json")


def read_files(spark: SparkSession, paths: FilePaths) -> DataFrame:
    """Read the working points for each (source, region), raising an error if a file is missing or invalid.

    ``thresholds`` holds an entry's one-sided cuts, and ``metadata`` is a JSON object of all its fields except the cuts.
    """

    def describe_file(source: str, region: str) -> str:
        return f"working points of source {source!r} for region {region!r}"

    for key, path in paths.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"{describe_file(*key)}: expected a file at {path}")
    file_rows = [(*key, files.qualify_path(spark, path)) for key, path in paths.items()]
    texts = spark.read.text(
        files.escape_globs({path for *_, path in file_rows}), wholetext=True
    )
    texts = texts.selectExpr("value AS body", "_metadata.file_path AS uri")
    bodies = texts.select("body", *aliased_columns(path=files.PATH_OF_URI))
    documents = literal_table(
        spark, file_rows, "source string, region string, path string"
    ).join(bodies, "path", "left")

    entry_type = f"array<struct<{_POINT_FIELDS}, thresholds: map<string, double>, metadata: string>>"
    parsed = materialize_summary(
        with_parsed(
            documents,
            lambda body: _parse_entries(load_json_object(body)),
            "entries",
            entry_type,
        ).drop("body")
    )
    for invalid_row in parsed.filter("reason IS NOT NULL").take(1):
        raise InvalidDocumentError(
            f"{describe_file(invalid_row.source, invalid_row.region)}: {invalid_row.reason}"
        )
    return parsed.selectExpr("source", "region", "inline(entries)")


def _parse_points_sql(body: str) -> str:
    """Build SQL that parses a body's working points, or null if it is invalid or cannot be parsed as a variant."""
    bounds = f"transform(try_cast(cut.value AS array<variant>), bound -> {strict_number('bound')})"
    window = let(
        "struct(cut.key AS variable, get(w, 0) AS lo, IF(size(w) = 2, w[1], NULL) AS hi)",
        w=bounds,
    )
    limit = f"struct(cut.key AS variable, {number(-OPEN_BOUND)} AS lo, {strict_number('cut.value')} AS hi)"
    windows, limits = (
        f"map_entries({members(f'own[{text(key)}]')})"
        for key in ("window_cuts", "cuts")
    )
    cuts = f"""IF(own['window_cuts'] IS NOT NULL, transform({windows}, cut -> {window}),
        transform(filter({limits}, cut -> NOT is_variant_null(cut.value)), cut -> {limit}))"""
    point = "struct(entry.key AS wp, target AS target_eff, sort_array(cuts) AS cuts)"
    has_valid_bounds = "forall(cuts, cut -> cut.lo IS NOT NULL AND cut.hi IS NOT NULL)"
    sortable_point = let(
        f"IF({has_valid_bounds}, struct(target IS NULL, target, {point} AS point), NULL)",
        own=members("entry.value"),
        target=strict_number(f"own[{text(TARGET_KEY)}]"),
        cuts=cuts,
    )
    entries = f"transform(map_entries({members(strict_variant(body))}), entry -> {sortable_point})"
    return let(
        "IF(forall(entries, entry -> entry IS NOT NULL), sort_array(entries).point, NULL)",
        entries=entries,
    )


def _parse_entries(document: dict[str, Any]) -> list[tuple]:
    def dump_metadata(entry: dict[str, Any]) -> str:
        return json.dumps(
            {
                key: value
                for key, value in entry.items()
                if key not in ("window_cuts", "cuts")
            }
        )

    return [
        (
            *point,
            _parse_thresholds(document[point[0]]),
            dump_metadata(document[point[0]]),
        )
        for point in _parse_points(document)
    ]


def _parse_points(document: dict[str, Any]) -> list[tuple]:
    points = []
    for name, entry in document.items():
        try:
            cuts = _parse_cuts(entry)
        except InvalidDocumentError as error:
            raise InvalidDocumentError(f"entry {name!a}: {error}") from error
        target = entry.get(TARGET_KEY)
        points.append(
            (validate_name(name), target if isinstance(target, float) else None, cuts)
        )
    return sorted(
        points, key=lambda point: (point[1] is None, point[1] or 0.0, point[0])
    )


def _parse_cuts(entry: Any) -> list[tuple[str, float, float]]:
    if not isinstance(entry, dict):
        raise InvalidDocumentError("not an object")
    if "window_cuts" in entry:
        windows = entry["window_cuts"]
    elif isinstance(entry.get("cuts"), dict):
        windows = {
            variable: [-OPEN_BOUND, limit]
            for variable, limit in entry["cuts"].items()
            if limit is not None
        }
    else:
        raise InvalidDocumentError("neither window_cuts nor cuts")
    if not isinstance(windows, dict) or not all(
        is_number_list(pair) and len(pair) == 2 for pair in windows.values()
    ):
        raise InvalidDocumentError("a cut does not have numbers for its bounds")
    return [(validate_name(variable), *pair) for variable, pair in windows.items()]


def _parse_thresholds(entry: dict[str, Any]) -> list[tuple[str, float]]:
    cuts = entry["cuts"] if isinstance(entry.get("cuts"), dict) else {}
    return [
        (variable, limit)
        for variable, limit in cuts.items()
        if isinstance(limit, float)
    ]
