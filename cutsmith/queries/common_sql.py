"""Shared DuckDB SQL fragments for the reference queries. Settings are duplicated here to avoid depending on them."""

WEIGHT = "if(NOT isnan(weight), weight, 1)"
REGION = "CASE WHEN abs(eta) < 1.442 THEN 'Barrel' WHEN abs(eta) > 1.566 AND abs(eta) < 2.5 THEN 'Endcap' END"
REGIONS = "(VALUES ('Barrel'), ('Endcap')) AS regions(region)"
CLASSES = "(VALUES ('signal'), ('background')) AS classes(cls)"
TARGETS = "(VALUES ('WP95', 0.95e0), ('WP90', 0.9e0), ('WP80', 0.8e0), ('WP70', 0.7e0)) AS targets(wp, target)"

RELATIVE_ISOLATIONS = [
    f"rel{detector}iso{suffix}"
    for suffix in ("", "withea", "withea_calibrated")
    for detector in ("ecal", "hcal", "track")
]
PREPARED_VARIABLES = [
    *"pt eta npu hovere sigmaietaieta r9 missinghits abs_detain abs_dphiin abs_ooemoop".split(),
    *"hovere_calibrated hovere_fullcalibrated".split(),
    *RELATIVE_ISOLATIONS,
]


def clean(expr: str) -> str:
    """Build an expression that casts ``expr`` to double and replaces NaN with null."""
    return f"if(isnan(({expr})::DOUBLE), NULL, ({expr})::DOUBLE)"


def total(expr: str, condition: str = "true") -> str:
    """Build a conditional sum of ``expr`` that defaults to 0 when no rows match."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)"


def share(numerator: str, denominator: str, default: str = "NULL") -> str:
    """Build a division that falls back to ``default`` unless the denominator is positive."""
    return f"CASE WHEN ({denominator}) > 0 THEN ({numerator}) / ({denominator}) ELSE {default} END"


def value_of(variable_col: str, names: list[str] = PREPARED_VARIABLES) -> str:
    """Build an expression that selects the variable named in ``variable_col``, replacing NaN with null."""
    return clean(
        f"""CASE {variable_col} {" ".join(f"WHEN '{name}' THEN {name}" for name in names)} END"""
    )


def selected(electrons: str = "electrons") -> str:
    """Build a subquery of selected electrons with their class, sample weight and nullable region."""
    return f"""(
        SELECT e.*, cls, sample_weight, {REGION} AS region
        FROM {electrons} AS e JOIN sample_catalog USING (sample_name)
        WHERE pt > 10 AND NOT isnan(pt)
          AND (cls = 'signal' AND status IN (1, 3) OR cls = 'background' AND status IN (0, 2)))"""


def bins(**binnings: tuple | list) -> str:
    """Build a bin table (variable, bin, lo, hi, is_last) from (start, stop, n_bins) tuples or lists of edges."""
    axes = []
    for variable, spec in binnings.items():
        if isinstance(spec, tuple):
            start, stop, n_bins = (f"({number})::DOUBLE" for number in spec)
            edges = f"[{start} + i * (({stop} - {start}) / {n_bins}) FOR i IN range({spec[2] + 1})]"
        else:
            edges = f"{spec}::DOUBLE[]"
        axes.append(f"('{variable}', {edges})")
    return f"""(
        SELECT variable, (i - 1)::INT AS bin, edges[i] AS lo, edges[i + 1] AS hi, i + 1 = len(edges) AS is_last
        FROM (VALUES {", ".join(axes)}) AS axes(variable, edges), unnest(range(1, len(edges))) AS places(i))"""


def in_bin(expr: str, alias: str) -> str:
    """Build a predicate that matches a value to its ``bins`` row; only the last bin includes its upper edge."""
    return f"({expr} >= {alias}.lo AND ({expr} < {alias}.hi OR {alias}.is_last AND {expr} = {alias}.hi))"


def nearest_bin(expr: str, alias: str) -> str:
    """Build a predicate that matches a value to its ``bins`` row, clamping out-of-range values to the nearest bin."""
    lower_check = f"{expr} >= {alias}.lo OR {alias}.bin = 0"
    upper_check = f"{expr} < {alias}.hi OR {alias}.is_last"
    return f"(({lower_check}) AND ({upper_check}) AND NOT isnan({expr}))"


PASSES_DEFAULT = """coalesce(
    sigmaietaieta <= if(region = 'Barrel', 0.015e0, 0.045e0) AND hovere <= 0.2e0
    AND abs(detain) <= if(region = 'Barrel', 0.008e0, 0.012e0) AND abs(dphiin) <= 0.06e0
    AND ecaliso / (pt * cosh(eta)) <= if(region = 'Barrel', 0.25e0, 0.1e0)
    AND trackiso / (pt * cosh(eta)) <= 0.001e0, false)"""
