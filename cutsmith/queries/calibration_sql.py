"""DuckDB reference SQL for the queries in ``cutsmith.queries.calibration``."""

from cutsmith.queries.common_sql import RELATIVE_ISOLATIONS, bins, clean, selected

_COARSE = [0, 1.479, 2.5]
_FINE = [0, 1, 1.479, 2, 2.2, 2.3, 2.4, 2.5]
_E = "(pt * cosh(eta))"
_CORRECTIONS = "c_rho c_e ie_ea ih_ea it_ea ie_scale ih_scale it_scale".split()

ID_VARIABLE_NAMES = [
    *"esc hovere_calibrated hovere_fullcalibrated".split(),
    *RELATIVE_ISOLATIONS,
    *"abs_detain abs_dphiin abs_ooemoop npu".split(),
]

_SIGNAL = f"(SELECT * FROM {selected()} WHERE cls = 'signal')"


def _binned_sql(
    source: str, name: str, x: str, y: str, x_bins: tuple, eta_edges: list
) -> str:
    return f"""
        SELECT '{name}' AS variable, sample_name, s.bin AS slice_no, s.lo AS eta_min, s.hi AS eta_max,
               b.bin, (b.lo + b.hi) / 2 AS center, {y} AS y
        FROM {source} JOIN {bins(eta=eta_edges)} AS s ON abs(eta) >= s.lo AND abs(eta) < s.hi
                    JOIN {bins(x=x_bins)} AS b ON {x} >= b.lo AND {x} < b.hi
        WHERE isfinite({y})"""


def _profile_points_sql(
    source: str,
    name: str,
    x: str,
    y: str,
    x_bins: tuple,
    eta_edges: list,
    agg_expr: str = "avg(y)",
) -> str:
    return f"""
        SELECT variable AS correction, slice_no, eta_min, eta_max, center AS x, {agg_expr} AS point, count(*) AS n
        FROM ({_binned_sql(source, name, x, y, x_bins, eta_edges)}) GROUP BY ALL"""


def _linear_fit_sql(points: str) -> str:
    return f"""
        SELECT correction, slice_no, eta_min, eta_max, count(*)::INT AS n_points,
               regr_slope(point, x) AS slope, regr_intercept(point, x) AS intercept
        FROM {points} GROUP BY ALL HAVING count(*) >= 2"""


def _slope_lookup_sql(name: str, fits: str) -> str:
    return f"""coalesce((SELECT slope FROM {fits} AS f
        WHERE correction = '{name}' AND abs(eta) >= f.eta_min AND abs(eta) < f.eta_max), 0) AS {name}"""


def _correction_chain_ctes(electrons: str) -> str:
    inverse_energy_bins = (0.02, 0.08, 40)
    return f"""
    WITH signal AS (SELECT * FROM {selected(electrons)} WHERE cls = 'signal'),
    first_points AS MATERIALIZED (
        {_profile_points_sql("signal", "c_rho", "rho", f"{_E} * hovere", (10, 50, 40), _COARSE, "quantile_cont(y, 0.9)")}
        UNION ALL {_profile_points_sql("signal", "ie_ea", "rho", "ecaliso", (10, 50, 40), _FINE)}
        UNION ALL {_profile_points_sql("signal", "ih_ea", "rho", "hcaliso", (10, 50, 40), _FINE)}
        UNION ALL {_profile_points_sql("signal", "it_ea", "rho", "trackiso", (10, 50, 20), _FINE)}),
    first_fits AS MATERIALIZED ({_linear_fit_sql("first_points")}),
    filled AS (
        SELECT *, {", ".join(_slope_lookup_sql(name, "first_fits") for name in ("c_rho", "ie_ea", "ih_ea"))} FROM signal),
    points AS MATERIALIZED (
        SELECT * FROM first_points
        UNION ALL {_profile_points_sql("filled", "c_e", f"1 / {_E}", f"hovere - c_rho * rho / {_E}", inverse_energy_bins, _COARSE)}
        UNION ALL {_profile_points_sql("filled", "ie_scale", f"1 / {_E}", f"(ecaliso - rho * ie_ea) / {_E}", inverse_energy_bins, _COARSE)}
        UNION ALL {_profile_points_sql("filled", "ih_scale", f"1 / {_E}", f"(hcaliso - rho * ih_ea) / {_E}", inverse_energy_bins, _COARSE)}
        UNION ALL {_profile_points_sql("filled", "it_scale", f"1 / {_E}", f"trackiso / {_E}", inverse_energy_bins, _COARSE)}),
    fits AS ({_linear_fit_sql("points")})"""


def correction_fits(electrons: str) -> str:
    """Build a query that fits the standard correction chain on a flat electron table."""
    return f"{_correction_chain_ctes(electrons)} SELECT * FROM fits"


def fits_with_row_counts(electrons: str) -> str:
    """Build the ``correction_fits`` query with the number of electrons used in each fit."""
    return f"""{_correction_chain_ctes(electrons)}
    SELECT correction, slice_no, eta_min, eta_max, n_points, n_rows, slope, intercept FROM fits
    JOIN (SELECT correction, slice_no, sum(n)::BIGINT AS n_rows FROM points GROUP BY ALL)
    USING (correction, slice_no)"""


DERIVE_CORRECTIONS = correction_fits("electrons")

PUBLISHED_CORRECTIONS = f"""
    SELECT correction, (row_number() OVER in_order - 1)::INT AS bin, eta_min,
           coalesce(lead(eta_min) OVER in_order, eta_max) AS eta_max, slope AS factor
    FROM ({DERIVE_CORRECTIONS}) WINDOW in_order AS (PARTITION BY correction ORDER BY slice_no)"""

CORRECTION_RESIDUALS = f"""{_correction_chain_ctes("electrons")}
    SELECT correction, slice_no, x, point AS y, slope * x + intercept AS fitted, point - fitted AS residual
    FROM points JOIN fits USING (correction, slice_no)"""

BACKFILL_SLICES = f"""
    WITH fits AS MATERIALIZED ({DERIVE_CORRECTIONS})
    SELECT row_id, {", ".join(_slope_lookup_sql(name, "fits") for name in ("ie_ea", "ih_ea", "it_ea"))} FROM {_SIGNAL}"""

_ISOLATION = " UNION ALL ".join(
    _binned_sql(_SIGNAL, name, "rho", name, (10, 50, n_bins), _FINE)
    for name, n_bins in (("ecaliso", 40), ("hcaliso", 40), ("trackiso", 20))
)

PROFILE_MEAN = f"""
    SELECT variable, slice_no, bin, center, count(*) AS n, avg(y) AS mean_y FROM ({_ISOLATION}) GROUP BY ALL"""

HADRONIC_ENERGIES = _binned_sql(
    _SIGNAL, "hadronic", "rho", f"{_E} * hovere", (10, 50, 40), _COARSE
)

PROFILE_QUANTILE = f"""
    SELECT slice_no, bin, center, count(*) AS n, quantile_cont(y, 0.9) AS q90 FROM ({HADRONIC_ENERGIES}) GROUP BY ALL"""


def _lines(points_sql: str, group_keys: str) -> str:
    return f"""
        WITH points AS ({points_sql}),
        lines AS (
            SELECT {group_keys}, count(*) AS n, sum(n_rows)::BIGINT AS n_rows, avg(x) AS x_mean, regr_sxx(y, x) AS sxx,
                   regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
            FROM points GROUP BY ALL HAVING count(DISTINCT x) >= 2)
        SELECT lines.*, sum(pow(y - slope * x - intercept, 2)) / nullif(any_value(n) - 2, 0) AS s2
        FROM lines JOIN points USING ({group_keys}) GROUP BY ALL"""


_ISOLATION_ROWS = f"""
    SELECT v.variable, s.bin AS slice_no, rho AS x, y, 1 AS n_rows
    FROM {_SIGNAL} JOIN {bins(eta=_FINE)} AS s ON abs(eta) >= s.lo AND abs(eta) < s.hi,
         (VALUES ('ecaliso', ecaliso), ('hcaliso', hcaliso), ('trackiso', trackiso)) AS v(variable, y)
    WHERE isfinite(rho) AND isfinite(y)"""

LINEAR_FIT_ROWS = f"""
    SELECT variable, slice_no, n, slope, intercept,
           sqrt(s2 / sxx) AS slope_err, sqrt(s2 * (1 / n + x_mean * x_mean / sxx)) AS intercept_err
    FROM ({_lines(_ISOLATION_ROWS, "variable, slice_no")})"""

_SAMPLE_POINTS = f"""
    SELECT sample_name, variable, slice_no, center AS x, avg(y) AS y, count(*) AS n_rows
    FROM ({_ISOLATION}) GROUP BY ALL"""

EFFECTIVE_AREA_BY_SAMPLE = f"""
    SELECT sample_name, variable, slice_no, n::INT AS n_points, n_rows, slope, intercept, sqrt(s2 / sxx) AS slope_err
    FROM ({_lines(_SAMPLE_POINTS, "sample_name, variable, slice_no")})"""

MODEL_FIT_QUADRATIC = f"""
    WITH points AS (SELECT variable, slice_no, center AS x, mean_y AS y FROM ({PROFILE_MEAN})),
    sums AS (
        SELECT variable, slice_no, count(*)::INT AS n_points, sum(pow(x, 2)) AS x2, sum(pow(x, 3)) AS x3,
               sum(pow(x, 4)) AS x4, sum(x * y) AS xy, sum(x * x * y) AS xxy
        FROM points GROUP BY ALL HAVING count(*) >= 2),
    solved AS (
        SELECT *, x2 * x4 - x3 * x3 AS det, (xy * x4 - xxy * x3) / det AS a1, (xxy * x2 - xy * x3) / det AS a2
        FROM sums),
    spread AS (
        SELECT solved.*, sum(pow(y - a1 * x - a2 * x * x, 2)) / nullif(count(*) - 2, 0) AS s2
        FROM solved JOIN points USING (variable, slice_no) GROUP BY ALL)
    SELECT variable, slice_no, n_points, a1, a2, sqrt(s2 * x4 / det) AS a1_err, sqrt(s2 * x2 / det) AS a2_err
    FROM spread"""

POWER_LAW_POINTS = f"""
    SELECT (abs(eta) >= 1.479)::INT AS slice_no, 1 / {_E} AS x, ecaliso / {_E} AS y, sample_name, file_id, eta
    FROM {_SIGNAL} WHERE abs(eta) < 2.5 AND isfinite(x) AND isfinite(y)"""

APPLY_CORRECTIONS = f"""
    SELECT row_id, {", ".join(f"max(factor) FILTER (correction = '{name}') AS {name}" for name in _CORRECTIONS)}
    FROM (SELECT row_id, correction, len([edge FOR edge IN edges IF edge <= abs(eta)]) AS place,
                 if(NOT isnan(eta), factors[least(greatest(place, 1), len(factors))], NULL) AS factor
          FROM electrons, corrections)
    GROUP BY row_id"""

CORRECTED_ELECTRONS = f"""(
    SELECT electrons.* REPLACE ({clean("npu")} AS npu),
        {clean(_E)} AS esc,
        {clean("hovere - c_rho * rho / nullif(esc, 0)")} AS hovere_calibrated,
        {clean("hovere_calibrated - c_e / nullif(esc, 0)")} AS hovere_fullcalibrated,
        {clean("ecaliso / nullif(esc, 0)")} AS relecaliso,
        {clean("hcaliso / nullif(esc, 0)")} AS relhcaliso,
        {clean("trackiso / nullif(esc, 0)")} AS reltrackiso,
        {clean("(ecaliso - rho * ie_ea) / nullif(esc, 0)")} AS relecalisowithea,
        {clean("(hcaliso - rho * ih_ea) / nullif(esc, 0)")} AS relhcalisowithea,
        {clean("(trackiso - rho * it_ea) / nullif(esc, 0)")} AS reltrackisowithea,
        {clean("relecalisowithea - ie_scale / nullif(esc, 0)")} AS relecalisowithea_calibrated,
        {clean("relhcalisowithea - ih_scale / nullif(esc, 0)")} AS relhcalisowithea_calibrated,
        {clean("reltrackiso - it_scale / nullif(esc, 0)")} AS reltrackisowithea_calibrated,
        {clean("abs(detain)")} AS abs_detain,
        {clean("abs(dphiin)")} AS abs_dphiin,
        {clean("abs(ooemoop)")} AS abs_ooemoop
    FROM electrons JOIN ({APPLY_CORRECTIONS}) USING (row_id))"""

ID_VARIABLES = (
    f"SELECT row_id, {', '.join(ID_VARIABLE_NAMES)} FROM {CORRECTED_ELECTRONS}"
)

CALIBRATION_CLOSURE = f"""
    SELECT region, variable, count(*) AS n, regr_slope(raw, rho) AS slope_before, regr_slope(fixed, rho) AS slope_after,
           avg(raw) AS mean_before, avg(fixed) AS mean_after
    FROM {selected(CORRECTED_ELECTRONS)},
         (VALUES ('hovere_calibrated', hovere, hovere_calibrated), ('relecalisowithea', relecaliso, relecalisowithea),
                 ('relhcalisowithea', relhcaliso, relhcalisowithea),
                 ('reltrackisowithea', reltrackiso, reltrackisowithea)) AS pairs(variable, raw, fixed)
    WHERE cls = 'signal' AND region IS NOT NULL AND rho >= 10 AND rho < 50 AND isfinite(raw) AND isfinite(fixed)
    GROUP BY ALL HAVING count(DISTINCT rho) >= 2"""


def is_number(json_expr: str) -> str:
    """Build a predicate that checks whether a JSON value is numeric."""
    return f"json_type({json_expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"


def json_to_doubles(json_expr: str) -> str:
    """Build an expression that casts a JSON array to doubles; non-numeric items and non-array values become null."""
    items = f"json_extract({json_expr}, '$[*]')"
    return f"if(json_type({json_expr}) = 'ARRAY', [if({is_number('item')}, item::DOUBLE, NULL) FOR item IN {items}], NULL)"


READ_CORRECTIONS = f"""
    WITH sets AS MATERIALIZED (SELECT set_id, body::JSON AS doc FROM correction_files WHERE json_valid(body)),
    listed AS (
        SELECT set_id, unnest(json_extract(doc, '$.corrections[*]')) AS entry,
               generate_subscripts(json_extract(doc, '$.corrections[*]'), 1) - 1 AS correction_no
        FROM sets WHERE {is_number("doc -> 'schema_version'")} AND try_cast(doc -> 'schema_version' AS DOUBLE) = 2),
    steps AS (
        SELECT set_id, correction_no::INT AS correction_no, entry ->> 'name' AS correction,
               {json_to_doubles("entry -> '$.data.edges'")} AS edges, {json_to_doubles("entry -> '$.data.content'")} AS content
        FROM listed
        WHERE json_type(entry -> 'name') = 'VARCHAR'
          AND (entry ->> '$.data.nodetype') = 'binning' AND (entry ->> '$.data.flow') = 'clamp')
    SELECT set_id, correction_no, correction, (i - 1)::INT AS bin, edges[i] AS eta_min, edges[i + 1] AS eta_max,
           content[i] AS factor
    FROM steps, unnest(range(1, len(edges))) AS places(i)
    WHERE edges = list_sort(list_distinct(edges)) AND len(content) = len(edges) - 1
      AND list_count(content) = len(content)"""
