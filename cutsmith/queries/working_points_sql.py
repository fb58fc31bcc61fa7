"""DuckDB SQL equivalents of ``cutsmith.queries.working_points``."""

from cutsmith.queries.calibration_sql import is_number, json_to_doubles
from cutsmith.queries.common_sql import PREPARED_VARIABLES, clean
from cutsmith.queries.validation_sql import unnest_cuts, efficiency, evaluate_cuts
from cutsmith.sources.wp_files import TARGET_KEY

_TARGET = f"entry -> '{TARGET_KEY}'"

# Shared CTEs: `usable` uploads, their `entries` and cut `windows`. Assumes JSON bodies have no duplicate keys.
_UPLOADS = f"""
    WITH valid AS MATERIALIZED (SELECT *, body::JSON AS doc FROM wp_files WHERE json_valid(body)),
    objects AS (SELECT * FROM valid WHERE json_type(doc) = 'OBJECT'),
    entries AS (
        SELECT *, if({is_number(_TARGET)}, ({_TARGET})::DOUBLE, NULL) AS target_eff,
               json_exists(entry, 'window_cuts') AS windowed, entry -> if(windowed, 'window_cuts', 'cuts') AS listed
        FROM (SELECT upload_id, unnest(json_keys(doc)) AS wp, unnest(json_extract(doc, '$.*')) AS entry FROM objects)),
    windows AS (
        SELECT upload_id, wp, variable,
               if(windowed, {json_to_doubles("cut")}, [-1e30, if({is_number("cut")}, cut::DOUBLE, NULL)]) AS bounds
        FROM (SELECT *, unnest(json_keys(listed)) AS variable, unnest(json_extract(listed, '$.*')) AS cut FROM entries)
        WHERE windowed OR json_type(cut) != 'NULL'),
    usable AS (
        SELECT upload_id, source, region, saved_at FROM objects
        WHERE upload_id NOT IN (SELECT upload_id FROM entries WHERE json_type(listed) IS DISTINCT FROM 'OBJECT')
          AND upload_id NOT IN (
              SELECT upload_id FROM windows WHERE bounds IS NULL OR len(bounds) != 2 OR list_count(bounds) != 2))"""

READ_WORKING_POINTS = f"""{_UPLOADS}
    SELECT upload_id, source, region, wp, variable, wp_rank::INT AS wp_rank, target_eff,
           bounds[1] AS lo, bounds[2] AS hi
    FROM usable
    JOIN (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY target_eff NULLS LAST, wp) AS wp_rank
          FROM entries)
    USING (upload_id) JOIN windows USING (upload_id, wp)"""

UPSERT_WORKING_POINTS = f"""{_UPLOADS}
    SELECT source, region, upload_id, saved_at,
           (SELECT count(*) FROM entries WHERE entries.upload_id = usable.upload_id)::INT AS n_wps,
           (SELECT count(*) FROM windows WHERE windows.upload_id = usable.upload_id)::INT AS n_cuts
    FROM usable QUALIFY row_number() OVER (PARTITION BY source, region ORDER BY saved_at DESC, upload_id DESC) = 1"""

VALIDATE_UPLOADED_WPS = f"""{_UPLOADS},
    chosen AS (
        SELECT * FROM usable
        WHERE source = 'nightly' AND upload_id IN (
            SELECT upload_id FROM windows GROUP BY upload_id HAVING bool_and(variable IN {PREPARED_VARIABLES}))
        QUALIFY row_number() OVER (PARTITION BY region ORDER BY saved_at DESC, upload_id DESC) = 1),
    points AS MATERIALIZED (
        SELECT source, region, wp, upload_id,
               coalesce(list({{variable: variable, lo: bounds[1], hi: bounds[2]}}) FILTER (variable IS NOT NULL),
                        []) AS cuts
        FROM chosen JOIN entries USING (upload_id) LEFT JOIN windows USING (upload_id, wp) GROUP BY ALL)
    SELECT region, wp, upload_id, any_value(len(cuts))::INT AS n_cuts, {efficiency("cls = 'signal'")} AS eff_s,
           {efficiency("cls = 'background'")} AS eff_b
    FROM {evaluate_cuts(points="points")} GROUP BY region, wp, upload_id"""

_THRESHOLDS = f"""(
    SELECT *, if(abs(bound) < 1e30, bound, NULL) AS threshold
    FROM (SELECT *, if(direction = 'less', hi, lo) AS bound
          FROM (SELECT *, if(variable IN (SELECT variable FROM cut_variables WHERE direction = 'greater'),
                             'greater', 'less') AS direction
                FROM {unnest_cuts()})))"""
_WP_NUMBER = "try_cast(regexp_extract(wp, '[0-9]+') AS BIGINT)"

WP_THRESHOLDS = f"""
    SELECT source, region, wp, variable, direction, threshold,
           'WP' || floor(round(100 * {clean("target_eff")}, 9) + 0.5)::BIGINT AS label, {_WP_NUMBER} AS wp_number
    FROM {_THRESHOLDS}"""

WRITE_WORKING_POINTS = f"""
    SELECT source, region, wp, variable, {clean("target_eff")} AS target_eff, coalesce(lo, -1e30) AS lo,
           coalesce(hi, 1e30) AS hi, threshold
    FROM {_THRESHOLDS}"""

WP_PIVOT = f"""
    SELECT region, variable, column_no::INT AS column_no, source, wp, hi
    FROM (SELECT region, source, wp,
                 row_number() OVER (PARTITION BY region ORDER BY source, {_WP_NUMBER} NULLS LAST, wp) AS column_no
          FROM working_points WHERE len(cuts) > 0)
    JOIN (SELECT DISTINCT region, variable FROM {unnest_cuts()}) USING (region)
    LEFT JOIN {unnest_cuts()} USING (region, source, wp, variable)"""
