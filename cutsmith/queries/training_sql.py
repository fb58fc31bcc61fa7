"""DuckDB SQL equivalents of the ``cutsmith.queries.training`` queries that do not run a cut search."""

from cutsmith.queries.common_sql import (
    REGIONS,
    TARGETS,
    WEIGHT,
    clean,
    share,
    total,
    value_of,
)

_TRAIN = f"(SELECT * REPLACE ({WEIGHT} AS weight) FROM prepared_electrons WHERE split = 'train')"
_TRAINING_COLUMNS = """
    weight hovere_calibrated relecalisowithea reltrackiso relhcalisowithea sigmaietaieta abs_detain abs_dphiin
    abs_ooemoop""".split()


def _efficiency(cls: str, pass_condition: str) -> str:
    return share(
        total("weight", f"cls = '{cls}' AND {pass_condition}"),
        total("weight", f"cls = '{cls}'"),
        "0",
    )


TRAINING_ROWS = f"""
    SELECT row_id, region, cls, {", ".join(f"if(t.{name} < 0, 0, {clean(f't.{name}')}) AS {name}" for name in _TRAINING_COLUMNS)},
           ({" + ".join(f"if(t.{name} < 0, 1, 0)" for name in _TRAINING_COLUMNS)})::INT AS n_raised
    FROM {_TRAIN} AS t WHERE region IN ('Barrel', 'Endcap')"""

SIGNAL_VALUES = f"""
    SELECT region, cut_variables.*, {value_of("variable")} AS value
    FROM {_TRAIN}, cut_variables WHERE cls = 'signal' AND isfinite(value)"""

CUT_BOUNDS = f"""
    SELECT region, tag, variable, count(*) AS n, quantile_cont(value, 0.001) AS q_low,
           quantile_cont(value, 0.999) AS q_high, greatest({clean("min_value")}, q_low, 0) AS lo,
           least({clean("max_value")}, q_high) AS hi
    FROM ({SIGNAL_VALUES}) GROUP BY region, tag, variable, min_value, max_value"""

SCORE_CANDIDATES = f"""
    WITH rejected AS (
        SELECT DISTINCT candidate_id, row_id, true AS fails
        FROM (SELECT candidate_id, row_id, direction, threshold, {value_of("variable")} AS value
              FROM (SELECT candidate_id, region, unnest(cuts, recursive := true) FROM cut_candidates)
              JOIN {_TRAIN} USING (region) WHERE isfinite(threshold))
        WHERE NOT coalesce(if(direction = 'less', value < threshold, value > threshold), false))
    SELECT candidate_id, region, tag, count(*) FILTER (cls = 'signal' AND fails IS NULL) AS n_signal_passed,
           count(*) FILTER (cls = 'background' AND fails IS NULL) AS n_background_passed,
           {_efficiency("signal", "fails IS NULL")} AS eff_s, {_efficiency("background", "fails IS NULL")} AS eff_b,
           CASE WHEN eff_b + 1e-9 > 0 THEN eff_s / sqrt(eff_b + 1e-9) END AS fom
    FROM cut_candidates LEFT JOIN {_TRAIN} USING (region) LEFT JOIN rejected USING (candidate_id, row_id)
    GROUP BY candidate_id, region, tag"""

BEST_CANDIDATE = f"""
    SELECT region, tag, wp, candidate_id, eff_s, eff_b, fom FROM ({SCORE_CANDIDATES}), {TARGETS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY region, tag, wp
        ORDER BY round(abs(eff_s - target), 10), round(eff_b, 10), round(fom, 10) DESC NULLS LAST, candidate_id)"""

EFFICIENCY_FRONTIER = f"""
    SELECT region, tag, eff_bin, count(*) OVER (PARTITION BY region, tag, eff_bin) AS n_candidates,
           candidate_id, eff_s, eff_b
    FROM (SELECT *, least(greatest(floor(100 * eff_s), 0), 99)::INT AS eff_bin FROM ({SCORE_CANDIDATES}))
    QUALIFY 1 = row_number() OVER (PARTITION BY region, tag, eff_bin ORDER BY round(eff_b, 10), candidate_id)"""

UNBEATEN_CANDIDATES = f"""
    WITH scores AS MATERIALIZED (SELECT *, round(eff_s, 10) AS s, round(eff_b, 10) AS b FROM ({SCORE_CANDIDATES}))
    SELECT candidate_id, region, tag, eff_s, eff_b FROM scores AS own
    WHERE NOT EXISTS (
        FROM scores WHERE region = own.region AND tag = own.tag AND s >= own.s AND b <= own.b
            AND (s > own.s OR b < own.b OR candidate_id < own.candidate_id))"""

SINGLE_CUT_AT_EFFICIENCY = f"""
    WITH cuts AS (SELECT DISTINCT region, variable, direction FROM cut_variables, {REGIONS}),
    long AS (
        SELECT region, variable, direction, cls, greatest(weight, 0) AS weight, if(raw < 0, 0, raw) AS value,
               if(direction = 'less', value, -value) AS looseness
        FROM (SELECT *, {value_of("variable")} AS raw FROM {_TRAIN} JOIN cuts USING (region))),
    running AS (
        SELECT *, {share("sum(weight) OVER (own ORDER BY looseness NULLS LAST)", "sum(weight) OVER own", "0")} AS kept
        FROM long WHERE cls = 'signal' WINDOW own AS (PARTITION BY region, variable, direction)),
    found AS (
        SELECT region, variable, direction, wp, arg_min(value, looseness) AS threshold, min(looseness) AS loosest
        FROM running JOIN {TARGETS} ON kept >= target WHERE value IS NOT NULL GROUP BY ALL),
    scored AS (
        SELECT region, variable, direction, wp, threshold, {_efficiency("signal", "looseness <= loosest")} AS eff_s,
               {_efficiency("background", "looseness <= loosest")} AS eff_b
        FROM found JOIN long USING (region, variable, direction) GROUP BY region, variable, direction, wp, threshold)
    SELECT * FROM (SELECT cuts.*, wp FROM cuts, {TARGETS}) LEFT JOIN scored USING (region, variable, direction, wp)"""
