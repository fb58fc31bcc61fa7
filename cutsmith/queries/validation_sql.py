"""DuckDB SQL equivalents of ``cutsmith.queries.validation``, evaluated with one row per electron and cut."""

from cutsmith.queries.calibration_sql import CORRECTED_ELECTRONS
from cutsmith.queries.common_sql import (
    CLASSES,
    PASSES_DEFAULT,
    REGION,
    WEIGHT,
    bins,
    clean,
    in_bin,
    nearest_bin,
    selected,
    share,
    total,
    value_of,
)

HELD_OUT = f"""(
    SELECT * REPLACE ({WEIGHT} AS weight) FROM prepared_electrons WHERE split = 'valid'
    QUALIFY count(DISTINCT cls) OVER (PARTITION BY region) = 2)"""

_POINT = "region, source, wp"
_PT_EDGES = [0, 5, 10, 20, 40, 60, 80, 100, 200]
_MONITORING_BINS = bins(pt=_PT_EDGES, npu=(0, 100, 10), eta=(-2.5, 2.5, 10))
_CUT_VARIABLE_BINS = bins(
    hovere_calibrated=(0, 0.2, 20),
    relecalisowithea_calibrated=(0, 2, 40),
    relhcalisowithea_calibrated=(0, 2, 40),
    reltrackisowithea_calibrated=(0, 2, 40),
    sigmaietaieta=(0, 0.05, 20),
)
_MEASURED_POINTS = f"(SELECT {_POINT} FROM working_points WHERE region IN (SELECT region FROM {HELD_OUT}))"


def unnest_cuts(points: str = "working_points") -> str:
    """Build a subquery with one row per cut and its 1-based ``step`` index."""
    return f"""(
    SELECT * EXCLUDE (cuts), unnest(cuts, recursive := true), generate_subscripts(cuts, 1) AS step FROM {points})"""


def evaluate_cuts(relation: str = HELD_OUT, points: str = "working_points") -> str:
    """Build a subquery that evaluates each row against every working point in its region.

    The result includes pass flags, the variables of the failed cuts and the first failed step.
    """
    return f"""(
    WITH subjects AS MATERIALIZED (SELECT * FROM {relation}),
    tests AS (
        SELECT row_id, source, wp, variable, step, {value_of("variable")} AS value,
               coalesce(value >= coalesce(lo, '-inf') AND value <= coalesce(hi, 'inf'), false) AS inside,
               coalesce(value > coalesce(lo, '-inf') AND value < coalesce(hi, 'inf'), false) AS strictly_inside
        FROM subjects JOIN {unnest_cuts(points)} USING (region)),
    verdicts AS (
        SELECT row_id, source, wp, list(variable) FILTER (NOT inside) AS names,
               min(step) FILTER (NOT inside) AS first_failed,
               bool_and(strictly_inside) AS strictly
        FROM tests GROUP BY ALL)
    SELECT *, coalesce(names, []) AS failed, names IS NULL AS passes, coalesce(strictly, true) AS passes_strict
    FROM subjects JOIN {points} USING (region) LEFT JOIN verdicts USING (row_id, source, wp))"""


def efficiency(
    row_filter: str, pass_condition: str = "passes", weight: str = "weight"
) -> str:
    """Build a SQL expression for the weighted pass fraction of the rows matching ``row_filter``."""
    return share(
        total(weight, f"{row_filter} AND ({pass_condition})"), total(weight, row_filter)
    )


def _join_bins(relation: str, axes: str) -> str:
    return f"""(
    SELECT * FROM {relation} JOIN (
        SELECT row_id, variable, bin FROM {HELD_OUT} JOIN {axes} AS b ON {in_bin(value_of("variable"), "b")}
    ) USING (row_id))"""


_SIGNAL = "cls = 'signal'"
_BACKGROUND = "cls = 'background'"
_EFF_AND_ERR = f"""
    {share("passed_w", "total_w")} AS eff,
    CASE WHEN total_w > 0 AND eff * (1 - eff) >= 0 THEN sqrt(eff * (1 - eff) / total_w) END AS err"""

DEFAULT_WP_EFFICIENCY = f"""
    SELECT region, cls, count(*) AS n, count(*) FILTER (passes) AS n_passed, sum(sample_weight) AS total_w,
           {total("sample_weight", "passes")} AS passed_w, {share("passed_w", "total_w")} AS eff
    FROM (SELECT *, {PASSES_DEFAULT} AS passes FROM {selected()}) WHERE region IS NOT NULL GROUP BY region, cls"""

ROC_POINTS = f"""
    SELECT {_POINT}, count(*) FILTER ({_SIGNAL}) AS n_signal, count(*) FILTER ({_BACKGROUND}) AS n_background,
           count(*) FILTER ({_SIGNAL} AND passes) AS n_signal_passed,
           count(*) FILTER ({_BACKGROUND} AND passes) AS n_background_passed,
           {efficiency(_SIGNAL)} AS eff_s, {efficiency(_BACKGROUND)} AS eff_b, 1 - eff_b AS rejection
    FROM {evaluate_cuts()} GROUP BY {_POINT}"""

VALIDATE_WORKING_POINTS = ROC_POINTS

EFFICIENCY_CURVE = f"""
    SELECT {_POINT}, cls, variable, bin, (lo + hi) / 2 AS center, (hi - lo) / 2 AS half_width,
           {total("weight")} AS total_w, {total("weight", "passes")} AS passed_w, {_EFF_AND_ERR}
    FROM (SELECT * FROM {_MEASURED_POINTS}, {CLASSES}, {_MONITORING_BINS})
    LEFT JOIN {_join_bins(evaluate_cuts(), _MONITORING_BINS)} USING ({_POINT}, cls, variable, bin)
    GROUP BY {_POINT}, cls, variable, bin, lo, hi"""

NMINUS1_EFFICIENCY = f"""
    SELECT {_POINT}, removed, cls, variable, bin, {total("weight")} AS total_w,
           {total("weight", "list_has_all([removed], failed)")} AS passed_w, {_EFF_AND_ERR}
    FROM (SELECT * FROM {_MEASURED_POINTS}
          JOIN (SELECT DISTINCT region, source, variable AS removed FROM {unnest_cuts()}) USING (region, source),
          {CLASSES}, {_MONITORING_BINS})
    LEFT JOIN {_join_bins(evaluate_cuts(), _MONITORING_BINS)} USING ({_POINT}, cls, variable, bin)
    GROUP BY {_POINT}, removed, cls, variable, bin"""

NMINUS1_DISTRIBUTION = f"""
    SELECT {_POINT}, cls, variable, bin, sum_w,
           {share("sum_w", f"width * sum(sum_w) OVER (PARTITION BY {_POINT}, cls, variable)")} AS density, lo, hi
    FROM (SELECT {_POINT}, cls, variable, bin, any_value(hi - lo) AS width,
                 {total("weight", "list_has_all([variable], failed)")} AS sum_w
          FROM (SELECT * FROM {_MEASURED_POINTS}, {CLASSES}, {_CUT_VARIABLE_BINS})
          LEFT JOIN {_join_bins(evaluate_cuts(), _CUT_VARIABLE_BINS)} USING ({_POINT}, cls, variable, bin)
          GROUP BY {_POINT}, cls, variable, bin)
    LEFT JOIN {unnest_cuts()} USING ({_POINT}, variable)"""

CUT_DISTRIBUTION = f"""
    WITH sums AS (
        SELECT region, variable, bin, any_value(hi - lo) AS width, {total("weight", _SIGNAL)} AS s,
               {total("weight", _BACKGROUND)} AS b
        FROM (SELECT * FROM (SELECT DISTINCT region FROM {HELD_OUT}), {_CUT_VARIABLE_BINS})
        LEFT JOIN {_join_bins(HELD_OUT, _CUT_VARIABLE_BINS)} USING (region, variable, bin) GROUP BY region, variable, bin),
    shapes AS (
        SELECT region, variable, bin, {share("s", "width * sum(s) OVER own")} AS density_signal,
               {share("b", "width * sum(b) OVER own")} AS density_background
        FROM sums WINDOW own AS (PARTITION BY region, variable))
    SELECT {_POINT}, variable, bin, density_signal, density_background, hi
    FROM shapes JOIN working_points USING (region) LEFT JOIN {unnest_cuts()} USING ({_POINT}, variable)"""

EFFICIENCY_MAP = f"""
    SELECT {_POINT}, cls, p.bin AS pt_bin, h.bin AS eta_bin, count(*) AS n, sum(weight) AS total_w,
           {total("weight", "passes")} AS passed_w, {share("passed_w", "total_w")} AS eff
    FROM {evaluate_cuts()} JOIN {bins(pt=_PT_EDGES)} AS p ON {in_bin("pt", "p")}
                    JOIN {bins(eta=(-2.5, 2.5, 10))} AS h ON {in_bin("eta", "h")}
    GROUP BY {_POINT}, cls, p.bin, h.bin"""

CUT_FLOW = f"""
    SELECT {_POINT}, cls, step::INT AS step, variable,
           {efficiency("true", "NOT list_contains(failed, variable)")} AS eff_alone,
           {efficiency("true", "passes OR first_failed > step")} AS eff_so_far,
           {efficiency("true", "list_has_all([variable], failed)")} AS eff_without
    FROM {evaluate_cuts()} JOIN {unnest_cuts()} USING ({_POINT}) GROUP BY {_POINT}, cls, step, variable"""

WP_OVERLAP = f"""
    WITH verdicts AS MATERIALIZED {evaluate_cuts()}
    SELECT region, cls, a.source AS source_a, a.wp AS wp_a, b.source AS source_b, b.wp AS wp_b,
           count(*) FILTER (a.passes AND b.passes) AS n_both, count(*) FILTER (a.passes AND NOT b.passes) AS n_only_a,
           count(*) FILTER (NOT a.passes AND b.passes) AS n_only_b,
           count(*) FILTER (NOT a.passes AND NOT b.passes) AS n_neither, n_only_a = 0 OR n_only_b = 0 AS nested
    FROM verdicts AS a JOIN verdicts AS b USING (row_id, region, cls) WHERE (a.source, a.wp) < (b.source, b.wp)
    GROUP BY region, cls, a.source, a.wp, b.source, b.wp"""

OVERTRAINING_CHECK = f"""
    SELECT * EXCLUDE (spread), CASE WHEN spread > 0 THEN (eff_train - eff_valid) / sqrt(spread) END AS pull
    FROM (SELECT {_POINT}, cls, {total("weight", "split = 'train'")} AS train_w,
                 {total("weight", "split = 'valid'")} AS valid_w, {efficiency("split = 'train'")} AS eff_train,
                 {efficiency("split = 'valid'")} AS eff_valid,
                 eff_train * (1 - eff_train) / train_w + eff_valid * (1 - eff_valid) / valid_w AS spread
          FROM {evaluate_cuts(f"(SELECT * REPLACE ({WEIGHT} AS weight) FROM prepared_electrons)")} GROUP BY {_POINT}, cls)
    WHERE train_w > 0 AND valid_w > 0"""

CUT_DECISIONS = f"""
    SELECT row_id, source, wp, len(failed)::INT AS n_failed, passes, passes_strict,
           if(len(failed) = 1, failed[1], NULL) AS only_failed
    FROM {evaluate_cuts("(SELECT * FROM prepared_electrons WHERE split = 'valid')")}"""

_ELECTRONS_ABOVE_MIN_PT = f"(SELECT *, {REGION} AS region FROM {CORRECTED_ELECTRONS} WHERE pt > 10 AND NOT isnan(pt))"

SELECT_ELECTRONS = f"""
    SELECT row_id, sample_name, region, count(*)::INT AS n_passed, string_agg(wp, ',' ORDER BY wp) AS passed,
           first(wp ORDER BY {clean("target_eff")} NULLS LAST, wp) AS tightest
    FROM {evaluate_cuts(_ELECTRONS_ABOVE_MIN_PT)} WHERE source = 'tuned_iso' AND passes GROUP BY ALL"""


def _bin_start_and_step(name: str) -> str:
    """Build SQL for the lower edge and width of 40 equal-width bins over a variable's range in each region."""
    min_expr = f"min({name}) OVER (PARTITION BY region)"
    max_expr = f"max({name}) OVER (PARTITION BY region)"
    return f"""{min_expr} AS {name}_min, {max_expr} AS {name}_max, if({name}_min = {name}_max, 0.5, 0) AS {name}_pad,
        {name}_min - {name}_pad AS {name}_lo, ({name}_max + {name}_pad - {name}_lo) / 40 AS {name}_step"""


_RANGE_CELLS = f"""(
    SELECT row_id, region, cls, weight, len([i FOR i IN range(1, 40) IF pt_lo + i * pt_step <= pt])::INT AS pt_bin,
           len([i FOR i IN range(1, 40) IF eta_lo + i * eta_step <= eta])::INT AS eta_bin
    FROM (SELECT *, {_bin_start_and_step("pt")}, {_bin_start_and_step("eta")} FROM {HELD_OUT} WHERE isfinite(pt) AND isfinite(eta)))"""

REWEIGHT_MAP_ND = f"""
    SELECT region, pt_bin, eta_bin, {total("weight", _SIGNAL)} AS sum_signal,
           {total("weight", _BACKGROUND)} AS sum_background, {share("sum_signal", "sum_background", "0")} AS ratio
    FROM (SELECT region, (i // 40)::INT AS pt_bin, (i % 40)::INT AS eta_bin
          FROM (SELECT DISTINCT region FROM {HELD_OUT}), range(1600) AS cells(i))
    LEFT JOIN {_RANGE_CELLS} USING (region, pt_bin, eta_bin) GROUP BY region, pt_bin, eta_bin"""

REWEIGHTED_ROC_POINTS = f"""
    SELECT {_POINT}, {efficiency(_SIGNAL)} AS eff_s, {efficiency(_BACKGROUND)} AS eff_b_before,
           {efficiency(_BACKGROUND, weight="weight * coalesce(ratio, 0)")} AS eff_b_after
    FROM {evaluate_cuts()} LEFT JOIN (
        SELECT row_id, ratio FROM {_RANGE_CELLS} JOIN ({REWEIGHT_MAP_ND}) USING (region, pt_bin, eta_bin)
    ) USING (row_id) GROUP BY {_POINT}"""

APPLY_REWEIGHT_ND = f"""
    WITH placed AS (
        SELECT e.*, p.bin AS pt_bin, h.bin AS eta_bin, n.bin AS npu_bin,
               {in_bin("pt", "p")} AND {in_bin("eta", "h")} AND {in_bin("npu", "n")} AS inside
        FROM {HELD_OUT} AS e LEFT JOIN {bins(pt=(0, 200, 20))} AS p ON {nearest_bin("pt", "p")}
        LEFT JOIN {bins(eta=(-2.5, 2.5, 10))} AS h ON {nearest_bin("eta", "h")}
        LEFT JOIN {bins(npu=(0, 100, 10))} AS n ON {nearest_bin("npu", "n")}),
    cells AS (
        SELECT region, pt_bin, eta_bin, npu_bin,
               {share(total("weight", _SIGNAL), total("weight", _BACKGROUND))} AS ratio
        FROM placed WHERE inside GROUP BY region, pt_bin, eta_bin, npu_bin)
    SELECT row_id, region, cls, if({_SIGNAL}, 1, coalesce(ratio, 0)) AS factor, weight * factor AS new_weight
    FROM placed LEFT JOIN cells USING (region, pt_bin, eta_bin, npu_bin)"""

_REWEIGHTED_HELD_OUT = f"""(
    WITH placed AS (
        SELECT e.*, p.bin AS pt_bin, h.bin AS eta_bin, {in_bin("pt", "p")} AND {in_bin("eta", "h")} AS fills
        FROM {HELD_OUT} AS e LEFT JOIN {bins(pt=(0, 200, 40))} AS p ON {nearest_bin("pt", "p")}
        LEFT JOIN {bins(eta=(-2.5, 2.5, 40))} AS h ON {nearest_bin("eta", "h")}),
    cells AS (
        SELECT region, pt_bin, eta_bin, {share(total("weight", _BACKGROUND), total("weight", _SIGNAL))} AS ratio
        FROM placed WHERE fills GROUP BY region, pt_bin, eta_bin)
    SELECT * REPLACE (weight * if({_SIGNAL}, coalesce(ratio, 0), 1) AS weight)
    FROM placed LEFT JOIN cells USING (region, pt_bin, eta_bin))"""

VALIDATE_WITH_REWEIGHTING = f"""
    WITH judged AS MATERIALIZED (SELECT * FROM {evaluate_cuts(_REWEIGHTED_HELD_OUT)})
    SELECT {_POINT}, cls, variable, bin, {total("weight")} AS total_w, {total("weight", "passes")} AS passed_w,
           {share("passed_w", "total_w")} AS eff, eff_overall
    FROM (SELECT * FROM (SELECT {_POINT}, cls, {efficiency("true")} AS eff_overall FROM judged GROUP BY {_POINT}, cls),
          {_MONITORING_BINS})
    LEFT JOIN {_join_bins("judged", _MONITORING_BINS)} USING ({_POINT}, cls, variable, bin)
    GROUP BY {_POINT}, cls, variable, bin, eff_overall"""
