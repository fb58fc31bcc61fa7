"""DuckDB reference SQL for the queries in ``cutsmith.queries.preparation``."""

from cutsmith.queries.calibration_sql import CORRECTED_ELECTRONS, ID_VARIABLE_NAMES
from cutsmith.queries.common_sql import (
    CLASSES,
    REGIONS,
    RELATIVE_ISOLATIONS,
    bins,
    clean,
    in_bin,
    nearest_bin,
    selected,
    share,
    total,
    value_of,
)
from cutsmith.sources.tables import ELECTRON_FIELDS

INSPECTED = {
    "pt": (0, 200, 40),
    "eta": (-3, 3, 24),
    "phi": (-3.2, 3.2, 40),
    "missinghits": (0, 4, 4),
    "ooemoop": (-0.2, 0.2, 40),
    "r9": (0, 1, 40),
    "sigmaietaieta": (0, 0.05, 20),
    "npu": (0, 100, 50),
    **dict.fromkeys(
        ("hovere", "hovere_calibrated", "hovere_fullcalibrated"), (0, 0.2, 20)
    ),
    **dict.fromkeys(("abs_detain", "abs_dphiin", "abs_ooemoop"), (0, 0.2, 20)),
    **dict.fromkeys(("ecaliso", "hcaliso", "trackiso"), (0, 20, 40)),
    **dict.fromkeys(RELATIVE_ISOLATIONS, (0, 2, 40)),
}

_COLUMN_TYPES = {
    "row_id": "bigint",
    "sample_name": "string",
    "file_id": "bigint",
    "written_at": "timestamp",
    **dict.fromkeys(("status", "npu", "rho", *ELECTRON_FIELDS), "double"),
}


def _column_profile(column_no: int, name: str, data_type: str) -> str:
    is_numeric = data_type in ("bigint", "double")
    value_expr = clean(name) if is_numeric else "NULL::DOUBLE"
    return f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type, count(*) AS n_rows,
           count(*) - count({value_expr if is_numeric else name}) AS n_missing, min({value_expr}) AS min_value,
           max({value_expr}) AS max_value, arg_min_null({value_expr}, row_id) AS first_value
    FROM electrons"""


DATASET_PROFILE = " UNION ALL ".join(
    _column_profile(i, *column) for i, column in enumerate(_COLUMN_TYPES.items())
)

SCAN_SAMPLES = """
    SELECT row_id, cls, sample_name, file_id, sample_weight, status, pt, eta
    FROM electrons JOIN sample_catalog USING (sample_name)
    QUALIFY coalesce(max_files, 0) <= 0
         OR dense_rank() OVER (PARTITION BY sample_name, cls ORDER BY file_id) <= max_files"""

CLASS_REGION_YIELDS = f"""
    SELECT c.sample_name, c.cls, r.region, count(row_id) AS n, count(row_id) * c.sample_weight AS sum_w
    FROM (SELECT *, unnest(['Barrel', 'Endcap', 'Barrel+Endcap']) AS region FROM sample_catalog) AS r
    JOIN sample_catalog AS c USING (sample_name, cls)
    LEFT JOIN {selected()} AS e ON e.sample_name = c.sample_name AND e.cls = c.cls AND contains(r.region, e.region)
    GROUP BY c.sample_name, c.cls, r.region, c.sample_weight"""

_PT_BINS = bins(pt=(0, 200, 200))
_ETA_BINS = bins(eta=(-3, 3, 50))

PT_ETA_HISTOGRAM = f"""
    SELECT cls, p.bin AS pt_bin, h.bin AS eta_bin, count(*) AS n, sum(sample_weight) AS sum_w
    FROM {selected()} JOIN {_PT_BINS} AS p ON {in_bin("pt", "p")} JOIN {_ETA_BINS} AS h ON {in_bin("eta", "h")}
    GROUP BY ALL"""

MERGE_HISTOGRAM_2D = PT_ETA_HISTOGRAM

REWEIGHT_MAP_2D = f"""
    SELECT pt_bin, eta_bin, {total("sum_w", "cls = 'signal'")} AS sum_signal,
           {total("sum_w", "cls = 'background'")} AS sum_background,
           {share("sum_background", "sum_signal", "1")} AS signal_factor,
           {share("sum_signal", "sum_background", "1")} AS background_factor
    FROM (SELECT (i // 50)::INT AS pt_bin, (i % 50)::INT AS eta_bin FROM range(10000) AS cells(i))
    LEFT JOIN ({PT_ETA_HISTOGRAM}) USING (pt_bin, eta_bin) GROUP BY pt_bin, eta_bin"""


def _reweighted_sql(reweighted_class: str, electrons: str = "electrons") -> str:
    return f"""(
    SELECT e.*, pt_bin, eta_bin, sample_weight * if(cls = '{reweighted_class}', {reweighted_class}_factor, 1) AS weight
    FROM {selected(electrons)} AS e
    JOIN {_PT_BINS} AS p ON {nearest_bin("pt", "p")} JOIN {_ETA_BINS} AS h ON {nearest_bin("eta", "h")}
    JOIN ({REWEIGHT_MAP_2D}) ON pt_bin = p.bin AND eta_bin = h.bin
    WHERE region IS NOT NULL)"""


REWEIGHT_SIGNAL = f"SELECT row_id, region, cls, pt_bin, eta_bin, weight FROM {_reweighted_sql('signal')}"

REWEIGHT_BACKGROUND = f"SELECT row_id, region, cls, pt_bin, eta_bin, weight FROM {_reweighted_sql('background')}"

REWEIGHT_CLOSURE = f"""
    SELECT b.region, variable, bin, {total("sample_weight", "cls = 'signal'")} AS signal_before,
           {total("weight", "cls = 'signal'")} AS signal_after, {total("weight", "cls = 'background'")} AS background,
           {share("signal_after", "background")} AS closure
    FROM (SELECT * FROM {REGIONS}, {bins(pt=INSPECTED["pt"], eta=INSPECTED["eta"])}) AS b
    LEFT JOIN {_reweighted_sql("signal")} AS e ON e.region = b.region AND {in_bin("if(variable = 'pt', pt, eta)", "b")}
    GROUP BY b.region, variable, bin"""

_PREPARED = _reweighted_sql("signal", CORRECTED_ELECTRONS)

PREPARED_WITHOUT_SPLIT = f"SELECT row_id, region, cls, weight, {', '.join(ID_VARIABLE_NAMES)} FROM {_PREPARED}"

_BINNED = f"""
    WITH axes AS MATERIALIZED {bins(**INSPECTED)},
    grid AS (SELECT * FROM {REGIONS}, {CLASSES}, axes),
    long AS MATERIALIZED (
        SELECT region, cls, sample_name, file_id, weight, variable, {value_of("variable", list(INSPECTED))} AS value
        FROM (SELECT *, unnest({list(INSPECTED)}) AS variable FROM {_PREPARED})),
    binned AS (
        SELECT long.*, bin, hi - lo AS width FROM long JOIN axes AS b USING (variable) WHERE {in_bin("value", "b")})"""

INSPECT_DISTRIBUTIONS = f"""{_BINNED}
    SELECT region, cls, variable, bin, (lo + hi) / 2 AS center, n, sum_w,
           {share("sum_w", "(hi - lo) * sum(sum_w) OVER (PARTITION BY region, cls, variable)")} AS density
    FROM (SELECT grid.*, count(weight) AS n, {total("weight")} AS sum_w
          FROM grid LEFT JOIN binned USING (region, cls, variable, bin) GROUP BY ALL)"""

HISTOGRAM_FILE_SUM = f"""{_BINNED},
    files AS (
        SELECT region, cls, variable, sample_name, file_id, sum(weight) AS file_weight
        FROM binned GROUP BY ALL HAVING sum(weight) > 0),
    sums AS (
        SELECT region, cls, variable, bin, sum(weight / (width * file_weight)) AS density_sum
        FROM binned JOIN files USING (region, cls, variable, sample_name, file_id) GROUP BY ALL)
    SELECT region, cls, variable, bin, coalesce(n_files, 0) AS n_files, coalesce(density_sum, 0) AS density_sum
    FROM grid LEFT JOIN sums USING (region, cls, variable, bin)
    LEFT JOIN (SELECT region, cls, variable, count(*) AS n_files FROM files GROUP BY ALL)
    USING (region, cls, variable)"""

ORDERED_SPLIT = f"""
    SELECT row_id, region, cls, row_no, if(row_no > n - (n + 4) // 5, 'valid', 'train') AS split
    FROM (SELECT *, row_number() OVER (PARTITION BY region, cls ORDER BY row_id) AS row_no,
                 count(*) OVER (PARTITION BY region, cls) AS n
          FROM {selected()} WHERE region IS NOT NULL)"""

SPLIT_SUMMARY = f"""
    SELECT region, cls, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'valid') AS n_valid,
           count(split) AS n_total, {share("100e0 * n_train", "n_total", "0")} AS train_percent
    FROM (SELECT DISTINCT region, classes.cls FROM prepared_electrons, {CLASSES})
    LEFT JOIN prepared_electrons USING (region, cls) GROUP BY region, cls"""
