"""DuckDB SQL equivalents of the ``cutsmith.queries.analysis`` queries that do not involve a cut search."""

from cutsmith.queries.calibration_sql import DERIVE_CORRECTIONS, fits_with_row_counts
from cutsmith.queries.events_sql import flat_electrons
from cutsmith.queries.preparation_sql import PREPARED_WITHOUT_SPLIT


def _current_electrons(merged_filter: str) -> str:
    events = f"""(
        SELECT DISTINCT ON (event_id, file_id, attempt) * FROM collisions WHERE {merged_filter}
        QUALIFY attempt = max(attempt) OVER (PARTITION BY sample_name, file_id))"""
    return f"({flat_electrons(events)})"


RECALIBRATE_AFTER_RERUNS = " UNION ALL ".join(
    f"SELECT unnest({batch_numbers}) AS batch_no, * FROM ({fits_with_row_counts(_current_electrons(merged_filter))})"
    for batch_numbers, merged_filter in (
        ([1], "attempt < 2"),
        ([2], "attempt != 2"),
        ([3, 4], "true"),
    )
)

RESUME_ANALYSIS = f"""
    WITH corrections AS MATERIALIZED (
        SELECT correction, list_append(list(eta_min ORDER BY slice_no), max(eta_max)) AS edges,
               list(slope ORDER BY slice_no) AS factors
        FROM ({DERIVE_CORRECTIONS}) GROUP BY correction)
    SELECT region, cls, count(*) - (count(*) + 4) // 5 AS n_train, (count(*) + 4) // 5 AS n_valid, sum(weight) AS sum_w,
           avg(hovere_fullcalibrated) FILTER (isfinite(hovere_fullcalibrated)) AS mean_hovere,
           avg(relecalisowithea_calibrated) FILTER (isfinite(relecalisowithea_calibrated)) AS mean_ecal,
           avg(relhcalisowithea_calibrated) FILTER (isfinite(relhcalisowithea_calibrated)) AS mean_hcal
    FROM ({PREPARED_WITHOUT_SPLIT}) GROUP BY region, cls"""
