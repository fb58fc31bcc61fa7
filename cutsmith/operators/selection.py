"""Filter rows by sample, class and detector region."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row

from cutsmith.functions.sql import (
    array,
    explode_strings,
    is_in,
    referenced_names,
    aliased_columns,
    text,
)
from cutsmith.operators.columns import replace_nans_with_null, resolving, with_columns
from cutsmith.runtime import collect_bounded, literal_table

SIGNAL = "signal"
BACKGROUND = "background"
CLASSES = (SIGNAL, BACKGROUND)


def select_classes(
    electrons: DataFrame, catalog_df: DataFrame, predicates: Mapping[str, str]
) -> DataFrame:
    """Return one row per electron and matching class, adding ``cls`` and ``sample_weight``.

    An electron is in a class if the catalog lists its sample for that class and it satisfies the class's predicate.
    An empty predicate matches every row.
    """
    class_filter = " OR ".join(
        f"cls = {text(name)} AND {_condition(predicate)}"
        for name, predicate in predicates.items()
    )
    sample_classes_df = catalog_df.select("sample_name", "cls", "sample_weight")
    return (
        _prefilter_rows(electrons, predicates, "class predicates")
        .join(sample_classes_df, "sample_name")
        .filter(class_filter)
    )


def assign_regions(df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and matching ``region``. Regions may overlap and leave gaps."""
    regions_expr = array(
        f"IF({_condition(predicate)}, {text(name)}, NULL)"
        for name, predicate in predicates.items()
    )
    filtered_df = _prefilter_rows(df, predicates, "region predicates")
    return with_columns(filtered_df, region=f"explode({regions_expr})").filter(
        "region IS NOT NULL"
    )


def load_samples(
    electrons: DataFrame, catalog_df: DataFrame, predicates: Mapping[str, str]
) -> DataFrame:
    """Apply ``select_classes`` to the first ``max_files`` files of each catalog row; null or <= 0 means no limit.

    Listing the files reads only two columns, and only for samples with a limit. Each sample's cutoff file id is pushed
    down as a filter, so the scan skips later files.
    """
    catalog_rows = collect_bounded(
        catalog_df.filter(is_in("cls", predicates)).select(
            "sample_name", "cls", "max_files"
        ),
        "samples",
    )
    limited_rows = [row for row in catalog_rows if (row.max_files or 0) > 0]
    if not limited_rows:
        return select_classes(electrons, catalog_df, predicates)
    nth_file_ids = _get_nth_file_ids(
        electrons, {(sample, n) for sample, _, n in limited_rows}
    )
    pruned_df = _filter_by_file_cutoff(
        electrons,
        {
            sample_limit[0]: nth_file_ids[sample_limit]
            for sample_limit in max_files_per_sample(catalog_rows).items()
            if sample_limit in nth_file_ids
        },
    )
    schema = (
        f"sample_name string, cls string, last_file {dict(electrons.dtypes)['file_id']}"
    )
    cutoffs_df = literal_table(
        catalog_df.sparkSession,
        (
            (sample, cls, nth_file_ids.get((sample, n)))
            for sample, cls, n in limited_rows
        ),
        schema,
    )
    return (
        select_classes(pruned_df, catalog_df, predicates)
        .join(cutoffs_df.hint("broadcast"), ["sample_name", "cls"], "left")
        .filter("last_file IS NULL OR file_id <= last_file")
        .drop("last_file")
    )


def max_files_per_sample(catalog_rows: Sequence[Row]) -> dict[str, int]:
    """Return the largest ``max_files`` per sample, omitting samples where any class has no limit."""
    unlimited_samples = {
        row.sample_name for row in catalog_rows if (row.max_files or 0) <= 0
    }
    return dict(
        sorted(
            (row.sample_name, row.max_files)
            for row in catalog_rows
            if row.sample_name not in unlimited_samples
        )
    )


def limit_files_per_sample(
    electrons: DataFrame, listing_df: DataFrame, max_files: Mapping[str, int]
) -> DataFrame:
    """Filter electrons to the first ``max_files`` files of each sample.

    Files are chosen from ``listing_df`` (sample_name, file_id), without reading the electron data.
    """
    return _filter_by_file_cutoff(
        electrons,
        {
            sample: cutoff
            for (sample, _), cutoff in _get_nth_file_ids(
                listing_df, max_files.items()
            ).items()
        },
    )


def region_yields(
    selected_df: DataFrame, catalog_df: DataFrame, regions: Mapping[str, str]
) -> DataFrame:
    """Compute the electron count and total weight per catalog row and region, including empty combinations."""
    keys = ["sample_name", "cls", "region"]
    counts_df = (
        assign_regions(selected_df, regions)
        .groupBy(*keys)
        .agg(*aliased_columns(found="count(*)"))
    )
    return (
        with_columns(catalog_df, region=explode_strings(regions))
        .join(counts_df, keys, "left")
        .select(
            *keys,
            *aliased_columns(
                n="coalesce(found, 0)", sum_w="coalesce(found, 0) * sample_weight"
            ),
        )
    )


def _get_nth_file_ids(
    listing_df: DataFrame, file_positions: Collection[tuple[str, int]]
) -> dict[tuple[str, int], Any]:
    """Map each (sample, n) to the sample's n-th file id (1-based), omitting it if the sample has fewer files."""
    positions_df = literal_table(
        listing_df.sparkSession, file_positions, "sample_name string, file_no int"
    )
    files_df = listing_df.filter(
        is_in("sample_name", {sample for sample, _ in file_positions})
    ).select("sample_name", "file_id")
    numbered_df = with_columns(
        files_df.distinct(),
        file_no="row_number() OVER (PARTITION BY sample_name ORDER BY file_id)",
    )
    matched_rows = collect_bounded(
        numbered_df.join(positions_df.hint("broadcast"), positions_df.columns),
        "file caps",
    )
    return {(sample, n): file_id for sample, n, file_id in matched_rows}


def _filter_by_file_cutoff(
    electrons: DataFrame, file_cutoffs: Mapping[str, Any]
) -> DataFrame:
    """Filter out files after each sample's cutoff, using simple comparisons that prune partitions and row groups.

    The predicate is a binary search over sample names, so each row needs few comparisons even with many samples.
    """

    def build_predicate(samples: Sequence[str]) -> str:
        if len(samples) == 1:
            cutoff = file_cutoffs[samples[0]]
            return f"(sample_name != {text(samples[0])} OR file_id <= {text(cutoff) if isinstance(cutoff, str) else cutoff})"
        lower = samples[: len(samples) // 2]
        upper = samples[len(samples) // 2 :]
        pivot = text(upper[0])
        return f"(sample_name < {pivot} AND {build_predicate(lower)} OR sample_name >= {pivot} AND {build_predicate(upper)})"

    return (
        electrons.filter(build_predicate(sorted(file_cutoffs)))
        if file_cutoffs
        else electrons
    )


def _prefilter_rows(
    df: DataFrame, predicates: Mapping[str, str], error_context: str
) -> DataFrame:
    """Filter on the raw values to allow Parquet predicate pushdown, then replace the remaining NaNs with null.

    The caller re-evaluates the predicates on the result, where missing values no longer satisfy any comparison.
    """
    matches_any = " OR ".join(map(_condition, predicates.values()))
    with resolving(error_context):
        return replace_nans_with_null(
            df.filter(matches_any), referenced_names(matches_any, df.columns)
        )


def _condition(predicate: str) -> str:
    return f"({predicate or 'true'})"
