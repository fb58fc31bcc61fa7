"""Incrementally update the stored signal and background histograms without reprocessing earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.binning import Axes
from cutsmith.functions.sql import aliased_columns, quote, text
from cutsmith.operators.reweighting import cell_columns, cell_histogram
from cutsmith.sources.store import TableStore


def merge_spectra(batch_df: DataFrame, grid: Axes, folder: str, batch_id: str) -> bool:
    """Merge a batch of classified electrons into the stored histograms.

    Idempotent: returns False without writing if ``batch_id`` has already been committed.
    """
    store = TableStore(batch_df.sparkSession, folder)
    if (
        store.latest
        and not store.commits().filter(f"note.batch_id = {text(batch_id)}").isEmpty()
    ):
        return False
    edges = {name: list(binning.edges) for name, binning in grid.items()}
    cells = cell_histogram(batch_df, grid, "sample_weight")
    if store.latest:
        if store.latest.note["edges"] != edges:
            raise ValueError(f"the histograms in {folder} were filled on another grid")
        cells = (
            cells.unionByName(store.read_latest("cells"))
            .groupBy("cls", *map(quote, cell_columns(grid)))
            .agg(*aliased_columns(n="sum(n)", sum_w="sum(sum_w)"))
        )
    store.commit(store.write({"cells": cells}), batch_id=batch_id, edges=edges)
    return True


def read_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored count ``n`` and weight sum ``sum_w`` for each class and non-empty cell."""
    return TableStore(spark, folder).read_latest("cells")
