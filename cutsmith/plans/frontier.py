"""Compute the Pareto frontier of signal vs. background efficiency once, then look up cuts for any target."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.operators.exploration import (
    ScoredCuts,
    optimise_cuts_jointly,
    scan_single_cuts,
)
from cutsmith.operators.scoring import GREATER, LESS
from cutsmith.operators.search_space import SearchSpace
from cutsmith.operators.skyline import best_at_targets, skyline
from cutsmith.plans.training import (
    optimizer_rows,
    train_rows_and_spaces,
    training_blocks,
)
from cutsmith.runtime import literal_table
from cutsmith.settings import Settings
from cutsmith.sources.tables import read_table, write_table

FRONTIER = "frontier"
FRONTIER_SCHEMA = """
    region string, tag string, eff_s double, eff_b double,
    cuts array<struct<variable: string, direction: string, threshold: double>>"""
_SPACE_KEY = ("region", "tag")


def train_frontier(
    prepared_df: DataFrame, cut_variables: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Search the train split once per region and tag, and write the Pareto frontier to ``<folder>/frontier``."""
    frontier_df = skyline(
        scored_vectors(prepared_df, cut_variables, settings), _SPACE_KEY, "vector_no"
    ).drop("vector_no")
    return write_table(
        frontier_df.hint("rebalance", *_SPACE_KEY), f"{folder}/{FRONTIER}", _SPACE_KEY
    )


def scored_vectors(
    prepared_df: DataFrame, cut_variables: DataFrame, settings: Settings
) -> DataFrame:
    """Return the scored cut vectors, indexed by ``vector_no``, excluding those dominated within their own scan."""
    train_df, spaces = train_rows_and_spaces(prepared_df, cut_variables, settings)
    searches = {
        (space, "lone"): scan_single_cuts(space, settings.frontier) for space in spaces
    }
    searches |= {
        (space, "all"): optimise_cuts_jointly(
            space, settings.frontier, settings.search_seed
        )
        for space in spaces
    }
    with training_blocks(optimizer_rows(train_df, spaces, settings), spaces) as blocks:
        return _vectors_to_df(prepared_df.sparkSession, blocks.run(searches))


def read_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Read the frontier written by ``train_frontier``."""
    return read_table(
        spark, f"{folder}/{FRONTIER}", StructType.fromDDL(FRONTIER_SCHEMA), _SPACE_KEY
    )


def cuts_for_targets(frontier_df: DataFrame, targets: Sequence[float]) -> DataFrame:
    """Look up the stored cuts that meet each target signal efficiency with the lowest background efficiency.

    Returns one row per region, tag, target and variable, without reading electron data or running a search. If a
    target is not ``reached``, the cuts with the highest signal efficiency are returned.
    """
    best_cuts = best_at_targets(frontier_df, _SPACE_KEY, targets)
    return best_cuts.selectExpr(
        *_SPACE_KEY, "target", "inline(cuts)", "eff_s", "eff_b", "reached"
    )


def _vectors_to_df(
    spark: SparkSession, results: Mapping[tuple[SearchSpace, str], Sequence[ScoredCuts]]
) -> DataFrame:
    rows = []
    for (space, _), scans in results.items():
        directions = [LESS if sign > 0 else GREATER for sign in space.signs]
        for scan in scans:
            for thresholds, *scores in zip(
                (scan.limits * space.signs + 0.0).tolist(), scan.eff_s, scan.eff_b
            ):
                cuts = list(zip(space.variables, directions, thresholds))
                rows.append((space.region, space.tag, *scores, cuts, len(rows)))
    return literal_table(spark, rows, f"{FRONTIER_SCHEMA}, vector_no int")
