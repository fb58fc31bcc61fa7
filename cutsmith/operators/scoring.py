"""Score threshold vectors against all training rows, and rank them.

Cuts are strict inequalities: a row passes a 'less' cut below the threshold and any other cut above it. Missing values
fail the cut. Missing or non-finite thresholds are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cutsmith.functions.numeric import is_finite, safe_divide, root, sum_where
from cutsmith.functions.sql import aliased_columns, number, text, string_array
from cutsmith.operators.blocks import Block, BlockTransform, map_blocks
from cutsmith.operators.columns import with_columns
from cutsmith.runtime import collect_bounded, materialize

LESS, GREATER = "less", "greater"
# Approximate number of cuts per batch evaluated against a block of rows, and per broadcast to the executors.
CUTS_PER_BATCH = 4_096
CUTS_PER_BROADCAST = 262_144
# Keeps the figure of merit finite for cuts that pass no background.
BACKGROUND_FLOOR = 1e-9
# Scores are rounded to this many decimals for ranking, so that summation order cannot affect tie-breaking.
RANKING_DECIMALS = 10


def sign(direction: str) -> float:
    """Return the multiplier that converts a cut in this direction into an upper limit."""
    return 1.0 if direction == LESS else -1.0


def passing_sums(
    features: Sequence[np.ndarray], limits: np.ndarray, *weight_arrays: np.ndarray
) -> np.ndarray:
    """Sum the weights of the passing rows for each weight array and candidate (row of ``limits``).

    A row passes if it is below all of the candidate's limits; NaN means no limit. A value's rank among a feature's
    limits selects a precomputed bitmask of the candidates it passes, so one bitwise AND evaluates 64 candidates.
    Weights are then summed per byte pattern, 8 candidates at a time.
    """
    n_candidates = len(limits)
    n_bytes = math.ceil(n_candidates / 8)
    n_words = math.ceil(n_candidates / 64)
    pass_mask = np.full(
        (len(weight_arrays[0]), n_words), np.iinfo(np.uint64).max, np.uint64
    )
    for values, feature_limits in zip(features, limits.T):
        levels = np.unique(feature_limits[~np.isnan(feature_limits)])
        masks_by_rank = np.zeros((len(levels) + 1, 8 * n_words), np.uint8)
        masks_by_rank[:, :n_bytes] = np.packbits(
            ~(np.append(levels, np.inf)[:, None] > feature_limits), axis=1
        )
        pass_mask &= masks_by_rank.view(np.uint64).take(
            _lookup_ranks(levels, values), axis=0
        )
    byte_patterns = pass_mask.view(np.uint8).T[:n_bytes]
    pattern_sums = np.array(
        [
            [np.bincount(byte, weights, 256) for byte in byte_patterns]
            for weights in weight_arrays
        ]
    )
    pattern_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    return np.einsum("wbp,pc->wbc", pattern_sums, pattern_bits).reshape(
        len(weight_arrays), -1
    )[:, :n_candidates]


def score_candidates(df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Score each candidate (candidate_id, region, tag, cuts) against the weighted rows of its region.

    Returns the used and passing row counts of both classes, their efficiencies (0 unless the class has positive
    weight) and ``fom`` = eff_s / sqrt(eff_b). Candidates are counted and broadcast in chunks of bounded size, so any
    number of candidates and rows is supported. Only per-candidate sums are shuffled, not the input rows.
    """
    cuts_df = candidates_df.selectExpr("region", "inline_outer(cuts)")
    cut_counts = collect_bounded(
        cuts_df.groupBy("region", "variable", "direction").agg(
            *aliased_columns(n="count(*)")
        ),
        "kinds of cut",
    )
    features = sorted(
        {
            (row.variable, row.direction)
            for row in cut_counts
            if row.variable is not None
        }
    )
    variables = sorted({variable for variable, _ in features})
    regions = sorted({row.region for row in cut_counts})
    max_cuts_per_region = max(
        (
            sum(row.n for row in cut_counts if row.region == region)
            for region in regions
        ),
        default=1,
    )

    batch_no_expr = f"pmod(xxhash64(candidate_id), {math.ceil(max_cuts_per_region / CUTS_PER_BATCH)})"
    batches_df = (
        candidates_df.select(
            "region",
            "candidate_id",
            *aliased_columns(batch_no=batch_no_expr, limits=_upper_limits(features)),
        )
        .groupBy("region", "batch_no")
        .agg(*aliased_columns(members="collect_list(struct(candidate_id, limits))"))
        .selectExpr(
            "region", "members.candidate_id AS ids", "flatten(members.limits) AS limits"
        )
    )
    n_chunks = math.ceil(sum(row.n for row in cut_counts) / CUTS_PER_BROADCAST)

    def compute_chunk_sums(chunk_df: DataFrame) -> DataFrame:
        sum_types = {
            "n": "bigint",
            "w": "double",
            "n_passed": "bigint",
            "passed_w": "double",
        }
        schema = f"candidate_id bigint, is_signal boolean, {', '.join(map(' '.join, sum_types.items()))}"
        block_sums_df = map_blocks(
            df,
            regions,
            variables,
            _make_block_scorer(chunk_df, variables, features),
            schema,
        )
        return block_sums_df.groupBy("candidate_id", "is_signal").agg(
            *aliased_columns(**{name: f"sum({name})" for name in sum_types})
        )

    # All chunks but one are materialized eagerly, so that only one broadcast is in use at a time.
    chunk_no_expr = f"pmod(batch_no + xxhash64(region) % 65536, {max(n_chunks, 1)})"
    partial_sums_df = compute_chunk_sums(batches_df.filter(f"{chunk_no_expr} = 0"))
    for chunk_no in range(1, n_chunks):
        partial_sums_df = partial_sums_df.union(
            materialize(
                compute_chunk_sums(batches_df.filter(f"{chunk_no_expr} = {chunk_no}"))
            )
        )
    score_exprs = {}
    for cls, efficiency_col, in_class in (
        ("signal", "eff_s", "is_signal"),
        ("background", "eff_b", "NOT is_signal"),
    ):
        score_exprs[f"n_{cls}_used"] = sum_where(in_class, "n")
        score_exprs[f"n_{cls}_passed"] = sum_where(in_class, "n_passed")
        score_exprs[efficiency_col] = safe_divide(
            sum_where(in_class, "passed_w"), sum_where(in_class, "w"), "0D"
        )
    scores_df = (
        candidates_df.select("candidate_id", "region", "tag")
        .join(
            partial_sums_df.groupBy("candidate_id").agg(
                *aliased_columns(**score_exprs)
            ),
            "candidate_id",
            "left",
        )
        .fillna(0, list(score_exprs))
    )
    return with_columns(
        scores_df, fom=safe_divide("eff_s", root(f"eff_b + {number(BACKGROUND_FLOOR)}"))
    )


def best_candidates(scores_df: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Select the candidate closest to each target signal efficiency, per region and tag.

    Ties are broken by the lowest background efficiency.
    """
    sort_keys = [
        _round_score("abs(eff_s - target)"),
        _round_score("eff_b"),
        "fom IS NULL",
        _round_score("-fom"),
        "candidate_id",
    ]
    best_candidate_expr = f"min_by(struct(candidate_id, eff_s, eff_b, fom), struct({', '.join(sort_keys)}))"
    return (
        scores_df.selectExpr("*", explode_targets(targets))
        .groupBy("region", "tag", "wp")
        .agg(*aliased_columns(winner=best_candidate_expr))
        .select("region", "tag", "wp", "winner.*")
    )


def efficiency_frontier(scores_df: DataFrame, n_bins: int = 100) -> DataFrame:
    """Select the candidate with the lowest background efficiency per region, tag and signal efficiency bin."""
    eff_bin_expr = f"int(least(greatest(floor({n_bins} * eff_s), 0), {n_bins - 1}))"
    best_candidate_expr = f"min_by(struct(candidate_id, eff_s, eff_b), struct({_round_score('eff_b')}, candidate_id))"
    return (
        scores_df.groupBy("region", "tag", *aliased_columns(eff_bin=eff_bin_expr))
        .agg(*aliased_columns(n_candidates="count(*)", winner=best_candidate_expr))
        .select("region", "tag", "eff_bin", "n_candidates", "winner.*")
    )


def explode_targets(targets: Mapping[str, float]) -> str:
    """Build a SQL expression that generates one (wp, target) row per named target efficiency."""
    map_args = ", ".join(
        f"{text(name)}, {number(target)}" for name, target in targets.items()
    )
    return f"explode(map({map_args})) AS (wp, target)"


def _lookup_ranks(levels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the sorted levels at or below each value. Rank-encoded values have a small range and use a lookup table."""
    if values.dtype == np.uint16:
        return np.bincount(levels.astype(int)).cumsum().take(values, mode="clip")
    return np.searchsorted(levels, values, side="right")


def _round_score(score_expr: str) -> str:
    return f"round({score_expr}, {RANKING_DECIMALS})"


def _upper_limits(features: Sequence[tuple[str, str]]) -> str:
    """Build a SQL array of a candidate's upper limit per (variable, direction), with null where it has no cut."""
    variables = string_array(name for name, _ in features)
    directions = string_array(direction for _, direction in features)
    cut_applies = f"c.variable = v AND c.direction = d AND {is_finite('c.threshold')}"
    limit_expr = f"IF({cut_applies}, IF(c.direction = {text(LESS)}, c.threshold, -c.threshold), NULL)"
    return f"zip_with({variables}, {directions}, (v, d) -> array_min(transform(cuts, c -> {limit_expr})))"


def _make_block_scorer(
    chunk_df: DataFrame, variables: Sequence[str], features: Sequence[tuple[str, str]]
) -> BlockTransform:
    """Broadcast a chunk of candidates and return a function that scores a block against them.

    The function emits one row of sums per candidate in the block's region.
    """
    batches_by_region = defaultdict(list)
    for region, ids, limits in zip(*chunk_df.toArrow().columns):
        limit_matrix = limits.values.to_numpy(zero_copy_only=False).reshape(
            len(ids), len(features)
        )
        batches_by_region[region.as_py()].append((ids.as_py(), limit_matrix))
    broadcast_batches = chunk_df.sparkSession.sparkContext.broadcast(batches_by_region)

    def score_block(block: Block) -> Iterator[pa.RecordBatch]:
        weights, *columns = block.matrix
        signed_features = [
            sign(direction) * columns[variables.index(variable)]
            for variable, direction in features
        ]
        for ids, limits in broadcast_batches.value[block.region]:
            n_passed, passed_w = passing_sums(
                signed_features, limits, np.ones_like(weights), weights
            )
            yield pa.record_batch(
                {
                    "candidate_id": pa.array(ids, pa.int64()),
                    "is_signal": np.full(len(ids), block.is_signal),
                    "n": np.full(len(ids), len(weights)),
                    "w": np.full(len(ids), weights.sum()),
                    "n_passed": n_passed.astype(np.int64),
                    "passed_w": passed_w,
                }
            )

    return score_block
