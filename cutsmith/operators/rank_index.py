"""Rank-encode training rows for searches that score threshold vectors over many generations.

Each block stores a variable as its sorted distinct values (levels) and a 16-bit rank per row. The values stay in the
JVM, which binary-searches them for each generation's thresholds, so Python receives only row and threshold ranks.
This transfers a quarter of the bytes, replaces a per-row search with a table lookup, and is exact for any threshold.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cutsmith.functions.sql import array, text
from cutsmith.operators.blocks import Block, BlockSums, BlockTransform, TrainingBlocks
from cutsmith.operators.scoring import passing_sums
from cutsmith.operators.search_space import Efficiencies

_RANK_BITS = 16
# The rank after the last level is reserved for missing values, so a block holds one fewer row than there are ranks.
_MAX_ROWS = 2**_RANK_BITS - 1
_INDEX_SCHEMA = "region string, is_signal boolean, weights binary, ranks binary, levels array<array<double>>"


class RankIndex(TrainingBlocks):
    """Rank-encoded ``TrainingBlocks`` for ``Efficiencies`` only, giving the same results at a lower cost per row."""

    def _encoding(self) -> tuple[BlockTransform, str]:
        def encode_block(block: Block) -> Iterator[pa.RecordBatch]:
            for offset in range(0, block.matrix.shape[1], _MAX_ROWS):
                weights, *columns = block.matrix[:, offset : offset + _MAX_ROWS]
                levels, ranks = zip(
                    *(np.unique(column, return_inverse=True) for column in columns)
                )
                yield pa.record_batch(
                    {
                        "region": [block.region],
                        "is_signal": [block.is_signal],
                        "weights": [weights.tobytes()],
                        "ranks": [np.array(ranks, np.uint16).tobytes()],
                        "levels": [
                            [
                                column_levels[~np.isnan(column_levels)]
                                for column_levels in levels
                            ]
                        ],
                    }
                )

        return encode_block, _INDEX_SCHEMA

    def _scan(
        self, measurements: Sequence[Efficiencies]
    ) -> tuple[DataFrame, BlockSums]:
        queries_by_region = defaultdict(list)
        query_spans = []
        for measurement in measurements:
            # value > threshold is equivalent to NOT (value < the next representable float above the threshold).
            bounds = np.where(
                measurement.space.signs > 0,
                measurement.limits,
                np.nextafter(-measurement.limits, np.inf),
            )
            variable_indices = [
                self._variables.index(name) for name in measurement.space.variables
            ]
            query_spans.append(
                (len(queries_by_region[measurement.region]), variable_indices)
            )
            queries_by_region[measurement.region] += [
                {"slot": i, "bounds": variable_bounds}
                for i, variable_bounds in zip(variable_indices, bounds.T.tolist())
            ]

        def compute_block_sums(
            block: pa.StructScalar,
        ) -> Iterator[tuple[int, np.ndarray]]:
            weights = np.frombuffer(block["weights"].as_buffer())
            ranks = np.frombuffer(block["ranks"].as_buffer(), np.uint16).reshape(
                -1, len(weights)
            )
            for i, (measurement, (offset, variable_indices)) in enumerate(
                zip(measurements, query_spans)
            ):
                if measurement.region == block["region"].as_py():
                    level_counts = (
                        block["below"]
                        .values[offset : offset + len(variable_indices)]
                        .flatten()
                        .to_numpy()
                    )
                    features, limits = _as_upper_limits(
                        ranks[variable_indices],
                        level_counts.reshape(len(variable_indices), -1),
                        measurement.space.signs,
                    )
                    yield i, np.append(
                        passing_sums(features, limits, weights), weights.sum()
                    )

        query_schema = "map<string, array<struct<slot: int, bounds: array<double>>>>"
        search_steps = array(str(1 << bit) for bit in reversed(range(_RANK_BITS)))
        binary_search_expr = f"aggregate({search_steps}, 0, (n, step) -> IF(get(levels[q.slot], n + step - 1) < bound, n + step, n))"
        query_result_expr = f"transform(q.bounds, bound -> {binary_search_expr}) || array(size(levels[q.slot]))"
        level_counts_expr = f"transform(from_json({text(json.dumps(queries_by_region))}, '{query_schema}')[region], q -> {query_result_expr})"
        return (
            self._blocks.selectExpr(
                "* EXCEPT (levels)", f"{level_counts_expr} AS below"
            ),
            compute_block_sums,
        )


def _as_upper_limits(
    ranks: np.ndarray, level_counts: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranks and limits, oriented so that a row passes when its rank is below the limit.

    Each row of ``level_counts`` holds the number of levels below each bound, followed by the total number of levels.
    """
    limits = level_counts[:, :-1].astype(float)
    for i in np.flatnonzero(signs < 0):
        # Reverse the rank order. The rank of a missing value wraps around, so it stays above every limit.
        ranks[i], limits[i] = (
            ~ranks[i] + np.uint16(level_counts[i, -1]),
            level_counts[i, -1] - limits[i],
        )
    return ranks, limits.T
