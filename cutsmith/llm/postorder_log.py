"""Merkle trees of any size, stored as postorder logs of their nodes.

The leaves of a tree are split into aligned blocks, each of which forms a subtree. For each block, the leaves are
appended to a log segment, with every parent written right after its last child. The block roots become the leaves of
the next tier. Segments store no pointers: a node's offset is computed from the sizes of the preceding subtrees.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, expr, sha2

from cutsmith.llm.frames import map_rows

SEGMENTS_SCHEMA = "tree string, tier int, block long, n_blocks long, n_leaves int, height int, nodes array<string>"
# A proof path has one step per level: the concatenated digests of a node's left siblings and of its right siblings.
EMPTY_PATH = "cast(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: parents have ``arity`` children (fewer at a level's end) and blocks span ``block_height`` levels."""

    arity: int = 3
    block_height: int = 5

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(
                "a tree needs an arity of 2 or more, and a block one level or more"
            )

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height

    def height(self, n_leaves: int) -> int:
        """Return the number of levels above the leaves in a tree with ``n_leaves`` leaves."""
        return next(height for height in count() if self.arity**height >= n_leaves)

    def subtree_size(self, height: int) -> int:
        """Return the number of nodes in a perfect subtree of the given height."""
        return (self.arity ** (height + 1) - 1) // (self.arity - 1)

    def position(self, level: int, node_index: str) -> str:
        """Return a SQL expression for a node's offset in its segment. ``level`` and ``node_index`` are zero-based.

        A node is stored ``level`` positions after its last leaf. That leaf is preceded only by perfect subtrees, and
        the base-``arity`` digits of its index give the number of subtrees of each height.
        """
        last_leaf = f"(least(({node_index} + 1) * {self.arity**level}, n_leaves) - 1)"
        offset_terms = (
            f"{last_leaf} div {self.arity**height} % {self.arity} * {self.subtree_size(height)}"
            for height in range(self.block_height)
        )
        return f"int({' + '.join(offset_terms)} + {level})"


def iter_postorder_nodes(
    leaves: Sequence[str], height: int, arity: int
) -> Iterator[str]:
    """Yield the node digests of one subtree in postorder. The last leaf flushes all incomplete sibling groups."""
    pending_by_level: list[list[str]] = [[] for _ in range(height)]
    for leaf_no, node in enumerate(leaves, 1):
        yield node
        for siblings in pending_by_level:
            siblings.append(node)
            if len(siblings) < arity and leaf_no < len(leaves):
                break
            yield (node := hashlib.sha256("".join(siblings).encode()).hexdigest())
            siblings.clear()


def build_tiers(
    leaves: DataFrame, shape: TreeShape, store: Callable[[int, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Return one ``SEGMENTS_SCHEMA`` DataFrame per tier, lowest first, as persisted by ``store(tier, segments)``.

    ``leaves`` has one row per leaf, with its ``tree``, ``digest``, zero-based ``leaf_no`` and the tree's ``n_leaves``.
    """
    tiers = []
    while True:
        tiers.append(
            segments := store(len(tiers), _build_segments(leaves, len(tiers), shape))
        )
        block_root_exprs = (
            "block AS leaf_no",
            "n_blocks AS n_leaves",
            "element_at(nodes, -1) AS digest",
        )
        leaves = segments.filter("n_blocks > 1").selectExpr("tree", *block_root_exprs)
        if leaves.isEmpty():
            return tiers


def get_tree_roots(segments: DataFrame) -> DataFrame:
    """Return the ``root`` digest of each ``tree`` and the ``tier`` that contains it."""
    return segments.filter("n_blocks = 1").selectExpr(
        "tree", "tier", "element_at(nodes, -1) AS root"
    )


def with_proof_paths(
    requests: DataFrame, tiers: Sequence[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add the leaf ``digest``, tree ``root`` and leaf-to-root proof ``path`` to each (``tree``, ``leaf_no``) row.

    ``roots`` is the output of ``get_tree_roots`` plus a ``path`` that continues the proof above each root. Paths are
    propagated top-down through the tiers, so a shared suffix is read once for all the leaves below it, and no segment
    is joined to more than one block of leaves.
    """
    roots = roots.selectExpr("tree", "tier", "0L AS block", "root", "path")

    def join_segments(block_paths: DataFrame, tier: int) -> DataFrame:
        return tiers[tier].join(
            block_paths.filter(f"tier = {tier}"), ["tree", "tier", "block"]
        )

    block_paths = roots
    for tier in range(len(tiers) - 1, 0, -1):
        blocks = join_segments(block_paths, tier).selectExpr(
            "*", "explode(sequence(0, n_leaves - 1)) AS place"
        )
        child_exprs = (
            "tier - 1",
            f"block * {shape.block_leaves} + place",
            "root",
            _extend_proof_path("place", shape),
        )
        block_paths = roots.union(blocks.selectExpr("tree", *child_exprs))

    index = f"int(leaf_no % {shape.block_leaves})"
    keyed = requests.selectExpr(
        "struct(*) AS wanted",
        "tree",
        "leaf_no",
        f"leaf_no div {shape.block_leaves} AS block",
    )
    return keyed.join(
        join_segments(block_paths, 0).hint("merge"), ["tree", "block"]
    ).selectExpr(
        "wanted.*",
        f"nodes[{shape.position(0, index)}] AS digest",
        "root",
        f"{_extend_proof_path(index, shape)} AS path",
    )


def compute_root_from_path(digest: Column, path: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof path."""
    return aggregate(
        path,
        digest,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_segments(leaves: DataFrame, tier: int, shape: TreeShape) -> DataFrame:
    def build_segment(row: dict) -> Iterator[tuple]:
        height = min(shape.height(row["n_leaves"]), shape.block_height)
        n_blocks = -(-row["n_leaves"] // block_size)
        nodes = list(iter_postorder_nodes(row["digests"], height, shape.arity))
        yield row["tree"], tier, row["block"], n_blocks, len(
            row["digests"]
        ), height, nodes

    block_size = shape.block_leaves
    blocks = leaves.groupBy(
        "tree", "n_leaves", expr(f"leaf_no div {block_size} AS block")
    )
    ordered_digests = expr(
        "sort_array(collect_list(struct(leaf_no, digest))).digest AS digests"
    )
    return map_rows(blocks.agg(ordered_digests), SEGMENTS_SCHEMA, build_segment)


def _extend_proof_path(leaf_index: str, shape: TreeShape) -> str:
    """Return a SQL expression that prepends a leaf's proof steps within a segment to the segment root's ``path``."""

    def build_step(level: int) -> str:
        node = f"({leaf_index} div {shape.arity**level})"
        last_node = f"(n_leaves - 1) div {shape.arity**level}"
        first_sibling = f"({node} - {node} % {shape.arity})"
        group = f"sequence({first_sibling}, least({first_sibling} + {shape.arity - 1}, {last_node}))"
        before, after = (
            f"array_join(transform(filter({group}, n -> n {op} {node}), n -> nodes[{shape.position(level, 'n')}]), '')"
            for op in "<>"
        )
        return f"struct({before} AS before, {after} AS after)"

    return f"slice(array({', '.join(map(build_step, range(shape.block_height)))}), 1, height) || path"
