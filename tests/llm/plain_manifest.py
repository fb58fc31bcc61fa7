"""In-memory reference implementation of Merkle trees, used to verify manifests."""

import hashlib
from collections import defaultdict
from itertools import batched


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(leaves, arity):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], arity)])
    return levels


def build_proof_path(levels, node_idx, arity):
    steps = []
    for nodes in levels[:-1]:
        group_start = node_idx - node_idx % arity
        steps.append(
            (
                "".join(nodes[group_start:node_idx]),
                "".join(nodes[node_idx + 1 : group_start + arity]),
            )
        )
        node_idx //= arity
    return steps


def reference_proofs(rows, arity=3):
    """Return (doc_id, leaf, subroot, root, proof) tuples sorted by ID. Each row must start with its ID and source."""
    docs_by_source = defaultdict(list)
    for row in rows:
        docs_by_source[row[1] is not None, (row[1] or "").encode()].append(
            (row[0] is not None, row[0], hash_leaf(row))
        )
    source_groups = [
        sorted(docs_by_source[source]) for source in sorted(docs_by_source)
    ]
    subtrees = [
        build_tree_levels([leaf for *_, leaf in docs], arity) for docs in source_groups
    ]
    top_tree = build_tree_levels([levels[-1][0] for levels in subtrees], arity)
    proofs = [
        (
            doc_id,
            leaf,
            levels[-1][0],
            top_tree[-1][0],
            build_proof_path(levels, leaf_idx, arity)
            + build_proof_path(top_tree, source_idx, arity),
        )
        for source_idx, (docs, levels) in enumerate(zip(source_groups, subtrees))
        for leaf_idx, (_, doc_id, leaf) in enumerate(docs)
    ]
    return sorted(proofs, key=lambda proof: (proof[0] is None, proof[0]))
