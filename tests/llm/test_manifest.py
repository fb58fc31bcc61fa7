"""Tests for postorder logs and the manifests and Merkle proofs built on them."""

import pytest

from cutsmith.llm.manifest import Manifest, write_manifest
from cutsmith.llm.postorder_log import TreeShape, iter_postorder_nodes
from cutsmith.runtime import literal_table
from tests.llm.plain_manifest import digest, reference_proofs, build_tree_levels
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus(sizes):
    """Generate ``sizes[source]`` synthetic documents per source, with ids interleaved across sources."""
    return [
        (i * 10 + offset, source, "xx", i, f"é {i}")
        for offset, source in enumerate(sizes)
        for i in range(sizes[source])
    ]


@pytest.mark.parametrize("shape", [TreeShape(2, 4), TreeShape(3, 3)])
def test_node_positions_match_postorder_layout(spark, shape):
    segments, expected = [], {}
    for n_leaves in range(1, shape.block_leaves + 1):
        levels = build_tree_levels([str(i) for i in range(n_leaves)], shape.arity)
        segments.append(
            (
                n_leaves,
                list(iter_postorder_nodes(levels[0], len(levels) - 1, shape.arity)),
            )
        )
        expected |= {
            (n_leaves, level, i): node
            for level, nodes in enumerate(levels)
            for i, node in enumerate(nodes)
        }
    assert sum(len(nodes) for _, nodes in segments) == len(expected)

    lookup_keys = literal_table(spark, expected, "n_leaves int, level int, no int")
    positions = ", ".join(
        shape.position(level, "no") for level in range(shape.block_height + 1)
    )
    joined = lookup_keys.join(
        literal_table(spark, segments, "n_leaves int, nodes array<string>"), "n_leaves"
    )
    actual = joined.selectExpr(
        "n_leaves", "level", "no", f"nodes[array({positions})[level]]"
    ).collect()
    assert {row[:3]: row[3] for row in actual} == expected


@pytest.mark.parametrize("shape", [TreeShape(3, 1), TreeShape(3, 2), TreeShape(2, 3)])
def test_proofs_match_level_by_level_reference(spark, folder, shape):
    rows = make_corpus({"b": 28, None: 1, "": 2, "é": 9, "B": 10})
    manifest = write_manifest(
        literal_table(spark, rows, SCHEMA).repartition(3), folder, shape=shape
    )
    expected = reference_proofs(rows, shape.arity)
    assert collect_sorted_rows(manifest.proofs().drop("source")) == expected
    assert Manifest.open(spark, folder) == manifest and manifest.root == expected[0][3]


def test_detects_changed_rows_and_sources(spark, folder):
    rows = make_corpus({"a": 5, "b": 4})
    manifest = write_manifest(literal_table(spark, rows, SCHEMA), folder)
    changed_docs = literal_table(
        spark, [(*rows[0][:4], "other"), *rows[1:], (99, "a", "xx", 0, "new")], SCHEMA
    )
    results_by_id = {row.doc_id: row for row in manifest.verify(changed_docs).collect()}
    assert len(results_by_id) == 10 and sorted(
        doc_id for doc_id, row in results_by_id.items() if not row.verified
    ) == [0, 99]
    assert (
        results_by_id[0].folded_root not in (None, manifest.root)
        and results_by_id[99].folded_root is None
    )

    new_manifest = write_manifest(changed_docs, f"{folder}-later")
    assert collect_sorted_rows(
        new_manifest.subroots().subtract(manifest.subroots()), "source"
    ) == [("a",)]
    assert collect_sorted_rows(
        manifest.proofs(changed_docs.filter("doc_id IN (11, 99)")), "doc_id", "source"
    ) == [(11, "b")]


def test_edge_case_rows(spark, folder):
    duplicate_row = (3, "s", "", 0, "")
    rows = [(None,) * 5, (1, "s", None, None, "x" * 2_000_000), (2, "s", "-", -1, None)]
    rows += [duplicate_row, duplicate_row, (*duplicate_row[:4], "same id")]
    docs = literal_table(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS tree", "2 AS digest", "3 AS found", "4 AS root"
    )
    manifest = write_manifest(docs, folder)
    assert manifest.root == reference_proofs(rows)[0][3]
    assert collect_sorted_rows(manifest.verify(docs), "doc_id", "verified") == [
        (doc_id, True) for doc_id in (1, 2, 3, 3, 3, None)
    ]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark, folder):
    single_doc = literal_table(spark, [(7, None, "é", 0, "")], SCHEMA)
    assert write_manifest(single_doc, f"{folder}/lone").root == digest(
        "1:7", "-", "2:é", "1:0", "0:"
    )
    empty_manifest = write_manifest(single_doc.limit(0), f"{folder}/empty")
    assert empty_manifest.root is None and collect_sorted_rows(
        empty_manifest.verify(single_doc), "doc_id", "verified"
    ) == [(7, False)]
