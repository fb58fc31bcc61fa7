"""Scalability tests for the query plans and helpers that jobs rely on to run on a large cluster."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest

from cutsmith.operators.blocks import TASKS_PER_CORE, TrainingBlocks
from cutsmith.operators.rank_index import RankIndex
from cutsmith.operators.scoring import score_candidates
from cutsmith.operators.validation import HeldOut, overlaps
from cutsmith.operators.working_points import WorkingPoints, selected_rows
from cutsmith.queries import training, training_sql, validation, validation_sql
from cutsmith.runtime import collect_bounded, materialize_summary, new_scratch_path
from cutsmith.sources import files
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    session_setting,
    shuffled_columns,
)

# HotSpot does not JIT-compile methods above this bytecode size. They run interpreted, several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.mark.parametrize(
    "query", [validation.nminus1_distribution, validation.cut_flow]
)
def test_codegen_methods_stay_within_jit_size_limit(spark, plain_dir, query, capsys):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        query(spark, plain_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(training.cut_bounds, training_sql.CUT_BOUNDS, id="quantiles"),
        pytest.param(
            validation.reweighted_roc_points,
            validation_sql.REWEIGHTED_ROC_POINTS,
            id="reports",
        ),
    ],
)
def test_results_match_sql_with_broadcast_joins_disabled(
    spark, plain_dir, query, statement
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = query(spark, plain_dir)
        assert "Broadcast" not in physical_plan(result_df)
        assert_same_rows(result_df, run_sql(statement, plain_dir))


@pytest.mark.parametrize("cuts_per_broadcast", [1_000_000, 1_000])
def test_scoring_does_not_shuffle_training_rows(
    spark, plain_dir, monkeypatch, cuts_per_broadcast
):
    monkeypatch.setattr(
        "cutsmith.operators.scoring.CUTS_PER_BROADCAST", cuts_per_broadcast
    )
    monkeypatch.setattr("cutsmith.operators.scoring.CUTS_PER_BATCH", 300)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = training.score_candidates(spark, plain_dir)
        shuffled = shuffled_columns(result_df)
        assert shuffled and not any(
            {"matrix", "weight"} & columns for columns in shuffled
        )
        assert_same_rows(result_df, run_sql(training_sql.SCORE_CANDIDATES, plain_dir))


def test_selection_and_overlaps_scale_to_hundreds_of_working_points(spark):
    cuts_expr = (
        "array(struct('x' AS variable, double(NULL) AS lo, double(id) AS hi)) AS cuts"
    )
    wp_exprs = (
        "'s' AS source",
        "'r' AS region",
        "format_string('%03d', id) AS wp",
        "id / 400 AS target_eff",
    )
    points = WorkingPoints.of(spark.range(400).selectExpr(*wp_exprs, cuts_expr))
    df = spark.range(0, 500, 100).selectExpr(
        "'r' AS region", "'signal' AS cls", "double(id) AS x"
    )
    selected = collect_sorted_rows(
        selected_rows(df, points), "x", "n_passed", "tightest"
    )
    assert selected == [(x, 400 - x, f"{x:03d}") for x in range(0, 400, 100)]
    overlaps_pdf = (
        overlaps(HeldOut(df, ("r",), ()), points).toPandas().set_index(["wp_a", "wp_b"])
    )
    assert len(overlaps_pdf) == 400 * 399 // 2 and overlaps_pdf.nested.all()
    assert overlaps_pdf.loc[
        ("050", "250"), ["n_both", "n_only_b", "n_neither"]
    ].tolist() == [1, 2, 2]


def test_training_rows_are_read_once_before_partitions_are_coalesced(spark):
    n_partitions = TASKS_PER_CORE * spark.sparkContext.defaultParallelism + 1
    rows_read = spark.sparkContext.accumulator(0)
    df = spark.range(100, numPartitions=n_partitions).selectExpr(
        "'r' AS region", "'signal' AS cls", "1D AS weight", "id"
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    request = SimpleNamespace(
        region="r",
        shape=(1,),
        sums=lambda columns, weights: weights[columns["id"] < 25].sum(),
    )
    with TrainingBlocks(df.mapInArrow(count_rows, df.schema), ["r"], ["id"]) as blocks:
        assert rows_read.value == 100
        assert blocks.measure([request])[0].tolist() == [[0.25], [0]]
    assert rows_read.value == 100


def make_signal_df(spark, n_rows):
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "'r' AS region", "'signal' AS cls", "1D AS weight", "id"
    )


def test_rank_index_build_uses_one_python_worker_per_task(spark):
    assert (
        physical_plan(
            RankIndex(make_signal_df(spark, 10), ["r"], ["id"])._blocks
        ).count("MapInArrow")
        == 1
    )


def test_block_scan_limits_arrow_batch_size(spark, monkeypatch):
    def report_max_batch_bytes(batches):
        yield pa.record_batch(
            {"sums": [[float(max(batch.nbytes for batch in batches)), 1.0, 0.0, 0.0]]}
        )

    monkeypatch.setattr(
        "cutsmith.operators.blocks._task_sums", lambda *_: report_max_batch_bytes
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    with TrainingBlocks(make_signal_df(spark, 1_000_000), ["r"], ["id"]) as blocks:
        (max_batch_bytes,) = blocks.measure([SimpleNamespace(region="r", shape=(1,))])
    assert (
        0 < max_batch_bytes[0, 0] < 4_000_000
        and spark.conf.get(conf_key) == original_value
    )


def test_blocks_are_materialized_eagerly_even_with_few_partitions(spark):
    df = make_signal_df(spark, 100)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with RankIndex(df.mapInArrow(count_rows, df.schema), ["r"], ["id"]):
        assert rows_read.value == 100


def test_candidate_scoring_uses_one_python_worker_per_task(spark):
    cuts_expr = "array(struct('id' AS variable, 'less' AS direction, 10D * id AS threshold)) AS cuts"
    candidates_df = spark.range(3).selectExpr(
        "id AS candidate_id", "'r' AS region", "'t' AS tag", cuts_expr
    )
    scores_df = score_candidates(make_signal_df(spark, 100), candidates_df)
    assert physical_plan(scores_df).count("MapInArrow") == 1
    assert collect_sorted_rows(scores_df, "candidate_id", "n_signal_passed") == [
        (0, 0),
        (1, 10),
        (2, 20),
    ]


def test_large_summary_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    assert (
        materialize_summary(
            spark.range(100).mapInArrow(count_rows, "id long"), limit=10
        ).count()
        == rows_computed.value
        == 100
    )


def test_large_summary_is_materialized_to_shared_storage(spark):
    assert materialize_summary(spark.range(10), limit=10).inputFiles() == []
    large_df = materialize_summary(spark.range(11), limit=10)
    shared_dir = (
        files.qualify_path(spark, new_scratch_path(spark, "any"))
        .rpartition("/")[0]
        .partition(":")[2]
    )
    assert (
        large_df.count() == 11
        and large_df.inputFiles()
        and all(shared_dir in path for path in large_df.inputFiles())
    )
    with pytest.raises(ValueError, match="at most 10 slopes"):
        collect_bounded(spark.range(11), "slopes", limit=10)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "table")
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_spark, "table").startswith(
        "hdfs:///shared/table-"
    )


def test_escaped_file_names_are_unique_not_hidden_and_path_safe():
    names = [
        "",
        "%",
        ".",
        "..",
        "../x",
        "a/b",
        "a%2Fb",
        "_hidden",
        "%5Fhidden",
        "é:1",
        "Barrel+Endcap",
    ]
    escaped = [files.file_name(name) for name in names]
    assert len(set(escaped)) == len(names) and escaped[-1] == "Barrel+Endcap"
    assert all(re.fullmatch(r"[^._/:][^/:]*", name) for name in escaped)
