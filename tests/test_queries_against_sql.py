"""Tests that queries with a SQL equivalent match DuckDB's results on the same tables."""

import inspect

import pytest

from cutsmith.queries import (
    preparation,
    preparation_sql,
    working_points,
)
from tests.support import assert_same_rows, run_sql


def test_prepared_rows_match_sql_with_20_percent_validation_split_per_group(
    spark, data_dir
):
    prepared_df = preparation.prepare_datasets(spark, data_dir)
    assert_same_rows(
        prepared_df.drop("split"),
        run_sql(preparation_sql.PREPARED_WITHOUT_SPLIT, data_dir),
    )
    assert_same_rows(
        prepared_df.select("row_id", "region", "cls", "split"),
        preparation.shuffled_split(spark, data_dir),
    )
    for _, group in prepared_df.toPandas().groupby(["region", "cls"]):
        assert (group.split == "valid").sum() == (len(group) + 4) // 5
