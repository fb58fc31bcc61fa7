"""Assertion helpers and builders for small test datasets."""

import datetime
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from cutsmith.runtime import literal_table
from cutsmith.sources.tables import EVENTS_SCHEMA

NAN = math.nan


def run_sql(statement, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in statement
        ):
            # Parquet statistics exclude NaN, so DuckDB assumes there are no NaNs unless can_have_nan is set.
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}', can_have_nan = true)"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two tables have the same columns and rows, ignoring row order and comparing doubles to 9 digits."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected.cast(_make_nullable(actual.schema)))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {actual.column_names}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def near(expected):
    """Wrap an expected value, row or list so that numbers compare to 9 digits and everything else exactly."""
    if isinstance(expected, list | tuple):
        return type(expected)(map(near, expected))
    if expected is None or isinstance(expected, str):
        return expected
    return pytest.approx(expected, rel=1e-9, abs=1e-12, nan_ok=True)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


@contextmanager
def no_spark_job(spark):
    """Fail if the block starts a Spark job."""
    sc = spark.sparkContext
    job_group = f"expected-idle-{datetime.datetime.now().isoformat()}"
    sc.setJobGroup(job_group, job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def session_setting(spark, key, value):
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def electron(eta=0.0, phi=0.0, pt=30.0, **fields):
    return {"pt": pt, "eta": eta, "phi": phi, **fields}


def make_particle(pdgid=11, status=1, mother=-1, eta=0.0, phi=0.0):
    return {
        "pt": 25.0,
        "eta": eta,
        "phi": phi,
        "mass": 0.0,
        "pdgid": pdgid,
        "status": status,
        "mother_idx": mother,
    }


def make_event(
    event_id,
    reco=(),
    truth=(),
    sample="peak",
    file_id=1,
    attempt=1,
    day=3,
    npu=40,
    rho=20.0,
):
    written_at = datetime.datetime(2025, 3, day, 23, 30, tzinfo=datetime.UTC)
    return (
        event_id,
        sample,
        file_id,
        attempt,
        written_at,
        {"npu": npu},
        {"rho": rho},
        reco,
        truth,
    )


def make_events_df(spark, *rows):
    return literal_table(spark, rows, EVENTS_SCHEMA)


def _make_nullable(schema):
    return pa.schema(field.with_nullable(True) for field in schema)


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return zip(*(column.to_pylist() for column in sorted_table.columns))


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return (
            math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(wanted)
        )
    return actual == wanted
