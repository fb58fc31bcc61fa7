"""Intermediate tables for multi-step operators, written to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cutsmith.runtime import new_scratch_path
from cutsmith.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager that stores intermediate tables in its own temporary directory and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_temp_folder(self._spark, self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize a DataFrame. The result is readable until the context exits."""
        return _write_and_reload(df, f"{self._folder}/{next(self._numbers)}")

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame with ``table``, then delete all earlier tables from this context."""
        previous_folder, self._folder = self._folder, new_scratch_path(
            self._spark, "work"
        )
        try:
            return self.table(df)
        finally:
            files.remove_temp_folder(self._spark, previous_folder)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the operator returns."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files without waiting for its next cleanup, as a written table no longer needs them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
