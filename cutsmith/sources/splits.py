"""Read and write prepared datasets as Parquet partitioned by region, split and class."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutsmith.sources import files
from cutsmith.sources.tables import read_table, write_table

FOLDERS = ("region", "split", "cls")
# The column in which pandas saves its row index.
INDEX_COLUMN = "__index_level_0__"


def write_splits(df: DataFrame, folder: str) -> DataFrame:
    """Write a prepared dataset and its schema, and return the written rows."""
    written_df = write_table(df, folder, FOLDERS)
    files.write_text(df.sparkSession, f"{folder}/_schema.json", df.schema.json())
    return written_df


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset written by ``write_splits``. Filters on region, split and class use partition pruning."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{folder}/_schema.json"))
    )
    return read_table(spark, folder, schema, FOLDERS)


def read_mixed_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Read one split from separately written partitions, merging their schemas by column name."""
    region_paths = [
        f"{folder}/{name}"
        for name in files.list_names(spark, folder)
        if name.startswith("region=")
    ]
    split_paths = [
        f"{path}/split={split}"
        for path in region_paths
        if files.exists(spark, f"{path}/split={split}")
    ]
    if not region_paths:
        raise FileNotFoundError(f"expected region folders in {folder}")
    df = spark.read.options(basePath=folder, mergeSchema=True).parquet(
        *(split_paths or region_paths)
    )
    return (
        df.withColumn("region", df["region"].cast("string"))
        .where(df["split"] == split)
        .drop(INDEX_COLUMN)
    )
