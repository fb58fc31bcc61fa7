"""Utilities for small named files, such as JSON documents and markers, on any file system available to the session.

Spark's writers generate their own file names, so these helpers use the Hadoop FileSystem API.
"""

import csv
import io
import re
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

# Directory name used for null or empty partition values.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Renames block on remote file system calls, so they run concurrently.
_MAX_CONCURRENT_RENAMES = 32
# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPES = re.compile(r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]""")


def percent_decode(escaped: str) -> str:
    """Build SQL that decodes ``%XX`` escapes in a string. Unlike form decoding, this preserves plus signs."""
    return f"url_decode(replace({escaped}, '+', '%2B'))"


# SQL that normalizes a `uri` column holding `_metadata.file_path` to the format returned by `qualify_path`.
PATH_OF_URI = f"replace({percent_decode('uri')}, ':///', ':/')"


def file_name(name: str) -> str:
    """Encode a name as a single path segment, avoiding collisions, path traversal and hidden files."""
    escaped = quote(name, safe="+()")
    return (
        f"%{ord(name[0]):02X}{escaped[1:]}"
        if name.startswith((".", "_"))
        else escaped or "%"
    )


def partition_folder(**values: object) -> str:
    """Return the relative directory that Spark writes to for the given partition values."""
    escaped = (
        _PARTITION_ESCAPES.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values.values()
    )
    return "/".join(
        f"{column}={value or EMPTY_PARTITION}" for column, value in zip(values, escaped)
    )


def escape_globs(paths: Iterable[str]) -> list[str]:
    """Sort paths and escape glob characters so that Spark's readers treat them literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in sorted(paths)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified Hadoop path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def input_files(df: DataFrame) -> list[str]:
    """Return ``DataFrame.inputFiles`` without a JVM round trip per file."""
    joined = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return joined.split("\n") if joined else []


def read_parquet_row_count(spark: SparkSession, path: str) -> int | None:
    """Return the row count from a Parquet file's footer, or None if the footer is unreadable."""
    fs, hadoop_path = _locate(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    try:
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
        )
    except (Py4JJavaError, PySparkException):
        return None
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    (fs, source_path), target_path = _locate(spark, source), _get_hadoop_fs_class(
        spark, "Path"
    )(target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_existing(
    spark: SparkSession, source: str, target: str, relative_paths: Iterable[str]
) -> None:
    """Move the given relative paths from ``source`` to ``target``, skipping any that do not exist."""

    def move_if_exists(name: str) -> None:
        if exists(spark, f"{source}/{name}"):
            rename(spark, f"{source}/{name}", f"{target}/{name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in batched(relative_paths, _MAX_CONCURRENT_RENAMES):
            list(pool.map(move_if_exists, batch))


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for uniquely named directories that the caller created in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"expected a file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Create or overwrite a UTF-8 file by renaming a temporary file, so readers never see a partial write."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = _get_hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, temp_path, path)


def write_csv(spark: SparkSession, path: str, rows: Iterable[Sequence]) -> None:
    """Write a CSV file using ``write_text``. ``rows`` must include the header."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    write_text(spark, path, buffer.getvalue())


def write_documents(
    documents: DataFrame, keys: Sequence[str], folder: str, suffix: str
) -> dict[tuple, str]:
    """Create or overwrite ``<folder>/<key>/.../<key><suffix>`` with each row's ``body`` and return the paths by key.

    Executors write to a staging directory, and the files are then renamed to their final paths.
    """
    spark = documents.sparkSession
    staging_folder = f"{folder}/.drafts-{uuid.uuid4().hex}"
    # Prefix the keys to distinguish empty strings from nulls.
    prefixed = documents.selectExpr(
        *(f"concat('k', {key}) AS {key}" for key in keys), "body"
    )
    prefixed.write.partitionBy(*keys).text(staging_folder, compression="none")
    fs, staging_path = _locate(spark, staging_folder)
    staged_files = fs.listFiles(staging_path, True)
    paths = {}
    while staged_files.hasNext():
        temp_path = staged_files.next().getPath()
        if temp_path.getName().startswith("part-"):
            key = tuple(
                unquote(part.partition("=k")[2])
                for part in temp_path.toString().split("/")[-1 - len(keys) : -1]
            )
            paths[key] = f"{folder}/{'/'.join(map(file_name, key))}{suffix}"
            _rename_with_overwrite(spark, temp_path, paths[key])
    fs.delete(staging_path, True)
    return paths


def _rename_with_overwrite(spark: SparkSession, source_path, target: str) -> None:
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    # Some file systems, including HDFS, reject a plain rename if the target exists.
    if not fs.rename(source_path, target_path):
        rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(source_path, target_path, options)


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
