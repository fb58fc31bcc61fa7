"""Command-line interface: ``python -m cutsmith {produce,analyse,profile,audit} ...``."""

import argparse
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cutsmith.functions.sql import aliased_columns, text
from cutsmith.operators.describe import describe_columns
from cutsmith.operators.matching import NtupleSpec
from cutsmith.plans.analysis import run_analysis
from cutsmith.plans.audit import audit_files
from cutsmith.plans.production import produce_from_files
from cutsmith.settings import decode_config
from cutsmith.sources import files
from cutsmith.sources.tables import EVENTS_SCHEMA

MAX_DISPLAY_ROWS = 200


def produce(spark: SparkSession, config_path: str) -> DataFrame:
    """Convert the raw files listed in the config into a flat electron dataset."""
    config = decode_config(files.read_text(spark, config_path), config_path)
    files_by_sample = {
        sample: _resolve_input_files(file_spec)
        for sample, file_spec in config["samples"].items()
    }
    spec = NtupleSpec(**config.get("ntuple", {}))
    schema = config.get("schema", EVENTS_SCHEMA)
    report_df = produce_from_files(
        spark, files_by_sample, config["output"], spec, schema
    )
    agg_exprs = aliased_columns(
        n_files="count(*)", n_events="sum(n_events)", n_electrons="sum(n_electrons)"
    )
    return (
        report_df.groupBy("sample_name", "state")
        .agg(*agg_exprs)
        .orderBy("sample_name", "state")
    )


def analyse(spark: SparkSession, config_path: str) -> DataFrame | None:
    """Run the analysis stages and return the result of the last one."""
    return next(reversed(run_analysis(spark, config_path).values()), None)


def profile(spark: SparkSession, path: str) -> DataFrame:
    """Profile the columns of a Parquet dataset."""
    df = spark.read.parquet(path)
    (first_file,) = df.selectExpr("nvl(min(_metadata.file_path), '')").first()
    row_order_expr = (
        f"IF(_metadata.file_path = {text(first_file)}, _metadata.row_index, NULL)"
    )
    return describe_columns(df, row_order_expr).orderBy("column_no")


def audit(spark: SparkSession, config_path: str) -> DataFrame:
    """Audit every file in a flat dataset and count the files by sample and state."""
    config = decode_config(files.read_text(spark, config_path), config_path)
    report_df = audit_files(
        spark, config["electrons"], config["columns"], config["output"]
    )
    agg_exprs = aliased_columns(
        n_files="count(*)", n_rows="sum(n_rows)", fewest_rows="min(n_rows)"
    )
    return (
        report_df.groupBy("sample_name", "state")
        .agg(*agg_exprs)
        .orderBy("sample_name", "state")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="cutsmith", description="Build and validate cut-based electron IDs."
    )
    subparsers = parser.add_subparsers(required=True)
    for command in (produce, analyse, profile, audit):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.add_argument(
            "path",
            help="the data set" if command is profile else "the configuration file",
        )
        subparser.set_defaults(command=command)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cutsmith").setLevel(logging.INFO)
    result_df = args.command(
        SparkSession.builder.appName("cutsmith").getOrCreate(), args.path
    )
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _resolve_input_files(
    file_spec: Sequence[str] | Mapping[str, Any],
) -> dict[int, str]:
    """Map 1-based file numbers to paths, given a path list or a ``pattern`` with ``{n}`` from 1 to ``count``."""
    if isinstance(file_spec, Mapping):
        file_spec = [
            file_spec["pattern"].format(n=n) for n in range(1, file_spec["count"] + 1)
        ]
    return dict(enumerate(file_spec, start=1))


if __name__ == "__main__":
    main()
