"""Tests for file listing, file limits and audits of flat datasets. Any corruption in these tests is synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq

from cutsmith.__main__ import main
from cutsmith.operators.selection import load_samples
from cutsmith.plans.analysis import StageRun
from cutsmith.runtime import literal_table
from cutsmith.sources.tables import CATALOG_SCHEMA
from tests.support import physical_plan, collect_sorted_rows, session_setting


def write(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=2, use_dictionary=False)
    return path


def test_file_limits_are_pushed_down_to_unpartitioned_table_scan(spark, tmp_path):
    sample_names = [f"s{i}" for i in range(150)]
    table_path = write(
        tmp_path / "table.parquet",
        sample_name=sample_names * 2,
        file_id=[1] * 150 + [2] * 150,
    )
    catalog_df = literal_table(
        spark, ((name, "signal", 1, 1) for name in sample_names), CATALOG_SCHEMA
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000000"):
        samples_df = load_samples(
            spark.read.parquet(str(table_path)), catalog_df, {"signal": ""}
        )
        assert physical_plan(samples_df).count("LessThanOrEqual(file_id,1)") == 150
    assert collect_sorted_rows(samples_df, "file_id") == [(1,)] * 150


def test_cli_audit_prints_summary(spark, tmp_path, folder, capsys):
    write(tmp_path / "flat" / "peak" / "1.parquet", pt=[1.0, 2.0])
    config = {
        "electrons": str(tmp_path / "flat"),
        "columns": "pt double",
        "output": folder,
    }
    (tmp_path / "audit.json").write_text(json.dumps(config))
    main(["audit", str(tmp_path / "audit.json")])
    assert "|peak|sound|1|2|2|" in capsys.readouterr().out.replace(" ", "")
