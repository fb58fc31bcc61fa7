"""Tests for flat-file production with bad files, interrupted runs and redelivered inputs."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cutsmith.__main__ import main
from cutsmith.operators.matching import NtupleSpec
from cutsmith.sources import files
from tests.support import (
    electron,
    make_event,
    make_events_df,
    make_particle,
    collect_sorted_rows,
)

PT_ONLY_SPEC = NtupleSpec(electron_fields=["pt"])


def prompt(event_id, n_electrons=1, **event_kwargs):
    return make_event(
        event_id, [electron()] * n_electrons, [make_particle()], **event_kwargs
    )


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_cli_produce_and_profile(spark, tmp_path, folder, capsys):
    pq.write_table(
        make_events_df(spark, prompt(1, 3)).toArrow(), tmp_path / "raw_2.parquet"
    )
    config_path = tmp_path / "production.toml"
    config_path.write_text(
        f'output = "{folder}"\nsamples.peak = {{ pattern = "{tmp_path}/raw_{{n}}.parquet", count = 2 }}'
    )
    main(["produce", str(config_path)])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/report"), "file_id", "state"
    ) == [(1, "absent"), (2, "read")]
    main(["profile", f"{folder}/electrons"])
    assert "|pt|8|double|3|0|30.0|30.0|30.0|" in capsys.readouterr().out.replace(
        " ", ""
    )
