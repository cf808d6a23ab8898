"""Tests for the CLI, with inputs from directories and from the catalog."""

from pathlib import Path

import pytest

from gridtally import queries
from gridtally.cli import main
from gridtally.plain_sql import get_plain_sql
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import SCHEMAS
from gridtally.sources.tables import Table
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import at, date_at, frame


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == queries.__all__ and all(descriptions.values())


def test_query_saves_result_and_cleans_up_only_its_own_checkpoints(
    spark, odd_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone-elses").touch()
    main(
        [
            "query",
            "topology_table_load",
            "--inputs",
            odd_dir,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    expected = run_sql(get_plain_sql(queries.topology_table_load), odd_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)
    assert (checkpoint_dir / "someone-elses").exists() and not list(
        checkpoint_dir.glob("gridtally-*")
    )


def test_parameters_are_parsed_by_type(spark, odd_dir, tmp_path):
    command = ["query", "expected_reading_grid", "--inputs", odd_dir, "--set"]
    main(
        [
            *command,
            "first=2024-02-28",
            "last=2024-02-28T01:15+01:00",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    timestamps_df = (
        spark.read.parquet(f"{tmp_path}/out").select("reading_timestamp").distinct()
    )
    assert collect_rows(timestamps_df) == [(at(),), (at(minutes=15),)]
    with pytest.raises(SystemExit, match="has no parameter out_dir"):
        main([*command, f"out_dir={tmp_path}"])


def test_compact_merges_appended_files(spark, tmp_path, capsys):
    table = Table(spark, tmp_path, Layout("reading_date"))
    for meter in range(3):
        table.append(frame(spark, [(meter, 2, date_at(0))], SCHEMAS["meter_voltage"]))
    with pytest.raises(ValueError, match="not partitioned by arrival_date"):
        main(["compact", str(tmp_path), "--date-column", "arrival_date"])
    main(["compact", str(tmp_path)])
    assert capsys.readouterr().out == f"{date_at(0)}: 3 files before, 1 after\n"
    assert collect_rows(table.read(), "meter_id") == [(0,), (1,), (2,)]
