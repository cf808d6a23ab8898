"""Tests for table round trips, partition overwrites, file layout and interrupted writes."""

import logging
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    raise_error,
    sqrt,
    when,
    xxhash64,
)

from gridtally import queries
from gridtally.filesystem import JsonCheckpoint
from gridtally.functions.time import QUARTER_HOUR
from gridtally.operators.reshape import explode_timestamps
from gridtally.plain_sql import get_plain_sql
from gridtally.plans.archive import Archive
from gridtally.plans.factors import FACTORS_LAYOUT, merge_factor_updates
from gridtally.plans.maintenance import (
    compact,
    compact_feed,
    build_layout_report,
    recluster,
)
from gridtally.plans.readings import READINGS_LAYOUT, reading_date, with_time_keys
from gridtally.plans.topology import INTERVALS_LAYOUT, apply_snapshots
from gridtally.scratch import materialize, scratch_scope, get_shared_dir
from gridtally.sources.inputs import Inputs
from gridtally.sources.layout import Layout
from gridtally.sources.schemas import (
    DELIVERIES_SCHEMA,
    DELIVERY_COLUMNS,
    FACTORS_SCHEMA,
    SCHEMAS,
    TOPOLOGY_SCHEMA,
)
from gridtally.sources.tables import Table, TableExistsError
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import at, date_at, frame
from tests.stops import (
    list_data_files,
    get_rewritten_dates,
    stopped_at,
    stopped_while_replacing,
)

ROWS = [(1, 1, date_at(0)), (1, 2, date_at(1)), (2, 3, date_at(2)), (3, 4, None)]


@pytest.fixture
def table(spark, tmp_path):
    factors = Table(spark, tmp_path / "factors", FACTORS_LAYOUT)
    factors.create(frame(spark, ROWS, FACTORS_SCHEMA))
    return factors


class TestTable:
    def test_reads_in_full_by_date_and_as_plain_parquet(self, spark, table):
        assert (
            collect_rows(table.read())
            == collect_rows(spark.read.parquet(table.data_path))
            == ROWS
        )
        assert collect_rows(table.read([date_at(1), date_at(9), None])) == [
            ROWS[1],
            ROWS[3],
        ]
        assert table.read([]).isEmpty()

    def test_create_does_not_overwrite_existing_table(self, spark, table):
        with pytest.raises(TableExistsError):
            table.create(frame(spark, [], FACTORS_SCHEMA))
        assert collect_rows(table.read()) == ROWS

    def test_overwrite_rejects_directory_with_non_table_files(self, spark, tmp_path):
        unrelated_file = tmp_path / "data" / "precious.txt"
        unrelated_file.parent.mkdir()
        unrelated_file.touch()
        with pytest.raises(TableExistsError):
            Table(spark, tmp_path).overwrite(spark.range(1))
        assert unrelated_file.exists()

    def test_append_matches_columns_by_name_and_rejects_schema_mismatch(
        self, spark, table
    ):
        new_df = frame(spark, [(9, 5, date_at(0))], FACTORS_SCHEMA)
        table.append(new_df.select(*reversed(new_df.columns)))
        assert collect_rows(table.read()) == [*ROWS, (9, 5, date_at(0))]
        with pytest.raises(ValueError, match="columns"):
            table.append(new_df.withColumn("meter_id", lit("nine")))

    def test_overwrite_clears_target_partition_without_new_rows(self, spark, table):
        files_before = list_data_files(table)
        table.overwrite(
            frame(spark, [(0, 0, date_at(0))], FACTORS_SCHEMA), [date_at(0), date_at(1)]
        )
        assert collect_rows(table.read()) == [(0, 0, date_at(0)), *ROWS[2:]]
        assert get_rewritten_dates(table, files_before) == {
            str(date_at(0)),
            str(date_at(1)),
        }

    @pytest.mark.parametrize("dates", [None, [date_at(0), date_at(1), None]])
    def test_interrupted_rewrite_loses_no_rows_and_applies_once(
        self, spark, table, dates
    ):
        stored = table.read(dates)
        doubled = stored.withColumn("voltage_multiplier", stored.voltage_multiplier * 2)
        with stopped_while_replacing(table):
            table.rewrite(doubled, dates, {"source": 7})

        expected = [
            (m, f * 2 if dates is None or d in dates else f, d) for m, f, d in ROWS
        ]
        assert collect_rows(table.read()) == expected
        assert collect_rows(table.read([date_at(1), date_at(2)])) == expected[1:3]
        assert table.progress("source") == 7
        table.recover()
        assert collect_rows(spark.read.parquet(table.data_path)) == expected

    def test_failed_query_leaves_table_unchanged(self, table):
        failing_df = table.read().where(raise_error("bad row").isNull())
        with pytest.raises(Exception, match="bad row"):
            table.rewrite(failing_df, progress={"source": 7})
        assert collect_rows(table.read()) == ROWS
        assert table.progress("source") is None

    def test_rewrite_cleans_up_staging_directory(self, table):
        table.rewrite(table.read())
        assert not list(Path(table.path, "staging").iterdir())

    def test_partially_written_checkpoint_falls_back_to_previous_version(
        self, spark, tmp_path
    ):
        checkpoint = JsonCheckpoint(spark, str(tmp_path / "note"))
        assert checkpoint.read("nothing") == "nothing"
        checkpoint.write("first")
        checkpoint.write("second")
        (tmp_path / "note.1.json").write_text('{"serial": 1, "va')
        assert checkpoint.read() == "first"
        checkpoint.write("third")
        assert checkpoint.read() == "third"

    def test_materialize_writes_to_configured_checkpoint_dir(self, spark):
        files = materialize(spark.range(3)).inputFiles()
        assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)

    def test_scratch_scope_deletes_intermediate_files_on_exit(self, spark):
        with scratch_scope(spark):
            file = Path(
                materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
            )
            assert file.exists()
        assert not file.exists()

    def test_shared_dir_has_default_only_in_local_mode(self):
        def make_session(master):
            context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
            return SimpleNamespace(conf={}, sparkContext=context)

        assert get_shared_dir(make_session("local[2]")).startswith("file:")
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_shared_dir(make_session("yarn"))


class TestLayout:
    def test_reclustering_narrows_time_and_meter_ranges_per_file(self, spark, tmp_path):
        meters = spark.range(2_000).select(
            (col("id") ** 2).cast("long").alias("meter_id")
        )
        grid = with_time_keys(
            explode_timestamps(meters, "reading_timestamp", at(), at(2), QUARTER_HOUR)
        )
        grid = grid.withColumn("reading_value", xxhash64("*") % 10_000 / 100)
        Table(spark, tmp_path, Layout("reading_date", file_bytes=None)).create(
            grid.repartition(30, "reading_value")
        )
        table = Table(spark, tmp_path, replace(READINGS_LAYOUT, file_bytes=32_000))
        is_full_day = col("reading_date") < date_at(2)
        assert collect_rows(build_layout_report(table), "action") == [
            ("compact",),
            *[("recluster",)] * 2,
        ]

        recluster(table)
        assert_same_rows(table.read(), grid)
        assert len(table.file_sizes(date_at(2))) == 1
        for partition in build_layout_report(table).where(is_full_day).collect():
            assert partition.action == "keep" and partition.files >= 20
            assert partition.time_spread < 0.33 and partition.meter_spread < 0.33

        hours = col("reading_hour")
        meter_index = sqrt("meter_id")
        spans = [
            (F.max(hours) - F.min(hours)) / 24,
            (F.max(meter_index) - F.min(meter_index)) / 2_000,
        ]
        file_spans = (
            table.read()
            .where(is_full_day)
            .groupBy("_metadata.file_path")
            .agg(greatest(*spans))
        )
        assert all(max_span < 0.33 for _, max_span in file_spans.collect())

    def test_timestamps_are_stored_with_statistics(self, spark, tmp_path):
        table = Table(spark, tmp_path)
        table.create(frame(spark, [(at(1),), (at(2),)], "instant timestamp"))
        statistics = (
            pq.read_metadata(*list_data_files(table)).row_group(0).column(0).statistics
        )
        assert (statistics.min, statistics.max) == (at(1), at(2))

    def test_compaction_recovers_from_interruption_and_skips_compact_partitions(
        self, spark, table
    ):
        new_rows = [(7, 7, date_at(0)), (7, 7, date_at(0)), (8, 8, None)]
        table.append(frame(spark, new_rows, FACTORS_SCHEMA))
        files_before = list_data_files(table)
        with stopped_while_replacing(table):
            compact(table)
        assert {count_after for _, count_after in compact(table).values()} == {1}
        assert collect_rows(table.read()) == ROWS + new_rows
        assert get_rewritten_dates(table, files_before) == {
            str(date_at(0)),
            "__HIVE_DEFAULT_PARTITION__",
        }

    def test_compaction_balances_file_sizes_with_many_duplicate_rows(
        self, spark, tmp_path
    ):
        value = when(col("id") % 3 > 0, xxhash64("id")).alias("value")
        df = spark.range(150_000, numPartitions=60).select(
            value, lit(date_at(0)).alias("date")
        )
        Table(spark, tmp_path, Layout("date", file_bytes=None)).create(df)
        table = Table(spark, tmp_path, Layout("date", file_bytes=200_000))
        assert compact(table)[date_at(0)][1] in (4, 5)
        assert all(
            150_000 < size < 250_000 for size in table.file_sizes(date_at(0)).values()
        )
        assert_same_rows(table.read().select("value"), df.select("value"))

    def test_feed_compaction_reports_row_and_file_counts(self, spark, tmp_path):
        table = Table(spark, tmp_path, Layout("reading_date"))
        for row in [
            (1, at(), 1.5, "A", at(1)),
            (1, at(), 1.5, "A", at(2)),
            (None,) * 5,
        ]:
            table.append(
                frame(spark, [row], DELIVERIES_SCHEMA).select("*", reading_date())
            )
        assert collect_rows(compact_feed(table)) == [
            (date_at(0), 2, 1, 3.0, 2, 1),
            (None, 1, 0, None, 1, 1),
        ]

    def test_layout_report_matches_data_files(self, spark, odd_dir, tmp_path):
        report = queries.table_layout_report(spark, odd_dir, str(tmp_path)).toPandas()
        files = list_data_files(Table(spark, tmp_path))
        assert report.files.sum() == len(files)
        assert report.total_bytes.sum() == sum(file.stat().st_size for file in files)
        assert report.row_count.sum() == sum(
            pq.read_metadata(file).num_rows for file in files
        )


class TestCatalog:
    def test_initial_load_runs_once_unless_reset(self, spark, odd_dir, small_dir):
        def load(data_dir, reset=False):
            return queries.factor_table_first_load(spark, data_dir, "first_load", reset)

        load(odd_dir, reset=True)
        assert_same_rows(load(small_dir), Inputs(spark, odd_dir).table("meter_voltage"))
        assert_same_rows(
            load(small_dir, True), Inputs(spark, small_dir).table("meter_voltage")
        )

    def test_merge_updates_table_created_by_initial_load(self, spark, odd_dir):
        queries.factor_table_first_load(spark, odd_dir, "merged")
        queries.factor_merge_update(spark, odd_dir, namespace="merged")
        expected = run_sql(get_plain_sql(queries.factor_merge_update), odd_dir)
        assert_same_rows(spark.table("merged.meter_voltage"), expected)


class TestInputTables:
    def test_interrupted_merge_warns_recovers_and_skips_other_partitions(
        self, spark, table, caplog
    ):
        updates = [
            (1, 1, 8, date_at(0)),
            (2, 1, 9, date_at(0)),
            (3, 5, 9, date_at(1)),
            (4, 3, 9, None),
        ]
        updates = frame(spark, updates, SCHEMAS["voltage_updates"])
        files_before = list_data_files(table)
        with caplog.at_level(logging.WARNING), stopped_while_replacing(table):
            merge_factor_updates(table, updates)
        assert "null or repeated" in caplog.text
        report = spark.read.parquet(f"{table.path}/key_reports/updates")
        assert collect_rows(report) == [
            (1, date_at(0), 2, "repeated"),
            (3, None, 1, "null"),
        ]
        merge_factor_updates(table, updates)
        assert collect_rows(table.read()) == [ROWS[1], (1, 9, date_at(0)), *ROWS[2:]]
        assert get_rewritten_dates(table, files_before) == {str(date_at(0))}

    def test_sync_resumes_after_interruption_and_skips_unchanged_snapshot(
        self, spark, tmp_path
    ):
        def make_snapshot(**regions):
            rows = [
                (ord(meter), at(), at(9), region, None)
                for meter, region in regions.items()
            ]
            return frame(spark, rows, TOPOLOGY_SCHEMA)

        table = Table(spark, tmp_path, INTERVALS_LAYOUT)
        snapshots = {
            1: make_snapshot(a="N", b="N", c="N"),
            2: make_snapshot(a="N", b="S"),
            3: make_snapshot(a="N", b="S", c="N"),
        }
        apply_snapshots(table, {1: snapshots[1]})
        with stopped_while_replacing(table):
            apply_snapshots(table, snapshots)
        apply_snapshots(table, snapshots)
        files_before = list_data_files(table)
        apply_snapshots(table, {**snapshots, 4: snapshots[3]})
        assert collect_rows(table.read(), "meter_id", "changed_in") == [
            (97, 1),
            (98, 2),
            (99, 3),
        ]
        assert (
            list_data_files(table) == files_before and table.progress("topology") == 4
        )

    def test_archive_retains_null_arrival_rows_when_loading_another_feed(
        self, spark, tmp_path
    ):
        archive = Archive(spark, tmp_path)
        for feed in (1, 2, 2):
            archive.load(
                {feed: frame(spark, [(7, at(), 5.0, "A", None)], DELIVERIES_SCHEMA)}
            )
        assert collect_rows(archive.without_arrival(), "feed") == [(1,), (2,)]

    def test_topology_load_overwrites_unless_create_only(
        self, spark, odd_dir, tmp_path
    ):
        initial = queries.topology_table_load(
            spark, odd_dir, tmp_path, create_only=True
        ).toArrow()
        with pytest.raises(TableExistsError):
            queries.topology_table_load(spark, odd_dir, tmp_path, create_only=True)
        assert_same_rows(queries.topology_table_load(spark, odd_dir, tmp_path), initial)

    def test_archive_resumes_each_feed_from_its_own_watermark(self, spark, tmp_path):
        def make_feed(*arrival_days):
            rows = [
                (1, at(), 5.0, "A", None if day is None else at(day))
                for day in arrival_days
            ]
            return frame(spark, rows, DELIVERIES_SCHEMA)

        archive = Archive(spark, tmp_path)
        archive.load({1: make_feed(5), 2: make_feed(1), 3: make_feed()}, at(10))
        full_feeds = {1: make_feed(5, 6, 6), 2: make_feed(1, 2, None), 3: make_feed(0)}
        archive.load(full_feeds, at(11))
        files_before = list_data_files(archive.rows)
        archive.load(full_feeds)
        assert (
            list_data_files(archive.rows) == files_before
            and archive.without_arrival().count() == 1
        )
        assert collect_rows(
            archive.rows.read(), "feed", "arrival_timestamp", "loaded_at"
        ) == [
            (1, at(5), at(10)),
            *[(1, at(6), at(11))] * 2,
            (2, at(1), at(10)),
            (2, at(2), at(11)),
            (3, at(0), at(11)),
        ]

    def test_archive_recovers_from_partial_append(self, spark, tmp_path):
        rows = [(1, at(), 5.0, "A", at(day)) for day in (1, 2, 3, 3)]
        archive = Archive(spark, tmp_path)
        archive.load({1: frame(spark, rows[:1], DELIVERIES_SCHEMA)})

        failing_archive = Archive(spark, tmp_path)
        latest_first = desc("arrival_timestamp")
        failing_archive.rows.append = lambda df: archive.rows.append(
            df.orderBy(latest_first).limit(1)
        )
        with stopped_at(failing_archive.rows, "append", after=True):
            failing_archive.load({1: frame(spark, rows, DELIVERIES_SCHEMA)})

        archive.load({1: frame(spark, rows, DELIVERIES_SCHEMA)})
        assert collect_rows(archive.rows.read(), *DELIVERY_COLUMNS) == rows

    def test_every_row_is_either_accepted_or_quarantined(
        self, spark, odd_dir, tmp_path
    ):
        quarantined = queries.feed_validation_quarantine(spark, odd_dir, tmp_path).drop(
            "reason"
        )
        accepted = Table(spark, tmp_path / "accepted").read()
        assert_same_rows(
            accepted.union(quarantined), Inputs(spark, odd_dir).deliveries()
        )

    def test_rejects_feed_with_schema_mismatch(self, spark, tmp_path):
        feed = frame(
            spark,
            [],
            DELIVERIES_SCHEMA.replace("reading_value double", "reading_value string"),
        )
        feed.write.parquet(str(tmp_path / "iot_source_1.parquet"))
        with pytest.raises(ValueError, match="reading_value double"):
            queries.feed_validation_quarantine(spark, tmp_path)
