"""Tests for input tables, persisted state, the shared workspace and extract files."""

from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchfeed.operators.listings import get_active_prices
from merchfeed.operators.staging import filter_changed_cells
from merchfeed.plans import handover
from merchfeed.session import changed_settings, create_small_dataframe
from merchfeed.sources.extract import read_extract, write_extract
from merchfeed.sources.schemas import STAGING_SCHEMA, SchemaError
from merchfeed.sources.state import ConcurrentRunError, State
from merchfeed.sources.tables import Tables, table_path
from merchfeed.sources.workspace import materialize, get_shared_folder, workspace
from tests.support import to_multiset
from tests.workbooks import WATERMARK, make_cell


def test_empty_string_is_read_as_null_and_whitespace_is_preserved(spark, input_of):
    input_dir = input_of(mat_cells=[make_cell(1, 0, 6, ""), make_cell(1, 1, 6, " ")])
    assert to_multiset(Tables(spark, input_dir).cells, "fieldvalue") == to_multiset(
        [(None,), (" ",)]
    )


def test_schema_check_rejects_missing_columns_and_type_mismatches(spark, input_of):
    input_dir = input_of()
    pq.write_table(
        pa.table({"id": ["1"], "job": ["adoption"]}), table_path(input_dir, "run_log")
    )

    with pytest.raises(
        SchemaError, match="id is string, not bigint; runtime is missing"
    ):
        Tables(spark, input_dir).check("seasons", "run_log")


def test_reads_cells_partitioned_by_field(spark, tangled_dir, tmp_path):
    cells_df = Tables(spark, tangled_dir).cells
    cells_df.write.partitionBy("fields_id").parquet(
        table_path(str(tmp_path), "mat_cells")
    )
    partitioned_tables = Tables(spark, str(tmp_path))

    partitioned_tables.check("mat_cells")
    assert to_multiset(partitioned_tables.cells) == to_multiset(cells_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tangled_dir, capsys):
    tables = Tables(spark, tangled_dir)
    filter_changed_cells(tables.cells, WATERMARK).explain("formatted")
    get_active_prices(tables.master).explain("formatted")

    plans = capsys.readouterr().out
    assert "GreaterThan(modified_date" in plans
    assert "EqualTo(src,price)" in plans
    assert "header:string" not in plans


def test_writes_are_not_visible_until_published(spark, state_dir):
    writer = State(spark, state_dir)
    writer.replace("a", spark.range(1))
    writer.publish()
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))
    state_before = State(spark, state_dir)
    writer.publish()
    state_after = State(spark, state_dir)

    assert (state_before.read("a").count(), "b" in state_before) == (1, False)
    assert (state_after.read("a").count(), state_after.read("b").count()) == (2, 3)


def test_table_can_be_replaced_by_query_on_itself(spark, state_dir):
    state = State(spark, state_dir)
    state.append("a", spark.range(2))
    state.append("a", spark.range(3))
    state.replace("a", state.read("a").filter("id > 0"))

    assert to_multiset(state.read("a")) == to_multiset([(1,), (1,), (2,)])


def test_second_concurrent_run_fails_to_publish(spark, state_dir):
    first_writer = State(spark, state_dir)
    second_writer = State(spark, state_dir)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(2))
    first_writer.publish()

    with pytest.raises(ConcurrentRunError):
        second_writer.publish()
    assert State(spark, state_dir).read("a").count() == 1


def test_unused_paths_include_replaced_and_orphaned_but_not_in_progress_parts(
    spark, state_dir
):
    abandoned_state = State(spark, state_dir)
    state = State(spark, state_dir)
    abandoned_state.replace("a", spark.range(1))
    state.replace("a", spark.range(1))
    replaced_paths = state.paths("a")
    state.replace("a", spark.range(1))
    state.publish()
    State(spark, state_dir).replace("a", spark.range(1))

    assert state.unused_paths() == sorted(abandoned_state.paths("a") + replaced_paths)


def test_state_loads_latest_version(spark, state_dir):
    for version in range(20):
        state = State(spark, state_dir)
        assert state.version == version
        state.publish()


def test_small_parts_are_compacted_and_remain_readable_by_run_time(spark, state_dir):
    state = State(spark, state_dir)
    run_times = [datetime(2024, 1, day) for day in range(1, 19)]
    for run_time in run_times:
        state.append("a", spark.range(run_time.day, run_time.day + 1, numPartitions=1))
        state.note_runs("a", [run_time])
        state.compact_small_parts("a")

    assert (len(state.paths("a")), state.read("a").count()) == (3, 18)
    assert [
        state.read_runs("a", run_time, run_time).count()
        for run_time in (run_times[3], run_times[17])
    ] == [16, 1]
    assert state.read_runs("a", WATERMARK, WATERMARK).isEmpty()


def test_workspace_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with workspace(spark) as outer_workspace:
        inner_df = materialize(spark.range(3))
        outer_df = materialize(spark.range(3), outer_workspace)
        assert exists_on_disk(inner_df)
    assert (exists_on_disk(inner_df), exists_on_disk(outer_df)) == (False, True)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )

    assert get_shared_folder(configured_spark) == "hdfs:///shared/merchfeed"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.fixture
def awkward_staging(spark):
    # Synthetic values built from characters that commonly break CSV parsers.
    rng = Random(5)
    tokens = [*"\",\\\n\r \t#'a\0\x1a\x85\u2028\ufeff\uffff\U0001f9f5", "\r\n"]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    modified_date = datetime(2024, 3, 10, 2, 30, 1, 250)
    rows = [
        (n % 7, n % 40, n % 11, value, value, modified_date)
        for n, value in enumerate([None, "null", "x" * 100_000, *values])
    ]
    schema = (
        "segment_count bigint, row_id bigint, sort_order int, fieldvalue string, "
        "new_add_delete string, modified_date timestamp_ntz"
    )
    return create_small_dataframe(spark, schema, rows).to(STAGING_SCHEMA)


def test_extract_round_trip_is_lossless(spark, awkward_staging, tmp_path):
    write_extract(awkward_staging, str(tmp_path / "extract"))
    assert to_multiset(read_extract(spark, str(tmp_path / "extract"))) == to_multiset(
        awkward_staging
    )


def test_extract_files_are_sorted_and_partitioned_by_row_key(
    spark, awkward_staging, tmp_path
):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_extract(awkward_staging, str(tmp_path / "extract"))
    records_by_file = [
        read_extract(spark, str(path))
        .select("segment_count", "row_id", "sort_order")
        .collect()
        for path in (tmp_path / "extract").glob("*.csv")
    ]
    row_keys_by_file = [
        {record[:2] for record in records} for records in records_by_file
    ]

    assert len(records_by_file) > 1
    assert all(records == sorted(records) for records in records_by_file)
    assert sum(map(len, row_keys_by_file)) == len(set.union(*row_keys_by_file))


def test_read_extract_fails_on_line_with_too_few_fields(spark, tmp_path):
    # A deliberately truncated file.
    (tmp_path / "part.csv").write_text(f"{','.join(STAGING_SCHEMA.names)}\n1,group\n")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_extract(spark, str(tmp_path)).select("mag_id").collect()


@pytest.mark.parametrize(
    "damage, complaint",
    [
        # Deliberately corrupt records and columns that the reported control totals do not cover.
        (lambda df: df.filter(F.isnotnull("fieldvalue")), "does not read back whole"),
        (
            lambda df: df.withColumn("mag_name", F.lit("garbled")),
            "does not read back whole",
        ),
        (lambda df: df.withColumn("mag_id", F.lit("not a number")), "FAILED_READ_FILE"),
    ],
    ids=["lost record", "changed value", "malformed value"],
)
def test_corrupt_extract_fails_export_without_writing_control_totals(
    awkward_staging, tmp_path, monkeypatch, damage, complaint
):
    monkeypatch.setattr(
        handover, "write_extract", lambda df, path: write_extract(damage(df), path)
    )

    with pytest.raises(Exception, match=complaint):
        handover.export_with_control_totals(awkward_staging, str(tmp_path))
    assert not (tmp_path / "control_totals").exists()
