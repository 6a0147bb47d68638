from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from revtally.sources import workspace
from revtally.sources.files import Folder
from revtally.sources.inputs import create_small_dataframe
from revtally.sources.stored import StoredTable
from tests.building import format_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, f"{tmp_path}/things", partition_by="month")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, pairs, "month date, name string"
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def read_names_directly(table: StoredTable) -> list[str]:
    """Read the name column with a plain Parquet reader, bypassing the table's metadata."""
    return format_sorted_rows(table.spark.read.parquet(table.path), "name")


def test_replace_deletes_current_run_files_and_hides_earlier_run_files(
    table, rows, next_run
):
    table.replace(rows((JANUARY, "first run")))
    next_run()
    table.replace(rows((FEBRUARY, "draft"))).replace(rows((MARCH, "final")))
    assert read_names_directly(table) == ["final"]
    (unused_folder,) = table.unused_folders()
    assert [file.parent.name for file in Path(unused_folder).rglob("part-*")] == [
        "month=2020-01-01"
    ]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 1


def test_replace_preserves_untracked_files(spark, table, rows, tmp_path):
    Path(table.path).mkdir()
    Path(table.path, "notes.txt").write_text("not the table's")
    table.replace(rows((JANUARY, "old"))).replace(rows((FEBRUARY, "new")))
    assert format_sorted_rows(table.read()) == ["2020-02-01 new"]
    assert Path(table.path, "notes.txt").exists()
    spark.range(1).write.parquet(f"{tmp_path}/foreign")
    with pytest.raises(FileExistsError, match="not stored as a table"):
        StoredTable(spark, f"{tmp_path}/foreign").replace(rows())


def test_interrupted_write_leaves_table_unchanged(table, rows, stop_before_commit):
    table.replace(rows((JANUARY, "old")))
    stop_before_commit("things")
    with pytest.raises(RuntimeError, match="stopped"):
        table.append(rows((JANUARY, "lost")))
    assert (read_names_directly(table), table.unused_folders()) == (["old"], [])
    assert format_sorted_rows(table.append(rows((JANUARY, "added"))).read_added()) == [
        "2020-01-01 added"
    ]
    assert read_names_directly(table) == ["added", "old"]


@pytest.mark.parametrize("moves_made", [0, 1, 3])
def test_next_run_completes_file_moves_of_interrupted_commit(
    table, rows, next_run, moves_made
):
    table.replace(rows((JANUARY, "old"), (FEBRUARY, "old")))
    next_run()
    allowed_moves = iter(range(moves_made))
    original_move = Folder.move

    def move_or_fail(*args: object) -> None:
        if next(allowed_moves, None) is None:
            raise RuntimeError("stopped on purpose")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(Folder, "move", move_or_fail)
        table.replace(rows((FEBRUARY, "new"), (MARCH, "newer")))
    next_run()
    assert (
        format_sorted_rows(table.read(), "name")
        == read_names_directly(table)
        == ["new", "newer"]
    )


def test_replace_files_overwrites_or_clears_only_target_partitions(table, rows):
    table.replace(rows((JANUARY, "kept"), (FEBRUARY, "old"), (MARCH, "gone")))
    january_files = table.read([JANUARY]).inputFiles()
    table.replace_files(rows((FEBRUARY, "new")), table.files([FEBRUARY, MARCH]))
    assert (
        format_sorted_rows(table.read(), "name")
        == read_names_directly(table)
        == ["kept", "new"]
    )
    assert table.read([JANUARY]).inputFiles() == january_files
    assert table.files([MARCH]) == []


def test_append_rejects_schema_or_partitioning_mismatch(spark, table, rows):
    table.replace(rows((JANUARY, "a")))
    with pytest.raises(ValueError, match="columns"):
        table.append(rows((JANUARY, "b")).withColumnRenamed("name", "label"))
    with pytest.raises(ValueError, match="divided by month"):
        StoredTable(spark, table.path).append(rows((JANUARY, "b")))


def test_progress_is_committed_with_data(table, rows):
    assert not table.has_reached(0)
    table.append(rows(), progress=3)
    assert table.has_reached(3) and not table.has_reached(4)
    assert table.read().dtypes == [("month", "date"), ("name", "string")]


def test_compaction_preserves_rows_and_progress(table, rows):
    for batch_id in range(5):
        table.append(rows((JANUARY, str(batch_id))), batch_id)
        assert table.latest().number == batch_id + 1
    assert format_sorted_rows(table.compact().read(), "name") == list("01234")
    assert len(table.files()) == 1 and table.has_reached(4)


def test_skewed_partition_is_written_by_multiple_tasks(spark, table, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    month_expr = f"if(id < 100, DATE '{FEBRUARY}', DATE '{JANUARY}') AS month"
    table.replace(
        spark.range(40_000, numPartitions=8).selectExpr(
            month_expr, "md5(string(id)) AS name"
        )
    )
    assert len(table.read([JANUARY]).inputFiles()) == 8
    assert len(table.read([FEBRUARY]).inputFiles()) == 1


def test_concurrent_write_conflict_fails_slower_writer(spark, table, rows, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        StoredTable(spark, table.path, "month").append(rows((JANUARY, "faster")))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows((JANUARY, "slower")))
    assert format_sorted_rows(table.read(), "name") == ["faster"]


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = workspace.materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with workspace.scratch(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        assert scratch_df.count() == 3
        assert all(str(checkpoint_dir) in file for file in scratch_df.inputFiles())
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert retained_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
