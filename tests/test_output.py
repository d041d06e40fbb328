from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from cadencia.session import truncate_lineage, get_shared_dir
from cadencia.sources.output import OutputFolder, publish_table
from tests.support import Stopped, assert_same_rows, collect_rows, stopping_after


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_rerun_replaces_table_without_deleting_files(spark, output):
    publish_table(spark.range(3), output, "numbers")
    first_run_files = list_files(output)
    publish_table(spark.range(10, 12), output, "numbers")
    assert_same_rows(
        collect_rows(OutputFolder(spark, output).read("numbers")), [(10,), (11,)]
    )
    assert first_run_files < list_files(output)


def test_interrupted_run_leaves_tables_unchanged(spark, output):
    folder = OutputFolder(spark, output)
    with folder.replace() as txn:
        txn.write_all({"a": lambda: spark.range(1), "b": lambda: spark.range(2)})
    with pytest.raises(KeyboardInterrupt), folder.replace() as txn:
        txn.write("a", spark.range(5))
        txn.write("c", spark.range(5))
        raise KeyboardInterrupt
    assert {name: folder.read(name).count() for name in folder.tables()} == {
        "a": 1,
        "b": 2,
    }


def test_read_fails_before_first_commit(spark, output):
    with pytest.raises(FileNotFoundError, match="numbers"):
        OutputFolder(spark, output).read("numbers")


def load(folder, label, id_range, partitions):
    df = folder.spark.range(*id_range).withColumn("source", lit(label))
    with folder.update(label) as txn:
        assert txn.append("log", df).count() == df.count()
        txn.rewrite("latest", df, "id", partitions)


def test_updates_append_rows_or_overwrite_partitions(spark, output):
    folder = OutputFolder(spark, output)
    load(folder, "nothing", (0, 0), [])
    assert folder.read("latest").dtypes == [("id", "bigint"), ("source", "string")]
    load(folder, "a/1.csv", (0, 3), ["0", "1", "2"])
    old_snapshot = folder.snapshot()
    load(folder, "b: 50%", (2, 4), ["1", "2", "3"])
    assert_same_rows(
        collect_rows(folder.read("latest")),
        [(0, "a/1.csv"), (2, "b: 50%"), (3, "b: 50%")],
    )
    assert collect_rows(folder.snapshot().read("latest", ["1", "3", "9"])) == [
        (3, "b: 50%")
    ]
    assert (folder.read("log").count(), old_snapshot.read("log").count()) == (5, 3)
    assert collect_rows(old_snapshot.read("latest", ["1"])) == [(1, "a/1.csv")]
    assert folder.labels() == ["nothing", "a/1.csv", "b: 50%"]


def test_interrupted_update_is_never_visible(spark, output):
    folder = OutputFolder(spark, output)
    load(folder, "first", (0, 2), ["0", "1"])
    with stopping_after("latest"), pytest.raises(Stopped):
        load(folder, "stopped", (1, 3), ["0", "1", "2"])
    for label in ("second", "third"):
        load(folder, label, (5, 6), ["5"])
        assert_same_rows(
            collect_rows(folder.read("latest")),
            [(0, "first"), (1, "first"), (5, label)],
        )
    assert folder.read("log").count() == 4


def test_replace_resets_tables_and_update_rejects_write_mode_change(spark, output):
    folder = OutputFolder(spark, output)
    load(folder, "old", (0, 2), ["0", "1"])
    publish_table(spark.range(1), output, "numbers")
    load(folder, "new", (1, 2), ["1"])
    assert (
        collect_rows(folder.read("latest"))
        == collect_rows(folder.read("log"))
        == [(1, "new")]
    )
    with pytest.raises(ValueError, match="another way"), folder.update("mixed") as txn:
        txn.append("numbers", spark.range(1))


def test_second_concurrent_commit_fails(spark, output):
    with pytest.raises(FileExistsError), OutputFolder(spark, output).replace() as txn:
        txn.write("numbers", spark.range(5))
        publish_table(spark.range(2), output, "numbers")
    assert OutputFolder(spark, output).read("numbers").count() == 2


@pytest.mark.parametrize("days", [[], [None], [date(2025, 1, 1), None]])
def test_partitioned_table_preserves_schema(spark, output, days):
    df = spark.createDataFrame([(day, 1) for day in days], "day date, n int")
    with OutputFolder(spark, output).replace() as txn:
        stored = txn.write("daily", df, partition_by=["day"])
    assert stored.dtypes == df.dtypes
    assert_same_rows(collect_rows(stored), [(day, 1) for day in days])


def test_output_path_supports_spaces_and_commas(spark, tmp_path):
    output = str(tmp_path / "años, 2025")
    for size in (1, 2):
        publish_table(spark.range(size), output, "numbers")
    assert OutputFolder(spark, output).read("numbers").count() == 2


def test_snapshot_is_isolated_from_later_commits(spark, output):
    publish_table(spark.range(1), output, "numbers")
    snapshot = OutputFolder(spark, output).snapshot()
    publish_table(spark.range(2), output, "numbers")
    assert snapshot.read("numbers").count() == 1


def test_truncate_lineage_does_not_depend_on_source_or_executor_cache(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("kept")
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    checkpointed = truncate_lineage(spark.read.text(str(source)))
    source.write_text("lost")
    assert collect_rows(checkpointed) == [("kept",)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_dir(session) == "hdfs:///scratch"


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
