from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ridecast.schemas import to_ddl
from ridecast.storage.change_log import ChangeLog
from ridecast.storage.instalments import IncrementalStore
from ridecast.storage.outputs import write_once
from ridecast.storage.partitioned import PartitionedTable, partition_by_day
from ridecast.storage.workspace import (
    discard_materialized,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support.compare import assert_same_rows

SCHEMA = {"date": "date", "name": "string", "count": "bigint"}
KEY = ("date", "name")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [(MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, "b", 3)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, to_ddl(SCHEMA))


@pytest.fixture
def table(spark, frame, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, partition_by_day("date")
    )
    partitioned_table.create_if_missing(lambda: frame(INITIAL_ROWS))
    return partitioned_table


def test_upsert_leaves_other_partitions_untouched(table, frame, tmp_path):
    files_before = sorted((tmp_path / f"day={MONDAY}").iterdir())
    table.upsert(frame([(TUESDAY, "a", 9), (None, "c", 4)]), KEY)
    assert_same_rows(
        table.read(),
        [INITIAL_ROWS[0], INITIAL_ROWS[2], (TUESDAY, "a", 9), (None, "c", 4)],
    )
    assert sorted((tmp_path / f"day={MONDAY}").iterdir()) == files_before


def test_replace_with_empty_dataframe_clears_partition(spark, table, frame):
    table.replace({str(TUESDAY), "2030-01-01"}, frame([]))
    assert_same_rows(spark.read.parquet(table.path).drop("day"), INITIAL_ROWS[:1])


def test_create_if_missing_skips_existing_table(table):
    table.create_if_missing(lambda: pytest.fail("created twice"))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_interrupted_upsert_does_not_lose_data(table, frame, monkeypatch):
    def truncate_partition_and_fail(self, df, mode):
        df.limit(0).write.mode("overwrite").parquet(f"{self.path}/day={TUESDAY}")
        raise InterruptedError

    batch_df = frame([(TUESDAY, "a", 9)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_write", truncate_partition_and_fail)
        table.upsert(batch_df, KEY)
    assert_same_rows(
        table.read(), [INITIAL_ROWS[0], INITIAL_ROWS[2], (TUESDAY, "a", 9)]
    )
    assert_same_rows(table.read({str(MONDAY)}), INITIAL_ROWS[:1])
    table.upsert(batch_df, KEY)
    assert_same_rows(
        table.read(), [INITIAL_ROWS[0], INITIAL_ROWS[2], (TUESDAY, "a", 9)]
    )

    table.upsert(frame([(TUESDAY, "a", 10)]), KEY)
    table.recover()
    assert_same_rows(
        table.read(), [INITIAL_ROWS[0], INITIAL_ROWS[2], (TUESDAY, "a", 10)]
    )


def test_change_log_compacts_and_skips_uncommitted_batches(spark, frame, tmp_path):
    def sum_counts_by_key(df):
        return df.groupBy(*KEY).sum("count").toDF(*SCHEMA)

    log = ChangeLog(spark, str(tmp_path), SCHEMA, sum_counts_by_key, fan_in=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(frame([(MONDAY, "a", 10**batch_id)]).coalesce(1), batch_id)
    frame(INITIAL_ROWS).write.parquet(str(tmp_path / "batches-5-5"))
    assert_same_rows(log.read(), [(MONDAY, "a", 11111)])
    scanned_dirs = {Path(file).parent.name for file in log.read().inputFiles()}
    assert (scanned_dirs, log.next_batch()) == ({"batches-0-3", "batches-4-4"}, 5)


def test_incremental_store_ignores_uncommitted_writes(spark, frame, tmp_path):
    store = IncrementalStore(spark, str(tmp_path), SCHEMA)
    frame(INITIAL_ROWS).write.parquet(str(tmp_path / "instalment-stopped"))
    assert store.read().isEmpty()
    store.append(frame(INITIAL_ROWS[:1]))
    assert_same_rows(store.read(), INITIAL_ROWS[:1])


def test_write_once_recomputes_only_incomplete_tables(spark, frame, tmp_path):
    frame(INITIAL_ROWS[:1]).write.mode("append").parquet(str(tmp_path))
    write_once(spark, str(tmp_path), lambda: frame(INITIAL_ROWS))
    assert_same_rows(
        write_once(spark, str(tmp_path), lambda: pytest.fail("recomputed")),
        INITIAL_ROWS,
    )


def test_scratch_tables_are_kept_in_checkpoint_dir_until_scope_exits(spark, frame):
    with scratch_scope():
        file_path = Path(
            urlparse(materialize(frame(INITIAL_ROWS)).inputFiles()[0]).path
        )
        assert file_path.exists() and file_path.is_relative_to(
            urlparse(get_checkpoint_folder(spark)).path
        )
    assert not file_path.parent.exists()


def test_discard_materialized_deletes_only_scratch_tables(frame, table):
    scratch_df = materialize(frame(INITIAL_ROWS))
    file_path = Path(urlparse(scratch_df.inputFiles()[0]).path)
    discard_materialized(scratch_df, table.read())
    assert not file_path.parent.exists() and table.read().count() == len(INITIAL_ROWS)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
