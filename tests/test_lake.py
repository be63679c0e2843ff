from types import SimpleNamespace

import pytest

from sparkmart.session import run_concurrently, default_settings, get_checkpoint_dir
from sparkmart.sources.lake import ConcurrentLoadError, Table
from tests.support import to_multiset, get_data_file_mtimes, corrupt_files_except

SCHEMA = "id bigint, part string"


def make_range_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr("id", "concat('0', id % 2) AS part")


def test_unpublished_table_is_empty_with_declared_schema(spark, lake):
    table = Table(spark, lake, SCHEMA, "part")
    assert not table.published
    assert table.read().dtypes == [("id", "bigint"), ("part", "string")]
    assert table.read().isEmpty()


def test_staged_rows_are_visible_only_after_publish(spark, lake):
    table = Table(spark, lake, SCHEMA, "part")
    staged = table.stage(make_range_df(spark, 4))
    assert Table(spark, lake, SCHEMA, "part").read().isEmpty()

    table.publish(staged, source="first")
    reopened = Table(spark, lake, SCHEMA, "part")
    assert to_multiset(reopened.read()) == to_multiset(make_range_df(spark, 4))
    assert reopened.notes == {"source": "first"}


def test_publish_appends_to_partition_unless_replacing(spark, lake):
    table = Table(spark, lake, SCHEMA, "part")
    table.replace(make_range_df(spark, 4))
    table.publish(table.stage(make_range_df(spark, 2)), replacing=["00"])
    assert to_multiset(table.read()) == {(0, "00"): 1, (1, "01"): 2, (3, "01"): 1}


def test_replace_retains_old_files_for_active_readers(spark, lake):
    table = Table(spark, lake, SCHEMA, "part")
    table.replace(make_range_df(spark, 4))
    snapshot_df = table.read()
    old_files = get_data_file_mtimes(lake)
    old_paths = table.paths()

    table.replace(make_range_df(spark, 1))
    assert table.read().count() == 1
    assert snapshot_df.count() == 4
    assert old_files.items() <= get_data_file_mtimes(lake).items()
    assert table.superseded() == sorted(old_paths)


def test_second_concurrent_load_fails(spark, lake):
    first = Table(spark, lake, SCHEMA)
    second = Table(spark, lake, SCHEMA)
    first.replace(make_range_df(spark, 1))
    with pytest.raises(ConcurrentLoadError):
        second.replace(make_range_df(spark, 2))
    assert Table(spark, lake, SCHEMA).read().count() == 1


def test_partition_filter_prunes_other_partitions(spark, lake):
    table = Table(spark, lake, SCHEMA, "part")
    table.replace(make_range_df(spark, 4))
    corrupt_files_except(lake, "part=01")
    assert to_multiset(table.read().filter("part = '01'")) == {
        (1, "01"): 1,
        (3, "01"): 1,
    }


def test_lake_path_supports_spaces_and_equals_signs(spark, tmp_path):
    table = Table(spark, str(tmp_path / "stage=test" / "my lake"), SCHEMA, "part")
    table.replace(make_range_df(spark, 3))
    assert to_multiset(table.read()) == to_multiset(make_range_df(spark, 3))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_session_overrides_and_revert_on_exit(spark):
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(explicit_key, "5")
    with default_settings(spark, {explicit_key: "7", unset_key: "7"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key, None)) == (
        "5",
        None,
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first, second = (default_settings(spark, {key: "7"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None
