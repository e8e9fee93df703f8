"""Tests that table writes are atomic and persist across sessions."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from decant import schemas
from decant.operators.columns import SchemaError
from decant.plans.raw import (
    RAW_SALES,
    append_raw,
    reset_raw,
    create_warehouse_from_datasets,
)
from decant.session import (
    default_settings,
    materialize,
    release_checkpoint,
    get_shared_folder,
    run_concurrently,
)
from decant.storage import Partitioning, Table, View, Warehouse
from decant.storage.scratch import scratch_tables
from tests.builders import (
    SimulatedJobFailure,
    create_df,
    reopen_warehouse,
    stopped_before,
)
from tests.compare import assert_same_rows

NUMBERS_TABLE = Table("curated", "numbers")
PARTITIONED_TABLE = Table(
    "curated", "by_tens", Partitioning("tens", "int(floor(id / 10))")
)
KEYED_TABLE = Table("curated", "keyed", trace="origin string", key="id")
TOTAL_VIEW = View(
    "business", "total", NUMBERS_TABLE, "SELECT sum(id) AS total FROM {source}"
)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def create_failing_df(spark):
    """Return a DataFrame whose write fails in one task after other tasks have succeeded."""
    return spark.range(0, 40, numPartitions=4).selectExpr(
        "if(id = 39, raise_error('broken row'), id) AS id"
    )


def test_create_layers_is_idempotent_and_sets_descriptions(spark, warehouse):
    warehouse.create_layers()
    Warehouse(spark, warehouse.root.path, warehouse.prefix).create_layers()
    for layer in ("raw", "curated", "business"):
        assert spark.catalog.getDatabase(f"{warehouse.prefix}_{layer}").description


def test_view_reflects_source_data_and_schema_changes(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    assert warehouse.publish(TOTAL_VIEW).first().total == 3
    warehouse.replace(
        NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE).selectExpr("id + 10 AS id")
    )
    assert (
        spark.sql(f"SELECT total FROM {warehouse.name_of(TOTAL_VIEW)}").first().total
        == 33
    )
    assert warehouse.replace(
        NUMBERS_TABLE, spark.range(5).selectExpr("'x' AS note", "id")
    ).columns == ["note", "id"]
    assert warehouse.read(TOTAL_VIEW).first().total == 10


@pytest.mark.parametrize("change", [Warehouse.replace, Warehouse.append])
def test_failed_write_leaves_table_unchanged(spark, warehouse, tmp_path, change):
    warehouse.replace(NUMBERS_TABLE, spark.range(3))
    warehouse.publish(TOTAL_VIEW)
    with pytest.raises(Exception, match="broken row"):
        change(warehouse, NUMBERS_TABLE, create_failing_df(spark))
    assert warehouse.read(TOTAL_VIEW).first().total == 3
    assert ids(reopen_warehouse(warehouse).read(NUMBERS_TABLE)) == [0, 1, 2]


def test_append_is_idempotent_only_for_named_loads(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(2))
    warehouse.append(NUMBERS_TABLE, spark.range(2))
    warehouse.append(NUMBERS_TABLE, spark.range(7, 8), "monday")
    reopened_warehouse = reopen_warehouse(warehouse)
    assert ids(
        reopened_warehouse.append(NUMBERS_TABLE, spark.range(100), "monday")
    ) == [7]
    assert ids(reopened_warehouse.read(NUMBERS_TABLE)) == [0, 0, 1, 1, 7]


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append(NUMBERS_TABLE, spark.range(2))
    with pytest.raises(SchemaError):
        warehouse.append(NUMBERS_TABLE, spark.range(2).selectExpr("string(id)"))


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, spark.range(-10, 30))
    original_file = (
        warehouse.read(PARTITIONED_TABLE)
        .filter("tens = 2")
        .selectExpr("input_file_name()")
        .first()
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        [-1, 0, 1, 5],
        create_df(spark, "id bigint", [(-3,), (11,), (55,)]),
    )
    with stopped_before(PARTITIONED_TABLE.name):
        warehouse.replace_partitions(PARTITIONED_TABLE, [1, 2], spark.range(0))
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert ids(instance.read(PARTITIONED_TABLE)) == [-3, 11, *range(20, 30), 55]
    assert (
        warehouse.read(PARTITIONED_TABLE)
        .filter("tens = 2")
        .selectExpr("input_file_name()")
        .first()
        == original_file
    )


def test_repeated_merges_preserve_rows_and_compact_to_one_file(spark, warehouse):
    warehouse.replace(
        KEYED_TABLE,
        create_df(
            spark, "id long, value long", [(1, 0), (1, 0), (2, 0), (3, 0), (None, 0)]
        ),
    )
    for value in (1, 2, 3):
        updates_df = create_df(
            spark, "id long, value long, origin string", [(1, value, "feed")] * 2
        )
        warehouse.merge(KEYED_TABLE, spark.range(1, 3), updates_df)
    with stopped_before(KEYED_TABLE.name):
        warehouse.merge(KEYED_TABLE, spark.range(4), updates_df.limit(0))
    expected = [(1, 3, "feed"), (1, 3, "feed"), (3, 0, None), (None, 0, None)]
    assert_same_rows(reopen_warehouse(warehouse).read_traced(KEYED_TABLE), expected)
    assert_same_rows(warehouse.read(KEYED_TABLE), [row[:2] for row in expected])

    assert not warehouse.compact(KEYED_TABLE, least_merges=4) and warehouse.compact(
        KEYED_TABLE
    )
    assert_same_rows(warehouse.read_traced(KEYED_TABLE), expected)
    assert len(warehouse.read(KEYED_TABLE).inputFiles()) == 1


def test_version_is_superseded_when_all_its_partitions_are_replaced(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, spark.range(20))
    for _ in range(2):
        warehouse.replace_partitions(PARTITIONED_TABLE, [0], spark.range(5))
    assert [
        Path(version_dir).name
        for version_dir in warehouse.superseded(PARTITIONED_TABLE)
    ] == ["v000002"]
    warehouse.replace_partitions(PARTITIONED_TABLE, [1], spark.range(0))
    assert [
        Path(version_dir).name
        for version_dir in warehouse.superseded(PARTITIONED_TABLE)
    ] == ["v000001", "v000002"]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.replace(PARTITIONED_TABLE, spark.range(20))
    with pytest.raises(ValueError, match="tens=1"):
        warehouse.replace_partitions(PARTITIONED_TABLE, [0], spark.range(9, 11))
    assert ids(warehouse.read(PARTITIONED_TABLE)) == list(range(20))


def test_stale_catalog_is_refreshed_from_storage(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(1))
    reopen_warehouse(warehouse).replace(NUMBERS_TABLE, spark.range(2))
    assert ids(
        Warehouse(spark, warehouse.root.path, warehouse.prefix).read(NUMBERS_TABLE)
    ) == [0, 1]


def test_reset_does_not_overwrite_unrelated_table_with_same_name(spark, warehouse):
    warehouse.create_layers()
    spark.range(2).write.saveAsTable(warehouse.name_of(NUMBERS_TABLE))
    with pytest.raises(ValueError, match="another prefix"):
        warehouse.reset(NUMBERS_TABLE, schemas.SALES)
    assert ids(spark.table(warehouse.name_of(NUMBERS_TABLE))) == [0, 1]


def test_two_warehouses_cannot_share_a_prefix(spark, warehouse, tmp_path):
    warehouse.replace(NUMBERS_TABLE, spark.range(2))
    other_warehouse = Warehouse(spark, str(tmp_path / "other"), warehouse.prefix)
    with pytest.raises(ValueError, match="another prefix"):
        other_warehouse.replace(NUMBERS_TABLE, spark.range(9))
    assert ids(warehouse.read(NUMBERS_TABLE)) == [0, 1] and not other_warehouse.exists(
        NUMBERS_TABLE
    )


def test_table_stays_queryable_when_any_catalog_statement_fails(
    spark, warehouse, monkeypatch
):
    warehouse.replace(PARTITIONED_TABLE, spark.range(1))
    original_sql, max_statements = spark.sql, 0

    def run_sql_or_fail(statement):
        statements.append(statement)
        if len(statements) > max_statements:
            raise SimulatedJobFailure(statement)
        return original_sql(statement)

    while True:
        statements = []
        with monkeypatch.context() as patch:
            patch.setattr(spark, "sql", run_sql_or_fail)
            try:
                warehouse.replace(
                    PARTITIONED_TABLE,
                    spark.range(20).selectExpr("id", f"1 AS new_{max_statements}"),
                )
                break
            except SimulatedJobFailure:
                max_statements += 1
        assert len(
            ids(spark.sql(f"SELECT id FROM {warehouse.name_of(PARTITIONED_TABLE)}"))
        ) in (1, 20)
    assert (
        max_statements > 3
        and len(spark.catalog.listTables(f"{warehouse.prefix}_curated")) == 2
    )


def test_new_session_resolves_views_and_tables_by_name(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, spark.range(4))
    with pytest.raises(LookupError, match="business.total"):
        warehouse.read(TOTAL_VIEW)
    warehouse.publish(TOTAL_VIEW)
    assert reopen_warehouse(warehouse).read(TOTAL_VIEW).first().total == 6
    Warehouse.attach(spark, warehouse.root.path, f"{warehouse.prefix}_later")
    assert (
        spark.sql(f"SELECT total FROM {warehouse.prefix}_later_business.total")
        .first()
        .total
        == 6
    )


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Zoë's data"), "spaced")
    assert ids(warehouse.replace(PARTITIONED_TABLE, spark.range(2))) == ids(
        warehouse.append(NUMBERS_TABLE, spark.range(2))
    )
    assert ids(Warehouse(spark, warehouse.root.path, "spaced").read(NUMBERS_TABLE)) == [
        0,
        1,
    ]


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="curated.numbers"):
        warehouse.read(NUMBERS_TABLE)


def test_mounted_dataset_is_read_only(spark, small_data):
    with pytest.raises(ValueError, match="reading only"):
        append_raw(
            create_warehouse_from_datasets(spark, small_data, RAW_SALES),
            RAW_SALES,
            create_df(spark, "order_id string", []),
        )


def test_raw_table_enforces_schema_and_rejects_entire_invalid_batch(spark, warehouse):
    append_raw(
        warehouse,
        RAW_SALES,
        create_df(spark, "quantity string, order_id string", [("2", "O1")]),
    )
    invalid_batch_df = spark.range(0, 8, numPartitions=4).selectExpr(
        "if(id = 7, 2.5D, 1) AS quantity"
    )
    with pytest.raises(Exception, match="does not fit column quantity"):
        append_raw(warehouse, RAW_SALES, invalid_batch_df)
    assert_same_rows(
        warehouse.read(RAW_SALES).select("order_id", "quantity", "email"),
        [("O1", 2, None)],
    )
    reset_raw(warehouse, RAW_SALES)
    assert warehouse.read(RAW_SALES).schema == schemas.SALES
    assert warehouse.read(RAW_SALES).isEmpty()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert ids(materialize(spark.range(2))) == [0, 1]
    assert set(checkpoint_dir.glob("*/rdd-*")) > paths_before


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_default_settings_respect_explicit_config_and_revert_on_exit(spark):
    unset_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    preset_key = "spark.sql.shuffle.partitions"
    with default_settings(spark, {unset_key: "3", preset_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(preset_key)) == ("3", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(preset_key)) == (None, "8")


def test_default_settings_persist_until_last_thread_exits(spark):
    key = "spark.sql.files.openCostInBytes"
    barrier = threading.Barrier(2)
    first_exited = threading.Event()

    def exit_first():
        with default_settings(spark, {key: "7"}):
            barrier.wait(30)
            barrier.wait(30)
        first_exited.set()

    def read_after_first_exit():
        barrier.wait(30)
        with default_settings(spark, {key: "7"}):
            barrier.wait(30)
            first_exited.wait(30)
            return spark.conf.get(key)

    assert (
        run_concurrently(spark, exit_first, read_after_first_exit)[1] == "7"
        and spark.conf.get(key, None) is None
    )


def test_scratch_scope_removes_intermediate_data_and_keeps_result(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    with scratch_tables(spark) as scratch:
        (intermediate_df,) = run_concurrently(
            spark, lambda: materialize(scratch.store(spark.range(3)))
        )
        result_df = scratch.keep(intermediate_df.filter("id > 0"))
    assert (
        ids(result_df) == [1, 2]
        and len(set(checkpoint_dir.glob("*/*")) - paths_before) == 1
    )


def test_release_checkpoint_only_deletes_checkpoints_from_current_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    with scratch_tables(spark):
        released_df = materialize(spark.range(3))
        retained_df = materialize(spark.range(1))
        release_checkpoint(released_df)
        release_checkpoint(outer_df)
        assert (
            ids(retained_df) == [0]
            and len(set(checkpoint_dir.glob("*/rdd-*")) - paths_before) == 1
        )
    assert ids(outer_df) == [0, 1]
