import math
from pathlib import Path

import pytest

from farehouse import Month, Warehouse, schemas
from farehouse.plans.compaction import compact
from farehouse.sources import folders
from farehouse.sources.folders import Folder
from tests.compare import assert_same_rows
from tests.crashes import Crash, CrashingWarehouse
from tests.made_up import make_raw_df, make_trip

JANUARY = make_trip("2023-01-05 10:00:00")
FEBRUARY = make_trip("2023-02-05 10:00:00")


def months(table) -> list[int]:
    return sorted(row["_mes"] for row in table.read().collect())


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob("*.parquet")}


def test_staged_rows_are_hidden_until_published_and_readers_keep_their_snapshot(
    spark, warehouse
):
    table = warehouse.raw_trips
    table.overwrite(make_raw_df(spark, [JANUARY, FEBRUARY]))
    snapshot_df = table.read()
    staged_load = table.stage(make_raw_df(spark, [FEBRUARY, FEBRUARY]))
    assert months(table) == [1, 2]
    table.publish(
        staged_load, replacing=[Month(2023, 1), Month(2023, 2)], notes={"why": "resent"}
    )
    assert (months(table), table.notes()) == ([2, 2], {"why": "resent"})
    assert sorted(row["_mes"] for row in snapshot_df.collect()) == [1, 2]
    assert [folder[-6:] for folder in warehouse.unused_folders()] == [
        "_mes=1",
        "_mes=2",
    ]


def test_read_by_month_prunes_partitions_across_loads(spark, warehouse):
    table = warehouse.raw_trips
    table.append(make_raw_df(spark, [JANUARY, FEBRUARY]))
    table.append(make_raw_df(spark, [FEBRUARY]))
    february_df = table.read([Month(2023, 2), Month(2030, 1)])
    assert february_df.count() == 2 and all(
        "_mes=2" in file for file in february_df.inputFiles()
    )
    assert february_df.schema == table.read([]).schema == schemas.RAW


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_notes(
    spark, warehouse
):
    table = warehouse.raw_trips
    table.append(make_raw_df(spark, [JANUARY, FEBRUARY]))
    table.append(make_raw_df(spark, [FEBRUARY]), {"batch": 1})
    january_files = table.read([Month(2023, 1)]).inputFiles()
    snapshot_df = table.read()
    assert [row[:3] for row in compact(warehouse).collect()] == [
        ("2023/1", 1, 1),
        ("2023/2", 2, 1),
    ]
    assert (months(table), table.notes()) == ([1, 2, 2], {"batch": 1})
    assert table.read([Month(2023, 1)]).inputFiles() == january_files
    assert len(table.read([Month(2023, 2)]).inputFiles()) == 1
    assert_same_rows(snapshot_df, table.read())


def test_interrupted_compaction_resumes_to_target_size_and_is_idempotent(
    spark, warehouse
):
    table, target_bytes = warehouse.raw_trips, 30_000
    rows = [
        row | {"fare_amount": n / 7} for n in range(120) for row in (JANUARY, FEBRUARY)
    ]
    table.append(make_raw_df(spark, rows).repartition(12))
    with pytest.raises(Crash):
        compact(CrashingWarehouse(warehouse, table.name, 2), target_bytes=target_bytes)
    assert_same_rows(table.read(), make_raw_df(spark, rows))

    _, february_stats = compact(warehouse, target_bytes=target_bytes).collect()
    assert (
        1
        < february_stats.files_after
        == math.ceil(february_stats.bytes_before / target_bytes)
    )
    compacted_folders = table.folders()
    compact(warehouse, target_bytes=target_bytes)
    assert table.folders() == compacted_folders
    assert_same_rows(table.read(), make_raw_df(spark, rows))


def test_table_folder_reads_as_plain_parquet_after_expiry(spark, warehouse):
    table = warehouse.raw_trips
    table_path = warehouse.root.child("raw/viajes_taxi_amarillo")
    table.overwrite(make_raw_df(spark, [JANUARY, FEBRUARY]))
    snapshot_df = table.read()
    table.publish(
        table.stage(make_raw_df(spark, [FEBRUARY] * 2)), replacing=[Month(2023, 2)]
    )
    table.stage(make_raw_df(spark, [JANUARY]))
    table.expire(keep_versions=2)
    assert snapshot_df.count() == 2
    table.expire()
    assert spark.read.parquet(table_path).count() == 3 and months(table) == [1, 2, 2]
    assert warehouse.unused_folders() == []


def test_expiry_preserves_adopted_files_and_files_from_other_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    df = make_raw_df(spark, [JANUARY])
    table = warehouse.raw_trips
    df.write.partitionBy(*schemas.FILE_MONTH_COLUMNS).parquet(str(tmp_path / "adopted"))
    warehouse.adopt_raw_trips(str(tmp_path / "adopted"))
    table.overwrite(df)
    monkeypatch.setattr(folders, "_THIS_RUN", "anotherrun")
    table.overwrite(df)
    table.expire()
    assert (
        len(get_parquet_mtimes(tmp_path / "adopted")) == 1
        and len(get_parquet_mtimes(tmp_path)) == 3
    )
    assert warehouse.unused_folders() == [warehouse.root.child(folders.RETIRED)]
    assert table.written_folders() == table.folders()


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("work.numbers")
    table.overwrite(spark.range(3))
    with pytest.raises(ValueError, match="does not match"):
        table.append(spark.range(3).toDF("other"))
    assert table.read().count() == 3


def test_tables_are_created_only_if_absent_unless_replaced(spark, warehouse):
    table = warehouse.table("work.numbers")
    layer_schemas = {"numbers": schemas.schema(id=schemas.BIGINT)}
    with pytest.raises(LookupError, match="no table work.numbers"):
        table.read()
    table.overwrite(spark.range(3))
    warehouse.create_layer_tables("work", layer_schemas)
    assert table.read().count() == 3
    warehouse.create_layer_tables("work", layer_schemas, replace_existing=True)
    assert table.read().count() == 0


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.table("../elsewhere.trips")


def test_same_version_cannot_be_published_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert list(map(folder.read_text, folder.find("*.json"))) == ["first"]


def test_adoption_preserves_data_files_and_drops_catalog_entry(
    spark, warehouse, tmp_path
):
    df = make_raw_df(spark, [JANUARY, FEBRUARY])
    folder = str(tmp_path / "old trips")
    df.write.partitionBy(*schemas.FILE_MONTH_COLUMNS).saveAsTable(
        "old_trips", path=folder
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    warehouse.adopt_raw_trips("old_trips")
    assert get_parquet_mtimes(
        tmp_path
    ) == mtimes_before and not spark.catalog.tableExists("old_trips")
    assert_same_rows(warehouse.raw_trips.read(), df)

    table = warehouse.raw_trips
    table.publish(table.stage(df), replacing=[Month(2023, 1)])
    with pytest.raises(FileExistsError, match="already exists"):
        warehouse.adopt_raw_trips(folder)
    assert months(table) == [1, 2, 2]


def test_adoption_rejects_managed_and_unpartitioned_tables(spark, warehouse, tmp_path):
    df = make_raw_df(spark, [JANUARY])
    df.write.partitionBy(*schemas.FILE_MONTH_COLUMNS).saveAsTable("managed_trips")
    df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="external"):
        warehouse.adopt_raw_trips("managed_trips")
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.adopt_raw_trips(str(tmp_path / "flat"))
    assert spark.table("managed_trips").count() == 1 and warehouse.tables() == []


def test_sql_reads_published_rows_by_table_name(spark, warehouse):
    table = warehouse.raw_trips
    table.overwrite(make_raw_df(spark, [JANUARY, FEBRUARY]))
    table.publish(
        table.stage(make_raw_df(spark, [FEBRUARY] * 3)), replacing=[Month(2023, 2)]
    )
    warehouse.load_log.create(schemas.LOAD_LOG)
    reopened = Warehouse(spark, f"file://{warehouse.root.path}/")
    assert_same_rows(
        reopened.sql("SELECT * FROM raw.viajes_taxi_amarillo"), table.read()
    )
    assert reopened.sql("SELECT count(filas) FROM RAW.LOG_CARGA").first()[0] == 0
