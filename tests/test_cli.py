import pytest

from farehouse import Warehouse, schemas
from farehouse.cli import main
from farehouse.sources.csv_files import read_csv
from farehouse.sources.datasets import read_raw_trips
from tests.compare import assert_same_rows, select
from tests.made_up import make_raw_df, make_trip, write_parquet
from tests.monthly_files import get_path_template, write_monthly_file


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_monthly_file_pipeline_end_to_end(run, spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    period_args = ("--first", "2023-01", "--last", "2023-02")
    write_monthly_file(tmp_path, 1, 3)
    write_parquet(
        tmp_path / "zones", [{"locationid": 1, "zone": "Docks"}], schemas.ZONE_LOOKUP
    )
    late_trip = make_trip("2023-01-20 08:00:00", _mes=2)
    redelivered_trip = late_trip | {"delivered_at": late_trip[schemas.PICKUP]}
    write_parquet(tmp_path / "resent", [redelivered_trip], schemas.DELIVERY)

    reports = run("load", warehouse, get_path_template(tmp_path), *period_args)
    assert "file not found" in reports and "Creative Mobile Technologies|3 " in reports
    published_paths = dict(
        line.split() for line in run("publish", warehouse).splitlines()
    )
    assert run("redeliver", warehouse, tmp_path / "resent").endswith(
        "reloaded: 2023-01\n"
    )
    run("name-locations", warehouse, tmp_path / "zones")
    query = """SELECT zone || ':' || count(*) FROM clean.fact_viajes
        JOIN clean.dim_location ON location_id = pickup_location_id GROUP BY zone"""
    assert "Docks:4" in run("sql", warehouse, query)
    assert spark.read.parquet(published_paths["clean.fact_viajes"]).count() == 4
    assert "|2023-01|4      |0      |0      |" in run("reconcile", warehouse)
    assert "periodo=2023-01" in run("unused", warehouse)
    run("expire", warehouse)
    assert run("unused", warehouse) == ""


def test_reloading_one_month_leaves_fact_table_unchanged(
    run, spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.raw_trips.overwrite(read_raw_trips(spark, sample_dir))
    run("clean", tmp_path, "--first", "2023-01", "--last", "2023-03")
    before_df = warehouse.fact.read().drop("viaje_id")
    march_df = select("FROM valid WHERE periodo = '2023-03'", sample_dir)
    assert before_df.filter("periodo = '2023-03'").count() == len(march_df)
    run("load-fact", tmp_path, "--first", "2023-02", "--last", "2023-02")
    assert_same_rows(warehouse.fact.read().drop("viaje_id"), before_df)


def test_adopt_load_fact_and_export_end_to_end(run, spark, tmp_path):
    warehouse = tmp_path / "warehouse"
    period_args = ("--first", "2023-01", "--last", "2023-01")
    raw_df = make_raw_df(spark, [make_trip(), make_trip(fare_amount=0.0)])
    raw_df.write.partitionBy(*schemas.FILE_MONTH_COLUMNS).parquet(
        str(tmp_path / "loaded")
    )
    write_parquet(
        tmp_path / "zones", [{"locationid": 1, "zone": "Docks"}], schemas.ZONE_LOOKUP
    )

    run("adopt", warehouse, tmp_path / "loaded")
    assert "|50.0 " in run("load-fact", warehouse, *period_args, "--resume")
    assert "|fare " in run("screen", warehouse, *period_args)
    run("compact", warehouse, "clean.dim_fecha")
    run("export-csv", warehouse, tmp_path / "zones", tmp_path / "export", *period_args)
    assert read_csv(spark, str(tmp_path / "export")).select(
        "pickup_zone"
    ).collect() == [("Docks",)]


def test_streamed_files_are_available_to_builtin_queries(run, tmp_path):
    warehouse = tmp_path / "warehouse"
    landing_dir = tmp_path / "in"
    zones_path = tmp_path / "zones"
    landing_dir.mkdir()
    write_monthly_file(landing_dir, 1, 3)
    write_parquet(
        zones_path, [{"locationid": 1, "borough": "North"}], schemas.ZONE_LOOKUP
    )

    run("stream", warehouse, "ingest", landing_dir)
    assert "|2023-01|1 " in run("query", "top_routes_per_month", warehouse)
    with pytest.raises(SystemExit, match="needs --zones"):
        run("stream", warehouse, "sliding-revenue", landing_dir)
    run("stream", warehouse, "sliding-revenue", landing_dir, "--zones", zones_path)
    assert (
        run("sql", warehouse, "FROM live.borough_sliding_revenue").count("North") == 4
    )


def test_impute_csv_accepts_custom_schema(run, tmp_path):
    (tmp_path / "in.csv").write_text("id,height\n1,\n2,1.5\n")
    schema_args = ("--layout", "id int, height double", "--columns", "height")
    run("impute-csv", tmp_path / "in.csv", tmp_path / "out", *schema_args)
    (output_file,) = (tmp_path / "out").glob("*.csv")
    assert output_file.read_text() == "height\n1.5\n1.5\n"


def test_csv_sources_are_combined_and_converted_with_inferred_types(
    run, spark, tmp_path
):
    (tmp_path / "a.csv").write_text("name,height\nOak,21.5\n")
    (tmp_path / "b.csv").write_text('HEIGHT,age,Name\n3,9,"Yew, old"\n')
    sources = sorted(tmp_path.glob("*.csv"))
    combined_dir = tmp_path / "both"
    run("combine-csv", *sources, combined_dir, "--columns", "name", "height")
    assert "height DOUBLE" in run("convert-csv", combined_dir, tmp_path / "typed")
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert sorted(typed_df.collect()) == [(0, "Oak", 21.5), (1, "Yew, old", 3)]


def test_lists_and_runs_builtin_queries(run, spark, sample_dir, tmp_path):
    assert "row_count: The number of raw rows." in run("queries")
    run("query", "vendor_monthly_fares", sample_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 12
    with pytest.raises(SystemExit, match="no query nothing"):
        run("query", "nothing", sample_dir)
