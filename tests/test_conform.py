from datetime import datetime

from farehouse import Month
from farehouse.operators import conform
from farehouse.operators.profile import null_profile
from farehouse.schemas import BIGINT, DOUBLE, PICKUP, TEXT, schema


def test_normalizes_column_names_and_keeps_first_duplicate(spark):
    names = (" Trip Distance ", "PULocationID", "trip_distance", "A.b")
    df = spark.sql("SELECT 1, 2, 3, 4").toDF(*names)
    row = conform.normalize_column_names(df).first()
    assert row.asDict() == {"trip_distance": 1, "pulocationid": 2, "a.b": 4}


def test_alignment_drops_extra_columns_and_uses_null_for_missing_columns_and_nan(spark):
    df = spark.sql("SELECT 'x' AS extra, double('nan') AS b, 7 AS a")
    target_schema = schema(a=BIGINT, b=DOUBLE, c=TEXT)
    aligned_df = conform.add_audit_columns(
        conform.align_to_schema(df, target_schema), Month(2023, 4)
    )
    assert aligned_df.first().asDict() == {
        "a": 7,
        "b": None,
        "c": None,
        "_anio": 2023,
        "_mes": 4,
    }
    assert aligned_df.dtypes[:3] == [("a", "bigint"), ("b", "double"), ("c", "string")]


def test_concat_batches_keeps_all_columns_and_widens_types_losslessly(spark):
    first_df = spark.sql("SELECT 1, 2, 3, DATE '2023-01-05'").toDF(
        "VendorID", "fee", "note", PICKUP
    )
    second_df = spark.sql(
        "SELECT 'n' AS Note, 0.5d AS FEE, 1.5d AS vendorid, true AS new"
    )
    combined_df = conform.concat_batches([first_df, second_df])
    assert combined_df.collect() == [
        (1, 2, "3", datetime(2023, 1, 5), None),
        (1.5, 0.5, "n", None, True),
    ]
    assert (
        conform.widen_first_schema([first_df.schema, second_df.schema]).names
        == combined_df.columns[:4]
    )


def test_null_profile_handles_special_characters_in_column_names(spark):
    df = spark.sql("SELECT double('nan') AS `it's.odd`, '' AS `a``b`")
    assert null_profile(df).collect() == [("it's.odd", 1), ("a`b", 0)]
