import csv
import random
import re
import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from farehouse import Period
from farehouse.operators.conform import nans_to_nulls
from farehouse.runtime import create_local_dataframe
from farehouse.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP_NTZ, schema
from farehouse.sources import csv_files
from farehouse.sources.folders import RETIRED
from tests.compare import assert_same_rows
from tests.made_up import INF

HALF_YEAR = Period.parse("2023-01", "2023-06")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    chars = 'a,"\\ \t\n\r#ñ😀'
    texts = [None] + [
        "".join(rng.choices(chars, k=rng.randrange(5))) for _ in range(3000)
    ]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    numbers = [0.1 + 0.2, 1e22, INF, None]
    rows = [(text, timestamp, rng.choice(numbers), rng.choice(texts)) for text in texts]
    csv_schema = schema(first=TEXT, at=TIMESTAMP_NTZ, number=DOUBLE, last=TEXT)
    df = create_local_dataframe(spark, [*rows, (None,) * 4], csv_schema)
    csv_files.write_csv(spark.range(1), str(tmp_path / "out"))
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_same_rows(
        csv_files.read_written_csv(spark, str(tmp_path / "out"), csv_schema), df
    )


@pytest.mark.parametrize("destination", ["", "notes.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, destination):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt, which is not earlier output"):
        csv_files.write_csv(spark.range(1), str(tmp_path / destination))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_parse_csv_lines_matches_python_csv_module(spark):
    rng = random.Random(0)
    lines = [
        "1," + "".join(rng.choices('a,"""\\ ', k=rng.randrange(9))) for _ in range(5000)
    ]
    valid_lines = [
        line for line in lines if re.fullmatch(r'1(,([^",]*|"([^"]|"")*")){2}', line)
    ]
    expected = [(1, a or None, b or None) for _, a, b in csv.reader(valid_lines)]
    lines_df = create_local_dataframe(
        spark, [[line] for line in lines], schema(line=TEXT)
    )
    parsed_df = csv_files.parse_csv_lines(
        lines_df, schema(id=BIGINT, a=TEXT, b=TEXT), "id"
    )
    assert len(expected) > 100 and parsed_df.collect() == expected


def test_parse_csv_lines_rejects_reordered_header(spark):
    lines_df = create_local_dataframe(
        spark, [["id,age"], ["1,30"], ["age,id"], ["40,2"]], schema(line=TEXT)
    )
    with pytest.raises(PySparkException, match="must be in the order id,age"):
        csv_files.parse_csv_lines(
            lines_df, schema(id=BIGINT, age=DOUBLE), "id"
        ).collect()
