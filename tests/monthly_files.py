"""Synthetic monthly source files, some of them deliberately corrupted."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farehouse import schemas
from tests.made_up import NAN, make_arrow_table, make_trip


def get_path_template(source_dir: Path) -> str:
    return f"{source_dir}/yellow_tripdata_{{year}}-{{month:02d}}.parquet"


def write_monthly_file(
    source_dir: Path, month: int, num_trips: int, damaged: bool = False
) -> Path:
    """Write a 2023 file in the base schema. `damaged` adds a column and corrupts the data, not the footer."""
    rows = [
        make_trip(f"2023-{month:02d}-10 08:00:00", 600 + n, tip_amount=NAN)
        for n in range(num_trips)
    ]
    table = make_arrow_table(rows, schemas.TRIP).rename_columns(
        {"vendorid": "VendorID"}
    )
    path = source_dir / f"yellow_tripdata_2023-{month:02d}.parquet"
    pq.write_table(
        table.append_column("stray", table["extra"]) if damaged else table, path
    )
    if damaged:
        content = path.read_bytes()
        path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    return path


def write_schema_drift_file(source_dir: Path, month: int) -> None:
    """Write two rows with renamed, reordered, retyped and missing columns, plus a new charge column."""
    columns = {
        "ACCESS_FEE": [0.65, 0.65],
        " Trip Distance ": [1.5, 2.5],
        "tpep_pickup_datetime": [f" 2023-{month:02d}-01T10:00:00 ", "not a date"],
        "Vendorid": pa.array([1, 2], pa.int32()),
        "passenger_count": [3, 4],
    }
    pq.write_table(
        pa.table(columns), source_dir / f"yellow_tripdata_2023-{month:02d}.parquet"
    )


def write_mixed_quality_files(source_dir: Path) -> str:
    """Write source files: Jan corrupt, Feb valid, Mar schema drift, Apr missing, May not Parquet, Jun empty."""
    write_monthly_file(source_dir, 1, 5, damaged=True)
    write_monthly_file(source_dir, 2, 3)
    write_schema_drift_file(source_dir, 3)
    write_monthly_file(source_dir, 5, 0).write_text("not parquet")
    write_monthly_file(source_dir, 6, 0)
    return get_path_template(source_dir)
