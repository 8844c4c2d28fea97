"""Handle schema drift by conforming monthly source files to a common schema."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    NullType,
    NumericType,
    StructType,
    TimestampType,
)

from farehouse import schemas
from farehouse.functions.labels import quoted
from farehouse.functions.times import parse_timestamp
from farehouse.period import Month


def normalize_name(name: str) -> str:
    """Trim and lowercase a name, replacing spaces with underscores. CamelCase is not split."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names, keeping the first column when normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    if len(set(names)) == len(names):
        return df.toDF(*names)
    positional_df = df.toDF(*(f"c{i}" for i in range(len(names))))
    return positional_df.selectExpr(
        *(f"c{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names))
    )


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by name, treating dots and other special characters literally."""
    return df.selectExpr(*map(quoted, columns))


def align_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast and reorder to ``target_schema``, dropping extras. Missing columns and NaN become null."""
    existing_cols = set(df.columns)
    select_exprs = []
    for field in target_schema:
        name = quoted(field.name)
        source_sql = name if field.name in existing_cols else "NULL"
        value_sql = f"cast({source_sql} AS {field.dataType.simpleString()})"
        if isinstance(field.dataType, DoubleType | FloatType):
            value_sql = f"if(isnan({value_sql}), NULL, {value_sql})"
        select_exprs.append(f"{value_sql} AS {name}")
    return df.selectExpr(*select_exprs)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return align_to_schema(df, df.schema)


def coerce_timestamps(
    df: DataFrame, columns: Iterable[str] = (schemas.PICKUP, schemas.DROPOFF)
) -> DataFrame:
    """Convert the given columns, where present, to ``timestamp_ntz``. Invalid values become null."""
    column_types = schemas.get_column_types(df.schema)
    coerced_cols = {}
    for name in columns:
        if isinstance(column_types.get(name), TimestampType | DateType):
            coerced_cols[name] = expr(f"cast({quoted(name)} AS timestamp_ntz)")
        elif column_types.get(name) not in (None, schemas.TIMESTAMP_NTZ):
            coerced_cols[name] = parse_timestamp(f"string({quoted(name)})")
    return df.withColumns(coerced_cols) if coerced_cols else df


def add_audit_columns(df: DataFrame, month: Month) -> DataFrame:
    """Tag rows with their source file's month, which may differ from the pickup month."""
    return df.withColumns(
        dict(zip(schemas.FILE_MONTH_COLUMNS, map(lit, month), strict=True))
    )


def conform_trips(df: DataFrame, target_schema: StructType = schemas.TRIP) -> DataFrame:
    """Conform a source file's column names, order and types to ``target_schema``."""
    return align_to_schema(coerce_timestamps(normalize_column_names(df)), target_schema)


def merge_schemas(source_schemas: Iterable[StructType]) -> StructType:
    """Return the union of all columns in first-seen order, with types widened to fit every file."""
    canonical_types = schemas.get_column_types(schemas.TRIP)
    types_by_column: dict[str, list[DataType]] = {}
    for source_schema in source_schemas:
        for field in source_schema:
            types_by_column.setdefault(normalize_name(field.name), []).append(
                field.dataType
            )
    return schemas.schema(
        **{
            name: _resolve_common_type(dtypes, canonical_types.get(name))
            for name, dtypes in types_by_column.items()
        }
    )


def widen_first_schema(source_schemas: Sequence[StructType]) -> StructType:
    """Return the first schema's columns, with types widened to fit every file."""
    names = {normalize_name(name) for name in source_schemas[0].names}
    return StructType(
        [field for field in merge_schemas(source_schemas) if field.name in names]
    )


def _resolve_common_type(
    dtypes: list[DataType], canonical_type: DataType | None
) -> DataType:
    dtypes = [dtype for dtype in dtypes if not isinstance(dtype, NullType)]
    has_fractional = any(isinstance(dtype, FractionalType) for dtype in dtypes)
    if canonical_type is not None:
        return (
            schemas.DOUBLE
            if canonical_type == schemas.BIGINT and has_fractional
            else canonical_type
        )
    if dtypes and all(isinstance(dtype, NumericType) for dtype in dtypes):
        return schemas.DOUBLE if has_fractional else schemas.BIGINT
    return dtypes[0] if len(set(dtypes)) == 1 else schemas.TEXT


def concat_batches(
    dfs: Sequence[DataFrame], target_schema: StructType | None = None
) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Without a schema, keep all columns."""
    target_schema = target_schema or merge_schemas(df.schema for df in dfs)
    return reduce(DataFrame.union, (conform_trips(df, target_schema) for df in dfs))


def with_missing_columns(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Add any missing ``target_schema`` columns as nulls, leaving existing columns unchanged."""
    existing_cols = set(df.columns)
    missing_fields = [
        field for field in target_schema if field.name not in existing_cols
    ]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
