"""Read and write RFC 4180 CSV files with a header. Quotes are doubled, never backslash-escaped."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
)

from farehouse.functions.labels import quoted
from farehouse.runtime import broadcast_if_small
from farehouse.sources.files import replacing_output

ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_OPTIONS = _CSV_OPTIONS | {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
# Matches the next field of a well-formed line and its comma, capturing it without enclosing quotes.
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++) *+\z"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files, taking column names from the header and inferring types.

    Reading fails if the files' headers differ; use :func:`read_csv_records` for such files.
    """
    return spark.read.options(
        **_CSV_OPTIONS, inferSchema=True, enforceSchema=False
    ).csv(path)


def read_csv_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key_field: StructField | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Read valid records from messy CSV files, resolving the schema's columns by each file's header.

    The header is a file's first non-blank line. Column order, case, padding and extra columns are
    ignored. Raises immediately, naming the column, if one is missing or duplicated in a header.

    A valid record has as many fields as its header, and a value for the numeric ``key_field`` if
    the header includes it. See :func:`parse_csv_lines` for value parsing. Repeated headers are
    skipped, but reading fails if one has a different column order. Files are splittable at any
    line, so a single large file is still read in parallel.
    """
    lines = spark.read.text(path, lineSep=line_separator).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    fields = [*schema, *([key_field] if key_field else [])]
    headers = broadcast_if_small(
        _extract_headers(lines, [field.name for field in fields])
    )
    _require_columns(headers, schema.names, path)
    cast_exprs = [
        _cast_field_sql(f"get(fields, places[{i}])", field.dataType)
        for i, field in enumerate(fields)
    ]
    row_has_key, header_has_key = ("false", "false")
    if key_field:
        row_has_key = f"{cast_exprs[-1]} IS NOT NULL"
        header_has_key = f"places[{len(schema)}] >= 0"
    normalized = _normalize_header_sql("fields")
    error_message_sql = "'every header in ' || file || ' must be in the order ' || array_join(header, ',')"
    is_record = f"""CASE
        WHEN size(fields) != size(header) THEN false
        WHEN {row_has_key} THEN true
        WHEN {normalized} = header THEN false
        WHEN sort_array({normalized}) = sort_array(header) THEN raise_error({error_message_sql})
        ELSE NOT {header_has_key}
    END"""
    return (
        _parse_fields(lines, "line")
        .join(headers, "file")
        .filter(is_record)
        .selectExpr(
            *(
                f"{expr} AS {quoted(name)}"
                for name, expr in zip(schema.names, cast_exprs)
            )
        )
    )


def parse_csv_lines(
    lines: DataFrame, schema: StructType, required_col: str
) -> DataFrame:
    """Parse a single-column DataFrame of CSV lines, with fields in schema order, into typed records.

    A valid record has exactly the schema's number of fields, each unquoted or fully quoted, and
    a value in the numeric column ``required_col``. This skips repeated headers, as well as the
    short, long or misquoted lines that Spark's own reader would pad, truncate or parse leniently.
    Empty fields and numbers not in plain decimal notation become null. A header that has the
    schema's names in a different order raises an error.
    """
    cast_exprs = {
        field.name: _cast_field_sql(f"get(fields, {i})", field.dataType)
        for i, field in enumerate(schema)
    }
    normalized = F.expr(_normalize_header_sql("fields"))
    header = [name.lower() for name in schema.names]
    is_reordered_header = (sort_array(normalized) == lit(sorted(header))) & (
        normalized != lit(header)
    )
    is_record = (
        when(size("fields") != len(schema), False)
        .when(F.expr(f"{cast_exprs[required_col]} IS NOT NULL"), True)
        .when(
            is_reordered_header,
            raise_error(f"the header must be in the order {','.join(schema.names)}"),
        )
    )
    return (
        _parse_fields(lines.toDF("line"), "line")
        .filter(is_record)
        .selectExpr(*(f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()))
    )


def _parse_fields(lines: DataFrame, line_col: str) -> DataFrame:
    """Keep correctly quoted lines and split each into a ``fields`` array."""
    # As a generator, the split runs once per line instead of being re-evaluated in the next filter.
    split_expr = f"explode(array({_split(line_col)})) AS fields"
    return lines.filter(f"{line_col} RLIKE r'{_LINE_PATTERN}'").selectExpr(
        "*", split_expr
    )


def _split(line_col: str) -> str:
    return f"regexp_extract_all({line_col} || ',', r'{_FIELD_CONTENT_PATTERN}')"


def _normalize_header_sql(fields_expr: str) -> str:
    return f"transform({fields_expr}, field -> lower(trim(field)))"


def _extract_headers(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Return each file's ``header`` and the given columns' indexes in it as ``places`` (-1 if absent)."""
    numbered_lines = lines.filter("block = 0 AND trim(line) != ''").selectExpr(
        "file", "struct(monotonically_increasing_id() AS number, line) AS numbered"
    )
    first_lines = numbered_lines.groupBy("file").agg(
        F.expr("min(numbered).line AS line")
    )
    normalized_names = (name.strip().lower() for name in column_names)
    indexes = array(
        *((array_position("header", name) - 1).cast("int") for name in normalized_names)
    )
    headers = first_lines.selectExpr(
        "file", f"{_normalize_header_sql(_split('line'))} AS header"
    )
    return headers.withColumn("places", indexes)


def _require_columns(headers: DataFrame, column_names: list[str], path: str) -> None:
    def build_error(name: str) -> Column:
        occurrences = size("header") - size(
            array_remove("header", name.strip().lower())
        )
        reason = when(occurrences == 0, " lacks").when(occurrences > 1, " repeats")
        return concat(lit("the header of "), "file", reason, lit(f" the column {name}"))

    file_count, error_message = headers.agg(
        count("*"), F.min(coalesce(*map(build_error, column_names)))
    ).first()
    if error_message or not file_count:
        raise ValueError(error_message or f"there is no CSV header in {path}")


def _cast_field_sql(field_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(data_type, IntegralType)
            else _DECIMAL_PATTERN
        )
        cleaned_expr = f"if({field_expr} RLIKE r'{pattern}', {field_expr}, NULL)"
    else:
        cleaned_expr = (
            f"""if({field_expr} = '', NULL, replace({field_expr}, '""', '"'))"""
        )
    return f"try_cast({cleaned_expr} AS {data_type.simpleString()})"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, writing nulls as empty fields and empty strings as ``""``.

    A multiline CSV file is not splittable and must be read by a single task, so each file is
    capped at ``ROWS_PER_FILE`` rows.
    """
    with replacing_output(df.sparkSession, path) as staging_path:
        df.write.options(**_EXPORT_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            staging_path
        )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, preserving line breaks, padding and empty strings."""
    # Spark reads "" as null unless nullValue is set to something else, so use an unused sentinel.
    reader = spark.read.schema(schema).options(
        **_EXPORT_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")
