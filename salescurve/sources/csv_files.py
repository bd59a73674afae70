"""Read and write CSV files with headers, preserving text across a round trip."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    inline,
    lit,
    nullif,
    octet_length,
    raise_error,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from salescurve.functions.dates import year_first_date
from salescurve.sources.folders import Folder
from salescurve.sources.schemas import quoted_col, require_columns

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_HEADER_BYTES = 1 << 16


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder `path` with CSV files, each with a header. Arrays are stored as JSON."""
    json_columns = {
        f.name: to_json(f.name)
        for f in rows.schema
        if isinstance(f.dataType, ArrayType)
    }
    (
        rows.withColumns(json_columns)
        .write.options(**_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path, mode="overwrite")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = True,
    line_end: str | None = None,
) -> DataFrame:
    """Read the columns of `schema` by header name from a CSV file or a folder of CSV files.

    Extra columns are ignored and empty strings become null. A missing column raises immediately.
    A value that cannot be cast to its type fails when it is read, as does a file whose header
    differs from the others in its folder.

    Args:
        multiline: whether values may span lines, in which case each file is read by a single
            task. If false, Spark splits large files, and an unclosed quote fails the read.
        line_end: the record separator for multiline files, detected from the first header by
            default. Line breaks inside values are preserved.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    if multiline:
        df = reader.csv(
            path,
            multiLine=True,
            lineSep=line_end or _detect_line_separator(spark, path),
        )
    else:
        header_schema = reader.csv(path).schema
        # Lines never contain a carriage return, so this delimiter reads each line as one column.
        df = _parse_csv_lines(
            reader.csv(path, sep="\r", quote="").toDF("line"), header_schema
        )
    require_columns(df.columns, schema, path)
    return df.select(*(_cast_or_fail(field).alias(field.name) for field in schema))


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    sample = Folder(spark, path).first_bytes(_HEADER_BYTES)
    header_match = re.match(rb'(?:[^"\r\n]|"[^"]*")*+(\r\n|\r|\n)', sample)
    return header_match[1].decode() if header_match else "\n"


def _parse_csv_lines(lines: DataFrame, header_schema: StructType) -> DataFrame:
    """Parse CSV lines, failing on unbalanced quotes where Spark would silently truncate a value."""
    line = col("line")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    error = raise_error(concat(lit("a quote is left open in the line: "), line))
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "mode": "FAILFAST"
    }
    validated_line = when(quote_count % 2 == 1, error).otherwise(line)
    return lines.select(
        inline(array(from_csv(validated_line, header_schema.toDDL(), options)))
    )


def _cast_or_fail(field: StructField) -> Column:
    text = nullif(quoted_col(field.name), lit(""))
    if isinstance(field.dataType, StringType):
        return text
    error_prefix = (
        f"column {field.name} needs {field.dataType.simpleString()} but holds: "
    )
    error = raise_error(concat(lit(error_prefix), text))
    return when(text.isNotNull(), coalesce(_try_parse(text, field.dataType), error))


def _try_parse(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is invalid or would lose precision."""
    if isinstance(data_type, DateType):
        return year_first_date(text)
    if isinstance(data_type, ArrayType):
        return from_json(text, data_type)
    if isinstance(data_type, DecimalType):
        exceeds_scale = text.rlike(rf"\.[0-9]{{{data_type.scale}}}0*[1-9]")
        return when(~exceeds_scale, text.try_cast(data_type))
    return text.try_cast(data_type)
