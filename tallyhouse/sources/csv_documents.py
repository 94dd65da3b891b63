"""Parse whole CSV files stored as text, one file per row, each with its own header.

Spark's CSV reader maps fields by position and needs one schema for all files. Upstream systems reorder,
rename and add columns, so files are split with regular expressions and fields are matched by header name.
Every quantifier is possessive, which keeps matching linear and avoids stack overflows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyhouse.functions.parsing import null_if_missing, strip_byte_order_mark

# A record ends at the next unquoted line break. Empty lines are skipped.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'
_COMMA_AND_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def parse_header_names(content: Column) -> Column:
    """Return the column names in a file's first record, or an empty array for an empty file."""
    header = regexp_extract(strip_byte_order_mark(content), _RECORD_PATTERN, 0)
    column_names = transform(
        regexp_extract_all(_prepend_comma(header), lit(_COMMA_AND_FIELD_PATTERN)),
        _unquote,
    )
    return when(header != "", column_names).otherwise(array().cast("array<string>"))


def read_records(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Explode ``content`` into one row per record, with ``record_no``, the requested columns and ``malformed``.

    A field is null if the header lacks its name, the record ends early or the value is missing.
    A record with more fields than its header is malformed: all its fields are null, and its text
    is kept in ``damaged_record``. Malformed content in one file never affects other files.
    """
    passthrough_columns = [name for name in files.columns if name != "content"]
    header = col("_header")
    with_positions = files.withColumn(
        "_header", parse_header_names(col("content"))
    ).select(
        *passthrough_columns,
        "content",
        size(header).alias("_width"),
        array(
            *(array_position(header, name).cast("int") - 1 for name in column_names)
        ).alias("_places"),
    )
    all_records = regexp_extract_all(
        strip_byte_order_mark(col("content")), lit(_RECORD_PATTERN), 0
    )
    record = col("_record")
    fields = when(
        record.contains('"'),
        regexp_extract_all(_prepend_comma(record), lit(_COMMA_AND_FIELD_PATTERN)),
    ).otherwise(split(record, ","))
    records = (
        with_positions.select(
            *passthrough_columns,
            "_width",
            "_places",
            posexplode(all_records).alias("_number", "_record"),
        )
        .filter(col("_number") > 0)
        .select("*", explode(array(fields)).alias("_fields"))
        .withColumn("malformed", size("_fields") > col("_width"))
    )
    selected_fields = {
        name: when(~col("malformed"), get("_fields", col("_places")[index]))
        for index, name in enumerate(column_names)
    }
    unquoted = records.withColumns(selected_fields).withColumns(
        {name: _unquote(col(name)) for name in column_names}
    )
    return unquoted.select(
        *passthrough_columns,
        col("_number").cast("bigint").alias("record_no"),
        *(null_if_missing(col(name)).alias(name) for name in column_names),
        "malformed",
        when(col("malformed"), record).alias("damaged_record"),
    )


def _prepend_comma(record: Column) -> Column:
    return concat(lit(","), record)


def _unquote(field: Column) -> Column:
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
