"""Expressions for parsing CSV lines and JSON documents in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# Cell values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Matches a cell and its trailing comma. Possessive quantifiers prevent a stack overflow on long cells.
_CSV_CELL = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_lines(content: Column) -> Column:
    """Strip the byte-order mark from a file's content and split it on LF or CRLF."""
    return split(regexp_replace(content, "\\A\ufeff", ""), "\r?\n")


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed cells.

    ``from_csv`` needs one schema for all rows, whereas here every file has its own header.
    """

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    unquoted_cells = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_CELL)), unquote
    )
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def missing_to_null(cell: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def parse_number(cell: Column, data_type: str, source: Column) -> Column:
    """Parse a cell as numeric ``data_type``, or null if missing. Invalid text raises an error naming ``source``."""
    # Tools that store nullable integers as floats write 3 as 3.0.
    digits = (
        cell
        if data_type == "double"
        else when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(cell)
    )
    parse_error = raise_error(
        concat(source, lit(f" has a cell that is no {data_type}: "), cell)
    )
    return when(
        ~cell.isin(*MISSING_TOKENS), coalesce(digits.try_cast(data_type), parse_error)
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``fields`` from a string containing exactly one JSON object, returning null for any other input.

    ``from_json`` alone returns partial results for malformed documents and ignores trailing content after
    valid ones. Parsing the text as the first of two array elements detects both. Bare ``Infinity`` is accepted.
    """
    parsed = from_json(
        concat(lit('{"items": ['), text, lit(", {}]}")),
        f"items array<struct<{fields}>>, damage string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"},
    )

    def extract_valid_object(result: Column) -> Column:
        return when(
            result["damage"].isNull() & (size(result["items"]) == 2),
            get(result["items"], 0),
        )

    # Bind the result to a lambda variable via a single-element array, so the text is parsed only once.
    return get(transform(array(parsed), extract_valid_object), 0)
