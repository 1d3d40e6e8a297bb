"""Parse the provider's CSV response bodies: unquoted fields, any column order, and one or two header lines."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    get,
    split,
    translate,
    when,
)


def body_lines(body: Column) -> Column:
    """Split a body on LF or CRLF and drop empty lines. Return null for a null body."""
    return array_remove(split(body, r"\r?\n"), "")


def header(lines: Column) -> Column:
    """Return the first line with ASCII letters lowercased, or null if there are no lines."""
    return translate(get(lines, 0), string.ascii_uppercase, string.ascii_lowercase)


def data_lines(lines: Column) -> Column:
    """Return the lines after the header. A second line that starts with a comma is part of the header."""
    first_data_line = when(get(lines, 1).startswith(","), 3).otherwise(2)
    return F.slice(lines, first_data_line, array_size(lines))


def get_field_by_name(fields: Column, column_names: Column, name: str) -> Column:
    """Return the field for the first column called ``name``, or null if it is missing from the header or line."""
    return get(fields, (array_position(column_names, name) - 1).cast("int"))
