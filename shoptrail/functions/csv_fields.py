"""CSV dialect and field-parsing column expressions for the behaviour exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import BEHAVIOR_COLUMNS

# Treat backslashes as literals, and raise maxColumns so a malformed line with many commas still parses as a row.
EXPORT_DIALECT = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}

# Read all five fields as strings because Spark's numeric parsing would accept non-ASCII digits.
TEXT_SCHEMA = ", ".join(f"{name} string" for name in BEHAVIOR_COLUMNS)

_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def is_well_formed(line: Column) -> Column:
    """Check whether the line has exactly five fields, each either fully quoted or free of double quotes."""
    return line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(BEHAVIOR_COLUMNS) - 1}}}\z"
    )


def split_fields(line: Column) -> Column:
    """Split the line into an array of fields, using the CSV parser only for lines that contain quotes."""
    parsed = F.array(F.from_csv(line, TEXT_SCHEMA, EXPORT_DIALECT))
    unquoted = F.transform(
        parsed, lambda row: F.array(*(row[name] for name in BEHAVIOR_COLUMNS))
    )[0]
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the field at the zero-based `index`, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def is_header(line: Column, fields: Column) -> Column:
    """Check whether the line's fields are exactly the five column names, in any order."""
    column_names = F.lit(sorted(BEHAVIOR_COLUMNS))
    return (
        line.contains(BEHAVIOR_COLUMNS[0])
        & is_well_formed(line)
        & F.sort_array(fields).eqNullSafe(column_names)
    )


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Return null for any other text or on overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
