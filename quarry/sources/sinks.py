"""Writers: JSON Lines, delimited text and ``key<TAB>value`` lines.

Every writer is a distributed write of the DataFrame's partitions; nothing is
gathered on the driver. ``single_file`` coalesces to one partition and is only
for small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _maybe_single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_json(df: DataFrame, path: str, mode: str = "errorifexists",
               single_file: bool = False) -> str:
    """Write JSON Lines; by default fails when ``path`` already exists."""
    _maybe_single(df, single_file).write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


# Options for delimited text that round-trips any string: quotes are doubled
# inside quoted values, white space is kept, null is an empty field and empty
# text is a quoted empty field.
CSV_ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}


def nested_as_json(df: DataFrame) -> DataFrame:
    """Turn struct, array and map columns into JSON text so they fit one field."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                    single_file: bool = False, header: bool = False) -> str:
    """Delimited text; nested values are written as JSON inside their field."""
    out = nested_as_json(df)
    writer = _maybe_single(out, single_file).write.mode(mode).option("sep", sep)
    for key, value in CSV_ROUND_TRIP.items():
        if key != "multiLine":
            writer = writer.option(key, value)
    writer.option("header", str(header).lower()).csv(path)
    return path


def _as_text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def escape_line_breaks(text: Column) -> Column:
    """Text that fits one line: line breaks as ``\\n`` and ``\\r``, backslashes doubled."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def restore_line_breaks(text: Column) -> Column:
    """The text that :func:`escape_line_breaks` was given."""
    def restored(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Between doubled backslashes, a single one always starts an escaped line break.
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), restored), "\\")


def key_value_line(keys: list, values: list, sep: str = ";") -> Column:
    """``k1;k2<TAB>v1;v2``: each side packed with ``sep``; null fields stay empty.

    Line breaks are escaped, so every row is one line.
    """
    return escape_line_breaks(F.concat(F.concat_ws(sep, *[_as_text(k) for k in keys]), F.lit("\t"),
                                       F.concat_ws(sep, *[_as_text(v) for v in values])))


def write_key_value(df: DataFrame, keys: list, values: list, path: str,
                    mode: str = "overwrite", sep: str = ";") -> str:
    """Write one ``keys<TAB>values`` text line per row."""
    df.select(key_value_line(keys, values, sep).alias("value")).write.mode(mode).text(path)
    return path


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "overwrite") -> str:
    """Write one text line per row from a string expression."""
    df.select(line.alias("value")).write.mode(mode).text(path)
    return path
