"""Delimited text: declared-schema scans, round-trip CSV, and the raw store feed.

The store feed mixes sales lines (5 fields) and store-feature lines (12 fields)
in the same files, with repeated header lines. Fields are counted on the raw
line, never through a CSV parser, because a parser's malformed-row handling
depends on which columns a query happens to select.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quarry.sources.sinks import CSV_ROUND_TRIP, write_delimited

# The seven fields of an account record, in file order.
ACCOUNT_SCHEMA = StructType([
    StructField("last_name", StringType()),
    StructField("first_name", StringType()),
    StructField("balance", DoubleType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("last_transaction", StringType()),
    StructField("bank_name", StringType()),
])
ACCOUNT_FIELDS = [f.name for f in ACCOUNT_SCHEMA.fields]


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   quoted: bool = True, stream: bool = False) -> DataFrame:
    """Headerless typed scan. ``quoted=False`` disables quote handling entirely,
    so a quoted comma splits the field as in plain ``split`` based readers.
    ``stream`` reads files as they arrive in the folder ``path``."""
    reader = (spark.readStream if stream else spark.read).schema(schema).option("sep", sep).option("header", "false")
    if not quoted:
        return reader.option("quote", "").csv(path)
    for key, value in CSV_ROUND_TRIP.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    # The reader turns both an empty field and a quoted empty field into the
    # null token; reading the quoted one as a marker keeps empty text apart.
    # Without a fixed line end, the first one in a file, even inside a value, would count for all of it.
    df = reader.option("emptyValue", _EMPTY_MARK).option("lineSep", "\n").csv(path)
    return df.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
         if isinstance(f.dataType, StringType) else F.col(f.name))
        for f in schema.fields])


_EMPTY_MARK = "\u0000"


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Account records with the declared seven-field schema.

    ``path`` is delimited text written by :func:`write_accounts`, or a Parquet
    table, from which the seven fields are selected and cast to their types.
    """
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in ACCOUNT_SCHEMA.fields])
    return read_delimited(spark, path, ACCOUNT_SCHEMA)


def write_accounts(accounts: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write the seven account fields as comma-separated text that reads back unchanged."""
    return write_delimited(accounts.select(*ACCOUNT_FIELDS), path, sep=",", mode=mode)


def read_csv_inferred(spark: SparkSession, path: str, drop=()) -> DataFrame:
    """Headerless CSV with inferred column types (``_c0``...), minus ``drop``."""
    df = spark.read.option("inferSchema", "true").option("header", "false").csv(path)
    return df.drop(*drop) if drop else df


# ---------------------------------------------------------------- raw feed

def feed_fields(line) -> Column:
    """Fields of a raw feed line.

    Removes one trailing carriage return, then any trailing empty fields, and
    splits on commas with no quote handling. An empty line has no fields.
    """
    c = F.col(line) if isinstance(line, str) else line
    # \z is the very end of the text: "$" would also match before a final carriage return.
    trimmed = F.regexp_replace(F.regexp_replace(c, "\r\\z", ""), ",+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def with_feed_fields(lines: DataFrame, line: str = "line", header_marker: str = "Store") -> DataFrame:
    """Adds ``fields``, ``n_fields`` and ``is_header`` to raw feed lines."""
    fields = feed_fields(line)
    return (lines.withColumn("fields", fields)
            .withColumn("n_fields", F.size("fields"))
            .withColumn("is_header", F.coalesce(F.get(F.col("fields"), 0) == header_marker,
                                                F.lit(False))))


def skip_headers(lines: DataFrame, line: str = "line", marker: str = "Store") -> DataFrame:
    """Drops every line whose first field is the header marker, wherever it occurs."""
    return with_feed_fields(lines, line, marker).where(~F.col("is_header"))


def filter_well_formed(lines: DataFrame, n_fields: int = 7, line: str = "line") -> DataFrame:
    """Keeps raw lines with exactly ``n_fields`` comma-separated fields.

    Fields are counted on the raw line (one trailing carriage return and any
    trailing empty fields removed), so a quoted comma adds a field and such a
    line is dropped, and short lines are dropped instead of failing.
    """
    return lines.where(F.size(feed_fields(line)) == n_fields)


def read_skip_header(spark: SparkSession, path: str, schema: StructType,
                     marker: str = "Store") -> DataFrame:
    """Typed rows of delimited files whose header lines (first field ``marker``)
    may occur anywhere, even repeated inside a file; no quote handling."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    kept = skip_headers(lines, "line", marker)
    parsed = F.from_csv(F.regexp_replace("line", "\r\\z", ""), schema.simpleString(),
                        {"quote": "", "mode": "PERMISSIVE"})
    return kept.select(parsed.alias("r")).select("r.*")


def _flag(c: Column) -> Column:
    up = F.upper(c)
    return F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False))


def decimal_number(c: Column, kind: str = "double") -> Column:
    """``c`` as a number if it is decimal text; ``NaN``, ``12.5d`` and other text give null."""
    is_number = c.rlike(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(is_number, c.try_cast(kind))


def feed_sales(parsed: DataFrame) -> DataFrame:
    """Typed sales rows from lines with exactly 5 fields (Store, Dept, Date, Sales, Holiday)."""
    f = F.col("fields")
    return (parsed.where(~F.col("is_header") & (F.col("n_fields") == 5))
            .select("file_name", "line_no",
                    decimal_number(F.get(f, 0), "bigint").alias("store"),
                    decimal_number(F.get(f, 1), "bigint").alias("dept"),
                    F.get(f, 2).alias("date"),
                    decimal_number(F.get(f, 3), "double").alias("weekly_sales"),
                    _flag(F.get(f, 4)).alias("is_holiday")))


FEATURE_NUMBERS = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
                   "markdown4", "markdown5", "cpi", "unemployment"]


def feed_features(parsed: DataFrame) -> DataFrame:
    """Typed store-feature rows from lines with exactly 12 fields."""
    f = F.col("fields")
    numbers = [decimal_number(F.get(f, i + 2), "double").alias(name) for i, name in enumerate(FEATURE_NUMBERS)]
    return (parsed.where(~F.col("is_header") & (F.col("n_fields") == 12))
            .select("file_name", "line_no",
                    decimal_number(F.get(f, 0), "bigint").alias("store"),
                    F.get(f, 1).alias("date"),
                    *numbers,
                    _flag(F.get(f, 11)).alias("is_holiday")))


def feed_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that are neither headers nor 5- or 12-field records, with their field count."""
    return (parsed.where(~F.col("is_header") & ~F.col("n_fields").isin(5, 12))
            .select("file_name", "line_no", "line", F.col("n_fields").cast("int")))


def split_mixed_records(lines: DataFrame, line: str = "line") -> dict[str, DataFrame]:
    """Routes a mixed feed by field count into ``sales``, ``features`` and ``rejects``."""
    parsed = with_feed_fields(lines, line)
    return {"sales": feed_sales(parsed), "features": feed_features(parsed),
            "rejects": feed_rejects(parsed)}


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files as ``file_name, line_no, line`` rows.

    Each file is read whole so lines can be numbered; feed files are small
    daily drops. Use the table form (``store_feed``) for large inputs.
    """
    files = spark.read.option("wholetext", "true").text(path)
    rows = files.select(F.url_decode(F.col("_metadata.file_name")).alias("file_name"),
                        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1))
                        .alias("pos", "line"))
    return rows.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
