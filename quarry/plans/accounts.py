"""Bank account jobs: balance statistics, extreme balances and records, validation.

Input is the ``bank_accounts`` table. Cities and bank names are compared as
exact text. Extremes are per-group top-k windows whose ``row_number() <= k``
filter Spark plans with a partial limit before the shuffle, so a city or bank
holding a large share of rows ships at most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField,
                               StructType)

from quarry.functions.text import year_at_position, year_in_text
from quarry.operators.relational import top_k_per_group
from quarry.session import new_output_dir, read_table, table_path
from quarry.sources.delimited import (ACCOUNT_FIELDS, read_accounts, read_delimited,
                                      write_accounts)
from quarry.sources.sinks import key_value_line, restore_line_breaks, write_delimited, write_lines

# ------------------------------------------------------------------ SQL

_QUALIFYING_SQL = """
WITH q AS (SELECT * FROM bank_accounts
           WHERE contains(last_transaction, '1983') AND balance IS NOT NULL AND city IS NOT NULL)
"""

CITY_BALANCE_STATS_SQL = _QUALIFYING_SQL + """
SELECT city, count(*)::BIGINT AS n, sum(balance) AS total, avg(balance) AS avg,
       min(balance) AS min, max(balance) AS max
FROM q GROUP BY city
"""

_EXTREMES_SQL = _QUALIFYING_SQL + """,
e AS (SELECT city, count(*)::BIGINT AS n, avg(balance) AS avg, min(balance) AS min,
             max(balance) AS max,
             list_sort(list(balance), 'DESC') AS hs, list_sort(list(balance), 'ASC') AS ls
      FROM q GROUP BY city)
"""

CITY_EXTREME_BALANCES_SQL = _EXTREMES_SQL + """
SELECT city, avg, hs[1] AS high_1, hs[2] AS high_2, hs[3] AS high_3,
       ls[1] AS low_1, ls[2] AS low_2, ls[3] AS low_3
FROM e
"""

CITY_BALANCE_REPORT_SQL = _EXTREMES_SQL + """
SELECT city, n, avg, min, max, hs[1] AS high_1, hs[2] AS high_2, hs[3] AS high_3,
       ls[1] AS low_1, ls[2] AS low_2, ls[3] AS low_3
FROM e
"""

BANK_BALANCE_TOTALS_SQL = """
SELECT bank_name, sum(balance) AS total FROM bank_accounts GROUP BY bank_name
"""

_RANKED_RECORDS_SQL = """
WITH q AS (SELECT account_id, last_name, first_name, balance, address, city, last_transaction,
                  bank_name
           FROM bank_accounts WHERE substring(last_transaction, 7, 4) = '1983'),
r AS (SELECT *,
        row_number() OVER (PARTITION BY city, bank_name
                           ORDER BY balance DESC NULLS LAST, account_id) AS rh,
        row_number() OVER (PARTITION BY city, bank_name
                           ORDER BY balance ASC NULLS LAST, account_id) AS rl
      FROM q)
"""

CITY_BANK_EXTREME_ACCOUNTS_FLAT_SQL = _RANKED_RECORDS_SQL + """
SELECT city, bank_name, 'high' AS side, rh::INTEGER AS rank, account_id, balance, last_name,
       first_name FROM r WHERE rh <= 3
UNION ALL
SELECT city, bank_name, 'low' AS side, rl::INTEGER AS rank, account_id, balance, last_name,
       first_name FROM r WHERE rl <= 3
"""

CITY_BANK_EXTREME_ACCOUNTS_SQL = _RANKED_RECORDS_SQL + """,
rec AS (SELECT city AS g_city, bank_name AS g_bank, rh, rl,
               {'account_id': account_id, 'last_name': last_name, 'first_name': first_name,
                'balance': balance, 'address': address, 'city': city,
                'last_transaction': last_transaction, 'bank_name': bank_name} AS record
        FROM r)
SELECT g_city AS city, g_bank AS bank_name,
       list(record ORDER BY rh) FILTER (WHERE rh <= 3) AS highest,
       list(record ORDER BY rl) FILTER (WHERE rl <= 3) AS lowest
FROM rec GROUP BY g_city, g_bank
"""

BANK_ACCOUNT_REJECTS_SQL = """
SELECT account_id,
       CASE WHEN balance IS NULL THEN 'no_balance'
            WHEN city IS NULL OR regexp_matches(city, '^\\s*$') THEN 'no_city'
            ELSE 'no_year' END AS reason
FROM bank_accounts
WHERE balance IS NULL OR city IS NULL OR regexp_matches(city, '^\\s*$')
   OR last_transaction IS NULL OR NOT regexp_matches(last_transaction, '[0-9]{4}')
"""

BANK_YEAR_BALANCES_SQL = """
SELECT bank_name, regexp_extract(last_transaction, '([0-9]{4})', 1) AS year,
       count(*)::BIGINT AS n, sum(balance) AS total, avg(balance) AS avg
FROM bank_accounts
WHERE regexp_matches(last_transaction, '[0-9]{4}')
GROUP BY bank_name, regexp_extract(last_transaction, '([0-9]{4})', 1)
"""

BANK_ACCOUNTS_EXPORT_SQL = """
SELECT last_name, first_name, balance, address, city, last_transaction, bank_name
FROM bank_accounts
"""

# ------------------------------------------------------------ operators

RECORD_FIELDS = ["account_id", *ACCOUNT_FIELDS]
RECORD_TYPE = StructType([
    StructField("account_id", LongType()),
    StructField("last_name", StringType()),
    StructField("first_name", StringType()),
    StructField("balance", DoubleType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("last_transaction", StringType()),
    StructField("bank_name", StringType()),
])


def active_accounts(accounts: DataFrame, year: str) -> DataFrame:
    """Rows whose last transaction mentions ``year`` and that have a balance and a city."""
    return accounts.where(year_in_text("last_transaction", year)
                          & F.col("balance").isNotNull() & F.col("city").isNotNull())


def city_stats(active: DataFrame) -> DataFrame:
    """``city, n, total, avg, min, max`` of balances."""
    return active.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("total"),
        F.avg("balance").alias("avg"), F.min("balance").alias("min"),
        F.max("balance").alias("max"))


def city_extremes(active: DataFrame, k: int = 3) -> DataFrame:
    """``city, high_1..k, low_1..k``: the k greatest and k least balance values.

    Equal values each take a place; cities with fewer rows get nulls.
    """
    hi = top_k_per_group(active.select("city", "balance"), ["city"], [F.col("balance").desc()], k)
    lo = top_k_per_group(active.select("city", "balance"), ["city"], [F.col("balance").asc()], k)
    both = (hi.withColumn("side", F.lit("high"))
            .unionByName(lo.withColumn("side", F.lit("low"))))
    cells = []
    for side in ("high", "low"):
        for i in range(1, k + 1):
            cells.append(F.max(F.when((F.col("side") == side) & (F.col("rank") == i),
                                      F.col("balance"))).alias(f"{side}_{i}"))
    return both.groupBy("city").agg(*cells)


def city_balance_table(accounts: DataFrame, year: str, k: int = 3) -> DataFrame:
    """Statistics and extremes per city, one row per city."""
    active = active_accounts(accounts, year)
    return city_stats(active).join(city_extremes(active, k), "city")


def bank_totals(accounts: DataFrame) -> DataFrame:
    """``bank_name, total``: sum of non-null balances per bank; null bank is a group."""
    return accounts.groupBy("bank_name").agg(F.sum("balance").alias("total"))


def ranked_records(accounts: DataFrame, year: str, k: int = 3) -> DataFrame:
    """Flat top-k and bottom-k records per ``(city, bank_name)`` with ``side, rank``.

    Qualifying rows have the year at characters 7 to 10 of the date text. Null
    balances sort last on both sides; ties break on account id.
    """
    q = accounts.where(year_at_position("last_transaction", year)).select(*RECORD_FIELDS)
    keys = ["city", "bank_name"]
    hi = top_k_per_group(q, keys, [F.col("balance").desc_nulls_last(), F.col("account_id")], k)
    lo = top_k_per_group(q, keys, [F.col("balance").asc_nulls_last(), F.col("account_id")], k)
    return (hi.withColumn("side", F.lit("high"))
            .unionByName(lo.withColumn("side", F.lit("low"))))


def nested_extremes(ranked: DataFrame) -> DataFrame:
    """Group flat ranked records into ``highest`` and ``lowest`` lists per group."""
    record = F.struct(*[F.col(c) for c in RECORD_FIELDS])
    entry = F.struct(F.col("rank").alias("r"), record.alias("rec"))

    def side_list(side: str) -> Column:
        picked = F.array_sort(F.collect_list(F.when(F.col("side") == side, entry)))
        return F.transform(picked, lambda e: e["rec"])

    return ranked.groupBy(F.col("city").alias("g_city"), F.col("bank_name").alias("g_bank")).agg(
        side_list("high").alias("highest"), side_list("low").alias("lowest")
    ).select(F.col("g_city").alias("city"), F.col("g_bank").alias("bank_name"),
             "highest", "lowest")


def year_of(date_text) -> Column:
    """The first run of four digits in a date text, whatever its layout; null if none."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(c.rlike("[0-9]{4}"), F.regexp_extract(c, "([0-9]{4})", 1))


def bank_year_totals(accounts: DataFrame) -> DataFrame:
    """``bank_name, year, n, total, avg`` of balances; rows without a year are left out."""
    dated = accounts.withColumn("year", year_of("last_transaction")).where(F.col("year").isNotNull())
    return dated.groupBy("bank_name", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").alias("total"),
        F.avg("balance").alias("avg"))


def reject_reasons(accounts: DataFrame) -> DataFrame:
    """Rows the balance report cannot use, with the first failed check as ``reason``."""
    no_city = F.col("city").isNull() | F.col("city").rlike(r"^\s*$")
    no_year = F.col("last_transaction").isNull() | ~F.col("last_transaction").rlike("[0-9]{4}")
    reason = (F.when(F.col("balance").isNull(), F.lit("no_balance"))
              .when(no_city, F.lit("no_city"))
              .when(no_year, F.lit("no_year")))
    return accounts.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ------------------------------------------------------------ jobs

REPORT_COLUMNS = ["n", "avg", "min", "max", "high_1", "high_2", "high_3",
                  "low_1", "low_2", "low_3"]


def city_balance_report_job(spark: SparkSession, input_path: str, output_dir: str,
                            year: str = "1983") -> DataFrame:
    """Per-city statistics written as ``city<TAB>n;avg;min;max;highs;lows`` lines.

    Reads the accounts with the declared schema (``input_path`` is delimited
    text or a Parquet table), skips rows without balance or city, replaces
    earlier output, and returns the lines read back as typed columns.
    """
    accounts = read_accounts(spark, input_path)
    table = city_balance_table(accounts, year)
    write_lines(table, key_value_line(["city"], REPORT_COLUMNS), output_dir, mode="overwrite")
    raw = spark.read.text(output_dir).withColumn("vals", F.substring_index("value", "\t", -1))
    city = F.expr("substring(value, 1, length(value) - length(vals) - 1)")
    parsed = raw.select(restore_line_breaks(city).alias("city"), F.split("vals", ";", -1).alias("v"))
    cols = [F.get(F.col("v"), i).try_cast("bigint" if name == "n" else "double").alias(name)
            for i, name in enumerate(REPORT_COLUMNS)]
    return parsed.select("city", *cols)


def bank_balance_totals_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Sum of balances per bank, written as ``bank,total`` comma-separated lines."""
    totals = bank_totals(read_accounts(spark, input_path))
    write_delimited(totals, output_dir, mode="overwrite")
    schema = StructType([StructField("bank_name", StringType()), StructField("total", DoubleType())])
    return read_delimited(spark, output_dir, schema)


_NESTED_TEXT_SCHEMA = StructType([StructField("city", StringType()),
                                  StructField("bank_name", StringType()),
                                  StructField("highest", StringType()),
                                  StructField("lowest", StringType())])


def city_bank_extreme_accounts_job(spark: SparkSession, accounts: DataFrame, output_dir: str,
                                   year: str = "1983", k: int = 3) -> DataFrame:
    """Writes each group with its two record lists as delimited text (lists as JSON)."""
    nested = nested_extremes(ranked_records(accounts, year, k))
    write_delimited(nested, output_dir, mode="overwrite")
    back = read_delimited(spark, output_dir, _NESTED_TEXT_SCHEMA)
    list_type = ArrayType(RECORD_TYPE)
    return back.select("city", "bank_name", F.from_json("highest", list_type).alias("highest"),
                       F.from_json("lowest", list_type).alias("lowest"))


# ------------------------------------------------------------ queries

def city_balance_stats(spark: SparkSession, tables: str, year: str = "1983") -> DataFrame:
    """Count, total, mean, min and max balance per city for accounts active in ``year``."""
    return city_stats(active_accounts(read_table(spark, tables, "bank_accounts"), year))


def city_extreme_balances(spark: SparkSession, tables: str, year: str = "1983",
                          k: int = 3) -> DataFrame:
    """Mean and the k highest and lowest balance values per city."""
    active = active_accounts(read_table(spark, tables, "bank_accounts"), year)
    means = active.groupBy("city").agg(F.avg("balance").alias("avg"))
    return means.join(city_extremes(active, k), "city")


def city_balance_report(spark: SparkSession, tables: str, year: str = "1983") -> DataFrame:
    """The whole balance job over the accounts table, written and read back."""
    return city_balance_report_job(spark, table_path(tables, "bank_accounts"),
                                   new_output_dir(spark, "city-balance"), year)


def bank_balance_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum of balances per bank, written as comma-separated text and read back."""
    return bank_balance_totals_job(spark, table_path(tables, "bank_accounts"),
                                   new_output_dir(spark, "bank-totals"))


def city_bank_extreme_accounts(spark: SparkSession, tables: str, year: str = "1983",
                               k: int = 3) -> DataFrame:
    """The k richest and poorest account records per city and bank, as nested lists."""
    accounts = read_table(spark, tables, "bank_accounts")
    return city_bank_extreme_accounts_job(spark, accounts, new_output_dir(spark, "extremes"),
                                          year, k)


def city_bank_extreme_accounts_flat(spark: SparkSession, tables: str, year: str = "1983",
                                    k: int = 3) -> DataFrame:
    """One row per listed record of the per city and bank top and bottom k."""
    ranked = ranked_records(read_table(spark, tables, "bank_accounts"), year, k)
    return ranked.select("city", "bank_name", "side", F.col("rank").cast("int"), "account_id",
                         "balance", "last_name", "first_name")


def bank_account_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Account rows set aside by the balance report, with the reason, quarantined."""
    rejects = reject_reasons(read_table(spark, tables, "bank_accounts"))
    quarantine = new_output_dir(spark, "account-rejects")
    rejects.drop("arrived_at").write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine).select("account_id", "reason")


def bank_accounts_export(spark: SparkSession, tables: str) -> DataFrame:
    """Round trip of the seven account fields through comma-separated text."""
    out = new_output_dir(spark, "accounts-csv")
    write_accounts(read_table(spark, tables, "bank_accounts"), out)
    return read_accounts(spark, out)


def bank_year_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts, balance total and mean per bank and year of last transaction.

    The year is read from any date layout (``MM/DD/YYYY``, ``M/D/YYYY`` or
    ``YYYY-MM-DD``) as its first run of four digits; null bank is a group.
    """
    return bank_year_totals(read_table(spark, tables, "bank_accounts"))
