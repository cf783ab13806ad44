"""JSON Lines tables and SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_tables(spark: SparkSession, root: str, names, schemas: dict | None = None
                     ) -> dict[str, DataFrame]:
    """Read ``<root>/<name>.json`` for each name; nested objects become structs.

    Pass ``schemas`` to skip inference, which costs an extra pass over the data.
    """
    schemas = schemas or {}
    out = {}
    for name in names:
        reader = spark.read
        if name in schemas:
            reader = reader.schema(schemas[name])
        out[name] = reader.json(f"{root.rstrip('/')}/{name}.json")
    return out


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each table as a temporary view under its name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
