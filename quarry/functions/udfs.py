"""User-defined function extension points.

The built-in jobs use the native expressions in :mod:`quarry.functions.text`.
These helpers let callers plug their own Python logic into SQL or DataFrame
plans; they use Arrow-batched pandas UDFs, never row-at-a-time Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

WORD_LENGTH_STATS = StructType([StructField("avg_word_length", DoubleType()),
                                StructField("median_word_length", DoubleType())])


def register_scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                        return_type: DataType):
    """Register a vectorized function (pandas Series in, Series out) for use in SQL."""
    udf = F.pandas_udf(fn, return_type)
    return spark.udf.register(name, udf)


def _word_lengths(text: str) -> np.ndarray:
    return np.fromiter((len(w) for w in text.split(" ")), dtype=np.float64)


def mean_word_length_batch(texts: pd.Series) -> pd.Series:
    """Mean length of the single-space separated pieces of each text; null stays null."""
    return texts.map(lambda t: None if t is None else float(_word_lengths(t).mean())).astype("float64")


def word_length_stats_batch(texts: pd.Series) -> pd.DataFrame:
    """Mean and median piece length of each text, as two columns."""
    means, medians = [], []
    for t in texts:
        if t is None:
            means.append(None)
            medians.append(None)
        else:
            lens = _word_lengths(t)
            means.append(float(lens.mean()))
            medians.append(float(np.median(lens)))
    return pd.DataFrame({"avg_word_length": pd.Series(means, dtype="float64"),
                         "median_word_length": pd.Series(medians, dtype="float64")})


def register_word_length_udf(spark: SparkSession, name: str = "word_len_avg"):
    """Register the mean-word-length UDF under ``name`` for SQL."""
    return register_scalar_udf(spark, name, mean_word_length_batch, DoubleType())


def apply_struct_udf(df: DataFrame, fn: Callable[[pd.Series], pd.DataFrame], schema: StructType,
                     column: str, out: str = "stats") -> DataFrame:
    """Apply a function returning several values per row and expand them into columns."""
    udf = F.pandas_udf(fn, schema)
    applied = df.withColumn(out, udf(F.col(column)))
    return applied.select(*[c for c in df.columns], *[F.col(f"{out}.{f.name}").alias(f.name)
                                                      for f in schema.fields])


def word_length_stats_udf() -> Callable[[Column], Column]:
    """The mean/median word-length function as a struct-valued pandas UDF."""
    return F.pandas_udf(word_length_stats_batch, WORD_LENGTH_STATS)
