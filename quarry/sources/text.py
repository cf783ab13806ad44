"""Readers for line-oriented text: corpora, key/value lines and adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` as ``doc, line``, ``doc`` the file's base name.

    A line-mode scan, so large files are split across tasks; the file name comes
    from the scan's metadata column (percent-encoded there, decoded here).
    """
    raw = spark.read.text(path)
    # Decoding would turn a plus sign, which is not encoded, into a space.
    name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return raw.select(F.url_decode(name).alias("doc"),
                      F.col("value").alias("line"))


def distinct_lines(lines: DataFrame, doc: str = "file_name", line_no: str = "line_no",
                   line: str = "line") -> DataFrame:
    """One row per ``(doc, line_no)``: exact repeated rows count once.

    Rows equal in document and line number are copies, so de-duplicating on
    those two keys alone keeps the shuffle narrow.
    """
    return lines.select(doc, line_no, line).dropDuplicates([doc, line_no])


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` from lines split at their first tab; no tab gives empty value."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 2)
    return raw.select(F.get(parts, 0).alias("key"),
                      F.coalesce(F.get(parts, 1), F.lit("")).alias("value"))


def parse_adjacency(lines: DataFrame, line: str = "line",
                    with_distance: bool = False) -> DataFrame:
    """Edges ``src, dst`` of adjacency-list text, one row per listed neighbour.

    The node is the text before the first tab (the whole line when there is
    none); neighbours are the rest split on single spaces, empty names skipped.
    With ``with_distance`` a leading ``distance;`` on the neighbour list (as
    written by the search job) is removed first. Repeats are kept; callers
    de-duplicate when they need distinct edges.
    """
    parts = F.split(F.col(line), "\t", 2)
    rest = F.get(parts, 1)
    if with_distance:
        rest = F.regexp_replace(rest, r"\A-?[0-9]+;", "")
    exploded = lines.select(F.get(parts, 0).alias("src"),
                            F.explode_outer(F.split(rest, " ", -1)).alias("dst"))
    return exploded.where(F.col("dst").isNotNull() & (F.col("dst") != ""))


def read_adjacency_list(spark: SparkSession, path: str, with_distance: bool = False
                        ) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` of adjacency-list text files: nodes with a line, distinct edges."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return adjacency_nodes(lines), parse_adjacency(lines, with_distance=with_distance).distinct()


def adjacency_nodes(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct nodes that have a line of their own."""
    return lines.select(F.get(F.split(F.col(line), "\t", 2), 0).alias("id")).distinct()


def assemble_documents(lines: DataFrame, doc: str = "file_name", line_no: str = "line_no",
                       line: str = "line") -> DataFrame:
    """One row per document: its distinct line count and its lines joined by ``\\n``.

    Lines are ordered by line number; a document is inherently one output row,
    so the group holds one file's lines and no more.
    """
    uniq = distinct_lines(lines, doc, line_no, line)
    grouped = uniq.groupBy(doc).agg(
        F.count(line_no).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct(F.col(line_no).alias("k"), F.col(line).alias("v"))))
        .alias("parts"))
    return grouped.select(F.col(doc).alias("doc"), "n_lines",
                          F.array_join(F.transform("parts", lambda p: p["v"]), "\n").alias("text"))
