"""Text retrieval: term counts, document lengths, document frequencies and TF-IDF.

The whole chain is one lazy plan. Per-document and per-term totals are
aggregations joined back, not windows, so one huge document or one very
common term never has to sit in a single task: partial aggregation collapses
them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalized_tokens
from quarry.operators.relational import top_k_per_group


def term_counts(docs: DataFrame, doc: str = "doc", text: str = "text",
                join_lines: bool = False) -> DataFrame:
    """``doc, term, n``: occurrences of each normalized token in each document.

    ``docs`` holds one row per line (or per text) of a document; tokens never
    join across rows.
    """
    tokens = docs.select(F.col(doc).alias("doc"),
                         F.explode(normalized_tokens(F.col(text), join_lines)).alias("term"))
    return tokens.groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n"))


def document_lengths(counts: DataFrame) -> DataFrame:
    """``doc, doc_len``: total tokens per document."""
    return counts.groupBy("doc").agg(F.sum("n").alias("doc_len"))


def term_frequencies(counts: DataFrame) -> DataFrame:
    """Term counts with the document's total token count attached as ``doc_len``."""
    return counts.join(document_lengths(counts), "doc")


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``term, df``: number of documents containing each term.

    The optimizer drops ``n`` where only rows are counted. Asking for its value
    keeps it, so this branch shares the counts' exchange with the others.
    """
    return counts.groupBy("term").agg(F.count_if(F.col("n") > 0).alias("df"))


def tfidf_scores(frequencies: DataFrame, n_docs) -> DataFrame:
    """``doc, term, tfidf`` with ``tfidf = n / doc_len * ln(n_docs / df)``.

    No smoothing and no normalization. ``n_docs`` is a number or a Column
    (for instance a scalar subquery), used as given.
    """
    df_terms = document_frequencies(frequencies.select("doc", "term"))
    n_docs_col = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    joined = frequencies.join(df_terms, "term")
    score = (F.col("n") / F.col("doc_len")) * F.ln(n_docs_col.cast("double") / F.col("df"))
    return joined.select("doc", "term", score.alias("tfidf"))


def tfidf_from_counts(counts: DataFrame, n_docs) -> DataFrame:
    """``doc, term, tfidf`` straight from ``doc, term, n`` counts.

    Document lengths and document frequencies are both derived from the same
    counts, so Spark computes the counts (and tokenizes the text) once and
    reuses that shuffle for all three branches.
    """
    n_docs_col = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    # The joins imply this for some branches only; with it in all, they share one shuffle.
    counts = counts.where(F.col("doc").isNotNull() & F.col("term").isNotNull())
    joined = counts.join(document_lengths(counts), "doc").join(document_frequencies(counts), "term")
    score = (F.col("n") / F.col("doc_len")) * F.ln(n_docs_col.cast("double") / F.col("df"))
    return joined.select("doc", "term", score.alias("tfidf"))


def tfidf(docs: DataFrame, n_docs=None, doc: str = "doc", text: str = "text",
          join_lines: bool = False) -> DataFrame:
    """Raw text rows to ``doc, term, tfidf`` in one plan.

    When ``n_docs`` is omitted it is the number of distinct documents in
    ``docs``, including those without tokens, evaluated as a scalar subquery.
    """
    counts = term_counts(docs, doc, text, join_lines)
    if n_docs is None:
        n_docs = docs.select(F.count_distinct(F.col(doc))).scalar()
    return tfidf_from_counts(counts, n_docs)


def top_terms(scores: DataFrame, k: int = 5, doc: str = "doc") -> DataFrame:
    """The ``k`` highest-scoring terms per document, ties by term ascending."""
    ranked = top_k_per_group(scores, [doc], [F.col("tfidf").desc(), F.col("term").asc()], k)
    return ranked.select(doc, F.col("rank").cast("int").alias("rank"), "term", "tfidf")
