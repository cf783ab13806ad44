"""Corpus jobs: documents, term statistics, TF-IDF and frequent terms.

Input is the ``corpus_lines`` table (``file_name, line_no, line``): a document
is a file, and rows equal in ``(file_name, line_no)`` are copies of one line,
so each line counts once. Words never join across lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalized_tokens
from quarry.operators import tfidf as tf
from quarry.session import new_output_dir, read_table
from quarry.sources.sinks import key_value_line, restore_line_breaks, write_lines
from quarry.sources.text import assemble_documents, distinct_lines, read_text_corpus

# ------------------------------------------------------------------ SQL
# Reference SQL (DuckDB dialect) for each query, over tables registered as
# views under their own names.

_TOKENS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines),
tokens AS (
  SELECT file_name AS doc,
         unnest(string_split(regexp_replace(lower(line), '[^a-z ]', '', 'g'), ' ')) AS term
  FROM lines),
counts AS (SELECT doc, term, count(*)::BIGINT AS n FROM tokens WHERE term <> '' GROUP BY doc, term)
"""

TERM_COUNTS_SQL = _TOKENS_SQL + "SELECT doc, term, n FROM counts"

TERM_FREQUENCIES_SQL = _TOKENS_SQL + """
SELECT doc, term, n, (sum(n) OVER (PARTITION BY doc))::BIGINT AS doc_len FROM counts
"""

DOCUMENT_FREQUENCIES_SQL = _TOKENS_SQL + "SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term"

_TFIDF_SQL = _TOKENS_SQL + """,
freq AS (SELECT doc, term, n, sum(n) OVER (PARTITION BY doc) AS doc_len FROM counts),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
nd AS (SELECT count(DISTINCT file_name) AS n_docs FROM corpus_lines),
scores AS (
  SELECT f.doc, f.term, (f.n::DOUBLE / f.doc_len) * ln(nd.n_docs::DOUBLE / d.df) AS tfidf
  FROM freq f JOIN dfs d USING (term) CROSS JOIN nd)
"""

TFIDF_SCORES_SQL = _TFIDF_SQL + "SELECT doc, term, tfidf FROM scores"

TOP_TFIDF_TERMS_SQL = _TFIDF_SQL + """
SELECT doc, rank::INTEGER AS rank, term, tfidf FROM (
  SELECT doc, term, tfidf,
         row_number() OVER (PARTITION BY doc ORDER BY tfidf DESC, term ASC) AS rank
  FROM scores) WHERE rank <= 5
"""

CORPUS_DOCUMENTS_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM corpus_lines)
SELECT file_name AS doc, count(*)::BIGINT AS n_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS text
FROM lines GROUP BY file_name
"""

FREQUENT_TERMS_SQL = _TOKENS_SQL + """,
totals AS (SELECT term, sum(n)::BIGINT AS c FROM counts GROUP BY term),
total AS (SELECT sum(c) AS n_tokens FROM totals)
SELECT term, c AS est_count FROM totals, total WHERE c >= 0.001 * n_tokens
"""

# For the search words "reuse with permission".
CORPUS_KEYWORD_SEARCH_SQL = f"""
SELECT doc, count(*)::BIGINT AS n_words, sum(tfidf) AS score FROM ({TFIDF_SCORES_SQL})
WHERE term IN ('reuse', 'with', 'permission') GROUP BY doc
"""


# ------------------------------------------------------------ operators

def corpus_term_counts(lines: DataFrame) -> DataFrame:
    """Term counts per document from raw corpus line rows, each line once."""
    uniq = distinct_lines(lines)
    return tf.term_counts(uniq, doc="file_name", text="line")


def corpus_tfidf(lines: DataFrame, n_docs=None) -> DataFrame:
    """TF-IDF per document from raw corpus rows; ``n_docs`` defaults to the file count."""
    counts = corpus_term_counts(lines)
    if n_docs is None:
        n_docs = lines.select(F.count_distinct("file_name")).scalar()
    return tf.tfidf_from_counts(counts, n_docs)


def frequent_terms(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Terms making up at least ``phi`` of all tokens, with their counts.

    Counts are exact: per-term partial counts are combined map-side, so the
    shuffle carries one row per term and input partition, and the token total
    is a scalar subquery over the same counts.
    """
    counts = corpus_term_counts(lines).groupBy("term").agg(F.sum("n").alias("est_count"))
    n_tokens = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= F.lit(phi) * n_tokens).select(
        "term", F.col("est_count").cast("bigint"))


# ------------------------------------------------------------ jobs

def _parse_term_doc_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``term;doc<TAB>values`` lines back into ``term, doc, values``."""
    # Terms hold only a-z, so the first ';' ends the term; the value follows the last tab.
    raw = spark.read.text(path).withColumn("values", F.substring_index("value", "\t", -1))
    keyed = raw.withColumn("key", F.expr("substring(value, 1, length(value) - length(values) - 1)"))
    termed = keyed.withColumn("term", F.substring_index("key", ";", 1))
    doc = restore_line_breaks(F.expr("substring(key, length(term) + 2)"))
    return termed.select("term", doc.alias("doc"), "values")


def term_counts_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Counts terms of ``corpus_lines`` in ``input_dir``; writes ``term;doc<TAB>n`` lines."""
    counts = corpus_term_counts(read_table(spark, input_dir, "corpus_lines"))
    write_lines(counts, key_value_line(["term", "doc"], ["n"]), output_dir)
    back = _parse_term_doc_lines(spark, output_dir)
    return back.select("doc", "term", F.col("values").cast("bigint").alias("n"))


def term_frequencies_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Term counts with document lengths; writes ``term;doc<TAB>n;doc_len`` lines."""
    counts = corpus_term_counts(read_table(spark, input_dir, "corpus_lines"))
    freq = tf.term_frequencies(counts)
    write_lines(freq, key_value_line(["term", "doc"], ["n", "doc_len"]), output_dir)
    back = _parse_term_doc_lines(spark, output_dir)
    return back.select("doc", "term",
                       F.split_part("values", F.lit(";"), F.lit(1)).cast("bigint").alias("n"),
                       F.split_part("values", F.lit(";"), F.lit(2)).cast("bigint").alias("doc_len"))


def tfidf_corpus_job(spark: SparkSession, input_dir: str, output_dir: str,
                     n_docs: int | None = None) -> DataFrame:
    """Whole TF-IDF job: corpus rows to ``term;doc<TAB>score`` lines, replacing old output."""
    scores = corpus_tfidf(read_table(spark, input_dir, "corpus_lines"), n_docs)
    write_lines(scores, key_value_line(["term", "doc"], ["tfidf"]), output_dir, mode="overwrite")
    back = _parse_term_doc_lines(spark, output_dir)
    return back.select("doc", "term", F.col("values").cast("double").alias("tfidf"))


def keyword_search(scores: DataFrame, words: str) -> DataFrame:
    """Documents holding any of ``words``, by descending sum of those words' scores."""
    wanted = scores.sparkSession.range(1).select(F.explode(normalized_tokens(F.lit(words))).alias("term"))
    found = scores.join(F.broadcast(wanted.distinct()), "term")
    return (found.groupBy("doc").agg(F.count("*").alias("n_words"), F.sum("tfidf").alias("score"))
            .orderBy(F.desc("score")))


def tfidf_text_files_job(spark: SparkSession, input_dir: str, output_dir: str,
                         n_docs: int | None = None) -> DataFrame:
    """TF-IDF over raw text files: each file is a document, each physical line a line.

    Writes ``term;doc<TAB>score`` lines to ``output_dir``, replacing earlier
    output, and returns the scores read back. Files are read line by line, so
    large files are split across tasks. ``n_docs`` defaults to the number of files,
    empty ones included.
    """
    if n_docs is None:
        n_docs = len(spark.read.text(input_dir).inputFiles())
    lines = read_text_corpus(spark, input_dir)
    scores = tf.tfidf(lines, n_docs, doc="doc", text="line")
    write_lines(scores, key_value_line(["term", "doc"], ["tfidf"]), output_dir, mode="overwrite")
    back = _parse_term_doc_lines(spark, output_dir)
    return back.select("doc", "term", F.col("values").cast("double").alias("tfidf"))


# ------------------------------------------------------------ queries

def corpus_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per file: distinct line count and its lines joined in order."""
    return assemble_documents(read_table(spark, tables, "corpus_lines"))


def term_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each normalized term per document, written as key/value lines."""
    return term_counts_job(spark, tables, new_output_dir(spark, "term-counts"))


def term_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Term counts with the document's token total, written as key/value lines."""
    return term_frequencies_job(spark, tables, new_output_dir(spark, "term-frequencies"))


def document_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Number of documents containing each term."""
    counts = corpus_term_counts(read_table(spark, tables, "corpus_lines"))
    return tf.document_frequencies(counts)


def tfidf_scores(spark: SparkSession, tables: str, n_docs: int | None = None) -> DataFrame:
    """TF-IDF of every term in every document; ``n_docs`` defaults to the file count."""
    return corpus_tfidf(read_table(spark, tables, "corpus_lines"), n_docs)


def tfidf_corpus(spark: SparkSession, tables: str, n_docs: int | None = None) -> DataFrame:
    """The whole TF-IDF job, written to a fresh output folder and read back."""
    return tfidf_corpus_job(spark, tables, new_output_dir(spark, "tfidf"), n_docs)


def corpus_keyword_search(spark: SparkSession, tables: str,
                          words: str = "reuse with permission") -> DataFrame:
    """Documents that hold a search word, best match first, from the TF-IDF job's output."""
    return keyword_search(tfidf_corpus(spark, tables), words)


def top_tfidf_terms(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most distinctive terms of each document."""
    return tf.top_terms(tfidf_scores(spark, tables), k)


def approx_frequent_terms(spark: SparkSession, tables: str, phi: float = 0.001) -> DataFrame:
    """Terms holding at least ``phi`` of all corpus tokens, with their counts."""
    return frequent_terms(read_table(spark, tables, "corpus_lines"), phi)
