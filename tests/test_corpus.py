"""Corpus jobs against reference SQL, plus hand-worked TF-IDF cases."""

from __future__ import annotations

import math

import pytest

from quarry.operators.tfidf import tfidf
from quarry.plans import corpus
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("term_counts", corpus.TERM_COUNTS_SQL),
    ("term_frequencies", corpus.TERM_FREQUENCIES_SQL),
    ("document_frequencies", corpus.DOCUMENT_FREQUENCIES_SQL),
    ("tfidf_scores", corpus.TFIDF_SCORES_SQL),
    ("tfidf_corpus", corpus.TFIDF_SCORES_SQL),
    ("top_tfidf_terms", corpus.TOP_TFIDF_TERMS_SQL),
    ("corpus_keyword_search", corpus.CORPUS_KEYWORD_SEARCH_SQL),
    ("corpus_documents", corpus.CORPUS_DOCUMENTS_SQL),
    ("approx_frequent_terms", corpus.FREQUENT_TERMS_SQL),
])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_corpus_queries_match_sql(spark, request, folder, name, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(corpus, name)(spark, tables), tables, sql)


def test_tfidf_hand_worked(spark):
    rows = [("a", 1, "The cat, the hat."), ("b", 1, "the dog"), ("b", 2, "it's 42"),
            ("b", 2, "it's 42")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r.doc, r.term): r.tfidf for r in corpus.corpus_tfidf(lines).collect()}
    assert len(got) == 6
    assert got[("a", "the")] == 0.0 and got[("b", "the")] == 0.0
    assert math.isclose(got[("a", "cat")], 0.25 * math.log(2))
    assert math.isclose(got[("b", "its")], (1 / 3) * math.log(2))


def test_words_do_not_join_across_lines(spark):
    rows = [("a", 1, "ab\r"), ("a", 2, "cd"), ("b", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    counts = {(r.doc, r.term): r.n for r in corpus.corpus_term_counts(lines).collect()}
    assert counts == {("a", "ab"): 1, ("a", "cd"): 1}
    # The empty document still counts towards the number of documents.
    scores = {r.term: r.tfidf for r in corpus.corpus_tfidf(lines).collect()}
    assert math.isclose(scores["ab"], 0.5 * math.log(2))


def test_scores_tokenize_each_text_once(spark):
    docs = spark.createDataFrame([("a", "one two two"), ("b", "two three")], "doc string, text string")
    scores = tfidf(docs, n_docs=2)
    assert len(scores.collect()) == 4
    plan = scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate explode(") == 1
