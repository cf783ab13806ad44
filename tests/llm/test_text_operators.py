"""Attribution, toxicity, languages, fingerprints and page text on small and held-out rows."""

import base64
import hashlib
import random
import string

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.chunk_fingerprints import compare_edits, fingerprint_documents
from quarry.llm.encoding import tokenizer_file
from quarry.llm.html_text import extract_main_text
from quarry.llm.language_id import (document_languages, identify_languages, language_training_rows,
                                    train_language_model)
from quarry.llm.token_attribution import attribute_tokens, owners
from quarry.llm.toxicity import document_toxicity, toxicity_scores
from tests.llm.conftest import prose


def test_crossing_tokens_go_to_the_larger_part():
    got = owners(np.array([2, 6, 8, 12]), np.array([3, 7, 12]))
    assert got.tolist() == [0, 1, 1, 2]


def test_token_counts_add_up_to_the_whole_document(spark, odd_documents):
    path = tokenizer_file("byte_bpe_50k.json")
    got = attribute_tokens(odd_documents, path, ["lang", "text"]).groupBy("doc_id").sum("n_tokens")
    library, expected = Tokenizer.from_file(path), {}
    for r in odd_documents.collect():
        text = (r.lang or "") + "\n" + (r.text or "")
        expected[r.doc_id] = expected.get(r.doc_id, 0) + len(
            library.encode(text, add_special_tokens=False).ids)
    assert {r[0]: r[1] for r in got.collect()} == expected


def test_token_counts_equal_spans_laid_over_lines(spark, odd_documents):
    """Each token's own span from the library decides, for vocabularies with and without white space."""
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(tokenizer_file(name))
        docs = odd_documents.where("text is not null").dropDuplicates(["doc_id"])
        expected = {}
        for r in docs.collect():
            ends = np.cumsum([len(line) + 1 for line in r.text.split("\n")])
            counts = [0] * len(ends)
            for start, end in library.encode(r.text, add_special_tokens=False).offsets:
                shares = [max(0, min(end, b) - max(start, a)) for a, b in zip([0, *ends], ends)]
                counts[shares.index(max(shares))] += 1
            expected |= {(r.doc_id, i): n for i, n in enumerate(counts)}
        got = attribute_tokens(docs, tokenizer_file(name), ["text"])
        assert {(r.doc_id, r.section): r.n_tokens for r in got.collect()} == expected
        assert attribute_tokens(docs.limit(0), tokenizer_file(name), ["text"]).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.score for r in rows if labels[r.doc_id]]
    clean = [r.score for r in rows if not labels[r.doc_id]]
    better = np.mean([a > b for a in toxic for b in clean])
    assert better > 0.85, better


def test_toxicity_of_odd_rows(spark, odd_documents):
    one_class = odd_documents.selectExpr("doc_id", "1 as toxic")
    assert {r.score for r in toxicity_scores(odd_documents, one_class).collect()} == {0.0}


def test_toxicity_of_empty_and_repeated_texts(spark):
    # Texts and labels are made up for the test.
    rows = [(i, f"{'vile scum' if i % 2 else 'kind folk'} number {i} in the town") for i in range(80)]
    docs = spark.createDataFrame(rows + rows[:5] + [(100, None), (101, ""), (102, " \n")],
                                 "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = docs.where("doc_id < 80").selectExpr("doc_id", "doc_id % 2 as toxic").distinct()
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == 88 and len({(r.doc_id, r.score) for r in found}) == 83
    scores = {r.doc_id: r.score for r in found}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))
    assert max(scores[i] for i in (100, 101, 102)) <= min(scores[i] for i in range(80))
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_languages_on_held_out_documents(spark, sf01):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, sf01).collect() if r.held_out and langs[r.doc_id]]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.95


def test_languages_of_odd_rows(spark, odd_documents):
    model = train_language_model(language_training_rows(odd_documents))
    got = {r.doc_id: r for r in identify_languages(odd_documents, model).collect()}
    for doc in (2, 3, 9):
        assert got[doc].lang_pred == "und" and got[doc].score == 0 and got[doc].rejected
    assert not got[7].rejected
    none = train_language_model(language_training_rows(odd_documents.limit(0)))
    assert {r.lang_pred for r in identify_languages(odd_documents, none).collect()} == {"und"}


def test_long_texts_in_no_known_language_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    known = train_language_model(language_training_rows(docs).where("lang <> 'de'"))
    long = docs.where("length(text) > 1000 and lang is not null")
    rejected = {r.lang: r.share for r in identify_languages(long, known).groupBy("lang").agg(
        F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert rejected.pop("de") > 0.95 and max(rejected.values()) < 0.01, rejected
    # Made-up texts of random letters and of encoded random bytes.
    draw = random.Random(3)
    noise = ["".join(draw.choices(string.ascii_lowercase + "   ", k=n)) for n in (1500, 3000)]
    noise.append(base64.b64encode(draw.randbytes(2250)).decode())
    rows = spark.createDataFrame(list(enumerate(noise)), "doc_id long, text string")
    assert all(r.rejected for r in identify_languages(rows, known).collect())


def test_edits_are_made_in_descending_order(spark, odd_documents):
    docs = odd_documents.dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    expected = {}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        expected[doc] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    got = compare_edits(docs).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == expected
    assert compare_edits(docs.limit(0)).count() == 0


def test_fingerprints_survive_shifts(spark):
    text = prose(1, 2000)
    docs = spark.createDataFrame([(3, text), (2, "new start " + text), (1, text), (0, prose(2, 900))],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    assert got[3].fingerprint == got[1].fingerprint and got[3].near_next > 0.95
    assert 0.4 < got[0].near_edited < 0.6 and got[1].near_next < 0.1
    assert fingerprint_documents(docs).where("doc_id = 3").first().fingerprint == got[3].fingerprint


# A made-up page with all the furniture that pages come with.
PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body>
<header><p>Site name with a rather long slogan next to its logo today</p></header>
<nav><ul><li><a href="/">Home</a><li><a href="/b">Blog</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for all of our visitors.</div>
<article><h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b>
  part<br>goes on.<p>Unclosed second part.<script>var a = "</p><p>no";</script>
<form><p>Mail address for our weekly letter with many news</p></form>
<div id="comments"><p>A reader says that this article is really quite good to read.</p></div>
</article><aside>Also read these other stories about food and drink in town.</aside>
<footer>&copy; The site, all rights reserved by its many owners.</footer>"""


def test_main_text_of_a_page_with_furniture(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav><a>x</a></nav>")],
                                  "page_id long, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert got == {1: "Café & bar\nFirst bold part goes on.\nUnclosed second part.",
                   2: "", 3: "", 4: ""}


def test_articles_in_wrappers_and_whole_class_names(spark):
    text = "The mill by the river opens again after years of repair."
    teaser = "<article><p>Ten other mills that you should see with your family.</p></article>"
    pages = [f'<div class="site has-sidebar"><article><p>{text}</p></article></div>',
             f'<form id="aspnetForm"><article><p>{text}</p></article></form>',
             f'<article><div class="share-price"><p>{text}</p></div></article>',
             f'<div class="widget"><main><p>{text}</p><div class="share">Send it to all of your friends now</div>'
             f'</main></div>',
             f'<article><p>{text}</p><section id="comments-list">{teaser}</section></article>',
             f'<aside>{teaser}</aside><article><p>{text}</p></article><div class="related">{teaser}</div>',
             f'<article class="comment">Nice mill, but a bit too far away for me.</article><main><p>{text}</p></main>']
    rows = [*enumerate(pages), (7, pages[0]), (7, pages[0]), (8, f"<article><p>{'mill ' * 200_000}</p></article>")]
    df = spark.createDataFrame(rows, "page_id long, html string").withColumn("main_text", F.lit(1))
    got = [(r.page_id, r.main_text) for r in extract_main_text(df).collect()]
    assert sorted(got) == [*((i, text) for i in range(7)), (7, text), (7, text), (8, ("mill " * 200_000).strip())]
    assert extract_main_text(df.limit(0)).count() == 0


def test_elements_left_open_do_not_hide_the_article(spark):
    article = "<article><p>The mill by the river opens again after years of repair.</p></article>"
    plain = "<p>The mill by the river opens again after years of repair.</p>"
    pages = ["<select><option>A<option>B</select>" + article,
             "<select><option>A<option>B</select>" + plain,
             "<form><select><optgroup><option>A<option>B</form>" + plain,
             "<datalist><option>A<option>B</datalist>" + plain,
             "<div><button>Share</div>" + plain,
             "<button>Share" + article,
             "<button><div>Share</div></button><select><option>A</option></select>" + plain]
    pages = [f"<body>{page}</body>" for page in pages] + ["<head><title>Mill</title>" + plain]
    rows = spark.createDataFrame(list(enumerate(pages)),
                                 "page_id long, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(rows).collect()}
    text = "The mill by the river opens again after years of repair."
    assert got == dict.fromkeys(range(len(pages)), text)
