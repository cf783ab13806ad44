"""Cached encoding against one library call over the whole text."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.encoding import TextEncoder, tokenizer_file

ODD_TEXTS = ["", " ", "a  b", "a   b  ", " a b ", "a  b   c", "\n\n a\n", "a \n b",
             "x\tb \t c", "it's 12 don't we'LL 'S", "x <|endoftext|> y", "Ünḯ ΑΣ İ x", "日本 語",
             "a_b 12²3 é f", "\x1c a", "one. Two,three (four)"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_one_call_over_the_whole_text(name, spark, odd):
    path = tokenizer_file(name)
    ours, library = TextEncoder(path, max_cached=5000), Tokenizer.from_file(path)
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()
    for text in ODD_TEXTS + [r.text or "" for r in rows]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == expected, text[:80]


def test_full_cache_keeps_its_words():
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"), max_cached=2)
    expected = [encoder.encode(text) for text in ("one two", "three four", "one three")]
    assert set(encoder._words) == {"one", "two"}
    assert expected[2] == encoder.encode("one") + encoder.encode("three")


def test_token_bytes_add_up_to_the_text():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    text = "Ünï words,  and 日本 signs\n\n!"
    ids = np.frombuffer(encoder.encode(text), "<u4")
    assert encoder.token_bytes()[ids].sum() == len(text.encode())
