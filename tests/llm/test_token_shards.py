"""Wavelet-matrix shards: round trips and lookups against plain lists."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.encoding import tokenizer_file
from quarry.llm.token_shards import (WaveletMatrix, document_tokens, read_token_shards,
                                     write_token_shards)


@pytest.mark.parametrize("size,levels", [(0, 4), (1, 1), (511, 3), (512, 5), (5000, 16), (1300, 17)])
def test_lookups_match_the_plain_sequence(size, levels):
    ids = np.random.default_rng(size).integers(0, 1 << levels, size) // 3
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids, levels).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    for place in range(0, size, 97):
        token = int(ids[place])
        assert matrix.token(place) == token
        assert matrix.places(token) == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token, place) == (ids[:place] == token).sum()
    assert matrix.count(1 << levels) == 0 and matrix.places(1 << levels) == []
    with pytest.raises(IndexError):
        matrix.token(size)


def test_documents_read_back_in_order(spark, odd_documents, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_shards(odd_documents, f"{scratch}/shards", path, end_id=0, shard_tokens=50)
    got = document_tokens(read_token_shards(spark, f"{scratch}/shards")).orderBy("start").collect()
    library, start, expected = Tokenizer.from_file(path), 0, []
    for row in sorted(odd_documents.collect(), key=lambda r: r.doc_id):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_empty_table(spark, odd_documents, scratch):
    write_token_shards(odd_documents.limit(0), f"{scratch}/none",
                       tokenizer_file("byte_bpe_50k.json"), end_id=0)
    assert document_tokens(read_token_shards(spark, f"{scratch}/none")).count() == 0
