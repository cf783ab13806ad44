"""Packing: every id once, no gaps, no padding, and a steady mix of sources."""

from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.encoding import tokenizer_file
from quarry.llm.packing import pack_documents, window_starts
from tests.llm.conftest import prose

PATH = tokenizer_file("word_bpe_49k.json")


def test_tail_is_cut_into_powers_of_two():
    assert window_starts(4096 * 3, 4096) == []
    assert window_starts(4096 + 13, 4096) == [4096, 4104, 4108]


def test_every_id_lies_in_one_gapless_place(spark, odd_documents):
    pieces = pack_documents(odd_documents, PATH, end_id=2, window=256, quantum=64).collect()
    library = Tokenizer.from_file(PATH)
    expected = Counter(
        tuple(library.encode(r.text or "", add_special_tokens=False).ids + [2])
        for r in odd_documents.collect())
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 256 or end & (end - 1) == 0
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(len(ids) * n for ids, n in expected.items())
    assert sum(p.length for p in pieces) == total
    for ids, n in expected.items():
        if n == 1:
            assert any(sum((part for _, part in sorted(parts)), []) == list(ids)
                       for parts in documents.values())


def test_windows_keep_the_mix_of_a_hot_source(spark):
    rows = [(i, prose(i, 60 + i % 200), "hot" if i % 3 else f"s{i % 9}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = pack_documents(docs, PATH, end_id=2, window=1024, quantum=128)
    by_source, total = Counter(), 0
    mix = defaultdict(Counter)
    for p in pieces.collect():
        by_source[p.source] += p.length
        mix[p.sequence_id][p.source] += p.length
        total += p.length
    done = Counter()
    for sequence in range(total // 1024):
        done.update(mix[sequence])
        for source, tokens in by_source.items():
            due = (sequence + 1) * 1024 * tokens / total
            assert abs(done[source] - due) <= 2 * 128, (sequence, source)


def test_given_weights_lead_until_a_queue_is_empty(spark):
    docs = spark.createDataFrame([(i, prose(i, 100), "ab"[i % 2]) for i in range(200)],
                                 "doc_id long, text string, source string")
    pieces = pack_documents(docs, PATH, 2, window=1024, quantum=128, weights={"a": 3, "b": 1})
    first = Counter()
    for p in pieces.where("sequence_id < 8").collect():
        first[p.source] += p.length
    assert 2.5 < first["a"] / first["b"] < 3.5


def test_empty_table(spark, odd_documents):
    assert pack_documents(odd_documents.limit(0), PATH, end_id=2).count() == 0
