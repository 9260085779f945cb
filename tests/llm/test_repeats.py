import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm.byte_repeats import without_repeated_bytes
from tidewatch.llm.passages import pieces
from tidewatch.llm.suffixes import common_prefixes, suffix_array
from tidewatch.llm.word_repeats import without_repeated_words


def test_words_of_earlier_documents_go(spark, make_docs, corpus):
    size = 12
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in corpus]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - size + 1):
            first.setdefault(tuple(w[j : j + size]), i)
    got = {r.doc_id: r for r in without_repeated_words(spark, make_docs(corpus), window=size, gram=4).collect()}
    assert len(got) == len(corpus)
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - size + 1) if first[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        assert got[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert {k for s in got[i].spans for k in range(s.start, s.end)} == gone


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = without_repeated_words(spark, docs, window=12, gram=4).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 30), (9, 30)]
    assert without_repeated_words(spark, docs.where("false")).count() == 0


def test_equal_windows_share_an_anchor_across_very_long_texts():
    r = np.random.default_rng(0)
    passage = r.integers(0, 2**63, 500, dtype=np.uint64)
    long = r.integers(0, 2**63, (1 << 20) + 5000, dtype=np.uint64)
    long[(1 << 20) - 200 : (1 << 20) + 300] = passage
    anchors = []
    for tokens, at in ((long, (1 << 20) - 200), (passage, 0)):
        start, count, anchor, _ = pieces(tokens, 50, 10)
        assert start[0] == 0 and (start[1:] == start[:-1] + count[:-1]).all() and start[-1] + count[-1] == len(tokens) - 49
        anchors.append(np.repeat(anchor, count)[at : at + 451])
    assert (anchors[0] == anchors[1]).all()


@pytest.mark.parametrize("crowded", [1000, 1])
def test_bytes_of_repeated_strings_go(spark, make_docs, corpus, crowded):
    size = 40
    texts = [(t or "").encode() for t in corpus]
    count = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    got = without_repeated_bytes(spark, make_docs(corpus), size=size, gram=8, shard_bytes=2000, crowded=crowded)
    for r in got.collect():
        t = texts[r.doc_id]
        gone = {k for i in range(len(t) - size + 1) if count[t[i : i + size]] > 1 for k in range(i, i + size)}
        assert bytes(r.kept) == bytes(b for k, b in enumerate(t) if k not in gone)
        assert {k for s in r.spans for k in range(s.start, s.end)} == gone and r.n_bytes == len(t)
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert without_repeated_bytes(spark, make_docs(corpus).where("false")).count() == 0


@given(st.binary(max_size=60) | st.lists(st.sampled_from([b"ab", b"abc", b"b", b"\xff"]), max_size=40).map(b"".join))
@settings(max_examples=300, deadline=None)
def test_suffix_array_and_common_prefixes(text):
    letters = np.frombuffer(text, np.uint8)
    order = suffix_array(letters)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = common_prefixes(letters, order)
    for a, b in zip(order, order[1:]):
        assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))
