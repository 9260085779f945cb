import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import language_model
from tidewatch.llm.language_model import text_log_probabilities

WORDS = ["the", "of", "and", "cat", "dog", "sat", "on", "mat"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    follow = {w: r.sample(WORDS, 2) for w in WORDS}
    made = []
    for _ in range(300):
        words = [r.choice(WORDS)]
        while r.random() < 0.95:
            words.append(r.choice(follow[words[-1]]) if r.random() < 0.8 else f"rare{r.randrange(400)}" if r.random() < 0.2 else r.choice(WORDS))
            words[-1] = words[-1] if words[-1] in follow or words[-1][0] == "r" else "the"
            if words[-1] not in follow:
                words.append(r.choice(WORDS))
        made.append(" ".join(words))
    return [*made, None, "", "The CAT", " \t"]


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]


def plain_model(texts, order):
    """The chance of a word after some words, straight from lists of n-grams."""
    grams = [Counter() for _ in range(order + 1)]
    for text in texts:
        words = ["<end>", *tokens_of(text)]
        for length in range(1, order + 1):
            grams[length].update(tuple(words[i - length : i]) for i in range(max(length, 2), len(words) + 1))
    fresh = [0, *((sum(n == 1 for n in g.values()) + 0.5) / (g.total() + 1) for g in grams[1:])]

    def chance(before, word):
        if not before:
            n = grams[1][(word,)]
            return (1 - fresh[1]) * n / grams[1].total() if n else fresh[1]
        n, length = grams[len(before)][tuple(before)], len(before) + 1
        fail = fresh[length] + (1 - fresh[length]) / (n + 1)
        return (1 - fail) * grams[length][(*before, word)] / max(n, 1) + fail * chance(before[1:], word)

    return grams, chance


def test_scores_equal_a_plain_backoff_model(spark, make_docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    got = {r.doc_id: r for r in text_log_probabilities(spark, make_docs(texts), F.expr("doc_id % 5 != 1")).collect()}
    grams, chance = plain_model([t for i, t in enumerate(texts) if i % 5 != 1], 3)
    count, total = {w: n for (w,), n in grams[1].items()}, grams[1].total()
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        words = tokens_of(t)
        base = sum(math.log10((count.get(w, 0) + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in count for w in words), total)
        assert got[i].base_score == pytest.approx(base)
        row = ["<end>", *words]
        assert got[i].score == pytest.approx(sum(math.log10(chance(row[max(j - 2, 0) : j], row[j])) for j in range(1, len(row))))
    held_out = range(1, len(texts), 5)
    assert sum(got[i].score for i in held_out) > 0.8 * sum(got[i].base_score for i in held_out)


def test_chances_after_every_state_add_up_to_one(texts):
    grams, chance = plain_model(texts, 3)
    words = [w for (w,) in grams[1]]
    for before in ([], ["<end>"], ["the"], ["<end>", "the"], ["cat", "sat"], ["never seen"], ["the", "never seen"]):
        assert sum(chance(before, w) for w in [*words, "never seen"]) == pytest.approx(1)


def test_rare_words_count_in_ngrams(spark, make_docs):
    texts = [f"first{i} second{i} third{i}" for i in range(3000)]
    docs = make_docs([*texts, "first7 second7 third7", "first7 second8 third9"])
    scores = {r.doc_id: r for r in text_log_probabilities(spark, docs, F.col("doc_id") < 3000).collect()}
    assert scores[3000].base_score == pytest.approx(scores[3001].base_score)
    assert scores[3000].score > scores[3001].score + 1


def test_nothing_to_learn_from(spark, make_docs):
    docs = make_docs(["a b", None])
    rows = text_log_probabilities(spark, docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in rows) == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert text_log_probabilities(spark, docs.where("false"), F.lit(True)).count() == 0


def test_ngrams_of_a_block_take_little_memory():
    tokens = np.random.default_rng(3).integers(0, 50_000, 300_000).astype(np.uint64)
    tracemalloc.start()
    for arcs in language_model.arcs_of([tokens], 3, 40):
        assert np.array_equal(arcs.arc[np.searchsorted(arcs.last, arcs.example)], np.arange(len(arcs.codes)))
        del arcs
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 85 * len(tokens)


def test_packed_numbers_take_as_few_bytes_as_the_largest_needs():
    for values, width in (([], 1), ([0, 3, 255] * 100, 1), ([256, 1], 2), ([2**40, 7, 0], 6), ([2**64 - 1, 5], 8)):
        values = np.array(values, np.uint64)
        packed = language_model.pack(values)
        assert len(packed) == 1 + width * len(values)
        assert np.array_equal(language_model.unpack(packed), values)


def test_a_bucket_adds_up_no_more_than_a_block_has(spark, make_docs, monkeypatch):
    r, write, written = random.Random(6), language_model.materialize, []
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(language_model, "materialize", lambda *a: written.append(write(*a)) or written[-1])
    text_log_probabilities(spark, make_docs([" ".join(f"w{r.randrange(10**6)}" for _ in range(30)) for _ in range(660)]), F.lit(True))
    longest = [(a.block, a.bucket, len(language_model.unpack(a.counts))) for a in written[0].where("length = 3").collect()]
    in_bucket = Counter()
    for _, bucket, n in longest:
        in_bucket[bucket] += n
    assert max(in_bucket.values()) < 1.5 * in_bucket.total() / len({block for block, _, _ in longest})
