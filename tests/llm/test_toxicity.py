import random
import zlib

import numpy as np
import pytest

from tidewatch.llm.recurrent import WindowClassifier, windows_of
from tidewatch.llm.toxicity import labelled_sample, toxicity_scores, train_and_calibrate, without_toxic


def test_gradients_equal_differences():
    model = WindowClassifier({"a": 1.0, "b": -1.0, "cc": 0.5}, width=4, hidden=3)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    spelled, target = model.spell(["a", "b", "cc", "zz"]), np.array([1, 0, 1.0])
    windows = np.array([[0, 1, 2, 3], [2, 1, -1, -1], [3, 3, 0, -1]])

    def loss():
        p = model.probability(model.enter(model.inputs(spelled)), windows)
        return -(target * np.log(p) + (1 - target) * np.log(1 - p)).mean()

    for name, gradient in model.gradients(spelled, windows, target).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        value, ends = model.p[name][at], []
        for by in (1e-3, -1e-3):
            model.p[name][at] = value + by
            ends.append(loss())
        model.p[name][at] = value
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(gradient[at], rel=0.02, abs=1e-5)


def test_windows_overlap_and_cover_each_text():
    counts = np.array([0, 1, 8, 9, 40])
    windows, text = windows_of(counts, 8)
    begin = np.cumsum(counts) - counts
    for i, n in enumerate(counts):
        assert {w for row in windows[text == i] for w in row if w >= 0} == set(range(begin[i], begin[i] + n))
    long = windows[text == 4]
    assert all(set(a) & set(b) for a, b in zip(long, long[1:]))


def test_held_out_texts_are_told_apart(spark, make_docs):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 5)))
    rude = ["zzork", "quuxy", "vlimp"]  # made-up insults
    texts, labels = [], []
    for i in range(600):
        words = [word() for _ in range(r.randint(5, 200))]
        labels.append((i, int(i % 3 == 0)))
        for _ in range(3 * (i % 3 == 0)):
            words.insert(r.randrange(len(words)), r.choice(rude))
        texts.append(" ".join(words))
    texts += [None, "", " .. ", "long " * 50_000]
    docs = make_docs(texts)
    table = spark.createDataFrame([*labels, (700, None)], "doc_id long, toxic int")
    sample = labelled_sample(docs, table)
    assert not {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0 and texts[i] in set(sample["text"])}
    score = {x.doc_id: x.score for x in toxicity_scores(docs, train_and_calibrate(sample)).collect()}
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    held_out = [(i, y) for i, y in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((score[i] >= 0.5) == y for i, y in held_out) >= 0.95 * len(held_out)
    left = without_toxic(docs, table)
    assert left.columns == docs.columns and 380 <= left.count() <= 430
    assert without_toxic(docs.where("false"), table).count() == 0
