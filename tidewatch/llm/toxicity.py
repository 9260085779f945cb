"""Score texts for toxicity with a recurrent network trained on labelled documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .recurrent import WORD, WindowClassifier, text_scores, windows_of
from .storage import corpus_table, fold

#: Texts longer than this are scored, but not trained on: it bounds what the driver holds.
TRAINING_LENGTH = 20_000


def train_and_calibrate(sample: pd.DataFrame) -> WindowClassifier:
    """``train`` on four fifths of ``sample(text, toxic)``; the rest sets which score is even odds.

    A long text has many windows, so its worst one scores higher by chance than the windows trained on.
    """
    rest = np.arange(len(sample)) % 5 == 0
    model = train(*(sample.loc[~rest, c].tolist() for c in ("text", "toxic")))
    toxic, score = sample.loc[rest, "toxic"].to_numpy(), text_scores(model, sample.loc[rest, "text"])
    if 0 < toxic.sum() < len(toxic):
        odds = np.log(np.clip(score, 1e-7, 1 - 1e-7)) - np.log1p(-np.clip(score, 1e-7, 1 - 1e-7))
        order = np.argsort(odds)
        odds, toxic = odds[order], toxic[order]
        wrong = np.r_[0, np.cumsum(toxic)] / toxic.sum() + np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0] / (1 - toxic).sum()
        edges = np.r_[odds[0] - 1, odds, odds[-1] + 1]
        best = np.flatnonzero(wrong == wrong.min())
        model.p["bias"] -= np.float32((edges[best[0]] + edges[best[-1] + 1]) / 2)
    return model


def train(texts: list[str], toxic: list[int], *, vocabulary: int = 20_000, rounds: int = 6, seed: int = 1) -> WindowClassifier:
    """Fit a ``WindowClassifier`` to texts of which a few words may make the whole toxic.

    In each round, a toxic text is represented by the window that the model finds worst so far, a clean one
    by its worst and a random window.  The first guess of a word's weight is its log-odds among the texts.
    """
    toxic, r = np.array(toxic, np.float32), np.random.default_rng(seed)
    words = [WORD.findall(t.lower()) for t in texts]
    counts = np.array([len(w) for w in words])
    have = {k: Counter(w for ws, y in zip(words, toxic) if y == k for w in set(ws)) for k in (0, 1)}
    total = {k: int((toxic == k).sum()) for k in (0, 1)}
    odds = {w: np.log((have[1][w] + 0.2) / (total[1] + 1)) - np.log((have[0][w] + 0.2) / (total[0] + 1)) for w in have[0] | have[1]}
    often = sorted((w for w in odds if have[0][w] + have[1][w] > 2), key=lambda w: (-have[0][w] - have[1][w], w))[:vocabulary]
    model = WindowClassifier({w: odds[w] for w in often})
    if not total[0] or not total[1] or not counts.any():
        model.p["out"][:] = 0
        model.p["bias"][:] = 4.0 if total[1] > total[0] else -4.0
        return model
    code, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
    spelled = model.spell(distinct)
    windows, text = windows_of(counts, model.width)
    windows = np.where(windows >= 0, code[windows], -1)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    step, worst = 0, _peaks(odds, distinct, windows)
    for _ in range(rounds):
        order = np.lexsort((worst, text))
        last = order[np.r_[text[order][1:] != text[order][:-1], True]]
        clean = np.flatnonzero(toxic[text] == 0)
        chosen = np.r_[last, r.choice(clean, min(len(clean), len(last)), replace=False)]
        weight = toxic[text[chosen]]
        chosen = np.r_[chosen, np.repeat(chosen[weight == 1], max(0, round((weight == 0).sum() / max(weight.sum(), 1) / 2) - 1))]
        r.shuffle(chosen)
        for i in range(0, len(chosen), 64):
            part = windows[chosen[i : i + 64]]
            used, at = np.unique(part[part >= 0], return_inverse=True)
            local = np.full(part.shape, -1)
            local[part >= 0] = at
            step += 1
            for k, g in model.gradients(_subset(spelled, used), local, toxic[text[chosen[i : i + 64]]]).items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model.p[k] -= (0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        entered = model.enter(model.inputs(spelled))
        worst = model.probability(entered, windows)
    return model


def _peaks(odds: dict[str, float], distinct, windows: np.ndarray) -> np.ndarray:
    """The largest word weight in each window."""
    weight = np.array([*(odds[w] for w in distinct), -np.inf])
    return weight[windows].max(1)


def _subset(spelled, used: np.ndarray):
    number, pairs, begin = spelled
    end = np.r_[begin[1:], len(pairs)]
    size = end[used] - begin[used]
    first = np.cumsum(size) - size
    return number[used], pairs[np.arange(size.sum()) + np.repeat(begin[used] - first, size)], first


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 1500) -> pd.DataFrame:
    """At most ``rows`` documents of either label, the same ones each time, outside the held-out fold."""
    usable = docs.where(F.length("text").between(1, TRAINING_LENGTH) & (fold("doc_id") != 0)).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("order"))
    known = usable.drop("text").join(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), "doc_id")
    first = [known.where(F.col("toxic") == y).select("order", "toxic").distinct().orderBy("order").limit(rows) for y in (0, 1)]
    # only the chosen texts leave the table
    sample = usable.join(F.broadcast(first[0].union(first[1])), "order").dropDuplicates(["order", "toxic"]).toPandas()
    return sample.sort_values(["toxic", "order"], ignore_index=True)[["doc_id", "text", "toxic"]]


def toxicity_scores(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: 0 to 1, higher where class 1 is likelier.

    Every overlapping window of the whole text is scored; the worst one counts.  Null and empty texts get
    the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": text_scores(shared.value, batch["text"])})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {ids}, score double")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the training."""
    docs = corpus_table(spark, tables, "documents")
    sample = labelled_sample(docs, corpus_table(spark, tables, "labels"))
    scores = toxicity_scores(docs, train_and_calibrate(sample))
    return scores.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``docs`` that a model trained on ``labels`` doesn't find toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(train_and_calibrate(labelled_sample(docs, labels)))

    def clean(batches):
        for batch in batches:
            yield batch.filter(pa.array(text_scores(shared.value, batch.column("text").to_pylist()) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
