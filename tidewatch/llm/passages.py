"""Content-defined passages: find long repeated token runs without shipping every window.

A *window* is ``size`` consecutive tokens of one text.  Every window picks the smallest hash among its
``gram``-token runs as its anchor (leftmost on ties), so equal windows always pick equal anchors wherever
they stand.  Consecutive windows with the same anchor form a *piece*.  A text has one piece for every
``(size - gram) / 2`` windows or so; grouping pieces by anchor brings all copies of a window together at a
small part of the cost of grouping the windows themselves.

All hashes are Rabin-Karp: polynomials in an odd base modulo 2**64, from one running sum per text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import materialize

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SPANS = "array<struct<start:long,end:long>>"
INVERSE = pow(BASE, -1, 1 << 64)
STEP = 1 << 20  # windows handled at once, so that a very long text needs no very long arrays
_POSITION = np.uint64(STEP - 1)

_powers = {b: np.ones(1, np.uint64) for b in (BASE, INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 14), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class RollingHash:
    """Hash of any run of ``tokens`` (an array of uint64) in constant time."""

    def __init__(self, tokens: np.ndarray):
        n = len(tokens)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(tokens * _power(BASE, n), out=self.sums[1:])
        self.back = _power(INVERSE, n + 1)

    def all(self, size: int) -> np.ndarray:
        """Hashes of every run of ``size`` tokens."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def pieces(tokens: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, anchor and content hash of each piece; empty under ``size`` tokens."""
    found = [_pieces(tokens[at : at + STEP - gram + size - 1], size, gram, at) for at in range(0, max(len(tokens) - size + 1, 0), STEP - gram)]
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    return tuple(np.concatenate(x) for x in zip(*found))


def _pieces(tokens: np.ndarray, size: int, gram: int, at: int):
    rolling = RollingHash(tokens)
    least = (rolling.all(gram) & ~_POSITION) | (np.arange(len(tokens) - gram + 1, dtype=np.uint64) & _POSITION)
    width, want = 1, size - gram + 1
    while width < want:  # minimum over runs of 2, 4, 8, ... and at last `want` grams
        by = min(width, want - width)
        least = np.minimum(least[:-by], least[by:])
        width += by
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[start[1:], len(least)]
    anchor = (least[start] >> np.uint64(20)).astype(np.int64)
    return start + at, end - start, anchor, rolling.runs(start, end + size - 1).view(np.int64)


def find_pieces(spark: SparkSession, docs: DataFrame, tokens, size: int, gram: int) -> DataFrame:
    """Pieces of ``docs(key, place, text)`` whose anchor occurs more than once, as a written table.

    ``tokens`` turns a text's UTF-8 bytes into an array of uint64.  ``place`` is carried along.
    """

    def cut(batches):
        for batch in batches:
            found = [(key, place, *pieces(tokens(text.encode()), size, gram)) for key, place, text in zip(batch["key"], batch["place"], batch["text"])]
            counts = [len(x[2]) for x in found]
            yield pd.DataFrame({
                "key": np.repeat([x[0] for x in found], counts), "place": np.repeat([x[1] for x in found], counts),
                **{name: np.concatenate([x[i + 2] for x in found]) for i, name in enumerate(("start", "windows", "anchor", "piece"))},
            })

    every = docs.where(F.octet_length("text") >= size).select("key", "place", "text").mapInPandas(
        cut, "key long, place long, start long, windows int, anchor long, piece long"
    )
    # the pieces are cut twice: that takes less than writing all of them, most of which occur once
    repeated = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return materialize(spark, every.join(repeated, "anchor"), "shared-pieces")


def needed_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts of ``docs`` that the pieces ``wanted(key, start, windows, anchor, piece, place)`` lie in."""
    lists = wanted.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "anchor", "piece", "place")).alias("wanted"))
    return docs.dropDuplicates(["key"]).select("key", "text").join(lists, "key").select("text", "wanted")


def window_hashes(docs: DataFrame, wanted: DataFrame, tokens, size: int) -> DataFrame:
    """``(piece, place, at, hash)`` for every window ``at`` of the pieces ``wanted``, as a written table."""

    def hashed(batches):
        for batch in batches:
            rows = []
            for text, pieces_here in zip(batch["text"], batch["wanted"]):
                rolling = RollingHash(tokens(text.encode()))
                for w in pieces_here:
                    at = np.arange(w["start"], w["start"] + w["windows"])
                    rows.append((w["piece"], w["place"], rolling.runs(at, at + size).view(np.int64)))
            yield pd.DataFrame(rows, columns=["piece", "place", "hashes"])

    found = needed_texts(docs, wanted).mapInPandas(hashed, "piece long, place long, hashes array<long>")
    return materialize(docs.sparkSession, found.select("piece", "place", F.posexplode("hashes").alias("at", "hash")), "window-hashes")


def covered(starts, size: int) -> list[tuple[int, int]]:
    """Maximal intervals covered by windows that start in any of the intervals ``starts`` (None: none)."""
    spans: list[tuple[int, int]] = []
    for a, b in sorted((int(s["start"]), int(s["end"]) + size - 1) for s in (starts if starts is not None else ())):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], b))
        else:
            spans.append((a, b))
    return spans


def marked_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the intervals ``starts`` that ``found(key, starts)`` has for it."""
    lists = found.where(F.size("starts") > 0).groupBy("key").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return docs.join(lists, "key", "left").select("doc_id", "text", "starts")
