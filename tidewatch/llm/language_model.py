"""Log-probability of texts under a backoff language model, run as a weighted automaton.

Texts are dealt into blocks.  Each block sends its different n-grams, with their counts in the texts to learn
from, to buckets of the code space; the buckets add up the counts of all blocks and send back only these, in the
order asked.  So an n-gram crosses the network once for each block that has it, in a few bytes, and however
common it is, its bucket gets one count a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, fold, materialize

END = xxhash.xxh64_intdigest(b"")  # no word is empty, so this stands for the end of a text
#: Texts are counted and scored in blocks of about so many bytes.
BLOCK_BYTES = 8_000_000
#: Codes of n-grams are so many bits longer than it takes to number all tokens: one in 2^16 may be taken for another.
SPARE_BITS = 16


class WordHashes(dict):
    """Hashes of words, worked out once for each different word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def token_hashes(texts: pd.Series) -> list[np.ndarray]:
    """Hashes of each text's words (A-Z in lower case, parted by ASCII white space), between two end tokens."""
    known, out = WordHashes(), []
    for text in texts:
        words = (text or "").encode().lower().split()
        out.append(np.full(len(words) + 2, END, np.uint64))
        out[-1][1:-1] = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return out


@dataclass(frozen=True)
class Arcs:
    """The different n-grams of one length in a block, ordered by code.

    ``last`` are the positions where they end, ``arc`` says which one ends there, and ``example`` is one
    such position for each.
    """

    codes: np.ndarray
    last: np.ndarray
    arc: np.ndarray
    example: np.ndarray


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and which one each value is; in half the memory that ``np.unique`` takes."""
    order = np.argsort(values).astype(np.int32)
    ordered = values[order]
    first = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    ordered, which = ordered[first], np.empty(len(values), np.int32)
    which[order] = np.cumsum(first, dtype=np.int32) - np.int32(1)
    return ordered, which


def arcs_of(texts: list[np.ndarray], order: int, bits: int) -> Iterator[Arcs]:
    """Arcs of the texts' n-grams for each length up to ``order``; the texts' tokens are numbered in one row.

    They come one length at a time, so that a reader need not hold them all.

    A text's first end token is only a context.  Words keep their whole hash as code, longer n-grams ``bits`` of it.
    """
    tokens = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts])
    depth = np.arange(len(tokens), dtype=np.int32)
    depth -= np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    code = tokens
    for length in range(1, order + 1):
        if length > 1:
            code = np.r_[code[:1], code[:-1]]
            code = (code ^ (code >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + tokens
            code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            code ^= code >> np.uint64(32)
        last = np.flatnonzero(depth >= max(length - 1, 1)).astype(np.int32)
        short = code[last] >> np.uint64(0 if length == 1 else 64 - bits)
        codes, arc = numbered(short)
        example = np.empty(len(codes), np.int32)
        example[arc] = last
        del short
        yield Arcs(codes, last, arc, example)


def pack(values: np.ndarray) -> bytes:
    """How many bytes the largest of these whole numbers takes, then all their lowest bytes, all their next ones and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    low = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((low.shape[1], 8), np.uint8)
    values[:, : data[0]] = low.T
    return values.view("<u8").ravel()


@dataclass(frozen=True)
class Automaton:
    """States are contexts; arcs are n-grams; a failure arc leads to the context without its first word.

    ``fresh`` has, for each length of n-gram, the share of its occurrences that are the only one: how often a new
    n-gram is to be expected.  A context seen ``n`` times gives its failure arc that share and, of the rest, one
    part in ``n + 1``.  Words never seen share one class.  All chances after a context add up to 1.
    """

    tokens: int
    words: int
    fresh: tuple[float, ...]

    def weights(self, arcs: list[Arcs], counts: list[np.ndarray]) -> np.ndarray:
        """Chance of every token but the texts' first ones, by position; 1 at these.

        The weight of an arc is worked out once: its share of the state it leaves, plus the weight of that state's
        failure arc times that of the arc for the same token after the shorter context.  Where the corpus lacks an
        n-gram, only the failure arc is left.  A walk along a text then takes one arc a token, the longest there.
        """
        seen = counts[0] > 0
        weight = np.where(seen, (1 - self.fresh[0]) * counts[0] / max(self.tokens, 1), self.fresh[0])
        size = arcs[0].last[-1] + 1
        chance, state = np.ones(size), np.zeros(size, np.int64)
        chance[arcs[0].last] = weight[arcs[0].arc]
        for length in range(1, len(arcs)):
            shorter, longer = arcs[length - 1], arcs[length]
            state[shorter.last] = counts[length - 1][shorter.arc]
            if length == 1:  # a text's first token is the end of another one, and as frequent
                state[np.setdiff1d(longer.last - 1, shorter.last)] = state[-1]
            n = state[longer.example - 1]
            fail = self.fresh[length] + (1 - self.fresh[length]) / (n + 1)
            weight = (1 - fail) * counts[length] / np.maximum(n, 1) + fail * chance[longer.example]
            chance[longer.last] = weight[longer.arc]
        return chance


def text_log_probabilities(spark: SparkSession, docs: DataFrame, learn: Column, *, order: int = 3) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model has all n-grams of up to ``order`` words of the rows where ``learn`` holds.  ``score`` is the log10
    probability that it gives the text and its end; ``base_score`` is that of the smoothed word counts alone.
    Null and empty texts are one end token.  To score other texts than those to learn from, pass both in one table.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()[0]
    blocks = total // BLOCK_BYTES + 1
    buckets = blocks + 8  # so a bucket adds up no more n-grams at once than a block has
    bits = min(64, total.bit_length() + SPARE_BITS)
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")
    dealt = docs.select(block, "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))

    def asked(texts: pd.DataFrame) -> pd.DataFrame:
        hashes, rows = token_hashes(texts["text"]), []
        learnt = np.repeat(texts["learn"].to_numpy(bool), [len(h) for h in hashes])
        for length, arcs in enumerate(arcs_of(hashes, order, bits), 1):
            n = np.bincount(arcs.arc, learnt[arcs.last], len(arcs.codes))
            width = 64 if length == 1 else bits
            starts = np.array([(i << width) // buckets for i in range(buckets)], np.uint64)
            cut = np.searchsorted(arcs.codes, starts[1:])
            for bucket, (codes, counts) in enumerate(zip(np.split(arcs.codes, cut), np.split(n, cut))):
                if len(codes):  # the first step leads from the start of the bucket
                    rows.append((texts["block"].iat[0], length, bucket, pack(np.diff(codes, prepend=starts[bucket])), pack(counts)))
        return pd.DataFrame(rows, columns=["block", "length", "bucket", "steps", "counts"])

    def added(asked: pd.DataFrame) -> pd.DataFrame:
        steps = [np.cumsum(unpack(s), dtype=np.uint64) for s in asked["steps"]]
        ends = np.cumsum([len(s) for s in steps])[:-1]
        steps = np.concatenate(steps)
        codes, at = numbered(steps)
        n, parts = np.zeros(len(codes), np.int64), np.split(at, ends)
        del steps, codes
        for part, counts in zip(parts, asked["counts"]):  # a block asks for an n-gram once
            n[part] += unpack(counts).astype(np.int64)
        out = asked[["block", "length", "bucket"]].assign(counts=[pack(n[part]) for part in parts], total=0, known=0, once=0)
        out.loc[out.index[0], ["total", "known", "once"]] = n.sum(), (n > 0).sum(), (n == 1).sum()
        return out

    requests = dealt.groupBy("block").applyInPandas(asked, "block long, length int, bucket int, steps binary, counts binary")
    answers = requests.groupBy("length", "bucket").applyInPandas(
        added, "block long, length int, bucket int, counts binary, total long, known long, once long"
    )
    answers = materialize(spark, answers, "ngram-counts")
    sums = {r["length"]: r for r in answers.groupBy("length").agg(*(F.sum(c).alias(c) for c in ("total", "known", "once"))).collect()}
    fresh = tuple((sums[i].once + 0.5) / (sums[i].total + 1) if i in sums and sums[i].total else 1.0 for i in range(1, order + 1))
    model = Automaton(sums[1].total if sums else 0, sums[1].known if sums else 0, fresh)

    def scored(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        hashes = token_hashes(texts["text"])
        arcs, answers = list(arcs_of(hashes, order, bits)), answers.sort_values(["length", "bucket"])
        counts = [
            np.concatenate([np.zeros(0, np.int64), *(unpack(c).astype(np.int64) for c in answers["counts"][answers["length"] == i])])
            for i in range(1, order + 1)
        ]
        n = np.zeros(arcs[0].last[-1] + 1, np.int64)
        n[arcs[0].last] = counts[0][arcs[0].arc]
        base = np.log10((n + 0.5) / (model.tokens + 0.5 * (model.words + 1)))
        score = np.log10(model.weights(arcs, counts))
        rows, start = [], 0
        for doc_id, tokens in zip(texts["doc_id"], hashes):
            own = slice(start + 1, start := start + len(tokens))
            rows.append((doc_id, len(tokens) - 1, int((n[own] > 0).sum()), model.tokens, float(base[own].sum()), float(score[own].sum())))
        return pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return dealt.select("block", "doc_id", "text").groupBy("block").cogroup(answers.select("block", "length", "bucket", "counts").groupBy("block")).applyInPandas(
        scored, f"doc_id {ids}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out of the counts."""
    docs = corpus_table(spark, tables, "documents")
    scores = text_log_probabilities(spark, docs, fold("doc_id") != 1)
    return scores.select("doc_id", (fold("doc_id") == 1).alias("held_out"), *scores.columns[1:])
