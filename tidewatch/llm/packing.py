"""Pack tokenized documents into training sequences of one length with best-fit decreasing."""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, materialize

END_ID = 1
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary's byte-pair merges split a text first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as SPLIT has it.  Its expressions fail on very long runs, so these are cut out first.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{50000,}")

_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE of ``folder``/byte_bpe_50k, loaded once a process."""
    if folder not in _encodings:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[folder] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encodings[folder]


def token_ids(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Token ids of ``text``.

    A run of white space is one piece for the merges, but for its last character if a word follows.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode(text[done : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def cut_into_pieces(docs: DataFrame, folder: str, window: int, keep_ids: bool) -> DataFrame:
    """Token pieces of ``docs(doc_id, text)``: full windows, then what is left of the document."""

    def cut(batches):
        vocabulary = encoding(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*token_ids(text or "", vocabulary), END_ID], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), piece.astype("<u2").tobytes() if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {ids}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    )


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        at = capacity + self.size
        while at:
            self.count[at] += 1
            at >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least ``length``."""
        at = length + self.size
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at + (not self.count[2 * at])
        capacity = at - self.size
        while at:
            self.count[at] -= 1
            at >>= 1
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece: longest first, each into the tightest window that fits."""
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, windows = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take_tightest(length)
        if not found:
            found, windows = (window, windows), windows + 1
        capacity, number[i] = found
        offset[i] = window - capacity
        if capacity > length:
            open_windows.add(capacity - length, found[1])
    return number, offset


def pack(spark: SparkSession, docs: DataFrame, *, tokenizers: str | None = None, window: int = 2048, group_pieces: int = 20_000, keep_ids: bool = True) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in a sequence of at most ``window`` tokens.

    A document is its tokens and an end token, cut into full windows and a rest.  Returns one row for each
    piece: ``doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset``; ``ids`` holds the
    tokens as little-endian 16-bit numbers if ``keep_ids``.  Rests are packed in groups of about
    ``group_pieces``, so that a task's work is bounded and only a group's last windows stay loose.

    A null or empty text is one end token.  Repeated rows are packed each time; a null ``doc_id`` is kept.
    ``tokenizers`` is the folder with the vocabulary, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = materialize(spark, cut_into_pieces(docs, folder, window, keep_ids), "token-pieces")
    groups = pieces.where(F.col("length") < window).count() // group_pieces + 1
    full = pieces.where(F.col("length") == window).select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    grouped = pieces.where(F.col("length") < window).withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        number, offset = best_fit_decreasing(group["length"].to_numpy(), window)
        return group.drop(columns="pack").assign(sequence_id=2 * (group["pack"].to_numpy() * 2**32 + number), offset=offset)

    return full.union(grouped.groupBy("pack").applyInPandas(packed, full.schema))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of ``documents`` lies in sequences of 2048 tokens."""
    return pack(spark, corpus_table(spark, tables, "documents"), keep_ids=False).drop("ids")
