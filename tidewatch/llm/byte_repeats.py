"""Remove every long byte string that the corpus has more than once, found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .passages import SPANS, covered, find_pieces, marked_spans, needed_texts, window_hashes
from .storage import corpus_table, materialize, text_key
from .suffixes import common_prefixes, suffix_array

APART = b"\xff"  # never part of UTF-8


def byte_values(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)


def repeated_starts(parts: list[bytes], size: int) -> list[np.ndarray]:
    """For each of ``parts``, where strings of ``size`` bytes start that also start elsewhere in them."""
    text = np.frombuffer(APART.join([*parts, b""]), np.uint8)
    order = suffix_array(text)
    shared = common_prefixes(text, order) >= size
    repeated = shared.copy()
    repeated[order[:-1][shared[order[1:]]]] = True
    ends = np.cumsum([len(p) + 1 for p in parts])
    return [np.flatnonzero(repeated[end - len(p) - 1 : max(end - size, 0)]) if len(p) >= size else np.zeros(0, np.int64) for p, end in zip(parts, ends)]


def without_repeated_bytes(
    spark: SparkSession, docs: DataFrame, *, size: int = 200, gram: int = 40, shard_bytes: int = 500_000, crowded: int = 10_000
) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs(doc_id, text)``, texts taken as UTF-8.

    A byte goes if a string of ``size`` bytes around it also starts anywhere else, in the same document or
    another; strings never cross documents and are judged on the input.  ``spans`` are the maximal removed
    runs, ``kept`` the remaining bytes (which may no longer be valid UTF-8).

    Strings are grouped into pieces by their anchors (see ``passages``).  Equal pieces repeat as a whole.
    Different pieces around one anchor lie in one shard, whose suffix array and common prefixes show the
    strings that repeat.  Anchors with over ``crowded`` different pieces would make a shard too large;
    their strings are counted by hash instead.  Null and short texts lose nothing; equal rows are copies.
    """
    docs = docs.select("doc_id", "text", text_key("doc_id", "text").alias("key"), F.lit(0).cast("long").alias("place"))
    shared = find_pieces(spark, docs, byte_values, size, gram)
    variants = shared.groupBy("anchor", "piece").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "windows", "place")).alias("first")
    ).select("anchor", "piece", "copies", "first.*")
    variants = materialize(spark, variants.join(variants.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor"), "byte-pieces")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                text = text.encode()
                rows += [(w["anchor"], w["piece"], text[w["start"] : w["start"] + w["windows"] + size - 1]) for w in wanted]
            yield pd.DataFrame(rows, columns=["anchor", "piece", "bytes"])

    def compared(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"piece": shard["piece"], "at": repeated_starts(shard["bytes"].tolist(), size)})

    sharded = variants.where(F.col("kinds").between(2, crowded))
    total = sharded.agg(F.sum(F.col("windows") + size)).first()[0] or 0
    strings = needed_texts(docs, sharded).mapInPandas(cut, "anchor long, piece long, bytes binary")
    found = strings.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(total // shard_bytes + 1)).alias("shard")).applyInPandas(
        compared, "piece long, at array<long>"
    )
    windows = window_hashes(docs, variants.where(F.col("kinds") > crowded), byte_values, size)
    repeated = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    counted = windows.join(repeated, "hash").groupBy("piece").agg(F.collect_list(F.col("at").cast("long")).alias("at"))

    known = variants.select("anchor", "piece", "copies").join(found.union(counted), "piece", "left")
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("windows")).alias("end")))
    single = F.transform("at", lambda x: F.struct((F.col("start") + x).alias("start"), (F.col("start") + x + 1).alias("end")))
    starts = F.when(F.col("copies") > 1, whole.cast(SPANS)).otherwise(single.cast(SPANS)).alias("starts")
    marked = marked_spans(docs, shared.join(known, ["anchor", "piece"]).select("key", starts))

    def kept(batches):
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                text = (text or "").encode()
                spans = covered(starts, size)
                edges = [0, *(x for s in spans for x in s), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in spans], left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInPandas(kept, f"doc_id {ids}, n_bytes long, spans {SPANS}, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of ``documents`` without strings of 200 bytes that occur more than once."""
    left = without_repeated_bytes(spark, corpus_table(spark, tables, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
