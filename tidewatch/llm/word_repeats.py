"""Remove long word passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .passages import SPANS, covered, find_pieces, marked_spans, window_hashes
from .storage import corpus_table, materialize, text_key

def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each run of anything but ASCII white space."""
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def without_repeated_words(spark: SparkSession, docs: DataFrame, *, window: int = 50, gram: int = 10) -> DataFrame:
    """``(doc_id, n_words, n_removed, spans, kept)`` for every row of ``docs(doc_id, text)``.

    A word goes if some ``window`` consecutive words around it also start in a document with a smaller
    ``doc_id``; windows are judged on the input.  ``spans`` are the maximal removed intervals of word
    numbers, ``kept`` is the remaining words joined by one space.

    Every window gets a Rabin-Karp hash.  Windows are first grouped into pieces by their anchors (see
    ``passages``); only pieces that share an anchor with a different piece have their windows counted
    one by one.  Null and short texts lose nothing.  A row without ``doc_id`` counts as the last document.
    Of rows that repeat an id, none removes words from the other.
    """
    docs = docs.select("doc_id", "text", text_key("doc_id", "text").alias("key"), F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("place"))
    shared = find_pieces(spark, docs, word_hashes, window, gram)
    variants = shared.groupBy("anchor", "piece").agg(F.min(F.struct("place", "key", "start", "windows")).alias("first")).select("anchor", "piece", "first.*")
    variants = materialize(spark, variants.join(variants.groupBy("anchor").agg((F.count("*") > 1).alias("mixed")), "anchor"), "word-pieces")

    windows = window_hashes(docs, variants.where("mixed"), word_hashes, window)
    earliest = windows.groupBy("hash").agg(F.min("place").alias("earliest"), F.count("*").alias("pieces")).where("pieces > 1")
    earlier = windows.join(earliest, "hash").where("earliest < place").groupBy("piece").agg(
        F.array_sort(F.collect_list(F.struct("at", "earliest"))).alias("earlier")
    )
    known = variants.select("anchor", "piece", F.col("place").alias("least")).join(earlier, "piece", "left")
    own = shared.join(known, ["anchor", "piece"])
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("windows")).alias("end")))
    single = F.transform(
        F.filter("earlier", lambda x: x["earliest"] < F.col("place")),
        lambda x: F.struct((F.col("start") + x["at"]).alias("start"), (F.col("start") + x["at"] + 1).alias("end")),
    )
    found = own.select("key", F.when(F.col("least") < F.col("place"), whole.cast(SPANS)).otherwise(single.cast(SPANS)).alias("starts"))
    marked = marked_spans(docs, found)

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(batch["doc_id"], batch["text"], batch["starts"]):
                words = (text or "").encode().split()
                spans = covered(starts, window)
                kept = np.ones(len(words), bool)
                for a, b in spans:
                    kept[a:b] = False
                left = b" ".join([words[i] for i in np.flatnonzero(kept)] if spans else words)
                rows.append((doc_id, len(words), len(words) - int(kept.sum()), [{"start": a, "end": b} for a, b in spans], left.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "spans", "kept"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInPandas(cut, f"doc_id {ids}, n_words long, n_removed long, spans {SPANS}, kept string")


def documents_without_repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of ``documents`` without passages of 50 words that an earlier document has."""
    left = without_repeated_words(spark, corpus_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
