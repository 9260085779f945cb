"""Near-duplicate documents by SimHash fingerprints, searched with pigeonring filtering."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import corpus_table, materialize

BITS = 64
HASH_SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is set where over half the shingle hashes have it; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Repeated shingles count
    each time; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    first, last = (end - length)[:n], end[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(first[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row of ``docs(doc_id, text)``."""

    def hashed(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {ids}, fingerprint long")


def fingerprint_links(spark: SparkSession, distinct: DataFrame, max_bits: int = 2, crowded: int = 256) -> DataFrame:
    """Links ``(a, b)`` that connect all ``distinct(fingerprint)`` within ``max_bits`` differing bits.

    A fingerprint is a ring of ``max_bits + 1`` segments.  If two differ in no more than ``max_bits``
    bits, then from some segment on, every chain of 1, 2, 3, ... segments stays within its share of the
    budget.  The first link of that chain is an equal segment, which is the join key; the longer chains
    drop most pairs before the full comparison.

    Where over ``crowded`` fingerprints share a segment, pairs would grow with the square of their number.
    There, fingerprints meet at the points halfway between them instead: two are within ``max_bits``
    exactly if some point is near both.  Each is linked to one other at that point, which leaves the
    connected components as they are.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    ring = F.array(*[F.struct(F.lit(i).alias("segment"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", F.inline(ring))
    sizes = keyed.groupBy("segment", "bits").agg(F.count("*").alias("size")).where("size > 1")
    keyed = materialize(spark, keyed.join(sizes, ["segment", "bits"]), "fingerprint-segments")

    few = keyed.where(F.col("size") <= crowded)
    pairs = few.select("segment", "bits", F.col("fingerprint").alias("a")).join(
        few.select("segment", "bits", F.col("fingerprint").alias("b")), ["segment", "bits"]
    ).where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for first in range(len(masks)):
        fits, chain = F.col("segment") == first, 0
        for k in range(len(masks)):
            chain |= masks[(first + k) % len(masks)]
            fits &= F.bit_count(differing.bitwiseAND(_signed(chain))) <= (k + 1) * max_bits // len(masks)
        within |= fits
    links = pairs.where(within).select("a", "b")

    many = keyed.where(F.col("size") > crowded)
    near = [_meeting_points(many, masks, radius, name) for radius, name in ((max_bits // 2, "a"), (max_bits - max_bits // 2, "b"))]
    met = near[0].groupBy("point").agg(F.min("a").alias("least_a")).join(near[1].groupBy("point").agg(F.min("b").alias("least_b")), "point")
    halfway = [near[i].join(met, "point").select(x, y) for i, (x, y) in enumerate((("a", "least_b"), ("b", "least_a")))]
    return links.union(halfway[0]).union(halfway[1]).where("a != b").distinct()


def _meeting_points(many: DataFrame, masks: list[int], radius: int, name: str) -> DataFrame:
    """All points within ``radius`` bits of each fingerprint that keep its crowded segment."""
    flips = F.lit(None).cast("array<long>")
    for i, mask in enumerate(masks):
        free = [1 << b for b in range(BITS) if not mask >> b & 1]
        own = [sum(c) for r in range(radius + 1) for c in combinations(free, r)]
        flips = F.when(F.col("segment") == i, F.array(*[_signed(x) for x in own])).otherwise(flips)
    return many.select(F.col("fingerprint").alias(name), F.explode(flips).alias("flip")).select(
        name, F.col(name).bitwiseXOR(F.col("flip")).alias("point")
    ).distinct()


def _signed(x: int):
    return F.lit(x - (1 << 64) if x >> 63 else x).cast("long")


def near_duplicates(spark: SparkSession, docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``: groups of near-duplicate documents.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  Null and wordless texts have fingerprint 0 and are linked like
    any other.  Repeated rows stay repeated.  A null ``doc_id`` names no component, but its row gets one
    if another row of the component has an id.  No rows give no rows.
    """
    found = materialize(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(spark, found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    groups = connected_components(spark, fingerprint_links(spark, distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return found.join(named.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` that stay when each group of near duplicates keeps its document of smallest id.

    Rows without an id stay.  Of rows that repeat one id, all stay.
    """
    gone = near_duplicates(spark, docs, **options).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most two differing bits."""
    docs = corpus_table(spark, tables, "documents")
    return near_duplicates(spark, docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
