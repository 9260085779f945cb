"""Near-duplicate embeddings: spherical-cap filters propose pairs, exact cosines decide."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import corpus_table, materialize


class CapFilters:
    """Filter directions in random product codes, and the vectors' way to them.

    A direction of a code is the sum of one of its first words and one of its second words, so ``size ** 2``
    directions need only ``2 * size`` products.  A vector passes every direction whose cap it lies in, which
    is where the product exceeds ``height``, or the nearest direction if it lies in no cap.  Caps shrink as
    the vectors grow in number, so that one holds some ``cap_rows`` vectors if they spread evenly.

    The codes are independent and favour no direction, so any pair with the cosine ``least_cosine`` has the
    same chance to share a cap of a code.  It is measured on random pairs, and there are as many codes as it
    takes to miss no more than the share ``missed`` of such pairs; closer ones are missed less.
    """

    def __init__(
        self, dimensions: int, rows: int, least_cosine: float = 0.9, missed: float = 1e-4, cap_rows: int = 400, seed: int = 7
    ):
        share = min(0.02, cap_rows / max(rows, 1))
        self.height = NormalDist().inv_cdf(1 - share) * 2**0.5
        self.size = int(np.ceil(share**-0.5))
        random = np.random.default_rng([seed, dimensions])
        code = lambda: random.standard_normal((2, self.size, dimensions))
        apart, trials, pairs = 0, 8, 250
        for _ in range(trials):
            one, other = random.standard_normal((2, pairs, dimensions))
            one /= np.linalg.norm(one, axis=1, keepdims=True)
            other -= (other * one).sum(1, keepdims=True) * one
            other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
            other = least_cosine * one + max(1 - least_cosine**2, 0) ** 0.5 * other
            (row, cap), (row2, cap2) = (self._caps(unit, words) for words in [code()] for unit in (one, other))
            apart += pairs - len(np.unique(np.intersect1d(row * self.size**2 + cap, row2 * self.size**2 + cap2) // self.size**2))
        chance = min(max(apart, 1) / (trials * pairs), 1 - 1e-9)
        self.codes = [code() for _ in range(int(np.ceil(np.log(missed) / np.log(chance))))]

    def _caps(self, unit: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``unit`` and the directions of one code that they pass.

        List decoding: only those first words are paired that reach ``height`` with the best second word.
        """
        first, second = unit @ words[0].T, unit @ words[1].T
        best = second.max(1)
        height = np.minimum(self.height, first.max(1) + best)
        row, a = np.nonzero(first + best[:, None] >= height[:, None])
        at, b = np.nonzero(first[row, a][:, None] + second[row] >= height[row][:, None])
        return row[at], a[at] * self.size + b

    def passed(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of the directions that each row of ``unit`` passes, in order."""
        found = [self._caps(unit, words) for words in self.codes]
        row = np.concatenate([r for r, _ in found])
        cap = np.concatenate([c + i * self.size**2 for i, (_, c) in enumerate(found)])
        return np.split(cap[np.lexsort((cap, row))], np.cumsum(np.bincount(row, minlength=len(unit)))[:-1])


def unit_vector(vector) -> np.ndarray | None:
    """``vector`` at length 1 in double precision; None if it has no direction or isn't finite."""
    v = np.asarray([] if vector is None else vector, np.float64)
    scale = np.abs(v).max(initial=0)
    return v / scale / np.linalg.norm(v / scale) if 0 < scale < np.inf else None


def _filtered(distinct: DataFrame, rows: int, least_cosine: float) -> DataFrame:
    """``distinct`` vectors that can be compared, each with the caps it lies in."""

    def passed(batches):
        filters = {}
        for batch in batches:
            unit = [unit_vector(v) for v in batch["embedding"]]
            size = np.array([0 if u is None else len(u) for u in unit])
            for n in np.unique(size[size > 0]).tolist():
                at = np.flatnonzero(size == n)
                filters[n] = filters.get(n) or CapFilters(n, rows, least_cosine)
                yield batch.iloc[at].assign(size=n, caps=filters[n].passed(np.array([unit[i] for i in at])))

    return distinct.select("vector", "copies", "embedding").mapInPandas(
        passed, "vector long, copies long, embedding array<double>, size int, caps array<long>"
    ).withColumn("embedding", F.col("embedding").cast(distinct.schema["embedding"].dataType))


def _links_in_block(block: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links among the vectors of one cap: how many each has, and the smallest it is connected to.

    A pair that shares several caps counts in the first of them only.  Where a large cap is split into
    parts, block (i, j) has the pairs across two parts and block (i, i) those within one.
    """
    unit = np.array([unit_vector(v) for v in block["embedding"]])
    copies, vector, part = (block[c].to_numpy() for c in ("copies", "vector", "part"))
    linked = unit @ unit.T >= least_cosine
    np.fill_diagonal(linked, False)
    if block["low"].iat[0] != block["high"].iat[0]:
        linked &= part[:, None] != part[None, :]
    some = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(some, some)]
    earlier = [c[: np.searchsorted(c, block["cap"].iat[0])] for c in block["caps"].iloc[some]]
    numbers = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]))
    member = np.zeros((len(some), len(numbers)), np.float32)
    for row, c in zip(member, earlier):
        row[np.searchsorted(numbers, c)] = 1
    linked &= member @ member.T == 0
    least, before, none = vector[some], None, np.iinfo(np.int64).max
    while len(some) and (before is None or (least != before).any()):
        before = least
        least = np.minimum(least, np.where(linked, least[None, :], none).min(1))
    return pd.DataFrame({"vector": vector[some], "links": (linked @ copies[some]).astype(np.int64), "least": least})


def linked_vectors(spark: SparkSession, vectors: DataFrame, *, least_cosine: float = 0.9, block_rows: int = 1000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors found with a cosine of at least ``least_cosine``, none below it;
    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks that vector.  One in
    10,000 pairs at ``least_cosine`` may be missed, and fewer the closer they are.  Vectors that are null, zero
    or empty or hold null or non-finite components link with nothing; nor do vectors of different length.  Equal vectors
    are compared once and counted each time.  A row without ``vec_id`` counts as a vector but gives its
    component no name.  Caps of over ``block_rows`` vectors are compared part by part.
    """
    # hashes pass over nulls, so these count as NaN: vectors with either can't be compared
    whole = F.transform("embedding", lambda x: F.coalesce(x, F.lit(float("nan"))))
    rows = vectors.select("vec_id", "embedding", F.xxhash64(whole).alias("vector"))
    distinct = materialize(spark, rows.groupBy("vector").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first")
    ), "vectors")
    placed = materialize(spark, _filtered(distinct, distinct.count(), least_cosine), "vector-caps")
    in_caps = placed.withColumn("cap", F.explode("caps"))
    parts = in_caps.groupBy("size", "cap").agg(F.ceil(F.count("*") / block_rows).alias("parts"), F.count("*").alias("rows")).where("rows > 1")
    blocks = (
        in_caps.join(parts.drop("rows"), ["size", "cap"])
        .withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("other", "parts")
    )
    found = materialize(spark, blocks.groupBy("size", "cap", "low", "high").applyInPandas(
        lambda block: _links_in_block(block, least_cosine), "vector long, links long, least long"
    ), "vector-links")
    groups = connected_components(spark, found.select(F.col("vector").alias("a"), F.col("least").alias("b")))
    known = (
        distinct.drop("embedding")
        .join(placed.select("vector", F.lit(True).alias("comparable")), "vector", "left")
        .join(found.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left")
        .join(groups.withColumnRenamed("node", "vector"), "vector", "left")
        .withColumn("component", F.coalesce("component", "vector"))
    )
    named = known.join(known.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    result = rows.select("vec_id", "vector").join(named, "vector").select(
        "vec_id",
        F.when(F.col("comparable"), F.coalesce("links", F.lit(0)) + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("comparable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings``: cosine of at least 0.9."""
    return linked_vectors(spark, corpus_table(spark, tables, "embeddings"))
