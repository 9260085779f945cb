"""Compress embeddings to short codes: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, materialize

#: Components become whole multiples of 1/1024, so that every distance and mean is exact.
SCALE = 1024
#: Scaled components stay below this, so that squared distances of up to 8,192 dimensions fit 64 bits.
LARGEST = 2**24


def squared(rows: np.ndarray) -> np.ndarray:
    """Squared length of each row."""
    return np.einsum("ij,ij->i", rows, rows)


class Codebook:
    """Entries for one part of the vectors, and for each entry the list of all entries by distance from it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = np.array([squared(entries - e) for e in entries])
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.reach = np.append(np.take_along_axis(apart, self.lists, 1), 0)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each of ``parts``; ties go to the lower number.

        Each part walks down the list of the best entry it knows and moves to the list of any better entry it
        meets.  An entry farther from the best one than twice the part's distance can't be as near to the
        part, so the walk stops there.  All parts take their steps together.
        """
        size = len(self.entries)
        best, step, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64), squared(parts - self.entries[0])
        visited = np.zeros((len(parts), size), bool)
        visited[:, 0] = True
        row, out = np.arange(len(parts)), (best.copy(), distance.copy())
        while len(row):
            at = best * size + step
            entry = self.lists.take(at)
            new = np.flatnonzero(~visited.ravel().take(row * size + entry))
            candidate = entry[new]
            visited.ravel()[row[new] * size + candidate] = True
            found = squared(parts[new] - self.entries[candidate])
            better = (found < distance[new]) | ((found == distance[new]) & (candidate < best[new]))
            moved = new[better]
            step += 1
            best[moved], distance[moved], step[moved] = candidate[better], found[better], 0
            done = (step == size) | (self.reach.take(at + 1) > 4 * distance) & (step > 0)
            if done.any():
                out[0][row[done]], out[1][row[done]] = best[done], distance[done]
                row, best, step, distance, parts = (x[~done] for x in (row, best, step, distance, parts))
        return out


def _scaled(vectors: pd.Series, parts: int) -> np.ndarray:
    """Vectors of one length as integers, cut into ``parts``: an array of (vector, part, position)."""
    whole = np.floor(np.array(vectors.tolist(), np.float64) * SCALE).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return whole.reshape(len(whole), parts, -1)


def _part_sums(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """``(part, entry, position, total, n)``: sums of the vectors' parts by their nearest entry."""

    def summed(batches):
        entries, width = books[0].entries.shape
        total, n = np.zeros((len(books), entries, width), np.int64), np.zeros((len(books), entries), np.int64)
        for batch in batches:
            scaled = _scaled(batch["embedding"], len(books))
            for part, book in enumerate(books):
                entry, _ = book.nearest(scaled[:, part])
                np.add.at(total[part], entry, scaled[:, part])
                n[part] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(n)
        yield pd.DataFrame({"part": part, "entry": entry, "n": n[part, entry], "totals": pd.Series(list(total[part, entry]), dtype=object)})

    sums = vectors.select("embedding").mapInPandas(summed, "part int, entry int, n long, totals array<long>")
    return (
        sums.select("part", "entry", "n", F.posexplode("totals").alias("position", "total"))
        .groupBy("part", "entry", "position")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Rows of ``vectors(vec_id, embedding)`` with ``code`` and ``error``, and the codebooks behind the codes.

    The codebooks, an array of (part, entry, position), start as the parts of the vectors with the ``entries``
    smallest ids and then move ``rounds`` times to the mean of the parts nearest to them; entries that are
    nearest to none stay.  ``code`` has two hexadecimal digits for each part (so at most 256 entries), and
    ``error`` is the squared distance from the vector to its entries, in units of 1/1024.

    Rows whose vector is null or has null or non-finite components are dropped.  Vectors of another length
    than most, empty ones and those with components of 16,384 or more can't be coded; they stay, with a null
    code and error.  Lengths that ``parts`` don't divide are filled up with zeros.  Of rows that repeat a
    ``vec_id``, one can be in the first codebooks.  Other columns are kept, except ``code`` and ``error``.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x))"
    kept = vectors.where(finite).drop("code", "error")
    fits = F.forall("embedding", lambda x: F.abs(x) < LARGEST // SCALE) & (F.size("embedding") > 0)
    length = kept.where(fits).groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return kept.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}), np.zeros((parts, 0, 0), np.int64)
    fits &= F.size("embedding") == length["length"]
    coded = kept.where(fits)
    first = coded.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").limit(entries).toPandas()
    codebooks = _scaled(first["embedding"], parts).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = codebooks.copy()
        for row in _part_sums(coded, [Codebook(c) for c in codebooks]).collect():
            codebooks[row["part"], row["entry"], row["position"]] = row["total"] // row["n"]
    books = [Codebook(c) for c in codebooks]
    rest = kept.where(~F.coalesce(fits, F.lit(False))).withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})

    def code(batches):
        for batch in batches:
            scaled = _scaled(batch["embedding"], parts)
            found = [book.nearest(scaled[:, part]) for part, book in enumerate(books)]
            numbers = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield batch.assign(code=[n.tobytes().hex() for n in numbers], error=sum(distance for _, distance in found))

    return coded.mapInPandas(code, rest.schema).union(rest), codebooks


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of ``embeddings`` with four parts, their errors alone and by label, and a digest of the codebooks."""
    table = corpus_table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    codes, codebooks = compress_vectors(spark, table)
    codes = materialize(spark, codes.drop("embedding"), "vector-codes")
    labels = materialize(spark, codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
