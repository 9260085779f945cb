"""How far the vocabularies of a corpus's sources lie apart, and which terms set a source off."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import corpus_table, materialize

#: Runs of letters; everything beyond ASCII counts as a letter.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Shares are whole multiples of one in a thousand million, so that every sum is exact.
UNIT = 1_000_000_000
#: A task takes so many terms of so many sources (against as many others) at once.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 512
COUNTED_TERMS = 200_000
FRONTIER = 1 << 18


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in a group, at least 1; 1 where there are no terms."""
    wide = lambda c: c.cast("decimal(20,0)")
    return 1 + F.coalesce(F.call_function("div", wide(count + 2) * UNIT, F.nullif(wide(total + 2 * terms), F.lit(0))), F.lit(0))


def distance(p, q):
    """What one term adds to the distance of two groups, for shares given as numpy arrays."""
    return (p - q) * (p - q) // (p + q)


class CountTree:
    """A matrix of groups by terms as a quadtree: each level tells which of its quadrants hold a count.

    ``levels[0]`` has single cells, and each further level joins two rows and two columns of the one before.
    """

    def __init__(self, shares: np.ndarray, zero: np.ndarray):
        self.shares, self.zero = np.where(shares > 0, shares, zero[:, None]), zero
        self.levels = [shares > 0]
        while self.levels[-1].size > 1:
            full = self.levels[-1]
            full = np.pad(full, [(0, n % 2) for n in full.shape])
            self.levels.append(full[::2, ::2] | full[1::2, ::2] | full[::2, 1::2] | full[1::2, 1::2])


def pair_distances(one: CountTree, other: CountTree) -> np.ndarray:
    """Distance of each group of ``one`` from each of ``other`` over the terms of both, an array of (one, other).

    Both trees are walked down together.  Where two quadrants hold no count, every term in them adds the same
    for a pair of groups, so only their number is noted; cells are compared where either has a count.
    """
    terms, top = one.shares.shape[1], max(len(one.levels), len(other.levels)) - 1
    height = lambda tree, level: tree.levels[min(level, len(tree.levels) - 1)]
    unused = [np.zeros((height(one, k).shape[0], height(other, k).shape[0]), np.int64) for k in range(top + 1)]
    total = np.zeros((len(one.zero), len(other.zero)), np.int64)
    start = np.zeros(1, np.int64)
    waiting = [(top, start, start, start)] if terms and total.size else []
    while waiting:
        level, i, j, c = waiting.pop()
        held = height(one, level)[i, c] | height(other, level)[j, c]
        width = np.minimum((c + 1) << level, terms) - (c << level)
        np.add.at(unused[level], (i[~held], j[~held]), width[~held])
        i, j, c = i[held], j[held], c[held]
        if level == 0:
            np.add.at(total, (i, j), distance(one.shares[i, c], other.shares[j, c]))
            continue
        half = np.arange(8)
        i, j, c = ((2 * x[:, None] + (half >> k & 1)).ravel() for k, x in enumerate((i, j, c)))
        inside = (i < height(one, level - 1).shape[0]) & (j < height(other, level - 1).shape[0]) & (c < height(one, level - 1).shape[1])
        i, j, c = i[inside], j[inside], c[inside]
        waiting += [(level - 1, *(x[at : at + FRONTIER] for x in (i, j, c))) for at in range(0, len(i), FRONTIER)]
    for level in range(top, 0, -1):
        rows, columns = unused[level - 1].shape
        unused[level - 1] += unused[level].repeat(2, 0)[:rows].repeat(2, 1)[:, :columns]
    return total + unused[0] * distance(one.zero[:, None], other.zero[None, :])


def _term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``, and for each group a row without a term."""

    def rows(counts, found):
        for (lang, source), total in counts.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": [None], "n": 0, "docs": 0})
            if total:
                n = list(total.values())
                yield pd.DataFrame({"lang": lang, "source": source, "term": list(total), "n": n, "docs": [found[lang, source][t] for t in total]})

    def count(batches):
        counts, found = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = TERM.findall(text.encode().lower().decode())
                counts[lang, source].update(terms)
                found[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from rows(counts, found)
                counts.clear(), found.clear()
        yield from rows(counts, found)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInPandas(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _pairs(groups: DataFrame, words: DataFrame, cells: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: distance of each source from each other one of its language.

    Terms and sources are dealt into blocks, and a task compares two blocks of sources over one block of terms,
    those that only other sources use included.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.greatest(F.max("terms"), F.lit(1)) / BLOCK_TERMS).alias("blocks"), F.ceil(F.count("*") / BLOCK_SOURCES).alias("parts")
    )
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    widths = words.join(sizes, "lang").groupBy("lang", block).agg(F.count("*").alias("width"))
    no_term, none = F.lit(None).cast("string").alias("term"), F.lit(0).cast("long")
    absent = groups.join(sizes, "lang").select("lang", "source", "zero", "parts", numbers("blocks").alias("block")).join(widths, ["lang", "block"], "left")
    absent = absent.select("lang", "source", "zero", F.coalesce("width", none).alias("width"), no_term, none.alias("p"), "parts", "block")
    present = cells.join(sizes, "lang").select("lang", "source", none.alias("zero"), none.alias("width"), "term", "p", "parts", block)
    blocks = (
        absent.union(present)
        .withColumns({"part": F.pmod(F.xxhash64("source"), "parts"), "other": numbers("parts")})
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        head, cells = rows[rows["term"].isna()], rows[rows["term"].notna()]
        column, _ = pd.factorize(cells["term"])
        sides, trees = [], []
        for part in (rows["low"].iat[0], rows["high"].iat[0]):
            side = head[head["part"] == part].sort_values("source")
            mine = (cells["part"] == part).to_numpy()
            shares = np.zeros((len(side), head["width"].iat[0]), np.int64)
            shares[pd.Index(side["source"]).get_indexer(cells["source"][mine]), column[mine]] = cells["p"][mine]
            sides.append(side["source"].to_numpy())
            trees.append(CountTree(shares, side["zero"].to_numpy(np.int64)))
        value = pair_distances(*trees)
        i, j = np.nonzero(sides[0][:, None] != sides[1][None, :])
        return pd.DataFrame({"lang": rows["lang"].iat[0], "source": sides[0][i], "item": sides[1][j], "value": value[i, j], "both": bool(rows["low"].iat[0] != rows["high"].iat[0])})

    found = blocks.groupBy("lang", "block", "low", "high").applyInPandas(compared, "lang string, source string, item string, value long, both boolean")
    mirrored = F.when(F.col("both"), F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).otherwise(F.array(F.struct("source", "item")))
    return found.select("lang", "value", F.inline(mirrored)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, docs: DataFrame, *, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for each source of each language in ``docs(lang, source, text)``.

    Part ``pair`` has the distance to every other source of the language, farthest first, and part ``term``
    the ``top_terms`` terms that the source uses more than its language does.  A language's terms are those in
    at least ``least_docs`` of its documents.  Distances compare smoothed shares, term by term.

    Null texts, languages and sources count as empty ones.  A source without terms is compared all the same;
    in a language without terms all distances are 0.  Repeated rows count each time; an empty table gives no
    rows.  Other columns are ignored.
    """
    counts = materialize(spark, _term_counts(docs), "term-counts")
    words = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    words = materialize(spark, words.where(F.col("docs") >= least_docs).drop("docs"), "language-terms")
    kept = materialize(spark, counts.drop("docs").join(words, ["lang", "term"]), "kept-terms")
    langs = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        counts.where("term is null").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("zero", share(F.lit(0), F.col("total"), F.col("terms")))
    )
    groups = materialize(spark, groups, "source-groups")
    cells = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(groups, words, cells).withColumn("rank", F.row_number().over(ranked))
    marks = cells.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).union(marks.select(*columns("term")))


def divergence_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of ``documents`` by language, and the terms that mark each source."""
    return source_divergence(spark, corpus_table(spark, tables, "documents"))
