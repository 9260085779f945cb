"""Find documents that hold benchmark questions, also with other numbers, names and units in them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import corpus_table, materialize, text_key

#: Measures that may follow a number.
UNITS = (
    "km m cm mm ft in mi mile miles meter meters metre metres kg g mg lb lbs oz gram grams kilogram kilograms pound pounds "
    "l ml liter liters litre litres s min h second seconds minute minutes hour hours day days week weeks month months "
    "year years usd eur dollar dollars euro euros cent cents percent degree degrees mph"
).split()
WORD_BREAK = r"[^\p{L}\p{N}]+"
NUMBER, NAME, UNIT = "0", "1", "2"  # the only digits left in a template
#: A benchmark of at most so many windows (about 100 MB) is sent to every executor; a larger one is shuffled.
BROADCAST_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def template(text: Column) -> Column:
    """Words of ``text`` in lower case, with numbers, names and units as typed placeholders.

    A name is a capitalised word inside a sentence; a unit is a measure right after a number.  Every word
    stays one word, so template and ``words`` have equal positions.
    """
    text = F.regexp_replace(F.regexp_replace(text, r"[\s\p{Z}]+", " "), r"\p{N}+", NUMBER)
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;:] \p{Lu})\p{L}*", NAME)
    text = F.regexp_replace(text, rf"{NUMBER}( ?)(?i:{'|'.join(UNITS)})(?!\p{{L}})", rf"{NUMBER}$1{UNIT}")
    return words(F.lower(text))


def _windows(table: DataFrame, size: int, *columns: str) -> DataFrame:
    """``columns`` of ``table`` with the position and hash of each window of ``size`` words.

    Every window has a row for its words in lower case, so that copies match however they are written, and
    one for its template (``filled``) if that has placeholders.  A row's columns are repeated for each window, so texts had better not be among them.
    """
    table = table.withColumns({"template": template(F.col("text")), "plain": words(F.lower("text"))})
    starts = F.when(F.size("template") >= size, F.sequence(F.lit(1), F.size("template") - size + 1))
    row = lambda i, filled, code: F.struct((i - 1).alias("at"), code.alias("hash"), F.lit(filled).alias("filled"))
    slots = F.array(*map(F.lit, (NUMBER, NAME, UNIT)))
    plain = F.transform(starts, lambda i: row(i, False, F.xxhash64(F.slice("plain", i, size))))
    filled = F.transform(
        F.filter(starts, lambda i: F.arrays_overlap(F.slice("template", i, size), slots)),
        lambda i: row(i, True, F.xxhash64(F.slice("template", i, size), F.lit("template"))),
    )
    return table.select(*columns, F.inline(F.concat(plain, filled)))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *, size: int = 8, coverage: float = 0.5) -> DataFrame:
    """``(key, doc_id, item_id, coverage, exact)`` for each document that holds a benchmark item.

    Windows of ``size`` words of ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` are joined by hash,
    both as templates and by their words regardless of case and spacing; a shorter item is one window.  Along
    one alignment of document and item, every value of the item must stand for one value of the document;
    alignments where it stands for several are dropped.  An item is leaked if at least the share ``coverage``
    of its windows is left.  ``exact`` tells whether all numbers, names and units are the item's own.

    Templates that are mostly placeholders say nothing and are left out; the words themselves still count.
    Null texts and texts without words match nothing.  ``key`` tells apart rows that repeat an id.
    """
    is_slot = lambda x: x.isin(NUMBER, NAME, UNIT)
    # an item's first word may be a name or just start a sentence, and either may stand inside a document's sentence
    inside = F.explode(F.array(F.col("text"), F.concat(F.lit(", "), "text"))).alias("text")
    width = F.least(F.size(words(F.lower("text"))), F.lit(size))
    benchmark = benchmark.select("item_id", inside).distinct().withColumn("width", width).where("width > 0")
    widths = [row["width"] for row in benchmark.select("width").distinct().collect()]
    of_width = lambda table, n, *columns: _windows(table, n, *columns).withColumn("width", F.lit(n))
    items = [of_width(benchmark.where(F.col("width") == n).drop("width"), n, "item_id", "text", "template") for n in widths or [size]]
    items = reduce(DataFrame.union, items).select(
        "item_id", "hash", "filled", F.col("at").alias("item_at"), F.slice("template", F.col("at") + 1, F.col("width")).alias("pattern"),
        F.slice(words(F.lower("text")), F.col("at") + 1, F.col("width")).alias("item_words"),
    ).distinct()
    items = items.withColumn("placeholders", F.size(F.filter("pattern", is_slot)))
    items = materialize(spark, items.where(~F.col("filled") | (F.col("placeholders") <= size // 2)), "benchmark-windows")
    known = items.select("item_id", "item_at", "hash", F.when(F.col("filled"), F.col("placeholders")).otherwise(0).alias("placeholders")).distinct()
    known = F.broadcast(known) if known.count() <= BROADCAST_WINDOWS else known
    docs = docs.select("doc_id", "text", text_key("doc_id", "text").alias("key"))
    found = reduce(DataFrame.union, [_windows(docs, n, "key", "doc_id") for n in widths or [size]])
    found = found.drop("filled").join(known, "hash").withColumn("shift", F.col("at") - F.col("item_at"))
    found = materialize(spark, found, "benchmark-matches")

    alignment = ["key", "item_id", "shift"]
    filled = found.where("placeholders > 0").groupBy("key").agg(F.collect_set(F.struct("item_id", "item_at", "hash", "shift", "at")).alias("places"))
    # written first, so that Spark knows how few these are and need not shuffle the texts
    filled = docs.select("key", "text").join(materialize(spark, filled, "benchmark-places"), "key")
    filled = filled.select("key", "places", words(F.lower("text")).alias("words")).select("key", F.inline(F.transform(
        "places", lambda x: F.struct(*(x[c].alias(c) for c in ("item_id", "item_at", "hash", "shift")), F.slice("words", x["at"] + 1, size).alias("words"))
    )))
    slots = filled.join(items, ["item_id", "item_at", "hash"]).select(
        *alignment, F.inline(F.filter(F.arrays_zip("pattern", "item_words", "words"), lambda x: is_slot(x["pattern"])))
    ).distinct()
    values = slots.groupBy(*alignment, "item_words").agg(F.count("*").alias("values"), F.min(F.col("item_words") == F.col("words")).alias("same"))
    values = values.groupBy(*alignment).agg(F.max("values").alias("values"), F.min("same").alias("same"))
    consistent = found.join(values, alignment, "left").where("coalesce(values, 1) = 1")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"))
    return (
        consistent.groupBy("key", "item_id")
        .agg(F.first("doc_id").alias("doc_id"), F.count_distinct("item_at").alias("matched"), F.min(F.coalesce("same", F.lit(True))).alias("exact"))
        .join(sizes, "item_id")
        .withColumn("coverage", F.col("matched") / F.col("windows"))
        .where(F.col("coverage") >= coverage)
        .select("key", "doc_id", "item_id", "coverage", "exact")
    )


def without_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item."""
    leaked = materialize(spark, benchmark_leaks(spark, docs, benchmark, **options).select("key").distinct(), "leaked-keys")
    keyed = docs.select(F.struct("*").alias("row"), text_key("doc_id", "text").alias("key"))
    return keyed.join(leaked, "key", "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of ``benchmark``, with the item and how much of it they have."""
    return benchmark_leaks(spark, corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "benchmark")).drop("key")
