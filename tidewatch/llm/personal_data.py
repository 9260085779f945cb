"""Find and mask e-mail, network and card numbers and telephones, also where only the context gives them away."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from itertools import accumulate
from string import ascii_letters, digits

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .skip_chain import NEXT, REPEAT, Graph, SkipChain
from .storage import corpus_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset(ascii_letters + digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CLUE = re.compile(r"[0-9@]\S*")
WORD_BEFORE = re.compile(r"(\S*)\s*\Z")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,by:string>>"


def luhn(card: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(card)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def patterned(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, number in ``KINDS``, end) that their form alone tells, in order.

    Matches of one kind don't overlap; those that fail the kind's test are dropped.  Time is linear in the
    text, whatever it holds.
    """
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at)
        if match and begin < at:
            done = match.end()
            found.append((begin, 0, done))
        at = text.find("@", max(done, at + 1))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        card = re.sub("[ -]", "", match[0])
        if 12 <= len(card) <= 19 and luhn(card):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c in digits for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def clues(texts: list[str]) -> tuple[Graph, np.ndarray, list[list[tuple[int, int, int]]]]:
    """The field's tokens: every run of non-space with a digit or an ``@``, in all ``texts``.

    Returns their graph, (text, start, end) of each, and the patterned spans of each text.  All other words
    count as observed to be no personal data, so they part the chain.  Tokens beside each other are
    linked, and so is each token to the next one with the same digits (or letters, if it has few digits).
    """
    place, features, edges, spans = [], [], [], []
    for number, text in enumerate(texts):
        spans.append(patterned(text))
        last, seen = None, {}
        for match in CLUE.finditer(text):
            start, end = match.span()
            while start and not text[start - 1].isspace():
                start -= 1
            token = text[start:end]
            shape = re.sub("[^\\W0-9_]+", "a", re.sub("[0-9]", "9", token))[:24]
            number_only = re.sub("[^0-9]", "", token)
            key = number_only if len(number_only) > 3 else token.lower().strip(".,;:()")
            before = WORD_BEFORE.search(text, max(0, start - 24), start)[1].lower()
            near = last is not None and not text[place[last][2] : start].strip()
            features.append([f"s{shape}", f"c{re.sub('9+', '9', shape)}", f"d{min(len(number_only), 20)}", f"w{re.sub('[0-9]', '9', before)}", f"n{near}", f"h{token[0]}", f"t{token[-1]}", ""])
            if near:
                edges.append((NEXT, last, len(place)))
            if key in seen:
                edges.append((REPEAT, seen[key], len(place)))
            last = seen[key] = len(place)
            place.append((number, start, end))
    hashed = np.array([[zlib.crc32(f.encode()) % (1 << 14) for f in row] for row in features], np.int64).reshape(-1, 8)
    return Graph(hashed, np.array(edges, np.int64).reshape(-1, 3)), np.array(place, np.int64).reshape(-1, 3), spans


def fit_field(texts: list[str]) -> SkipChain:
    """Learn from the patterned spans of ``texts`` how personal data look and where they stand."""
    graph, place, spans = clues(texts)
    label = np.zeros(len(place), np.int64)
    for i, (number, start, end) in enumerate(place.tolist()):
        label[i] = next((kind + 1 for a, kind, b in spans[number] if a < end and start < b), 0)
    field = SkipChain(len(KINDS) + 1)
    field.fit(graph, label)
    return field


def personal_spans(texts: list[str], field: SkipChain, sure: float = 0.5) -> list[list[dict]]:
    """All spans of each text: patterned ones, and tokens elsewhere that the field is ``sure`` of."""
    graph, place, spans = clues(texts)
    chance = field.marginals(graph)
    found, starts = [[] for _ in texts], [[a for a, _, _ in own] for own in spans]
    reach = [list(accumulate((b for _, _, b in own), max, initial=0)) for own in spans]
    for i in np.flatnonzero(chance[:, 1:].max(1, initial=0) > sure).tolist():
        number, start, end = place[i].tolist()
        kind = int(chance[i, 1:].argmax())
        token = texts[number][start:end]
        start, end = start + len(token) - len(token.lstrip("([{<\"',;:")), end - len(token) + len(token.rstrip(")]}>\"'.,;:!?"))
        own = found[number]
        if start < end and reach[number][bisect_left(starts[number], end)] <= start:
            if own and own[-1][1] == kind and not texts[number][own[-1][2] : start].strip(" ().-"):
                start = own.pop()[0]
            own.append((start, kind, end))
    both = ([*((*s, "pattern") for s in own), *((*s, "field") for s in more)] for own, more in zip(spans, found))
    return [[{"kind": KINDS[k], "start": a, "end": b, "by": by} for a, k, b, by in sorted(own)] for own in both]


def training_texts(docs: DataFrame, rows: int = 3000, length: int = 20_000) -> list[str]:
    """At most ``rows`` texts of at most ``length`` characters with digits or ``@``, the same ones each time."""
    usable = docs.select("text", F.xxhash64("text").alias("order")).where((F.length("text") <= length) & F.col("text").rlike("[0-9@]"))
    last = usable.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    chosen = usable.where(F.col("order") <= F.lit(last)).limit(rows).collect()
    return [r["text"] for r in sorted(chosen, key=lambda r: (r["order"], r["text"]))]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` are in order of their start, in characters, with the kind and whether the ``pattern`` or the
    ``field`` found them.  A null or empty text has none.  The field is fitted on a bounded sample (see
    ``training_texts``); every text is searched whole.
    """
    field = docs.sparkSession.sparkContext.broadcast(fit_field(training_texts(docs)))

    def search(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": personal_spans([t or "" for t in batch["text"]], field.value)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id {ids}, spans {SPAN_TYPE}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, each span of personal data in ``text`` replaced by its kind in brackets."""
    field = docs.sparkSession.sparkContext.broadcast(fit_field(training_texts(docs)))
    column = docs.columns.index("text")

    def mask(batches):
        for batch in batches:
            texts = batch.column(column).to_pylist()
            masked = [None if t is None else _masked(t, s) for t, s in zip(texts, personal_spans([t or "" for t in texts], field.value))]
            yield batch.set_column(column, batch.schema.field(column), pa.array(masked, batch.schema.field(column).type))

    return docs.mapInArrow(mask, docs.schema)


def _masked(text: str, spans: list[dict]) -> str:
    parts, done = [], 0
    for s in spans:
        if s["end"] > done:
            parts += [text[done : max(done, s["start"])], f"[{s['kind'].upper()}]" if s["start"] >= done else ""]
            done = s["end"]
    return "".join([*parts, text[done:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts of what patterns find, and all spans as text."""
    found = find_personal_data(corpus_table(spark, tables, "documents"))
    base = F.filter("spans", lambda s: s["by"] == "pattern")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
