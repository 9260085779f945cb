import re
from collections import Counter, defaultdict

import numpy as np

from tidewatch.llm import source_divergence as sd


def plain(docs, least_docs, top):
    """All distances term by term, in Python integers."""
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    rows = []
    for lang in found:
        kept = sorted(t for t, n in found[lang].items() if n >= least_docs)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        everything = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        of, whole = {s: shares(c) for s, c in groups.items()}, shares(everything)
        for s in groups:
            pair = [(o, sum(f(of[s][t], of[o][t]) for t in kept)) for o in groups if o != s]
            term = [(t, f(of[s][t], whole[t])) for t in kept if groups[s][t] and of[s][t] > whole[t]]
            order = lambda x: (-x[1], x[0].encode())
            rows += [(lang, s, "pair", *x, i) for i, x in enumerate(sorted(pair, key=order), 1)]
            rows += [(lang, s, "term", *x, i) for i, x in enumerate(sorted(term, key=order)[:top], 1)]
    return sorted(rows)


def test_distances_equal_a_term_by_term_sum(spark, monkeypatch):
    r = np.random.default_rng(1)
    words = ["alpha", "BETA", "Élan", "élan", "gamma-ray", "x1y", "ß", "Ω", "don't", *(f"w{chr(97 + i)}" for i in range(26))]
    draw = lambda n, k: " ".join(words[int(i)] for i in np.minimum(r.zipf(1.3, n) + k - 1, len(words) - 1))
    docs = [(draw(int(r.integers(0, 60)), int(k) * 3), f"l{k % 2}", f"s{r.integers(0, 7)}") for k in r.integers(0, 6, 150)]
    docs += [(None, "l0", "s0"), ("", "l0", "only empty"), ("alpha", None, None), ("12 34", "digits", "a"), ("5", "digits", "b"), docs[0], docs[0]]
    table = spark.createDataFrame([(i, *d, "x", 1) for i, d in enumerate(docs)], "doc_id long, text string, lang string, source string, term string, value int")
    for least, block, sources in ((2, 4096, 512), (3, 5, 2)):
        monkeypatch.setattr(sd, "BLOCK_TERMS", block)
        monkeypatch.setattr(sd, "BLOCK_SOURCES", sources)
        got = sd.source_divergence(spark, table, least_docs=least, top_terms=4)
        assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, got.collect())) == plain(docs, least, 4)
    assert sd.source_divergence(spark, table.where("false")).count() == 0


def test_joint_walk_of_trees_of_different_height(monkeypatch):
    r = np.random.default_rng(6)
    monkeypatch.setattr(sd, "FRONTIER", 50)
    for rows, others, terms in ((1, 9, 33), (5, 2, 3), (3, 3, 0), (1, 1, 1)):
        sides = []
        for n in (rows, others):
            shares = r.integers(1, 10**9, (n, terms)) * (r.random((n, terms)) < 0.1)
            sides.append((shares, r.integers(1, 1000, n)))
        filled = [np.where(s > 0, s, z[:, None]) for s, z in sides]
        want = sd.distance(filled[0][:, None], filled[1][None]).sum(2)
        assert (sd.pair_distances(*(sd.CountTree(*s) for s in sides)) == want).all()


def test_shares_of_very_frequent_terms_are_exact(spark):
    n, total, terms = 3 * 10**12, 7 * 10**13 + 1, 10**9
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    from pyspark.sql import functions as F

    assert row.select(sd.share(F.col("n"), F.col("total"), F.col("terms"))).first()[0] == 1 + 10**9 * (n + 2) // (total + 2 * terms)
