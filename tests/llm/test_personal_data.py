import re
import time
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewatch.llm.personal_data import KINDS, find_personal_data, fit_field, mask_personal_data, patterned, personal_spans
from tidewatch.llm.skip_chain import Graph, SkipChain

# All addresses and numbers here are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def good(kind, found):
        number = re.sub("[^0-9]", "", found)
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
            return 12 <= len(number) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in found.split(".")), "phone": 9 <= len(number) <= 15}[kind]

    return sorted((m.start(), KINDS.index(k), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if good(k, m[0]))


@given(st.lists(st.sampled_from(["a", "b.c", "@", "@x.de", ".", "-", " ", "+", "1", "25", "256", "0.0.1", "4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0100", "é"]), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None)
def test_patterns_find_what_plain_expressions_find(text):
    assert patterned(text) == plain_spans(text)


def test_long_odd_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000):
        patterned(text)


def test_message_passing_is_exact_on_a_chain():
    r = np.random.default_rng(1)
    field = SkipChain(3, buckets=8)
    field.unary, field.pair = r.standard_normal((8, 3)), r.standard_normal((2, 3, 3))
    graph = Graph(r.integers(0, 8, (4, 2)), np.array([(0, 0, 1), (1, 1, 2), (0, 2, 3)]))
    weight = {}
    for y in product(range(3), repeat=4):
        own = sum(field.unary[f, k] for row, k in zip(graph.features, y) for f in row)
        weight[y] = np.exp(own + field.pair[0, y[0], y[1]] + field.pair[1, y[1], y[2]] + field.pair[0, y[2], y[3]])
    want = [[sum(w for y, w in weight.items() if y[i] == k) / sum(weight.values()) for k in range(3)] for i in range(4)]
    assert np.allclose(field.marginals(graph, rounds=60), want)


def test_spans_beyond_the_patterns(spark, make_docs):
    phone = lambda i: f"+1 ({200 + i}) 555-{1000 + 7 * i}"
    texts = [f"call me at {phone(i)} or in room {i}, not at {i + 3} street" for i in range(120)]
    texts += [f"mail to user{i}@example.com before {i}. May" for i in range(120)]
    texts += ["call me at +1 (299) 555-1234 4111111111111111 now", None, "", "no digits here", f"é {phone(1)} x@y.example"]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    assert all([s[0] for s in got[i]] == ["phone"] for i in range(120))
    assert all([s[0] for s in got[i]] == ["email"] for i in range(120, 240))
    assert any(k == "phone" and by == "field" for k, _, _, by in got[240])
    assert got[241] == got[242] == got[243] == []
    masked = {r.doc_id: r for r in mask_personal_data(make_docs(texts)).collect()}
    assert masked[244].text == "é [PHONE] [EMAIL]" and masked[241].text is None and masked[244].piece == "p"
    assert find_personal_data(make_docs(texts).where("false")).count() == 0


def test_texts_with_very_many_spans():
    texts = [" ".join(f"user{i}@example.com at 10.0.{i % 256}.{i % 99} or {i}" for i in range(n)) for n in (200, 40_000)]
    field = fit_field(texts[:1])
    start = time.monotonic()
    found = personal_spans(texts, field)
    assert [len(spans) >= 2 * n for spans, n in zip(found, (200, 40_000))] == [True, True]
    assert time.monotonic() - start < 60
