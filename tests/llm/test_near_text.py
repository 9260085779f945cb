import re
from itertools import combinations

import pytest
import xxhash

from tidewatch.llm.near_text import fingerprint_links, keep_first_of_near_duplicates, near_duplicates
from tidewatch.llm.components import connected_components


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints_and_groups_equal_all_pairs(spark, make_docs, corpus):
    want = {i: plain_fingerprint(t) for i, t in enumerate(corpus)}
    groups = components(want, [(a, b) for a, b in combinations(want, 2) if (want[a] ^ want[b]).bit_count() <= 2])
    got = near_duplicates(spark, make_docs(corpus)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == want
    assert {r.doc_id: r.component_id for r in got} == groups


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_links_connect_the_same_groups_however_crowded(spark, max_bits, crowded):
    base = [0, 0x0123456789ABCDEF, 2**63 - 1]
    flips = [0, 1, 3, 7, 2**40, 2**40 + 1, 2**62, 2**62 + 2**21, 2**20 + 2**21 + 2**22 + 1]
    points = sorted({b ^ f for b in base for f in flips})
    want = components(points, [(a, b) for a, b in combinations(points, 2) if (a ^ b).bit_count() <= max_bits])
    links = fingerprint_links(spark, spark.createDataFrame([(p,) for p in points], "fingerprint long"), max_bits, crowded)
    got = components(points, [(r.a, r.b) for r in links.collect()])
    assert got == want


def test_first_of_each_group_stays(spark, make_docs):
    docs = make_docs(["b c d e", "b c d e", None, "", "other words here now"])
    assert sorted(r.doc_id for r in keep_first_of_near_duplicates(spark, docs).collect()) == [0, 2, 4]
    assert keep_first_of_near_duplicates(spark, docs.where("false")).columns == docs.columns
    assert near_duplicates(spark, docs.where("false")).count() == 0


def test_long_chain_and_star_are_one_component_each(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1040)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (7, None)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1040)}}
