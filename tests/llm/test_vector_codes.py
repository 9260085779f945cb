import numpy as np

from tidewatch.llm.vector_codes import Codebook, compress_vectors


def plain(vectors, entries, parts=4, rounds=4):
    """Codes and errors by comparing every part with every entry, in Python integers."""
    whole = {i: [int(np.floor(x * 1024)) for x in v] for i, v in vectors.items()}
    width = len(next(iter(whole.values()))) // parts
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(part(v, p), books[p][e]), e))
    for _ in range(rounds):
        new = [list(b) for b in books]
        for p in range(parts):
            found = {}
            for v in whole.values():
                found.setdefault(nearest(v, p), []).append(part(v, p))
            for e, members in found.items():
                new[p][e] = [sum(xs) // len(members) for xs in zip(*members)]
        books = new
    codes = {i: [nearest(v, p) for p in range(parts)] for i, v in whole.items()}
    errors = {i: sum(far(part(whole[i], p), books[p][e]) for p, e in enumerate(code)) for i, code in codes.items()}
    return {i: (bytes(c).hex(), errors[i]) for i, c in codes.items()}, books


def test_codes_equal_a_plain_search(spark):
    r = np.random.default_rng(2)
    vectors = {i: (r.standard_normal(8) * 0.1).round(2).tolist() for i in range(0, 300, 2)}
    vectors |= {i: vectors[i % 10 * 2] for i in range(301, 341)}  # ties between equal entries
    odd = [(-1, None), (-2, [None] + [0.1] * 7), (-3, [float("nan")] * 8), (-4, [float("-inf")] * 8)]
    other = [(-5, []), (-6, [0.5] * 4), (-7, [1e30] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd, *other]], "vec_id long, embedding array<double>, code string")
    for entries in (5, 40):
        codes, books = compress_vectors(spark, table, entries=entries)
        want, want_books = plain(vectors, entries)
        got = {row.vec_id: (row.code, row.error) for row in codes.collect()}
        assert got == want | {i: (None, None) for i, _ in other}
        assert books.tolist() == want_books


def test_nearest_entry_with_many_ties():
    r = np.random.default_rng(4)
    entries, parts = r.integers(-3, 3, (60, 3)), r.integers(-4, 4, (500, 3))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
    found, distance = Codebook(entries).nearest(parts)
    assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_tables_without_usable_vectors_and_uneven_lengths(spark):
    schema = "vec_id long, embedding array<float>"
    codes, books = compress_vectors(spark, spark.createDataFrame([(1, None), (2, [])], schema))
    assert [tuple(row) for row in codes.collect()] == [(2, [], None, None)] and books.size == 0
    assert compress_vectors(spark, spark.createDataFrame([], schema))[0].count() == 0
    codes, _ = compress_vectors(spark, spark.createDataFrame([(1, [0.5] * 6), (2, [0.25] * 6), (2, [0.25] * 6)], schema))
    assert sorted((row.vec_id, row.code, row.error) for row in codes.collect()) == [(1, "00000000", 0), (2, "01010100", 0), (2, "01010100", 0)]
