import numpy as np
import pytest

from tidewatch.llm.near_vectors import CapFilters, linked_vectors


def all_pairs(vectors, least=0.9):
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = {i: set() for i in range(len(vectors))}
    for i in usable:
        for j in usable:
            if i < j and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i]), np.array(vectors[j])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                    links[i].add(j)
                    links[j].add(i)
    return links


def test_links_against_all_pairs(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((120, 32))
    rows = [(c + r.standard_normal(32) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3)]
    rows += [(centres[0] + r.standard_normal(32) * 0.02).tolist() for _ in range(90)] + [rows[5]] * 20
    rows += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31, [1.0] * 8, [2.0] * 8]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, size string")
    for block_rows in (1000, 25):
        got = {r.vec_id: r for r in linked_vectors(spark, table, block_rows=block_rows).collect()}
        want = all_pairs(rows)
        assert len(got) == len(rows)
        assert {i: got[i].n_links for i in want} == {i: len(want[i]) for i in want}
        assert {got[i].component_id for i in (0, *range(480, 570))} == {0}
        for i in range(len(rows) - 8, len(rows) - 2):
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
        assert got[len(rows) - 1].component_id == len(rows) - 2
    assert linked_vectors(spark, table.where("false")).count() == 0


@pytest.mark.parametrize("rows", [16_000, 100_000, 1_000_000, 5_000_000])
def test_isolated_pairs_share_a_cap_at_every_row_count(rows):
    r, filters = np.random.default_rng(rows), CapFilters(64, rows)
    for cosine in (0.9, 0.95):
        one, other = r.standard_normal((2, 2000, 64))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (other * one).sum(1, keepdims=True) * one
        other = cosine * one + (1 - cosine**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
        passed = list(zip(filters.passed(one), filters.passed(other)))
        assert all(len(a) and len(b) for a, b in passed)
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in passed]) > 0.998


def test_isolated_pairs_are_linked_in_a_table_of_vectors(spark):
    r = np.random.default_rng(8)
    one, other = r.standard_normal((2, 12_000, 24))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other = 0.91 * one + (1 - 0.91**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(np.r_[one, other].tolist())), "vec_id long, embedding array<double>")
    assert CapFilters(24, 24_000).codes
    assert linked_vectors(spark, table).where("n_links > 0").count() >= 0.999 * 24_000


def test_a_vector_with_a_null_takes_no_links_from_others(spark):
    rows = [(1, [None, 1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.0]), (4, [1.0, None, 2.0])]
    got = linked_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (0, 1), 2: (1, 2), 3: (1, 2), 4: (0, 4)}
