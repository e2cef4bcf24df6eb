import numpy as np

from shelfwise.llm import cap_filters

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, vector string"


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(30, 32))
    vectors = np.concatenate([c + rng.normal(size=(n, 32)) * s for c, n, s in zip(centers, [2, 3, 60] * 10, [0.1, 0.2, 0.25] * 10)])
    vectors = np.concatenate([vectors, vectors[:3], rng.normal(size=(200, 32))]).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    n = len(rows)
    odd = [(n, None, 1), (n + 1, [0.0] * 32, 1), (n + 2, [float("nan")] * 32, 1), (n + 3, [None] + [1.0] * 31, 1), (n + 4, [], 1),
           (n + 5, vectors[0].tolist(), None), (n + 6, [1.0, 2.0], 0), (n + 7, [float("inf")] * 32, 0)]
    found = cap_filters.near_duplicates(spark.createDataFrame([(*row, "x", "y") for row in rows + odd], SCHEMA)).toPandas()
    found = found.sort_values("vec_id", ignore_index=True)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    assert found.n_links[:n].sum() >= 0.99 * linked.sum() > 0
    assert (found.n_links[:n] <= linked.sum(axis=1)).all()
    assert (found.n_links[n:] == 0).all() and (found.component_id[n:] == found.vec_id[n:]).all()
    assert (found.kept == (found.vec_id == found.component_id)).all() and not found.kept.all()


def test_copies_are_linked_even_if_they_pass_no_filter(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "FILTERS_PER_VECTOR", 0.01)
    vectors = np.random.default_rng(5).normal(size=(40, 32)).tolist()
    rows = [(i, vectors[i % 40], 1, "x", "y") for i in range(80)]
    found = cap_filters.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {i: (1, i % 40) for i in range(80)}


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=n).tolist() for n in [32] * 20 + [8] * 5 + [1]]
    rows = [(i, vectors[i % 26], 1, "x", "y") for i in range(51)]
    found = cap_filters.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == {i: (int(i != 25), i % 26) for i in range(51)}


def test_empty_table(spark):
    assert cap_filters.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_decoding_lists_every_filter():
    code = cap_filters.ProductCode(12)
    vector = np.random.default_rng(1).normal(size=(1, 12))
    scores = [s[0] for s in code.section_scores(vector / np.linalg.norm(vector))]
    sums = (scores[0][:, None] + scores[1]).ravel()
    assert code.decode(scores).tolist() == np.flatnonzero(sums >= code.bound).tolist()
