"""Vector operators against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from waybill.llm import vector_search
from waybill.llm.components import connected_components
from waybill.llm.near_vectors import near_vectors
from waybill.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    base = random.standard_normal((400, 16))
    near = base[:40].repeat(5, axis=0) + 0.08 * random.standard_normal((200, 16))
    rows = np.concatenate([base, near, base[:30]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    return rows, [*(r.tolist() for r in rows), *odd]


def table(spark, rows):
    return spark.createDataFrame([(k, v, k) for k, v in enumerate(rows)], "vec_id long, embedding array<float>, block int")


def cosines(rows):
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    found = units @ units.T
    np.fill_diagonal(found, -2)
    return found


def test_links_and_groups(spark, vectors):
    rows, everything = vectors
    linked = cosines(rows) >= 0.95
    group = np.arange(len(rows))
    while (after := np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))).tolist() != group.tolist():
        group = after
    found = near_vectors(table(spark, everything)).orderBy("vec_id").toPandas()
    assert found["n_links"].tolist() == [*linked.sum(axis=1), *[0] * 6]
    assert found["component_id"].tolist() == [*group, *range(len(rows), len(rows) + 6)]
    assert near_vectors(table(spark, [])).count() == 0


def test_search_recall(spark, vectors):
    rows, everything = vectors
    embeddings = table(spark, everything)
    found = nearest_vectors(embeddings, embeddings.where("vec_id % 10 = 0")).toPandas()
    exact = cosines(rows)
    hits = 0
    for query, own in found.groupby("query_id"):
        best = np.lexsort((np.arange(len(rows)), -exact[query]))[:5]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert own["score"].tolist() == pytest.approx(exact[query, own["vec_id"]].tolist())
        hits += len(set(best) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 63 and hits >= 0.9 * 5 * 63


def test_vectors_of_each_length_are_compared(spark):
    """Five vectors of length 2 and four of length 3, with copies in both."""
    rows = [[1, 0], [1, 0], [0, 1], [1, 0.1], [-1, 0], [1, 0, 0], [1, 0, 0.1], [0, 1, 0], [1, 0, 0]]
    embeddings = table(spark, [[float(x) for x in row] for row in rows])
    links = {row.vec_id: (row.n_links, row.component_id) for row in near_vectors(embeddings).collect()}
    assert links == {0: (2, 0), 1: (2, 0), 2: (0, 2), 3: (2, 0), 4: (0, 4), 5: (2, 5), 6: (2, 5), 7: (0, 7), 8: (2, 5)}
    found = nearest_vectors(embeddings, embeddings, 2).orderBy("query_id", "rank").collect()
    nearest = {k: [row.vec_id for row in found if row.query_id == k] for k in range(9)}
    assert nearest == {0: [1, 3], 1: [0, 3], 2: [3, 0], 3: [0, 1], 4: [2, 3], 5: [8, 6], 6: [5, 8], 7: [5, 6], 8: [5, 6]}


def test_equal_vectors_come_by_id_from_any_block(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    random = np.random.default_rng(4)
    copied = random.standard_normal((20, 33)).astype(np.float32)
    rows = np.concatenate([copied] * 8)[random.permutation(160)]
    embeddings = table(spark, [row.tolist() for row in rows])
    found = nearest_vectors(embeddings, embeddings).orderBy("query_id", "rank").collect()
    for query in range(160):
        copies = [k for k in range(160) if k != query and (rows[k] == rows[query]).all()]
        own = [row for row in found if row.query_id == query]
        assert [row.vec_id for row in own] == copies[:5] and len({row.score for row in own}) == 1


def test_few_candidates(spark):
    embeddings = table(spark, [[1.0, 0.0], [1.0, 1.0], None])
    found = nearest_vectors(embeddings, embeddings).orderBy("query_id").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1), (1, 1, 0)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(500)] + [(900, 800), (None, 3)], "a long, b long").repartition(20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(501)} | {800: 800, 900: 800}
