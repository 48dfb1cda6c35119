"""Near-duplicate embeddings against a comparison of all pairs, on made-up vectors."""

from collections import Counter

import numpy as np
import pytest

from martlet.llm import embedding_dedup

FIELDS = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, n_links STRING, Label2 STRING"
RNG = np.random.default_rng(11)


def sample(groups, size=16):
    """Random vectors, with ``groups`` of near copies of some of them, equal copies and odd rows."""
    vectors = [RNG.normal(size=size) for _ in range(250)]
    for n, noise in groups:
        centre = RNG.normal(size=size)
        vectors += [centre + noise * RNG.normal(size=size) for _ in range(n)]
    vectors += [vectors[3], vectors[3], 2 * vectors[4], vectors[-1], vectors[-1]]
    rows = [(v.astype(np.float32).tolist(), i % 3 if i < 200 else 1) for i, v in enumerate(vectors)]
    rows += [(None, 1), ([], 1), ([0.0] * size, 1), ([0.0] * size, 1), (rows[0][0], None), (rows[0][0], None)]
    rows += [([float("nan")] * size, 1), ([None] + [1.0] * (size - 1), 1), ([1.0] * (size - 1), 1), ([1.0] * (size - 1), 1)]
    order = RNG.permutation(len(rows))
    return [(int(i) * 7, *row) for i, row in zip(order, rows)]


def compare_all(rows):
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and np.any(v)
    ids, links = [r[0] for r in rows], Counter()
    group = list(range(len(rows)))
    data = [np.array(v, float) if usable(v) and label is not None else None for _, v, label in rows]
    for i, a in enumerate(data):
        for j, b in enumerate(data[:i]):
            if a is None or b is None or len(a) != len(b) or rows[i][2] != rows[j][2]:
                continue
            if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= embedding_dedup.COSINE:
                links[i] += 1
                links[j] += 1
                if group[i] != group[j]:
                    group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for i, g in zip(ids, group):
        least[g] = min(i, least.get(g, i))
    return Counter((i, links[k], least[group[k]], i == least[group[k]]) for k, i in enumerate(ids))


@pytest.mark.parametrize("task_values", [1 << 22, 16 * 60])  # the small one makes Spark cut the labels and deal blocks
def test_links_and_groups_equal_the_comparison_of_all_pairs(spark, task_values):
    rows = sample([(2, 0.1), (2, 0.2), (3, 0.25), (90, 0.15)])
    docs = spark.createDataFrame([(*r, "old", "old") for r in rows], FIELDS).repartition(3)
    found = embedding_dedup.near_groups(docs, task_values=task_values).collect()
    want = compare_all(rows)
    got = Counter(map(tuple, found))
    assert got == want, (got - want, want - got)


def test_trees_find_links_of_every_close_pair():
    base = RNG.normal(size=(3000, 64))
    near = base + 0.3 * RNG.normal(size=base.shape)
    values = np.concatenate([base, near])
    import pyarrow as pa

    vectors = embedding_dedup.Vectors(pa.array(values.tolist()))
    cosines = (vectors.exact[:3000] * vectors.exact[3000:]).sum(axis=1) / (vectors.norms[:3000] * vectors.norms[3000:])
    group = embedding_dedup.forest_groups(vectors, embedding_dedup.COSINE)
    close = cosines >= embedding_dedup.COSINE
    assert 300 < close.sum() and (group[3000:][close] == np.flatnonzero(close)).mean() > 0.999
    assert (group[3000:][~close] == np.flatnonzero(~close) + 3000).all()


def test_repeated_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], 5), (1, [1.0, 0.0], 5), (None, [1.0, 0.0], 5), (2, [1.0, 0.1], 5)]
    docs = spark.createDataFrame([(*r, "old", "old") for r in rows], FIELDS)
    found = Counter(map(tuple, embedding_dedup.near_groups(docs).collect()))
    assert found == {(1, 2, 1, True): 2, (None, 0, None, True): 1, (2, 2, 1, False): 1}
    assert embedding_dedup.near_groups(docs.limit(0)).count() == 0
