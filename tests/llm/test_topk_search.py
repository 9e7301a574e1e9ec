import numpy as np

from gwaspark.llm import topk_search


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(0)
    vectors = {i: random.integers(-2, 3, 6).astype(float).tolist() for i in range(60)}
    vectors |= {60: None, 61: [1.0, None], 62: [float("nan")] * 6, 63: [float("inf")] * 6, 64: [], 65: [1.0, 2.0], 66: [0.0] * 6}
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], "vec_id long, embedding array<float>, label int")
    weights = topk_search.integer_vectors(table, "vec_id", "embedding", scale=1)
    found = topk_search.top_k(weights, weights.where("vec_id % 5 = 0"), k=4).collect()
    usable = {i: v for i, v in vectors.items() if i not in (60, 61, 62, 63)}
    dot = lambda a, b: int(sum(x * y for x, y in zip(a, b, strict=False)))
    expected = [
        (q, rank, i, -s)
        for q in usable
        if q % 5 == 0
        for rank, (s, i) in enumerate(sorted((-dot(usable[q], v), i) for i, v in usable.items() if i != q)[:4], 1)
    ]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_and_single(spark):
    table = spark.createDataFrame([(5, [1])], "vec_id long, weights array<long>")
    assert topk_search.top_k(table, table).count() == 0
    assert topk_search.top_k(table.limit(0), table.limit(0)).count() == 0
