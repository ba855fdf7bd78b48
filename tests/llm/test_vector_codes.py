"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from dropwise.llm import vector_codes
from dropwise.llm.vector_codes import coded_embeddings, compress, grow, leaves_below
from dropwise.session import new_work_dir


def brute_force(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of whole-number vectors in the order of their ids."""
    x = vectors.reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], axis=1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = x[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    codes = nearest()
    return codes, sum(((x[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts)), books


def generated(seed: int, n: int, width: int = 8) -> list[list[float]]:
    """Clusters, one very common vector, and components on a coarse grid so that ties occur."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(20, width))[rng.integers(0, 20, n)] + rng.normal(size=(n, width)) * 0.1
    x[: n // 3] = x[0]
    x[n // 3 : n // 2] = np.round(x[n // 3 : n // 2] * 4) / 4
    return x[rng.permutation(n)].tolist()


@pytest.mark.parametrize(("n", "entries"), [(1, 16), (10, 16), (1500, 16), (4000, 64)])
def test_equals_brute_force(spark, monkeypatch, n, entries):
    monkeypatch.setattr(vector_codes, "LEAF", 24)
    vectors = generated(n, n)
    rows = spark.createDataFrame([(i, i % 3, v) for i, v in enumerate(vectors)], "vec_id long, code int, embedding array<double>").withColumnRenamed("code", "group")
    coded, books = compress(rows.repartition(3), parts=4, entries=entries)
    codes, errors, want = brute_force(np.floor(np.array(vectors) * 256).astype(np.int64), 4, entries, 2)
    assert books.tolist() == want.tolist()
    found = sorted((r.vec_id, r.group, list(r.code), r.error) for r in coded.collect())
    assert found == [(i, i % 3, codes[i].tolist(), errors[i]) for i in range(n)]


def test_balls_hold_their_points():
    points = np.floor(np.array(generated(3, 3000, 4)) * 256)
    order, balls = grow(points)
    assert sorted(order) == list(range(3000))
    assert sum(balls[b, vector_codes.STOP] - balls[b, vector_codes.START] for b in leaves_below(balls, len(balls) - 1)) == 3000
    for i, ball in enumerate(balls):
        own = np.concatenate([points[order[int(balls[b, 0]) : int(balls[b, 1])]] for b in leaves_below(balls, i)])
        assert len(own) == ball[vector_codes.STOP] - ball[vector_codes.START]
        assert ball[-4:].tolist() == own.sum(0).tolist()
        assert np.sqrt(((own - ball[5:9]) ** 2).sum(1)).max() <= ball[vector_codes.RADIUS] + 1e-6


def test_odd_rows(spark):
    good = [[float(i), -float(i)] for i in range(6)]
    rows = [(i, v, None if i % 2 else 1) for i, v in enumerate(good)]
    rows += [(2, good[2], 1), (None, [9.0, 9.0], 1)]
    bad = [(20, None, 1), (21, [1.0, None], 1), (22, [float("nan"), 1.0], 1), (23, [float("inf"), 1.0], 1), (24, [], 1), (25, [1.0], 1)]
    random.Random(1).shuffle(rows)
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = compress(spark.createDataFrame(rows + bad, schema), parts=2)
    found = coded.collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in rows)
    assert {r.error for r in found} == {0} and books.shape == (2, 8, 1)
    huge, _ = compress(spark.createDataFrame([(1, [1e30, -1e30], 1)], schema), parts=2)
    assert huge.first().error == 0
    empty, books = compress(spark.createDataFrame(bad[:5], schema), parts=2)
    assert empty.count() == 0 and books.shape[1] == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame(rows, schema), parts=3)


def test_label_errors_and_digest_of_a_stored_table(spark):
    folder = new_work_dir(spark, "codes-test")
    vectors = generated(5, 300, 32)
    labels = [None if i % 5 == 0 else i % 4 for i in range(300)]
    rows = spark.createDataFrame(list(zip(range(300), vectors, labels)), "vec_id long, embedding array<double>, label int")
    rows.write.parquet(f"{folder}/embeddings.parquet")
    codes, errors, books = brute_force(np.floor(np.array(vectors) * 256).astype(np.int64), 16, 64, 2)
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = {x: int(sum(e for e, y in zip(errors, labels) if y == x)) for x in set(labels)}
    want = [(i, bytes(codes[i].tolist()).hex(), errors[i], of_label[labels[i]], digest) for i in range(300)]
    assert sorted(map(tuple, coded_embeddings(spark, folder).collect())) == want
