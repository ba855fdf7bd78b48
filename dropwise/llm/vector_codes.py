"""Vectors as short codes: each part of a vector becomes the index of a typical part.

The typical parts (codebooks) are found by k-means in whole numbers. Points
are not compared one by one: each block of vectors keeps, for every part
position, a tree of balls with the sum and number of their points. An entry
stays on a ball's list of candidates only while it can be nearest to some
point in it; a ball with one candidate left is assigned as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import read_table, saved, sized

# Components are kept in steps of 1 / SCALE. Those beyond LARGEST steps count as
# LARGEST: squared distances then stay exact in double precision.
SCALE = 256
LARGEST = 1 << 22
# Components in a block of vectors, and points in a ball that isn't split further.
BLOCK = 4 << 20
LEAF = 192
# Columns of a ball before those of its centre and its sum.
START, STOP, LEFT, RIGHT, RADIUS, CENTRE = range(6)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``; exact for whole numbers."""
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def anchors(points: np.ndarray) -> np.ndarray:
    """The nearest of about sqrt(n) far-apart points, for each point.

    Each new anchor is the point farthest from its own one. It can only take
    over points that are more than half as far from their anchor as it is.
    """
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    pivots = [points[0]]
    while len(pivots) ** 2 < len(points):
        new = points[away.argmax()]
        between = np.sqrt(((np.array(pivots) - new) ** 2).sum(1))
        if not between.min():
            break
        near = np.flatnonzero(away > between[owner] / 2)
        own = np.sqrt(((points[near] - new) ** 2).sum(1))
        closer = own < away[near]
        owner[near[closer]], away[near[closer]] = len(pivots), own[closer]
        pivots.append(new)
    return owner


def grow(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A tree over ``points``: their order by ball, and the balls.

    Built from the middle: anchors first, then pairs of balls are joined up to
    the root, each time those that fit into the smallest ball. Large anchors
    become trees of their own. The last ball is the root.
    """
    d = points.shape[1]
    owner = anchors(points) if len(points) > LEAF else np.zeros(len(points), np.int64)
    order = np.argsort(owner, kind="stable")
    edges = np.append(np.flatnonzero(np.diff(owner[order], prepend=-1)), len(points)).tolist()
    balls: list[np.ndarray] = []

    def ball(total: np.ndarray, size: int, *columns: float) -> np.ndarray:
        return np.concatenate([columns, total / size, total])

    tops = []
    for a, b in zip(edges, edges[1:]):
        own = points[order[a:b]]
        if b - a > LEAF and len(edges) > 2:
            inner, below = grow(own)
            order[a:b] = order[a:b][inner]
            below[:, [START, STOP]] += a
            below[:, [LEFT, RIGHT]] += np.where(below[:, [LEFT, RIGHT]] >= 0, len(balls), 0)
            balls += list(below)
        else:
            new = ball(own.sum(0), b - a, a, b, -1, -1, 0)
            new[RADIUS] = np.sqrt(((own - new[CENTRE : CENTRE + d]) ** 2).sum(1).max())
            balls.append(new)
        tops.append(len(balls) - 1)

    # The radius of the ball around each two tops.
    centres = np.array([balls[t][CENTRE : CENTRE + d] for t in tops])
    radii = np.array([balls[t][RADIUS] for t in tops])
    around = (np.sqrt(np.maximum(distances(centres, centres), 0)) + radii + radii[:, None]) / 2
    around[np.tril_indices(len(tops))] = np.inf
    for _ in range(len(tops) - 1):
        i, j = divmod(int(around.argmin()), len(tops))
        left, right = balls[tops[i]], balls[tops[j]]
        size = left[STOP] - left[START] + right[STOP] - right[START]
        # Joined balls need not lie side by side; only the leaves' ranges are read.
        new = ball(left[CENTRE + d :] + right[CENTRE + d :], size, 0, size, tops[i], tops[j], 0)
        centre = new[CENTRE : CENTRE + d]
        new[RADIUS] = max(np.sqrt(((b[CENTRE : CENTRE + d] - centre) ** 2).sum()) + b[RADIUS] for b in (left, right))
        balls.append(new)
        tops[i], centres[i], radii[i] = len(balls) - 1, centre, new[RADIUS]
        around[j], around[:, j] = np.inf, np.inf
        ring = (np.sqrt(((centres - centre) ** 2).sum(1)) + radii + radii[i]) / 2
        around[i, i + 1 :] = np.where(np.isinf(around[i, i + 1 :]), np.inf, ring[i + 1 :])
        around[:i, i] = np.where(np.isinf(around[:i, i]), np.inf, ring[:i])
    return order, np.array(balls)


def leaves_below(balls: np.ndarray, ball: int) -> list[int]:
    """The leaves under a ball, itself if it is one."""
    todo, found = [ball], []
    while todo:
        b = todo.pop()
        if balls[b, LEFT] < 0:
            found.append(b)
        else:
            todo += [int(balls[b, LEFT]), int(balls[b, RIGHT])]
    return found


def assign(points: np.ndarray, order: np.ndarray, balls: np.ndarray, book: np.ndarray, each: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Sum and number of the points nearest to each entry and, with ``each``, every point's entry.

    Ties go to the lower index. All balls of one depth are judged together;
    each hands its list of candidates on to the two within it.
    """
    d = points.shape[1]
    sums, counts = np.zeros((len(book), d)), np.zeros(len(book), np.int64)
    codes = np.zeros(len(points), np.uint8) if each else None
    # An entry equal to an earlier one is never chosen.
    lists = np.zeros((1, len(book)), bool)
    lists[0, np.unique(book, axis=0, return_index=True)[1]] = True
    level = np.array([len(balls) - 1])
    while len(level):
        some = balls[level]
        away = np.sqrt(np.maximum(distances(some[:, CENTRE : CENTRE + d], book), 0))
        radius = some[:, RADIUS, None]
        reach = np.where(lists, away + radius, np.inf).min(1)[:, None]
        # The margin covers rounding; entries as near as the nearest stay.
        lists = lists & (away - radius <= reach * (1 + 1e-9) + 1e-3)
        owned = lists.sum(1) == 1
        entry = lists[owned].argmax(1)
        np.add.at(sums, entry, some[owned, CENTRE + d :])
        np.add.at(counts, entry, (some[owned, STOP] - some[owned, START]).astype(np.int64))
        if each:
            for e, top in zip(entry.tolist(), level[owned].tolist()):
                for leaf in leaves_below(balls, top):
                    codes[order[int(balls[leaf, START]) : int(balls[leaf, STOP])]] = e
        open_leaf = ~owned & (some[:, LEFT] < 0)
        for (start, stop), candidates in zip(some[open_leaf][:, [START, STOP]].astype(int).tolist(), lists[open_leaf]):
            own, candidates = order[start:stop], np.flatnonzero(candidates)
            nearest = candidates[distances(points[own], book[candidates]).argmin(1)]
            np.add.at(sums, nearest, points[own])
            counts += np.bincount(nearest, minlength=len(book))
            if each:
                codes[own] = nearest
        inner = ~owned & ~open_leaf
        level = some[inner][:, [LEFT, RIGHT]].astype(int).ravel()
        lists = np.repeat(lists[inner], 2, axis=0)
    return sums, counts, codes


def whole_steps(vector: Column) -> Column:
    """A vector's components in steps of 1 / SCALE, rounded down."""
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    return F.transform(vector, step)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: parts x entries x components.

    The codebooks start as the parts of the first ``entries`` vectors by id
    and take ``rounds`` steps of k-means, each with every vector.

    Adds to the other columns of ``vectors`` ``code`` (one byte for each part)
    and ``error`` (the squared distance between vector and code, in steps).
    Left out are null and empty vectors, those with null or non-finite
    components, and those with another number of components than the first
    one, which must be a multiple of ``parts``. Repeated rows are coded each
    time. Without vectors there are no codes and no entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c != vector_col]
    rows = vectors.where(usable(F.col(vector_col))).select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), whole_steps(F.col(vector_col)).alias("v"))
    order = [F.asc_nulls_last("id"), F.asc("v")]
    first = rows.orderBy(*order).select("v").first()
    width = len(first["v"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    d = width // parts
    rows = rows.where(F.size("v") == width)
    start = np.array([r["v"] for r in rows.orderBy(*order).select("v").limit(entries).collect()], np.float64).reshape(-1, parts, d)
    books = np.ascontiguousarray(start.transpose(1, 0, 2))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), max(1, BLOCK // width)):
                some = batch.slice(at, max(1, BLOCK // width))
                points = some.column("v").flatten().to_numpy().reshape(-1, parts, d).astype(np.float64)
                trees = [grow(points[:, p]) for p in range(parts)]
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                tree = pa.StructArray.from_arrays([pa.array([o.astype("<i4").tobytes() for o, _ in trees]), pa.array([b.tobytes() for _, b in trees])], names=["order", "balls"])
                yield pa.RecordBatch.from_arrays([one(some.column("row")), one(some.column("v").flatten()), one(tree)], names=["rows", "points", "trees"])

    row_type = rows.schema["row"].dataType.simpleString()
    grown = saved(rows.select("row", "v").mapInArrow(blocks, f"rows array<{row_type}>, points array<int>, trees array<struct<order: binary, balls: binary>>"), "vector-trees")

    def assigned(batch: pa.RecordBatch, books: np.ndarray, each: bool) -> Iterator[tuple]:
        """Per block: its rows, its points, and what ``assign`` gives for each part."""
        for i in range(len(batch)):
            points = batch.column("points")[i].values.to_numpy().reshape(-1, parts, d).astype(np.float64)
            trees = [(np.frombuffer(t["order"].as_py(), "<i4"), np.frombuffer(t["balls"].as_py()).reshape(-1, CENTRE + 2 * d)) for t in batch.column("trees")[i].values]
            yield batch.column("rows")[i].values, points, [assign(np.ascontiguousarray(points[:, p]), *trees[p], books[p], each) for p in range(parts)]

    def totals(books: np.ndarray):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, _, found in assigned(batch, books, each=False):
                    for p, (s, n, _) in enumerate(found):
                        sums[p] += s.astype(np.int64)
                        counts[p] += n
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry], "sums": list(sums[part, entry])})

        return of

    for _ in range(rounds if first else 0):
        partial = grown.select("rows", "points", "trees").mapInArrow(totals(books), "part int, entry int, n long, sums array<long>")
        found = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(d)])
        books = books.copy()
        # One row for each entry of each part.
        for part, entry, n, *sums in found.collect():
            books[part, entry] = [s // n for s in sums]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, points, found in assigned(batch, books, each=True):
                code = np.stack([c for _, _, c in found], axis=1)
                error = sum(((points[:, p] - books[p][code[:, p]]) ** 2).sum(1) for p in range(parts))
                yield pa.RecordBatch.from_arrays([own, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error.astype(np.int64))], names=["row", "code", "error"])

    coded = grown.mapInArrow(codes, f"row {row_type}, code binary, error long")
    return coded.select("row.*", "code", "error"), books.astype(np.int64)


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    coded = saved(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(sized(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
