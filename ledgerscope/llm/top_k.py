"""Exact search for the vectors with the largest inner products, with M-trees.

An M-tree holds points in pages. A page knows its pivot, the radius that covers
everything below it, and every entry's distance to the pivot. By the triangle
inequality, these stored distances rule out entries and whole pages without
computing their distance to the query. Pages are searched in order of the
smallest distance that their points can have.

Inner products are no metric, so each vector gets one more component that
brings all vectors to equal length, and queries get a zero. The nearest vectors
are then those with the largest inner products.

Each vector goes to the tree of its nearest pivot, and trees have a bounded
size. A query first searches the nearest tree. The scores found there bound how
far away better vectors can be, so it goes on only to trees that reach so far,
and its best of all trees are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

TREE_VECTORS = 16_384
BLOCK_QUERIES = 1_024
PAGE_ENTRIES = 256

_PAGE_FIELDS = "tree int, page int, parent int, pivot binary, radius double, parent_distance double, ids binary, points binary, distances binary"


@dataclass
class Page:
    """A node: its pivot, covering radius, distance to the parent's pivot, and either child pages or points."""

    pivot: np.ndarray
    radius: float
    parent_distance: float
    children: list[Page]
    ids: np.ndarray
    points: np.ndarray
    distances: np.ndarray

    def link(self) -> None:
        """Gather the children's pivots and stored distances for whole-array use."""
        if self.children:
            self.points = np.array([c.pivot for c in self.children])
            self.distances = np.array([c.parent_distance for c in self.children])
            self.radii = np.array([c.radius for c in self.children])


def distances_to(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(((points - pivot) ** 2).sum(axis=1), 0))


def build(ids: np.ndarray, points: np.ndarray, parent: np.ndarray | None = None, page_entries: int = PAGE_ENTRIES) -> Page:
    """The tree over points that are one component longer than the vectors."""
    centre = points.mean(axis=0)
    pivot = points[np.argmin(distances_to(points, centre))]
    own = distances_to(points, pivot)
    above = 0.0 if parent is None else float(np.sqrt(((pivot - parent) ** 2).sum()))
    page = Page(pivot, float(own.max()), above, [], ids, points, own)
    if len(ids) <= page_entries:
        return page
    groups = min(32, -(-len(ids) // (page_entries // 2)))
    chosen = points[np.random.default_rng(len(ids)).choice(len(ids), groups, replace=False)]
    square = (chosen**2).sum(axis=1)
    nearest = np.argmin(square - 2 * points @ chosen.T, axis=1)
    if len(np.unique(nearest)) == 1:  # mostly equal points: any cut is as good
        nearest = np.arange(len(ids)) * groups // len(ids)
    page.children = [build(ids[nearest == g], points[nearest == g], pivot, page_entries) for g in np.unique(nearest)]
    page.ids = page.ids[:0]
    page.link()
    return page


class BestScores:
    """The ``k`` best (score, id) of each query so far, ties to the smaller id."""

    def __init__(self, worst: np.ndarray, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.worst = worst.copy()  # the k-th score so far; -inf while there are fewer

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each of ``queries`` and a column for each of ``ids``."""
        least = self.worst[queries]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(row):
            return
        changed = np.zeros(len(self.worst), dtype=bool)
        changed[queries[row]] = True
        old = changed[self.query]
        query = np.concatenate((self.query[old], queries[row]))
        found, score = np.concatenate((self.ids[old], ids[column])), np.concatenate((self.scores[old], scores[row, column]))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept, last = place < self.k, place == self.k - 1
        self.worst[query[last]] = score[last]
        self.query = np.concatenate((self.query[~old], query[kept]))
        self.ids = np.concatenate((self.ids[~old], found[kept]))
        self.scores = np.concatenate((self.scores[~old], score[kept]))


def limits(own: np.ndarray, worst: np.ndarray, reach: float) -> np.ndarray:
    """The distance within which a query's better vectors must lie, from its squared length and k-th score so far."""
    room = 1e-6 * (1 + reach + np.sqrt(own))  # for rounding
    return np.sqrt(np.maximum(0, own + reach * reach - 2 * worst)) + room


def between(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every query to every pivot, which has one more component."""
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots[:, :-1].T
    return np.sqrt(np.maximum(squares, 0))


def search(root: Page, query_ids: np.ndarray, vectors: np.ndarray, worst: np.ndarray, reach: float, k: int) -> BestScores:
    """The ``k`` largest inner products of every query that reach its ``worst`` known one, without its own id.

    ``reach`` is the length of all stored points.

    Best-first over the pages, for a block of queries at once: a page in the
    queue carries the queries that may still find something there.
    """
    points = np.column_stack((vectors, np.zeros(len(vectors))))
    own = (vectors**2).sum(axis=1)
    best = BestScores(worst, k)
    everyone = np.arange(len(vectors))
    start = distances_to(points, root.pivot)
    queue, entered = [(0.0, 0, root, everyone, start)], 1
    while queue:
        _, _, page, queries, distance = heapq.heappop(queue)
        limit = limits(own[queries], best.worst[queries], reach)
        active = distance - page.radius <= limit
        queries, distance, limit = queries[active], distance[active], limit[active]
        if not len(queries):
            continue
        reaches = np.abs(distance[:, None] - page.distances) - (page.radii if page.children else 0) <= limit[:, None]
        at = np.flatnonzero(reaches.any(axis=0))
        if not page.children:
            scores = vectors[queries] @ page.points[at, :-1].T
            scores[query_ids[queries][:, None] == page.ids[at]] = -np.inf
            best.add(queries, page.ids[at], scores)
            continue
        for i in at.tolist():
            some = reaches[:, i]
            d = distances_to(points[queries[some]], page.points[i])
            least = d - page.radii[i]
            heapq.heappush(queue, (float(np.median(least)), entered, page.children[i], queries[some], d))
            entered += 1
    return best


def open_trees(vectors: np.ndarray, worst: np.ndarray, pivots: np.ndarray, radii: np.ndarray, reach: float) -> np.ndarray:
    """For each query, the trees apart from its nearest one that can hold a vector as good as its ``worst`` known one."""
    distance = between(vectors, pivots)
    within = distance - radii <= limits((vectors**2).sum(axis=1), worst, reach)[:, None]
    within[np.arange(len(vectors)), np.argmin(distance, axis=1)] = False
    return within


def _rows(tree: int, root: Page) -> pd.DataFrame:
    rows, waiting = [], [(root, -1)]
    while waiting:
        page, parent = waiting.pop()
        number = len(rows)
        data = (page.ids, page.points, page.distances) if not page.children else (page.ids, page.ids, page.ids)
        rows.append((tree, number, parent, page.pivot.tobytes(), page.radius, page.parent_distance, *(x.tobytes() for x in data)))
        waiting += [(child, number) for child in page.children]
    return pd.DataFrame(rows, columns=[f.split()[0] for f in _PAGE_FIELDS.split(", ")])


def _tree(rows: pd.DataFrame) -> Page:
    pages: list[Page] = []
    for row in rows.sort_values("page").itertuples():
        pivot = np.frombuffer(row.pivot)
        points = np.frombuffer(row.points).reshape(-1, len(pivot)) if row.ids else np.zeros((0, len(pivot)))
        page = Page(pivot, row.radius, row.parent_distance, [], np.frombuffer(row.ids, np.int64), points, np.frombuffer(row.distances))
        pages.append(page)
        if row.parent >= 0:
            pages[row.parent].children.append(page)
    for page in pages:
        page.link()
    return pages[0]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, never the query's own id.

    Both tables have an id and an array of whole numbers. Rows whose id,
    vector or any component is null take no part; shorter vectors count as
    padded with zeros. Rows equal in id and vector are one vector. Returns
    (query_id, rank, vec_id, score), rank 1 first, ties to the smaller id, and
    fewer rows where there are fewer vectors. Sums of products must stay below
    2**53. The pivots of the trees are known to every task: one vector for
    each ``TREE_VECTORS`` of the table.
    """
    def read(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return whole.where(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))

    points, asked = stored(read(vectors)), stored(read(queries))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    measure = lambda df: df.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(square), F.lit(0.0))).first()
    (n, size, longest), (n_asked, size_asked, longest_asked) = measure(points), measure(asked)
    if longest * longest_asked >= 2.0**106:
        raise ValueError("the vectors' inner products can exceed 2**53")
    width, reach = max(size, size_asked), float(np.sqrt(longest))
    def matrix(values: pd.Series) -> np.ndarray:
        out = np.zeros((len(values), width))
        for row, value in enumerate(values):
            out[row, : len(value)] = value
        return out

    def lengthened(v: np.ndarray) -> np.ndarray:
        return np.column_stack((v, np.sqrt(np.maximum(reach * reach - (v**2).sum(axis=1), 0))))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            x = lengthened(matrix(rows["v"]))
            yield rows.assign(tree=np.argmin((pivots**2).sum(axis=1) - 2 * x @ pivots.T, axis=1))

    def plant(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.loc[~rows.assign(v=rows["v"].map(bytes)).duplicated(["id", "v"])].sort_values("id")
        return _rows(int(key[0]), build(rows["id"].to_numpy(np.int64), lengthened(matrix(rows["v"]))))

    def ask(pages: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if len(pages) and len(block):
            block = block.loc[~block.assign(v=block["v"].map(bytes)).duplicated(["id", "v"])]
            ids = block["id"].to_numpy(np.int64)
            best = search(_tree(pages), ids, matrix(block["v"]), block["worst"].to_numpy(float), reach, k)
            return pd.DataFrame({"query_id": ids[best.query], "vec_id": best.ids, "score": np.rint(best.scores).astype(np.int64)})
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "vec_id", "score")})

    def searched(wanted: DataFrame) -> DataFrame:
        """Search the tree named in each row; many queries of a tree are spread over blocks."""
        wanted = stored(wanted)
        blocks = wanted.groupBy("tree").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        pages = index.join(blocks, "tree").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        queries = wanted.join(blocks, "tree").withColumn("block", F.pmod(F.xxhash64("id", "v"), F.col("blocks")).cast("int"))
        renewed = lambda df: df.toDF(*df.columns)  # both sides descend from ``wanted``, which Spark can't tell apart
        return stored(
            renewed(pages).groupBy("tree", "block")
            .cogroup(renewed(queries).groupBy("tree", "block"))
            .applyInPandas(ask, "query_id long, vec_id long, score long")
        )

    chosen = points.orderBy(F.xxhash64("id", "v"), "id").limit(1 + n // TREE_VECTORS).toPandas()
    pivots = lengthened(matrix(chosen["v"])) if n else np.zeros((1, width + 1))
    dealt = stored(points.mapInPandas(deal, "id long, v array<double>, tree int"))
    parts = dealt.groupBy("tree").agg(F.ceil(F.count("*") / (2 * TREE_VECTORS)).alias("parts"))
    part = F.pmod(F.xxhash64("id", "v"), F.col("parts"))  # a dense neighbourhood gets several trees
    index = stored(
        dealt.join(parts, "tree").select("id", "v", (part * len(pivots) + F.col("tree")).cast("int").alias("tree"))
        .groupBy("tree").applyInPandas(plant, _PAGE_FIELDS)
    )
    roots = index.where("parent < 0").select("tree", "pivot", "radius").toPandas()
    numbers, radii = roots["tree"].to_numpy(), roots["radius"].to_numpy(float)
    centres = np.array([np.frombuffer(p) for p in roots["pivot"]]).reshape(len(roots), width + 1)

    def nearest_tree(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(roots):
                yield rows.assign(tree=numbers[np.argmin(between(matrix(rows["v"]), centres), axis=1)], worst=-np.inf)

    def other_trees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(roots):
                row, tree = np.nonzero(open_trees(matrix(rows["v"]), rows["worst"].to_numpy(float), centres, radii, reach))
                yield rows.iloc[row].assign(tree=numbers[tree])

    fields = "id long, v array<double>, tree int, worst double"
    near = searched(asked.mapInPandas(nearest_tree, fields))
    known = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))
    bounded = asked.join(known, "id", "left").withColumn("worst", F.coalesce(F.col("worst").cast("double"), F.lit(float("-inf"))))
    best = near.unionByName(searched(bounded.mapInPandas(other_trees, fields)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
