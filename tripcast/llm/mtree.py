"""Exact top-k search by inner product over a paged metric tree.

The index is an M-tree cut at its top: each subtree is one row that a task can hold.  It
consists of pages around a routing vector, with covering radius and distance to the
subtree's own routing vector.  For a query q, no vector within radius r of c scores more
than q.c + |q| r, and by the triangle inequality q.c itself is at most q.p + |q| d(p, c)
for the parent p.  A search visits pages in the order of these bounds, first with the
stored distances only, and stops when no page can beat the scores it has.

Each query starts in the subtree nearest to it.  With the ``k``-th score found there, it
goes on only to those subtrees whose bound reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.common import stored

SCALE = 64
REGIONS = 64  # routing vectors at the top, at most
SUBTREE_VECTORS = 8192
PAGE_VECTORS = 256
BLOCK_QUERIES = 512
SLACK = 1e-9  # relative allowance for rounding in bounds; scores are whole numbers

TREE = "tree int, ids array<long>, vectors binary, ends array<int>, centre array<int>, radius array<double>, parent array<double>"
BLOCK = "tree int, query_ids array<long>, queries binary, least array<double>"
HITS = "query_id long, id long, score long"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is not usable."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column):
        values = vector.values.to_numpy(zero_copy_only=False)
        row[:len(values)] = values
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0))


def _subtree(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """Order vectors into pages around routing vectors of their own."""
    pages = -(-len(ids) // PAGE_VECTORS)
    routing = np.arange(pages) * len(ids) // pages
    near = _distances(vectors, vectors[routing])
    home = near.argmin(1)
    order = np.lexsort((near[np.arange(len(ids)), home], home))
    ends, centre = [], []
    for page in range(pages):
        begin, stop = np.searchsorted(home[order], [page, page + 1])
        for end in range(begin + PAGE_VECTORS, stop + PAGE_VECTORS, PAGE_VECTORS):
            ends.append(min(end, stop))
            centre.append(begin)  # the routing vector itself, or an equal one, comes first
    ids, vectors = ids[order], vectors[order]
    starts = [0, *ends[:-1]]
    radius = [_distances(vectors[a:b], vectors[c:c + 1]).max() for a, b, c in zip(starts, ends, centre)]
    return ids, vectors, np.array(ends), np.array(centre), np.array(radius), _distances(vectors[centre], vectors[:1])[:, 0]


def in_reach(queries: np.ndarray, least: np.ndarray, routing: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Which regions, around ``routing`` with ``radius``, may hold a score of ``least`` for each query."""
    length = np.sqrt((queries * queries).sum(1))[:, None]
    bound = queries @ routing.T + length * radius
    return bound + SLACK * (1 + length * (1 + radius + np.sqrt((routing * routing).sum(1)))) >= least[:, None]


def search(tree: tuple, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of each query's best ``k`` in this subtree that reach ``least``,
    ties to smaller ids.

    Every query follows its own best-first order; those due at the same page share its scan.
    """
    ids, vectors, ends, centre, radius, parent = tree
    starts = np.concatenate([[0], ends[:-1]])
    length = np.sqrt((queries * queries).sum(1))
    slack = SLACK * (1 + length * (1 + np.sqrt((vectors * vectors).sum(1).max())))
    bound = (queries @ vectors[0] + slack)[:, None] + length[:, None] * (parent + radius)
    exact = np.zeros(bound.shape, bool)
    best = np.repeat(least[:, None], k, axis=1)
    found = []
    while True:
        page = bound.argmax(1)
        due = np.flatnonzero((top := bound[np.arange(len(page)), page]) >= best[:, 0])
        due = due[top[due] > -np.inf]
        if not len(due):
            break
        for p in np.unique(page[due]).tolist():
            here = due[page[due] == p]
            rough = here[~exact[here, p]]
            exact[rough, p] = True
            bound[rough, p] = np.minimum(bound[rough, p], queries[rough] @ vectors[centre[p]] + length[rough] * radius[p] + slack[rough])
            here = here[bound[here, p] >= best[here, 0]]
            here = here[bound[here, p] >= bound[here].max(1)]  # else another page is due first
            if not len(here):
                continue
            part = slice(starts[p], ends[p])
            scores = queries[here] @ vectors[part].T
            scores[query_ids[here][:, None] == ids[part]] = -np.inf
            bound[here, p] = -np.inf
            row, column = np.nonzero((scores >= best[here, :1]) & (scores > -np.inf))
            found.append((here[row], ids[part][column], scores[row, column]))
            best[here] = np.partition(np.hstack([best[here], scores]), -k, axis=1)[:, -k:]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    query, hit, score = map(np.concatenate, zip(*found))
    keep = score >= best[query, 0]
    query, hit, score = query[keep], hit[keep], score[keep]
    order = np.lexsort((hit, -score, query))
    query, hit, score = query[order], hit[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k  # equal vectors can tie in any number
    return query[keep], hit[keep], score[keep]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` vectors with the highest
    inner product, except those with its own id; ties go to the smaller id.

    Components are scaled and rounded down first, so scores are whole numbers.  Vectors
    that are null or hold a null, NaN or infinite component take no part, nor do rows
    without an id.  Shorter vectors count as filled up with zeros.  Repeated rows are
    candidates each.  Fewer than ``k`` candidates are all returned.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"))
                .where("id is not null and vector is not null"))

    data, asked = usable(vectors), usable(queries)
    total, width = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, longest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, longest or 0)
    regions = min(REGIONS, max(1, -(-total // SUBTREE_VECTORS)))
    routing = _matrix(pa.array([r.vector for r in data.orderBy(F.xxhash64("id"), "id").limit(regions).collect()],
                               pa.list_(pa.float64())), width)
    if not len(routing):
        return data.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _distances(_matrix(batch.column(1), width), routing)
            yield pa.RecordBatch.from_arrays([pa.array(near.argmin(1), pa.int32()), pa.array(near.min(1)), *batch.columns],
                                             names=["region", "distance", "id", "vector"])

    placed, starting = (rows.mapInArrow(nearest, "region int, distance double, id long, vector array<double>")
                        for rows in (data, asked))
    sizes = {r.region: r for r in placed.groupBy("region").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    split = [max(1, -(-sizes[r].n // SUBTREE_VECTORS)) if r in sizes else 1 for r in range(len(routing))]
    radius = np.array([sizes[r].radius if r in sizes else -np.inf for r in range(len(routing))])
    first = np.concatenate([[0], np.cumsum(split)]).tolist()
    of_region = [F.element_at(F.array(*map(F.lit, values)), F.col("region") + 1) for values in (split, first[:-1])]
    tree_of = (of_region[1] + F.pmod(F.xxhash64("id"), of_region[0])).cast("int")

    def build(table: pa.Table) -> pa.Table:
        own = _subtree(table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width))
        columns = [table["tree"][:1].combine_chunks().cast(pa.int32()), pa.array([own[0]], pa.list_(pa.int64())),
                   pa.array([own[1].tobytes()]), *(pa.array([x], pa.list_(pa.int32())) for x in own[2:4]),
                   *(pa.array([x], pa.list_(pa.float64())) for x in own[4:])]
        return pa.Table.from_arrays(columns, ["tree", "ids", "vectors", "ends", "centre", "radius", "parent"])

    def block(tree: int, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([tree], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([vectors.tobytes()]),
             pa.array([least], pa.list_(pa.float64()))], names=["tree", "query_ids", "queries", "least"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries by the tree they start in."""
        for batch in batches:
            tree, ids, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), width)
            for t in np.unique(tree).tolist():
                yield block(t, ids[tree == t], vectors[tree == t], np.full((tree == t).sum(), -np.inf))

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries by the further trees that their bounds reach."""
        for batch in batches:
            home, ids, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(2), width)
            least = batch.column(3).to_numpy(zero_copy_only=False)
            reach = in_reach(vectors, least, routing, radius)
            for region in range(len(routing)):
                for t in range(first[region], first[region + 1]):
                    if (due := reach[:, region] & (home != t)).any():
                        yield block(t, ids[due], vectors[due], least[due])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                array = lambda name: row[name].values.to_numpy(zero_copy_only=False)
                table = lambda name: np.frombuffer(row[name].as_py()).reshape(-1, width)
                tree = (array("ids"), table("vectors"), *map(array, ("ends", "centre", "radius", "parent")))
                ids, vectors, least = array("query_ids"), table("queries"), array("least")
                for at in range(0, len(ids), BLOCK_QUERIES):
                    part = slice(at, at + BLOCK_QUERIES)
                    query, hit, score = search(tree, vectors[part], ids[part], least[part], k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[part][query]), pa.array(hit), pa.array(score.astype(np.int64))],
                                                     names=["query_id", "id", "score"])

    trees = stored(placed.withColumn("tree", tree_of).select("tree", "id", "vector").groupBy("tree").applyInArrow(build, TREE))
    at_home = starting.select(tree_of.alias("tree"), "id", "vector")
    packs = max(1, -(-count // BLOCK_QUERIES))
    hits = stored(at_home.repartition(packs, "tree").mapInArrow(start, BLOCK).join(trees, "tree").mapInArrow(visit, HITS))
    known = hits.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    further = (at_home.join(known, "id", "left")
               .select("tree", "id", "vector", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
               .repartition(packs, "id").mapInArrow(go_on, BLOCK).join(trees, "tree").mapInArrow(visit, HITS))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (hits.union(further).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
