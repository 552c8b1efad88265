"""Near-duplicate vectors by product quantisation.

Vectors lie in inverted lists around coarse centres. In its list a vector is
kept as a code: for each of several subspaces the nearest codeword of what the
centre leaves over. A query visits the lists of its nearest centres and sums
table look-ups to get its distance to every coded vector. The code's own error
is known, so by the triangle inequality no near neighbour of a visited list is
missed. What may be near enough is then compared by exact cosine.

How many lists a query visits is measured on vectors of the sample that are
left out when the centres are fitted: enough of them that a neighbour just near enough is rarely missed.

Equal vectors are one vector with a number of copies. Long lists are split
into blocks, and queries go to all blocks of a list. A block reports how many
links each vector has and which of its vectors hang together, never the pairs
themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.operators.graph import linked_groups
from jobwatch.session import ensure_checkpoint_dir

LEAST_COSINE = 0.9
LIST_SIZE = 1_000
"""There is about one list for so many vectors, up to ``MOST_LISTS``."""

MOST_LISTS = 16_384
SAMPLE_ROWS = 65_536
"""Centres and codewords are fitted on at most so many vectors. All vectors are coded and compared."""

FOUND_SHARE = 0.98
"""The share of neighbours at the least cosine whose lists the probes must reach."""

TRIAL_ROWS = 2_000
"""The number of probes is measured with at most so many vectors of the sample."""

SUBSPACES = 8
CODEWORDS = 32
BLOCK_ROWS = 2_000


def _nearest(x: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """The ``n`` nearest centres of each row, nearest first."""
    out = np.empty((len(x), min(n, len(centres))), np.int64)
    half = (centres**2).sum(axis=1) / 2
    for i in range(0, len(x), 1024):
        far = half - x[i : i + 1024] @ centres.T
        if n == 1:
            out[i : i + 1024, 0] = far.argmin(axis=1)
        else:
            out[i : i + 1024] = np.argsort(far, axis=1, kind="stable")[:, : out.shape[1]]
    return out


def k_means(x: np.ndarray, k: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Centres of ``k`` clusters, or of fewer where there are fewer rows; empty clusters keep their centre."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        of = _nearest(x, centres)[:, 0]
        sizes = np.bincount(of, minlength=len(centres))
        order = np.argsort(of, kind="stable")
        full = np.flatnonzero(sizes)
        centres[full] = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[full]) / sizes[full, None]
    return centres


def enough_probes(x: np.ndarray, centres: np.ndarray, least_cosine: float, seed: int = 1) -> int:
    """How many lists unit vectors must visit to find a neighbour in a random direction at just ``least_cosine``.

    Two vectors find each other if either one visits the other's list. No
    closer neighbour is harder to find.
    """
    aside = np.random.default_rng(seed).normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    y = least_cosine * x + np.sqrt(1 - least_cosine**2) * np.divide(aside, length, out=np.zeros_like(aside), where=length > 1e-9)

    def place(queries: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """How many centres are nearer to each query than that of the given list."""
        half = (centres**2).sum(axis=1) / 2
        out = np.empty(len(queries), np.int64)
        for i in range(0, len(queries), 500):
            far = half - queries[i : i + 500] @ centres.T
            out[i : i + 500] = (far < np.take_along_axis(far, lists[i : i + 500, None], axis=1)).sum(axis=1)
        return out

    places = np.minimum(place(x, _nearest(y, centres)[:, 0]), place(y, _nearest(x, centres)[:, 0]))
    return 1 + int(np.quantile(places, FOUND_SHARE, method="higher"))


@dataclass
class Quantiser:
    centres: np.ndarray
    codewords: list[np.ndarray]
    """For each subspace the codewords of what the centres leave over."""
    probes: int

    @classmethod
    def fit(cls, x: np.ndarray, lists: int, least_cosine: float = LEAST_COSINE) -> Quantiser:
        # Vectors that shaped the centres lie nearer to them than others do, so the trial needs some that did not.
        x = x[np.random.default_rng(2).permutation(len(x))]
        trial = min(TRIAL_ROWS, len(x) // 10)
        centres = k_means(x[trial:], lists)
        rest = x - centres[_nearest(x, centres)[:, 0]]
        words = [k_means(part, CODEWORDS) for part in np.array_split(rest, min(SUBSPACES, x.shape[1]), axis=1)]
        return cls(centres, words, enough_probes(x[:trial] if trial else x, centres, least_cosine))

    def encode(self, x: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of vectors of one list, and how far each vector is from what its code stands for."""
        parts = np.array_split(x - centre, len(self.codewords), axis=1)
        codes = np.stack([_nearest(p, c)[:, 0] for p, c in zip(parts, self.codewords, strict=True)], axis=1)
        error = sum(((p - c[i]) ** 2).sum(axis=1) for p, c, i in zip(parts, self.codewords, codes.T, strict=True))
        return codes, np.sqrt(error)

    def distances(self, queries: np.ndarray, centre: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of queries to coded vectors, summed from one table for each subspace."""
        out = np.zeros((len(queries), len(codes)), np.float32)
        for part, words, code in zip(np.array_split(queries - centre, len(self.codewords), axis=1), self.codewords, codes.T, strict=True):
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ words.T + (words**2).sum(axis=1)
            out += table.astype(np.float32)[:, code]
        return out


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the least item that links ``(a, b)`` lead to."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all() and (label[a] == label[b]).all():
            return label
        label = new


def _link_block(quantiser: Quantiser, least_cosine: float, table: pa.Table) -> pa.Table:
    """Compares the queries of a block with its members."""
    number = table["list"][0].as_py()
    member = table["member"].to_numpy()
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    unit, probes = _unit(_matrix(table["vector"])), _matrix(table["lists"])
    m, q = np.flatnonzero(member), np.flatnonzero(~member)
    found_q, found_m = [], []
    if len(m) and len(q):
        centre = quantiser.centres[number]
        codes, error = quantiser.encode(unit[m], centre)
        reach = (np.sqrt(2 - 2 * least_cosine) + error + 1e-3) ** 2
        for part in np.array_split(q, len(q) // 500 + 1):
            i, j = np.nonzero(quantiser.distances(unit[part], centre, codes) <= reach)
            for at in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
                x, y = part[i[at]], m[j[at]]
                near = ((unit[x] * unit[y]).sum(axis=1) >= least_cosine) & (ids[x] != ids[y])
                found_q.append(x[near])
                found_m.append(y[near])
    x, y = (np.concatenate(f) if f else np.zeros(0, np.int64) for f in (found_q, found_m))
    # The member counts the link itself when it visits the query's list; else it is counted here.
    alone = ~(probes[y] == probes[x, :1]).any(axis=1) if len(x) else np.zeros(0, bool)
    distinct, place = np.unique(ids, return_inverse=True)
    links = np.bincount(place[x], copies[y], len(distinct)) + np.bincount(place[y[alone]], copies[x[alone]], len(distinct))
    group = _local_groups(len(distinct), place[x], place[y])
    some = np.unique(np.concatenate((place[x], place[y])))
    return pa.table({"node": distinct[some], "links": links[some].astype(np.int64), "linked": distinct[group[some]]})


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``least_cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors it is linked with
    directly), ``component_id`` (the least ``vec_id`` that links lead to) and
    ``kept`` (the vector is that one), one row for each row of ``vectors``.
    Vectors that are null, empty or zero or that hold a null or a number that
    isn't finite link with nothing, nor do rows without an id or vectors of
    different lengths. Repeated rows count once. Different vectors with one id
    are in one group, and their links add up.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
        .withColumn("node", F.xxhash64("vector"))
    )
    rows = usable.select("vec_id", "node").distinct()
    copies = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    nodes = usable.groupBy("node").agg(F.first("vector").alias("vector")).join(copies, "node").checkpoint()
    # One row for each length that vectors have: hardly ever more than one.
    lengths = nodes.groupBy(F.size("vector").alias("length")).count().filter("count > 1").collect()
    found = spark.createDataFrame([], "node long, links long, linked long")
    for r in lengths:
        found = found.union(_links(nodes.filter(F.size("vector") == r["length"]), r["count"], least_cosine))
    same_id = rows.select("node", F.min("node").over(Window.partitionBy("vec_id")).alias("linked")).filter("node <> linked")
    groups = linked_groups(found.select(F.col("node").alias("a"), F.col("linked").alias("b")).union(same_id))
    known = (
        nodes.select("node", "copies", "least_id")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = known.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_nodes = known.join(least, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    of_ids = rows.join(of_nodes, "node").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return (
        vectors.select("vec_id")
        .join(of_ids, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )


def _links(nodes: DataFrame, count: int, least_cosine: float) -> DataFrame:
    """The links of different vectors of one length: ``(node, links, linked)``, several rows for a vector.

    ``links`` adds up to the copies of its neighbours; ``linked`` is a vector of its group.
    """
    spark = nodes.sparkSession
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(min(SAMPLE_ROWS, max(20_000, count // 50))).select("vector").toArrow()
    fitted = Quantiser.fit(_unit(_matrix(sample["vector"])), int(np.clip(count // LIST_SIZE, 1, MOST_LISTS)), least_cosine)
    shared = spark.sparkContext.broadcast(fitted)

    def visit(batches):
        for batch in batches:
            lists = _nearest(_unit(_matrix(batch.column("vector"))), shared.value.centres, shared.value.probes)
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1]), pa.array(lists.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "copies", "vector")), rows], ["node", "copies", "vector", "lists"])

    placed = nodes.select("node", "copies", "vector").mapInArrow(visit, "node long, copies long, vector array<double>, lists array<int>").checkpoint()

    def blocks(n: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_ROWS), F.lit(1)).cast("int")

    visits = placed.select("*", F.posexplode("lists").alias("nth", "list"))
    sizes = visits.groupBy("list").agg(blocks(F.count_if(F.col("nth") == 0)).alias("member_blocks"), blocks(F.count("*")).alias("query_blocks"))
    sized = visits.join(sizes, "list")

    def rows(of: DataFrame, member: bool) -> DataFrame:
        own, others = ("member_blocks", "query_blocks") if member else ("query_blocks", "member_blocks")
        names = ("member_block", "query_block") if member else ("query_block", "member_block")
        return of.select(
            "list",
            "node",
            "copies",
            "vector",
            "lists",
            F.lit(member).alias("member"),
            F.pmod(F.xxhash64("node"), F.col(own)).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(names[1]),
        )

    return (
        rows(sized.filter("nth = 0"), True)
        .unionByName(rows(sized, False))
        .groupBy("list", "member_block", "query_block")
        .applyInArrow(lambda table: _link_block(shared.value, least_cosine, table), "node long, links long, linked long")
        .checkpoint()
    )
