"""Approximate nearest neighbours by cosine, with a permutation index.

Every vector is represented by its nearest pivots in order. It is posted in the
inverted files of the first few. A query looks into the files of its own
nearest pivots, ranks the vectors there by the footrule distance between the
two orders, and compares the best of them exactly.

Equal vectors are one entry, which carries the smallest ids: no other copy can
be among a query's nearest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.plans.storage import checkpoint
from ledgerframe.plans.topk import top_k_per_group

MAX_PIVOTS = 256
# Pivots in a vector's order, files that hold it, and files that a query reads. With vectors that
# hardly cluster, a query's files must cover most of the table to hold 0.9 of its nearest.
ORDER, POSTED, PROBED = 24, 8, 24
# The share of a file that is compared exactly, and how many vectors at least.
RERANKED, LEAST_RERANKED = 0.5, 256
# Files are split into shares of about so many vectors, and their queries into shares of as many queries.
SHARE_ROWS = 20_000
# By how much a cosine may differ between two orders of summing it.
ROUNDING = 1e-9


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def with_pivot_order(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``: the numbers of the nearest pivots, nearest first."""

    def order(batches):
        for batch in batches:
            near = _unit(_matrix(batch.column("embedding"))) @ pivots.T
            first = np.argsort(-near, axis=1, kind="stable")[:, :ORDER].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(first), pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    return vectors.mapInArrow(order, ", ".join(f"{name} {kind}" for name, kind in [*vectors.dtypes, ("pivots", "array<int>")]))


def search_file(table: pa.Table, n_pivots: int, k: int) -> pa.Table:
    """Compare the queries (rows with a ``query``) with the vectors of one share of an inverted file."""
    asked = table["query"].is_valid().to_numpy()
    queries, held = table.filter(pa.array(asked)), table.filter(pa.array(~asked))
    out: dict[str, list[np.ndarray]] = {"query": [], "vec_id": [], "score": []}
    if len(queries) and len(held):
        vectors, order = _matrix(held["embedding"]), _matrix(held["pivots"], np.int64)
        norms = np.linalg.norm(vectors, axis=1)
        length = order.shape[1]
        # A pivot outside a vector's order counts as standing right behind it.
        place = np.full((len(held), n_pivots), length, np.int16)
        np.put_along_axis(place, order, np.arange(length, dtype=np.int16)[None, :], 1)
        ids, reranked = held["ids"].to_pylist(), max(LEAST_RERANKED, int(RERANKED * len(held)))
        for query, vector, own in zip(queries["query"].to_pylist(), _matrix(queries["embedding"]), _matrix(queries["pivots"], np.int64), strict=True):
            near = np.arange(len(held))
            if len(near) > reranked:
                footrule = np.abs(place[:, own] - np.arange(length, dtype=np.int16)).sum(1)
                near = np.flatnonzero(footrule <= np.partition(footrule, reranked)[reranked])
            score = vectors[near] @ vector / (norms[near] * np.linalg.norm(vector))
            # All that may tie with the k-th once rounding is the same for all.
            best = near[score >= np.partition(score, -k)[-k] - ROUNDING] if len(near) > k else near
            exact = (vectors[best] * vector).sum(1) / (norms[best] * np.sqrt((vector * vector).sum()))
            found = sorted((-s, i) for s, b in zip(exact.tolist(), best.tolist(), strict=True) for i in ids[b])[:k]
            out["query"].append(np.full(len(found), query))
            out["vec_id"].append(np.array([i for _, i in found]))
            out["score"].append(np.array([-s for s, _ in found]))
    kinds = {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table({name: pa.array(np.concatenate(v) if v else [], kinds[name]) for name, v in out.items()})


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` (vec_id, embedding) that ``queries`` selects, among all other rows.

    Returns query_id, rank from 1, vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. Vectors that are null or zero, hold
    a null or non-finite component, have no vec_id or not the most common length
    take no part. A repeated row counts as one. Other columns are ignored.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select("vec_id", "embedding")
    valid = valid.where(F.size("embedding") == F.lit(valid.agg(F.mode(F.size("embedding"))).first()[0] or 0))
    copies = top_k_per_group(valid.distinct(), ["embedding"], [F.col("vec_id")], k + 1, "vec_id")
    distinct = checkpoint(copies.groupBy("embedding").agg(F.collect_list("vec_id").alias("ids")))
    n = distinct.count()
    wanted = min(MAX_PIVOTS, max(8, math.isqrt(4 * n)))
    sample = distinct.select("embedding").orderBy(F.xxhash64("embedding")).limit(wanted).toArrow()
    pivots = _unit(_matrix(sample["embedding"])) if n else np.zeros((0, 1))
    files = max(1, len(pivots))

    asked = valid.where(queries)
    groups = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    held = with_pivot_order(distinct, pivots).withColumn("file", F.explode(F.slice("pivots", 1, POSTED if files > PROBED else 1)))
    looking = with_pivot_order(groups, pivots).withColumn("file", F.explode(F.slice("pivots", 1, PROBED)))
    rows = checkpoint(held.withColumn("query", F.lit(None).cast("long")).unionByName(looking, allowMissingColumns=True))
    # Every share of a file's vectors meets every share of its queries. One row for each of at most MAX_PIVOTS files.
    is_query = F.col("query").isNotNull()
    shares = rows.groupBy("file").agg(*(F.greatest(F.ceil(F.count(F.when(own, 1)) / SHARE_ROWS), F.lit(1)).cast("int").alias(name) for name, own in (("shares", ~is_query), ("query_shares", is_query))))

    def share(count: str, fixed: Column) -> Column:
        own = F.pmod(F.xxhash64("embedding"), F.col(count)).cast("int")
        return F.explode(F.when(fixed, F.array(own)).otherwise(F.sequence(F.lit(0), F.col(count) - 1)))

    dealt = rows.join(F.broadcast(shares), "file").withColumn("share", share("shares", ~is_query)).withColumn("query_share", share("query_shares", is_query))
    found = dealt.groupBy("file", "share", "query_share").applyInArrow(lambda table: search_file(table, files, k + 1), "query long, vec_id long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    merged = merged.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    members = asked.distinct().withColumnRenamed("vec_id", "query_id").join(groups, "embedding").select("query_id", "query")
    others = members.join(merged, "query").where("vec_id <> query_id")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth vector."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
