"""Link documents whose sets of word shingles have a Jaccard similarity of 0.75 or more.

The join is exact and treats small and large sets differently. Of a small set
it enumerates subsets of a fixed size, which two similar sets must share; large
sets are found by scanning inverted lists of single shingles. The size that
divides them is where enumerating becomes dearer than scanning.

Two steps keep the join small. Equal sets count as one. And a set can only
have a partner if three quarters of its shingles occur in other sets as well,
which most documents fail: a first pass counts that over all documents with
packed hashes.

A group of similar documents is never spelled out in pairs. Lists whose
members are already linked need no further comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.hashing import mix, shingle_hashes
from ledgerframe.plans.storage import checkpoint, fresh_dir, shuffles_removed_after_use, write_table

# Two sets link when 100 * |intersection| >= SIMILAR * |union|.
SIMILAR = 75
SUBSET = 2
# Larger sets are never enumerated: they have hundreds of subsets.
MOST_ENUMERATED = 64
# Texts are hashed together up to so many bytes, or one at a time if they are longer.
BYTES_AT_ONCE = 1 << 20
# Hashes gathered before they are handed on; each takes about 30 bytes of memory then.
HASHES_AT_ONCE = 1 << 21
# Sets handed on together.
SETS_AT_ONCE = 500
# In lists of up to so many sets, all are compared with one another at once.
HUBS = 64
# Shingles of a set that look for a first partner.
LEAST_SHINGLES = 8
# How often each set then looks for a partner in another group, before all are compared that may still be similar; each turn costs a pass over the sets.
TURNS = 1


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts, held = [], 0
    for value in batch.column("text").cast(pa.binary()):
        text = value.as_py() or b""
        if texts and held + len(text) > BYTES_AT_ONCE:
            yield from shingle_hashes(texts)
            texts, held = [], 0
        texts.append(text)
        held += len(text)
    if texts:
        yield from shingle_hashes(texts)


def _fingerprint(shingles: np.ndarray) -> int:
    """One hash of a whole set; 0 for the empty set."""
    return int(mix((mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))).view(np.int64)[0]) if len(shingles) else 0


def _deal_hashes(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingle hashes of all documents, packed by bucket: a row for each task and bucket.

    Bucket 0 also lists the task's documents; equal sets of a task are dealt out once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, docs, sets, held = TaskContext.get().partitionId() << 20, [], {}, 0
        number = np.min_scalar_type(buckets)

        def close() -> Iterator[pa.RecordBatch]:
            hashes, bucket = (np.concatenate([*(s[k] for s in sets.values()), np.zeros(0, kind)]) for k, kind in enumerate(("<u4", number)))
            owner = np.repeat(np.arange(len(sets), dtype=np.uint32), [len(s) for s, _ in sets.values()])
            order = np.argsort(bucket, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(bucket, minlength=buckets)))
            for b in range(buckets):
                own = order[ends[b] : ends[b + 1]]
                counts = np.bincount(owner[own], minlength=len(sets)).astype("<u4")
                listed = [pa.array([[d[k] for d in docs] if b == 0 else None], pa.list_(pa.int64())) for k in range(4)]
                packed = [pa.array([x.tobytes()], pa.binary()) for x in (hashes[own], counts)]
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([b]), *packed, *listed], ["chunk", "bucket", "hashes", "counts", "row_ids", "doc_ids", "sizes", "sets"])

        for batch in batches:
            for row_id, doc_id, own in zip(*(batch.column(c).to_pylist() for c in ("row_id", "doc_id")), _sets(batch), strict=True):
                name = _fingerprint(own)
                docs.append((row_id, doc_id, len(own), name))
                if name not in sets:
                    sets[name] = own.astype("<u4"), ((own >> np.uint64(32)) % np.uint64(buckets)).astype(number)
                    held += len(own)
                if held >= HASHES_AT_ONCE:
                    yield from close()
                    chunk, docs, sets, held = chunk + 1, [], {}, 0
        if docs:
            yield from close()

    return docs.mapInArrow(
        deal, "chunk long, bucket long, hashes binary, counts binary, row_ids array<long>, doc_ids array<long>, sizes array<long>, sets array<long>"
    )


def _count_repeated(table: pa.Table) -> pa.Table:
    """Of one bucket: how many of each set's hashes occur in other sets, in place of the hashes."""
    packed = [np.frombuffer(x, "<u4") for x in table["hashes"].to_pylist()]
    hashes = np.concatenate(packed)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.zeros(len(hashes) + 1, np.int64)
    repeated[1:][order] = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(hashes) else 0
    sums, at, out = np.cumsum(repeated), 0, []
    for own in table["counts"].to_pylist():
        ends = at + np.append(0, np.cumsum(np.frombuffer(own, "<u4").astype(np.int64)))
        out.append(np.diff(sums[ends]).astype("<u4").tobytes())
        at = int(ends[-1])
    return table.select(["chunk", "row_ids", "doc_ids", "sizes", "sets"]).add_column(1, "repeated", pa.array(out, pa.binary()))


def _of_documents(table: pa.Table) -> pa.Table:
    """Of one task's documents: row_id, doc_id, size of the set, its fingerprint, and how many of its shingles are repeated."""
    listed = table.filter(table["sets"].is_valid())
    row_ids, doc_ids, sizes, sets = (listed[c].combine_chunks().flatten() for c in ("row_ids", "doc_ids", "sizes", "sets"))
    repeated = np.sum([np.frombuffer(x, "<u4") for x in table["repeated"].to_pylist()], 0).astype(np.int64)
    _, first, number = np.unique(sets.to_numpy(), return_index=True, return_inverse=True)
    place = np.argsort(np.argsort(first))  # sets are numbered as they first occur
    return pa.table({"row_id": row_ids, "doc_id": doc_ids, "n_shingles": sizes, "node": sets, "repeated": repeated[place[number]]})


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, SETS_AT_ONCE):
            part = batch.slice(k, SETS_AT_ONCE)
            shingles = pa.array([np.sort(s.view(np.int64)) for s in _sets(part)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("node"), shingles], ["node", "shingles"])


def _prefix(shared: int) -> Column:
    """The first shingles of a set, enough to hold ``shared`` of those it has in common with any similar set."""
    least = F.ceil(F.col("n") * SIMILAR / 100)
    return F.slice("shingles", 1, (F.col("n") - least + shared).cast("int"))


def _enumerated_up_to(sets: DataFrame) -> int:
    """The largest size of set for which enumerating subsets costs less than scanning lists."""
    alike = sets.where(SIMILAR * F.col("n") <= 100 * MOST_ENUMERATED)
    singles = alike.select(F.explode(_prefix(1)).alias("key"), "n")
    lists = singles.groupBy("key", "n").count()
    costs = lists.join(lists.groupBy("key").agg(F.sum("count").alias("scanned")), "key").groupBy("n").agg(F.sum(F.col("count") * F.col("scanned")).alias("scan"))
    sizes = alike.where(F.col("n") <= MOST_ENUMERATED).groupBy("n").agg(F.count("*").alias("sets"))
    total, best, chosen = 0, 0, 0
    for n, scan, count in sorted(map(tuple, costs.join(sizes, "n").collect())):  # one row for each small size
        prefix = n - -(-n * SIMILAR // 100) + SUBSET
        total += count * prefix * (prefix - 1) // 2 - scan
        if total < best:
            best, chosen = total, n
    return chosen


def with_keys(sets: DataFrame) -> DataFrame:
    """node, n and ``keys`` of each set: any two similar sets share a key."""
    small = _enumerated_up_to(sets)
    subsets = F.flatten(F.transform(_prefix(SUBSET), lambda x, i: F.transform(F.slice(_prefix(SUBSET), i + 2, MOST_ENUMERATED), lambda y: F.xxhash64(x, y))))
    none = F.array().cast("array<long>")
    # A small set can be similar to a large one, if it isn't much smaller.
    singles = F.when(100 * F.col("n") > SIMILAR * small, _prefix(1)).otherwise(none)
    return sets.select("node", "n", F.concat(singles, F.when(F.col("n") <= small, subsets).otherwise(none)).alias("keys"))


def rare_first(sets: DataFrame) -> DataFrame:
    """node, n and ``keys``: the first shingles of each set, in the order of how many of ``sets`` have them.

    Any two similar sets share one. Passages that many texts quote stand last, so that they make long
    lists only for texts that hold little else.
    """
    exploded = sets.select("node", "n", F.explode("shingles").alias("key"))
    counted = exploded.join(exploded.groupBy("key").count(), "key").groupBy("node").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("count", "key"))).alias("shingles"))
    return counted.select("node", "n", F.transform(_prefix(1), lambda x: x["key"]).alias("keys"))


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    of_both = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return of_both.where(100 * F.col("both") >= SIMILAR * (F.col("sizes") - F.col("both"))).select("a", "b")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the same nodes as those of each batch, each from a node straight to the smallest of its group."""
    for batch in batches:
        nodes, ends = np.unique(np.concatenate([batch.column(c).to_numpy() for c in "ab"]), return_inverse=True)
        ends, root = ends.reshape(2, -1), np.arange(len(nodes))
        while (root[ends[0]] != root[ends[1]]).any():
            np.minimum.at(root, root[ends].max(0), root[ends].min(0))
            while (root[root] != root).any():
                root = root[root]
        below = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], ["a", "b"])


def merge(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) with the groups joined that ``links`` (a, b) connect. Nodes without a row are their own root."""
    while True:
        for end in "ab" if roots is not None else "":
            links = links.join(roots.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = checkpoint(links.mapInArrow(_forest, "a long, b long"))
        if roots is not None and links.isEmpty():
            return roots
        # Only groups that are linked with no smaller one take others in, so that every root stays one step away.
        joined = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).join(links.select(F.col("a").alias("root")), "root", "left_anti").select("node", "root")
        if roots is not None:
            above = joined.select(F.col("node").alias("root"), F.col("root").alias("top"))
            joined = joined.union(roots.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")))
        roots = checkpoint(joined)


def _closest_of_others(least: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """For each node a partner (a, b) of another group, among two for each of its keys the one that shares most of them.

    Of each key's groups two are drawn by a hash that changes with ``turn``, so a node of either meets the other one.
    """
    placed = least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    drawn = F.struct(F.xxhash64("root", F.lit(turn)), F.xxhash64("node", F.lit(turn)), F.col("root").alias("hub_root"), F.col("node").alias("hub"), F.col("n").alias("hub_n"))
    hubs = placed.groupBy("key").agg(F.min(drawn).alias("low"), F.max(drawn).alias("high")).where("low.hub_root <> high.hub_root")
    met = placed.join(hubs, "key").select("node", "n", F.when(F.col("low.hub_root") == F.col("root"), F.col("high")).otherwise(F.col("low")).alias("h"))
    sized = met.where(F.least("n", "h.hub_n") * 100 >= F.greatest("n", "h.hub_n") * SIMILAR)
    return sized.groupBy("node", "h.hub").count().groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))


def linked_sets(sets: DataFrame) -> DataFrame:
    """node and root for each of ``sets`` (node, n, shingles) that is linked with a smaller one, directly or through others."""
    sized = F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * SIMILAR
    hub = (F.col("node").alias("hub"), F.col("n").alias("hub_n"))

    # First each set meets the one with which it shares most of its least shingles, among the first of those that have one of them.
    # That links most copies, and saves comparing them with one another.
    least = sets.select("node", "n", F.explode(F.slice("shingles", 1, LEAST_SHINGLES)).alias("key"))
    hubs = least.groupBy("key").agg(F.min(F.struct(*hub)).alias("h")).select("key", "h.*")
    shared = least.join(hubs, "key").where("node <> hub").where(sized).groupBy("node", "hub").count()
    closest = shared.groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    roots = merge(None, similar_pairs(closest, sets))
    for turn in range(TURNS):
        roots = merge(roots, similar_pairs(_closest_of_others(least, roots, turn), sets))

    keyed, first, share = with_keys(sets), True, 4
    while True:
        lists = keyed.join(roots, "node", "left").select("node", "n", F.coalesce("root", "node").alias("root"), F.explode("keys").alias("key"))
        open_ = lists.groupBy("key").agg((F.min("root") != F.max("root")).alias("open"), (F.count("*") > HUBS).alias("long"))
        known = checkpoint(lists.join(open_.where("open").drop("open"), "key"))
        # In each list that isn't linked throughout, all members meet those of other groups.
        hubs = known.where("NOT long").select("key", *hub, F.col("root").alias("hub_root"))
        some = known.where("long").groupBy("key", F.pmod(F.xxhash64("node"), F.lit(share))).agg(F.min(F.struct(*hub, F.col("root").alias("hub_root"))).alias("h"))
        if not first:  # of a long list only some, which then leave it: few at first, which link most copies
            hubs, share = hubs.union(some.select("key", "h.*")), 8 * share
        pairs = known.join(hubs, "key").where("root <> hub_root").where(sized)
        pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        roots = merge(roots, similar_pairs(pairs, sets))
        rest = known.where("long")
        if first:  # similar sets that only long lists hold are all among these
            keyed = rare_first(sets.join(rest.select("node").distinct(), "node", "left_semi"))
        else:
            rest = rest.select("key", "node", "n").join(some.select("key", F.col("h.hub").alias("node")), ["key", "node"], "left_anti")
            keyed = rest.groupBy("node", "n").agg(F.collect_list("key").alias("keys"))
        keyed, first = checkpoint(keyed), False
        if keyed.isEmpty():
            return roots


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``docs`` written as a table with one more column: ``row_id``, which no two rows share."""
    return write_table(docs.withColumn("row_id", F.monotonically_increasing_id()), fresh_dir(docs.sparkSession, "rows"))


def group_rows(rows: DataFrame) -> DataFrame:
    """Per row of ``rows`` (from ``numbered_rows``, with doc_id and text): what ``group_similar`` gives, row_id and group_id.

    ``group_id`` is the smallest row_id of the group, and so tells groups apart that have no doc_id.
    """
    with shuffles_removed_after_use(rows.sparkSession):
        found, nodes, roots = _found_groups(rows)
    members = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = members.groupBy("root").agg(F.min("row_id").alias("group_id"), F.min("doc_id").alias("component_id"))
    named = members.join(smallest, "root").select("node", "group_id", "component_id")
    return found.join(named, "node", "left").select(
        "row_id", "doc_id", "n_shingles", F.coalesce("group_id", "row_id").alias("group_id"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _found_groups(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's set; each distinct set that isn't empty, with its smallest ids; and the root of each that is linked."""
    spark = rows.sparkSession
    docs = rows.select("row_id", "doc_id", "text")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = _deal_hashes(docs, buckets).groupBy("bucket").applyInArrow(
        _count_repeated, "chunk long, repeated binary, row_ids array<long>, doc_ids array<long>, sizes array<long>, sets array<long>"
    )
    found = write_table(
        counted.groupBy("chunk").applyInArrow(_of_documents, "row_id long, doc_id long, n_shingles long, node long, repeated long"), fresh_dir(spark, "sets")
    )
    least = [F.min(c).alias(c) for c in ("row_id", "doc_id")]
    nodes = found.where("n_shingles > 0").groupBy("node").agg(*least, F.max("n_shingles").alias("n"), F.max("repeated").alias("repeated"))
    # Sets of one or two shingles are only similar to equal ones.
    hopeful = nodes.where(f"n > 2 AND 100 * repeated >= {SIMILAR} * n").select("row_id", "node")
    sets = docs.join(hopeful, "row_id").select("node", "text").mapInArrow(_shingle_sets, "node long, shingles array<long>")
    sets = write_table(sets.select("node", F.size("shingles").alias("n"), "shingles"), fresh_dir(spark, "shingles"))
    return found, nodes, linked_sets(sets)


def group_similar(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Words are runs of characters other than ASCII white space, with A-Z as a-z;
    a set holds a text's distinct runs of five words, or the whole sequence of
    fewer. Null texts and texts without words have no set and are linked with
    nothing. Rows with equal doc_id are documents of their own, and so are rows
    without one; a group of only such rows has no component_id. Other columns are ignored.
    """
    return group_rows(numbered_rows(docs.select("doc_id", "text"))).select("doc_id", "n_shingles", "component_id")


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document's shingle set, and the group of similar documents that it belongs to."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
