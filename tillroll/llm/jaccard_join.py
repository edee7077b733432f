"""Find all texts that share at least four fifths of their word shingles, exactly.

Jaccard distance is a metric, so distances to pivots bound the distance of two
texts. The join uses that three times, each time on what the last step left:

1. One-shingle sets are the first pivots. Every text lies nearest to the
   pivots it contains; with all shingles in one order, rare ones first, two
   texts within reach must meet at one of the first fifth of either. Texts are
   copied to all those regions, and regions with one text vanish.
2. Fixed parts of the shingle space are the next pivots. How many shingles two
   texts have in each part bounds how far they are apart; texts out of reach are parted.
3. What still hangs together is a cell: a family of copies. Cells are compared
   in blocks, each with itself and with every other block of its cell, so all
   links are seen. They are counted where they are found; pairs are never written.

Equal sets are one node throughout, however many texts have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from tillroll.llm.components import connected_components
from tillroll.llm.storage import materialise, materialise_in_order, number_within
from tillroll.llm.texts import WordHashes, blocks_of, map_texts, releasing, window_hashes

WORDS = 5
PARTS = 64  # at least; longer texts get more, about one for eight shingles
COUNTED = 4_000_000  # shingles that a task counts together
SLICES = 16  # of the shingles counted together, one at a time
COMMON_HERE = 3  # texts of one count that must share a shingle for it to be reported
COMMON_SHINGLES = 200_000
WIDE_REGION = 4096
BLOCK = 128


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct five-word shingles; of all its words if they are fewer."""
    codes = hashes.of(text.lower().split())
    return np.unique(window_hashes(codes, max(1, min(WORDS, len(codes)))))


def set_key(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes()))))


def _profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each part of the hash space, up to 255; the number of parts is a power of two."""
    bits = max(PARTS, len(shingles) // 8).bit_length() - 1
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _each_set(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """The distinct shingle sets of a task's texts and their keys, in groups of about `limit` shingles."""
    hashes = WordHashes()
    sets: dict[int, np.ndarray] = {}
    total = 0
    for batch in batches:
        for texts in blocks_of(batch.column(0)):
            for shingles in (shingle_set(t, hashes) for t in texts):
                key = set_key(shingles)
                if len(shingles) and key not in sets:
                    sets[key] = shingles
                    total += len(shingles)
            if total >= limit:
                yield list(sets.values()), np.fromiter(sets, np.int64, len(sets))
                sets, total = {}, 0
    if sets:
        yield list(sets.values()), np.fromiter(sets, np.int64, len(sets))


def _describe(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Two kinds of rows from one reading of the texts.

    A row with a profile describes a text: doc_id, the size of its shingle
    set, its node (the key of the set) and its profile. A row without one is a
    shingle (in `node`) that `size` texts of one task share.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    schema = StructType().add("doc_id", rows.schema["doc_id"].dataType).add("size", IntegerType()).add("node", LongType()).add("profile", BinaryType())

    def made(*columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, (columns[0].type, pa.int32(), pa.int64(), pa.binary()))], schema.names)

    def shared(sets: list[np.ndarray], ids: pa.DataType) -> Iterator[pa.RecordBatch]:
        # The sets are sorted, so one slice of the hash space after the other can be counted in little memory.
        edges = np.arange(1, SLICES, dtype=np.uint64) * np.uint64(2**64 // SLICES)
        cuts = [[0, *np.searchsorted(s, edges), len(s)] for s in sets]
        for k in range(SLICES):
            values, counts = np.unique(np.concatenate([s[c[k] : c[k + 1]] for s, c in zip(sets, cuts)]), return_counts=True)
            common = counts >= COMMON_HERE
            yield made(pa.nulls(common.sum(), ids), pa.array(counts[common]), pa.array(values[common].view(np.int64)), pa.nulls(common.sum()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, total, ids = WordHashes(), {}, 0, pa.null()
        for batch in batches:
            at, ids = 0, batch.column(1).type
            for block in blocks_of(batch.column(0)):
                sets = [shingle_set(t, hashes) for t in block]
                nodes = [set_key(s) for s in sets]
                yield made(batch.column(1).slice(at, len(block)), pa.array([len(s) for s in sets]), pa.array(nodes), pa.array([_profile(s) for s in sets]))
                at += len(block)
                total += sum(len(s) for s in sets)
                seen.update(zip(nodes, sets))
                if total >= COUNTED:
                    yield from shared(list(seen.values()), ids)
                    seen, total = {}, 0
        if seen:
            yield from shared(list(seen.values()), ids)

    return rows.mapInArrow(releasing(run), schema)


def common_shingles(described: DataFrame, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles over all texts, sorted, with their counts.

    They only set the order in which texts meet: any order gives the same
    links, but one that puts common passages last keeps regions small. So
    shingles that no task sees in several texts may be missing.
    """
    counted = described.where("profile IS NULL").groupBy("node").agg(F.sum("size").alias("texts"))
    rows = counted.orderBy(F.desc("texts"), "node").limit(most).toPandas()
    shingles = rows["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["texts"].to_numpy(np.int64)[order]


def _first_fifth(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The shingles at which a text must meet every text within reach: the first of a fifth, rare ones first."""
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        texts = np.where(common[at] == shingles, counts[at], 0)
        if texts.any():
            shingles = shingles[np.argsort(texts, kind="stable")]
    return shingles[: len(shingles) // 5 + 1]


def _regions(docs: DataFrame, text: str, commonest: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Texts that meet at a shingle: columns region, node and members (the region's size).

    Regions with the same members are one region.
    """
    common = docs.sparkSession.sparkContext.broadcast(commonest)
    routes = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, keys in _each_set(batches, COUNTED):
            firsts = [_first_fifth(s, *common.value) for s in sets]
            shingles, nodes = np.concatenate(firsts), np.repeat(keys, [len(f) for f in firsts])
            route = (shingles % np.uint64(routes)).astype(np.int32)
            order = np.argsort(route, kind="stable")
            cuts = np.flatnonzero(np.diff(route[order], prepend=-1, append=routes))
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array([route[p[0]] for p in parts], pa.int32()), *(pa.array([c[p].tobytes() for p in parts], pa.binary()) for c in (shingles, nodes))]
            yield pa.RecordBatch.from_arrays(columns, ["route", "shingles", "nodes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(a.as_py(), b.as_py()) for batch in batches for a, b in zip(batch.column(1), batch.column(2))]
        shingles = np.frombuffer(b"".join(a for a, _ in got), np.uint64)
        nodes = np.frombuffer(b"".join(b for _, b in got), np.int64)
        order = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[order], nodes[order]
        new = np.ones(len(nodes), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
        shingles, nodes = shingles[new], nodes[new]
        first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1]))) if len(nodes) else np.empty(0, np.int64)
        members = np.diff(np.append(first, len(nodes)))
        if not (members > 1).any():
            return
        scattered = nodes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        scattered = (scattered ^ (scattered >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        names = np.add.reduceat(scattered ^ (scattered >> np.uint64(32)), first)
        _, one = np.unique(names, return_index=True)
        chosen = np.zeros(len(first), bool)
        chosen[one] = True
        chosen &= members > 1
        rows = np.repeat(chosen, members)
        columns = [np.repeat(names.view(np.int64), members)[rows], nodes[rows], np.repeat(members, members)[rows]]
        for at in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in columns], ["region", "node", "members"])

    sent = docs.select(text).mapInArrow(releasing(send), "route int, shingles binary, nodes binary")
    return sent.repartition("route").mapInArrow(releasing(meet), "region long, node long, members long")


def _hang_together(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of neighbours, the first member of its component."""
    label = np.full(len(near), -1)
    for start in range(len(near)):
        if label[start] < 0:
            front = np.zeros(len(near), bool)
            front[start] = True
            while front.any():
                label[front] = start
                front = near[front].any(0) & (label < 0)
    return label


def _within_reach(sizes: np.ndarray, profiles: list[np.ndarray]) -> np.ndarray:
    """Which texts may share four fifths: their sets then differ in at most a ninth of both sizes together.

    Texts of like size have the same number of parts or twice as many; pairs of parts then count as one.
    """
    parts = np.array([len(p) for p in profiles])
    near = np.zeros((len(sizes), len(sizes)), bool)
    for n in np.unique(parts):
        rows = np.flatnonzero((parts == n) | (parts == 2 * n))
        counts = np.array([profiles[i].reshape(n, -1).sum(1, dtype=np.int32) for i in rows])
        for i, own in zip(rows, counts):
            if parts[i] == n:
                near[i, rows] = 9 * np.abs(counts - own).sum(1) <= sizes[rows] + sizes[i]
    return (near | near.T) & (5 * np.minimum(sizes[:, None], sizes[None]) >= 4 * np.maximum(sizes[:, None], sizes[None]))


def _edges_within_reach(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Edges a, b that keep together the texts of each region that may be within reach."""
    wide = regions.where(F.col("members") > WIDE_REGION)
    whole = wide.join(wide.groupBy("region").agg(F.min("node").alias("b")), "region").select(F.col("node").alias("a"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            flat = texts.flatten()
            nodes, sizes = (flat.field(k).to_numpy() for k in (0, 1))
            profiles = [np.frombuffer(p, np.uint8) for p in flat.field(2).to_pylist()]
            ends = np.concatenate(([0], np.cumsum(texts.value_lengths().to_numpy())))
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in zip(ends, ends[1:]):
                own = nodes[start:end]
                first = _hang_together(_within_reach(sizes[start:end], profiles[start:end]))
                moved = first != np.arange(len(own))
                a.append(own[moved])
                b.append(own[first[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    known = regions.where(F.col("members") <= WIDE_REGION).select("region", "node").join(sets.select("node", "size", "profile"), "node")
    gathered = known.groupBy("region").agg(F.collect_set(F.struct("node", "size", "profile")).alias("texts"))
    return gathered.select("texts").mapInArrow(run, "a long, b long").union(whole)


def linked_pairs(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """The matrix of which sets share at least four fifths with which others, counted exactly."""
    both = sets + others
    values, column = np.unique(np.concatenate(both), return_inverse=True)
    row = np.repeat(np.arange(len(both)), [len(s) for s in both])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(others)), np.float64)
    width = 8192
    for start in range(0, len(values), width):
        a, b = np.searchsorted(column, (start, start + width))
        holds = np.zeros((len(both), width), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        shared += holds[: len(sets)] @ holds[len(sets) :].T
    size = np.array([len(s) for s in both], float)
    union = size[: len(sets), None] + size[None, len(sets) :] - shared
    return 100 * shared >= 80 * union


def _compare(pairs: DataFrame) -> DataFrame:
    """The linked texts of two blocks, `texts` and `others` (null: the block itself).

    Column a is a node with links here, b one that it hangs together with and
    links the number of documents that it is linked to, without those of its own set.
    """

    def unpack(texts: list[dict]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        once = {t["node"]: t for t in texts}  # rows that repeat a document repeat its node
        copies = np.array([t["copies"] for t in once.values()], np.int64)
        return np.array(list(once), np.int64), copies, [np.frombuffer(t["shingles"], np.uint64) for t in once.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((3, 0), np.int64)]
            for texts, others in zip(batch.column(0), batch.column(1)):
                nodes, copies, sets = unpack(texts.as_py())
                if others.is_valid:
                    more, their_copies, rest = unpack(others.as_py())
                    near = np.zeros((len(nodes) + len(more),) * 2, bool)
                    near[: len(nodes), len(nodes) :] = linked_pairs(sets, rest)
                    near |= near.T
                    nodes, copies = np.concatenate([nodes, more]), np.concatenate([copies, their_copies])
                else:
                    near = linked_pairs(sets, sets)
                    np.fill_diagonal(near, False)
                links = near @ copies
                found.append(np.stack([nodes, nodes[_hang_together(near)], links])[:, links > 0])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["a", "b", "links"])

    return pairs.select("texts", "others").mapInArrow(run, "a long, b long, links long")


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Every two different blocks of a cell once, as cell, block and other.

    The blocks of a cell stand in a circle and each meets the half that follows it, so all have as many to meet.
    """
    cells = blocks.groupBy("cell").agg(F.count("block").alias("n")).where("n > 1")
    ahead = F.expr("explode(sequence(1L, CASE WHEN n % 2 = 0 AND 2 * block >= n THEN n DIV 2 - 1 ELSE n DIV 2 END, 1L))")
    meets = blocks.select("cell", "block").join(cells, "cell").where("n > 2 OR block = 0")
    return meets.select("cell", "block", "n", ahead.alias("ahead")).select("cell", "block", ((F.col("block") + F.col("ahead")) % F.col("n")).alias("other"))


def _links(docs: DataFrame, described: DataFrame, sets: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Edges a, b that join up the nodes that are linked, directly or over others.

    The sum of `links` over the rows of a node a is the number of documents with another set that it is linked to.
    """
    regions = materialise(_regions(docs, text, common_shingles(described)), "regions")
    cells = connected_components(_edges_within_reach(regions, sets)).withColumnRenamed("component", "cell")
    placed = materialise(number_within(materialise_in_order(cells, "cells"), ["cell"], "_n").withColumn("block", F.floor(F.col("_n") / BLOCK)).drop("_n"), "placed")

    # The shingles of a node are read again from one of its documents.
    wanted = placed.join(sets.select("node", "copies", F.col("first_id").alias("_id")), "node")
    found = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(wanted, "_id")

    def compute():
        hashes = WordHashes()

        def block(texts: list[bytes]) -> list[pa.Array]:
            made = [shingle_set(t, hashes) for t in texts]
            return [pa.array([set_key(s) for s in made]), pa.array([s.tobytes() for s in made], pa.binary())]

        return block

    kind = StructType().add("key", LongType()).add("shingles", BinaryType())
    read = map_texts(found, ["cell", "block", "node", "copies"], "_text", kind, compute).where("row.node = result.key").select("row.*", "result.shingles")
    packed = F.collect_list(F.struct("node", "copies", "shingles"))
    blocks = materialise(read.groupBy("cell", "block").agg(packed.alias("texts")), "blocks")
    alone = blocks.select("texts", F.lit(None).cast(blocks.schema["texts"].dataType).alias("others"))
    others = blocks.select("cell", F.col("block").alias("other"), F.col("texts").alias("others"))
    pairs = _block_pairs(blocks).join(blocks, ["cell", "block"]).join(others, ["cell", "other"])
    return materialise(_compare(alone.union(pairs.select("texts", "others"))), "links")


def _linked(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The result of link_documents with each row's node."""
    everything = materialise(_describe(docs, doc_id, text), "sets")
    described = everything.where("profile IS NOT NULL")
    sets = materialise(
        described.where("size > 0 AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("profile").alias("profile"), F.count("node").alias("copies")),
        "nodes",
    )
    named = docs.where(F.col(doc_id).isNotNull())
    links = _links(named, everything, sets, doc_id, text)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(links).join(counts, "node").join(sets, "node").select("node", "component", "first_id", "links")
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = sets.select("node", "first_id", "copies").join(joined.join(smallest, "component").select("node", "component_id", "links"), "node", "left")
    of_node = component.select("node", F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = described.join(of_node, "node", "left")
    linkable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    return found.select(
        "doc_id",
        "node",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(linkable, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(linkable, F.col("n_links")).otherwise(0).alias("n_links"),
    )


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    Returns doc_id, n_shingles, component_id, the smallest doc_id that can be
    reached over links, and n_links, the number of other documents that the
    document itself is linked to. Words are runs without ASCII white space, A to Z
    count as lower case, and fewer than five words are one shingle. Texts
    that are null or have no words link with nothing, and neither do documents without an
    id, whose component is null. Repeated rows are all returned, each counting as
    a document. The result is exact.
    """
    return _linked(docs, doc_id, text).drop("node")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` whose id is the smallest of their component, with all their columns.

    Rows that repeat an id with the same words stay together; with other words
    each is judged by its own text. Rows without an id all stay.
    """
    linked = _linked(docs, doc_id, text)
    copy = F.col("component_id") != F.col("doc_id")
    dropped = linked.where(copy).select(F.col("doc_id").alias("_id"), "node").distinct()
    both = dropped.join(linked.where(~copy).select(F.col("doc_id").alias("_id")), "_id", "left_semi")
    if both.isEmpty():  # the id alone tells which rows go
        return docs.join(dropped.select(F.col("_id").alias(doc_id)).distinct(), doc_id, "left_anti")

    def compute():
        hashes = WordHashes()
        return lambda texts: [pa.array([set_key(shingle_set(t, hashes)) for t in texts])]

    keyed = map_texts(docs, docs.columns, text, StructType().add("key", LongType()), compute)
    return keyed.join(dropped, (F.col(f"row.{doc_id}") == F.col("_id")) & (F.col("result.key") == F.col("node")), "left_anti").select("row.*")
