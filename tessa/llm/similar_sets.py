"""Near-duplicate documents by Jaccard similarity of their word shingles, with a prefix tree.

Every document becomes the ascending sequence of its shingle hashes, which is one global
order for all. Two sets that are similar enough share most shingles of each, so a set with too
many shingles that occur nowhere else is alone; most documents leave here. The rest are
brought together by their rarest shared shingles: if two sets are to overlap in ``m`` places,
they have one of their ``size - m + 1`` rarest in common. Sets that share such keys form a
family; a family's sets go into prefix trees, where one walk shares the overlap of common
beginnings and leaves a branch as soon as the remaining lengths can't reach the threshold.

No link is lost and no pair is listed twice: a tree search skips documents that are already
connected, which is enough for the classes. Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessa.llm.components import components
from tessa.llm.words import bounded_slices, mix, shingle_sets
from tessa.session import materialize, release

#: Shingles, and sets, that a task gathers before it hands them on as one chunk.
SHINGLES_AT_ONCE = 1 << 21
SETS_AT_ONCE = (1 << 16) - 1
#: Owner of a shingle that several sets of a chunk have.
_SEVERAL = SETS_AT_ONCE


def set_id(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set; 0 for the empty set."""
    if len(shingles) == 0:
        return 0
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles)))[0].astype(np.int64)) or 1


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` has in common with any set that is similar enough."""
    return -(-size * percent // 100)


_CHUNKS = "bucket int, chunk long, shingles binary, owners binary, sets binary, spare binary"
_ALONE = "chunk long, owners binary, sets binary, spare binary"


def _chunks(batches: Iterator[pa.RecordBatch], size: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles of each chunk by bucket, with the one set that has them; and a row that lists the chunk's sets."""
    def flush(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = np.fromiter(found, np.int64, len(found))
        lengths = np.array([len(s) for s in found.values()])
        spare = np.array([n - least_overlap(int(n), percent) for n in lengths], "<u4")
        chunk = int(mix(ids.view(np.uint64).sum(keepdims=True))[0].astype(np.int64))
        shingles, owners = np.concatenate(list(found.values())), np.repeat(np.arange(len(ids), dtype="<u2"), lengths)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]
        first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        several = np.diff(np.append(first, len(shingles))) > 1
        shingles, owners = shingles[first], np.where(several, _SEVERAL, owners[first]).astype("<u2")
        bucket = (shingles % np.uint64(buckets)).astype(np.int32)
        order = np.lexsort((owners, bucket))
        shingles, owners, bucket = (shingles[order] >> np.uint64(32)).astype("<u4"), owners[order], bucket[order]
        numbers, at = np.unique(bucket, return_index=True)
        rows = [(int(b), chunk, shingles[i:j].tobytes(), owners[i:j].tobytes(), None, None)
                for b, i, j in zip(numbers, at, [*at[1:], len(bucket)], strict=True)]
        rows.append((chunk % buckets, chunk, b"", b"", ids.tobytes(), spare.tobytes()))
        kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 4)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["bucket", "chunk", "shingles", "owners", "sets", "spare"])

    found, held = {}, 0
    for part in bounded_slices(batches):
        for shingles in shingle_sets(part.column("text"), size):
            own = set_id(shingles)
            if own and own not in found:
                found[own] = shingles
                held += len(shingles)
                if held >= SHINGLES_AT_ONCE or len(found) == SETS_AT_ONCE:
                    yield flush(found)
                    found, held = {}, 0
    if found:
        yield flush(found)


def _alone(table: pa.Table) -> pa.Table:
    """For every chunk in a bucket, the owners of shingles that no other set has, once per shingle."""
    parts = table.column("shingles").to_pylist()
    shingles = np.frombuffer(b"".join(parts), "<u4")
    owners = np.frombuffer(b"".join(table.column("owners").to_pylist()), "<u2")
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    differs = np.concatenate(([True], ranked[1:] != ranked[:-1], [True]))
    single = np.empty(len(shingles), bool)
    single[order] = (differs[1:] & differs[:-1])[:len(shingles)]
    single &= owners != _SEVERAL
    ends = np.cumsum([len(p) // 4 for p in parts])
    kept = [owners[i:j][single[i:j]].tobytes() for i, j in zip([0, *ends[:-1]], ends, strict=True)]
    return pa.table({"chunk": table.column("chunk"), "owners": pa.array(kept, pa.binary()),
                     "sets": table.column("sets"), "spare": table.column("spare")})


def _in_company(table: pa.Table) -> pa.Table:
    """The chunk's sets that have few enough shingles of their own to be similar to another."""
    ids, spare = (np.frombuffer(b"".join(x for x in table.column(c).to_pylist() if x), t) for c, t in (("sets", np.int64), ("spare", "<u4")))
    own = np.bincount(np.frombuffer(b"".join(table.column("owners").to_pylist()), "<u2"), minlength=len(ids))
    return pa.table({"set_id": ids[own[:len(ids)] <= spare]})


def _shared_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: every set, and the smallest set with the same key, for each of its rarest shared shingles."""
    single = sets.select("set_id", F.ceil(F.size("shingles") * F.lit(percent) / 100).alias("least"), F.explode("shingles").alias("shingle"))
    common = single.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    from_commonest = Window.partitionBy("set_id").orderBy(F.desc("n"), F.desc("shingle"))
    keys = materialize(single.join(common, "shingle").withColumn("place", F.row_number().over(from_commonest))
                       .filter("place >= least").select("shingle", "set_id"))
    pivots = keys.groupBy("shingle").agg(F.min("set_id").alias("b"))
    links = materialize(keys.join(pivots, "shingle").filter("set_id != b").select(F.col("set_id").alias("a"), "b").distinct())
    release(keys)
    return links


class _Branch:
    """Part of a prefix tree: sets ``begin`` to ``end`` in sorted order that continue with ``run``."""

    __slots__ = ("begin", "branches", "end", "least", "leaf", "rest", "run")


def _grow(sets: list[np.ndarray]) -> list[_Branch]:
    """Prefix tree over sets in lexicographic order; returns the branches at its root."""
    roots: list[_Branch] = []
    todo = [(roots, 0, len(sets), 0)]
    while todo:
        into, begin, end, depth = todo.pop()
        while begin < end:
            head = sets[begin][depth]
            stop, high = begin + 1, end
            while stop < high:
                middle = (stop + high) // 2
                stop, high = (middle + 1, high) if sets[middle][depth] == head else (stop, middle)
            first, last = sets[begin], sets[stop - 1]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            reach = depth + int(differ[0]) if len(differ) else n
            branch = _Branch()
            branch.run, branch.begin, branch.end, branch.branches = first[depth:reach], begin, stop, []
            sizes = [len(s) for s in sets[begin:stop]]
            branch.least, branch.rest = min(sizes), max(sizes) - reach
            branch.leaf = begin if len(first) == reach else None
            todo.append((branch.branches, begin + (branch.leaf is not None), stop, reach))
            into.append(branch)
            begin = stop
    return roots


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links ``(i, j)`` that connect all distinct sets connected by similarity of ``percent`` or more."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    ranked = [sets[i] for i in order]
    roots, parent, links = _grow(ranked), list(range(len(sets))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, probe in enumerate(ranked):
        size, mine = len(probe), top(i)
        todo = [(branch, 0) for branch in roots]
        while todo:
            branch, shared = todo.pop()
            if branch.end <= i + 1 or (branch.end - branch.begin == 1 and top(branch.begin) == mine):
                continue
            run = branch.run
            at = np.searchsorted(probe, run)
            shared += int(np.count_nonzero(probe.take(at, mode="clip") == run))
            left = size - int(np.searchsorted(probe, run[-1], side="right"))
            if (shared + min(left, branch.rest)) * (100 + percent) < percent * (size + branch.least):
                continue
            leaf = branch.leaf
            if leaf is not None and leaf > i and shared * (100 + percent) >= percent * (size + len(ranked[leaf])):
                other = top(leaf)
                if other != mine:
                    parent[other] = mine
                    links.append((order[i], order[leaf]))
            todo += [(below, shared) for below in branch.branches]
    return links


def _families(table: pa.Table, percent: int) -> pa.Table:
    by_family: dict[int, dict[int, np.ndarray]] = {}
    for family, own, shingles in zip(*(table.column(c).to_pylist() for c in ("root", "set_id", "shingles")), strict=True):
        by_family.setdefault(family, {})[own] = np.frombuffer(shingles, np.uint64)
    found = []
    for members in by_family.values():
        ids = list(members)
        found += [(ids[i], ids[j]) for i, j in tree_links(list(members.values()), percent)]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def similarity_classes(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 1024) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text, ...)``.

    Words end at ASCII white space, with A to Z lower-cased; ``size`` words make a shingle, and
    two documents are linked if their sets' Jaccard similarity is ``percent`` / 100 or more.
    ``component_id`` is the smallest ``doc_id`` reachable by links. Documents with fewer words
    have their whole word sequence as the only shingle; null texts and texts without words
    have none and stay alone. Repeated rows give repeated results, a null ``doc_id`` never
    names a class of others, and other columns are ignored.

    A family of more than ``block`` different sets is searched in pairs of blocks, each in its own task.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            sets = list(shingle_sets(part.column("text"), size))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_id(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_id"])

    described = materialize(docs.mapInArrow(describe, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_id long"))
    first = described.filter("set_id != 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    candidates = (docs.mapInArrow(lambda b: _chunks(b, size, percent, buckets), _CHUNKS)
                  .groupBy("bucket").applyInArrow(_alone, _ALONE)
                  .groupBy("chunk").applyInArrow(_in_company, "set_id long").distinct())

    def keep_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            found = [(own, shingles.view(np.int64)) for own, shingles in
                     zip(part.column("set_id").to_pylist(), shingle_sets(part.column("text"), size), strict=True) if set_id(shingles) == own]
            yield pa.RecordBatch.from_arrays([pa.array([own for own, _ in found], pa.int64()),
                                              pa.array([s for _, s in found], pa.list_(pa.int64()))], ["set_id", "shingles"])

    sets = materialize(docs.join(candidates.join(first, "set_id").hint("merge"), "doc_id")  # grows with the corpus, so it is never broadcast
                       .select("set_id", "text").mapInArrow(keep_sets, "set_id long, shingles array<long>"))
    shared = _shared_keys(sets, percent)
    family = components(shared)
    sizes = family.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = family.withColumnRenamed("node", "set_id").join(sizes, "root")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bundle", "i", "j", "root", "set_id", "shingles"]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        rows, held = [], 0
        for part in batches:
            for row in range(part.num_rows):
                own, root, blocks = (part.column(c)[row].as_py() for c in ("set_id", "root", "blocks"))
                mine, data = own % blocks, part.column("shingles")[row].values.to_numpy().tobytes()
                pairs = [(min(mine, k), max(mine, k)) for k in range(blocks) if k != mine] if blocks > 1 else [(0, 0)]
                for i, j in pairs:
                    rows.append((root % buckets if blocks == 1 else root, i, j, root, own, data))
                    held += len(data)
                    if held > SHINGLES_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    links = (sets.join(members, "set_id")
             .mapInArrow(gather, "bundle long, i int, j int, root long, set_id long, shingles binary")
             .groupBy("bundle", "i", "j").applyInArrow(lambda t: _families(t, percent), "a long, b long"))
    linked = components(links).withColumnRenamed("node", "set_id")
    smallest = (linked.join(first, "set_id").groupBy("root").agg(F.min("doc_id").alias("component_id"))
                .join(linked, "root").select("set_id", "component_id"))
    classes = first.join(smallest, "set_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    result = materialize(described.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
    for table in (described, sets, shared):
        release(table)
    return result


def similar_documents(spark, root: str) -> DataFrame:
    """Near-duplicate class of every document in the folder's ``documents`` table, at 90% of its 3-word shingles."""
    return similarity_classes(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
