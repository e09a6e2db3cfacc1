"""The trie of all conversation prefixes, and what storing each shared prefix once would save.

Turns become 128-bit digests, and a prefix is the exclusive-or of its turns' digests at their places, a running
window value. Most prefixes belong to one conversation only, so a count-min sketch over all prefix digests
screens them first: an estimate of one proves a single occurrence, and such a node of a tail is described
from its own row. Only prefixes that may be shared are shuffled and grouped exactly; what the
sketch overestimates just joins them there.

Sums over subtrees need no walk through the levels. Every node belongs to its smallest conversation, and a
node's subtree is owned by the conversations that pass through it, so what they own is summed per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessa.session import materialize, release

WORDS = r"[^\x20\x09-\x0D]+"
#: Rows of the sketch; each has as many cells as asked for.
HASHES = 4
BLOCK = 1 << 16
#: A sketch never grows beyond this many cells a row; with more prefixes it lets more of them through.
MOST_CELLS = 1 << 26
NOTHING = hashlib.sha256(b"").hexdigest()


def rebuilt(conversations: DataFrame, family: int = 20, heads: int = 4) -> DataFrame:
    """``(conv_id, depth, turn_1, turn_2, n_words)``: conversations that begin like the first one of their family.

    Conversation c gets the first h turns of conversation ``c - c % family`` for its own first h, with h the CRC-32
    of its decimal id modulo ``heads``. Turns follow their number, null first, and of equal ones the digests
    of role and text. Row 0 of each conversation is the empty beginning.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("turn_1"), F.xxhash64(F.lit(2), role, text).alias("turn_2"),
                                 F.regexp_count(text, F.lit(WORDS)).cast("long").alias("n_words"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_1", "turn_2"))
    turns = materialize(turns.withColumn("place", place).drop("turn"))
    head = F.crc32(F.col("conv_id").cast("string")) % heads
    first = turns.filter((F.col("place") < heads) & (F.col("conv_id") % family == 0)).withColumnRenamed("conv_id", "base")
    starts = turns.filter("place = 1").select("conv_id", head.alias("head"), (F.col("conv_id") - F.col("conv_id") % family).alias("base"))
    given = starts.join(first, "base").filter("place <= head").select("conv_id", F.lit(1).alias("kind"), *first.columns[1:])
    own = turns.filter(F.col("place") > head).select("conv_id", F.lit(2).alias("kind"), *first.columns[1:])
    empty = starts.select("conv_id", F.lit(0).alias("kind"), *(F.lit(0).cast("long").alias(c) for c in first.columns[1:]))
    depth = F.row_number().over(Window.partitionBy("conv_id").orderBy("kind", "place")) - 1
    return empty.unionByName(given).unionByName(own).select("conv_id", depth.alias("depth"), "turn_1", "turn_2", "n_words")


def prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix with its digest ``(a, b)``, that of its parent ``(pa, pb)``, and whether the conversation ends there."""
    order = Window.partitionBy("conv_id").orderBy("depth")
    digests = [F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.xxhash64(F.lit(k), "depth", "turn_1", "turn_2")) for k in (1, 2)]
    so_far = [F.bit_xor(h).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for h in digests]
    return turns.select("conv_id", "depth", "n_words", so_far[0].alias("a"), so_far[1].alias("b"), so_far[0].bitwiseXOR(digests[0]).alias("pa"),
                        so_far[1].bitwiseXOR(digests[1]).alias("pb"), F.lead("depth").over(order).isNull().alias("last"))


def _cells(batch: pa.RecordBatch, a: str, b: str, cells: int) -> np.ndarray:
    """The cell of each digest in each row of the sketch."""
    x, y = (batch.column(c).to_numpy().view(np.uint64) for c in (a, b))
    return np.stack([((x + np.uint64(k) * (y | np.uint64(1))) >> np.uint64(20)) % np.uint64(cells) + np.uint64(k * cells) for k in range(HASHES)]).astype(np.int64)


def sketch(rows: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch of the digests ``(a, b)``, as one bit per cell: set if it counted more than one.

    Counters stop at two, as only an estimate of one matters. Tasks send the cells they touched, 2 bytes each.
    """
    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            touched, times = np.unique(_cells(batch, "a", "b", cells), return_counts=True)
            touched = np.repeat(touched, np.minimum(times, 2))
            blocks, first = np.unique(touched // BLOCK, return_index=True)
            packed = [part.tobytes() for part in np.split((touched % BLOCK).astype("<u2"), first[1:])] if len(blocks) else []
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(packed, pa.binary())], ["block", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                own = counts.setdefault(block, np.zeros(BLOCK, np.uint8))
                counts[block] = np.minimum(own + np.minimum(np.bincount(np.frombuffer(packed, "<u2"), minlength=BLOCK), 2), 2).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array([np.packbits(c > 1).tobytes() for c in counts.values()], pa.binary())], ["block", "cells"])

    bits = np.zeros(HASHES * cells // 8, np.uint8)
    schema = "block long, cells binary"
    for r in rows.select("a", "b").mapInArrow(touch, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        bits[r.block * BLOCK // 8:(r.block + 1) * BLOCK // 8] = np.frombuffer(r.cells, np.uint8)
    return bits


def screened(rows: DataFrame) -> DataFrame:
    """Prefixes with ``alone`` and ``parent_alone``: proven to occur in one conversation only."""
    cells = min(MOST_CELLS, 1 << max(16, (2 * rows.count()).bit_length()))
    bits = rows.sparkSession.sparkContext.broadcast(sketch(rows.filter("depth > 0"), cells))

    def once(batch: pa.RecordBatch, a: str, b: str) -> np.ndarray:
        at = _cells(batch, a, b, cells)
        return ((bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 0).any(axis=0)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch.column("depth").to_numpy()
            own = [pa.array(once(batch, "a", "b") & (depth > 0)), pa.array(once(batch, "pa", "pb") & (depth > 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *own], [*batch.schema.names, "alone", "parent_alone"])

    return rows.mapInArrow(screen, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", alone boolean, parent_alone boolean")


def id_hashes(ends: DataFrame, span: int = 10_000) -> DataFrame:
    """``(a, b, ends_sha256)``: SHA-256 of each node's ascending ``conv_id``, comma-joined.

    Ids are first joined within ranges of ``span``; then one task per node reads the ranges in order, and holds one at a time.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    ranges = ends.groupBy("a", "b", F.floor(F.col("conv_id") / span).alias("range")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if key == node:
                    running.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
            yield _nodes(done)
        if node:
            yield _nodes([(*node, running.hexdigest())])

    return ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids").mapInArrow(digest, "a long, b long, ends_sha256 string")


def _nodes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns``, in the form that ``rebuilt`` returns.

    ``conv_id`` is the smallest conversation that begins so and ``parent_conv_id`` that of the prefix one turn shorter (null for the
    empty one); ``n_convs`` counts the conversations, ``n_children`` the prefixes one turn longer and ``n_leaves`` the longest ones below.
    ``saved_tokens`` are the words that need not be stored again, in the node and below it; ``ends_sha256`` covers the ids of
    the conversations that end here. An empty table has no nodes.
    """
    unscreened = materialize(prefixes(turns))
    rows = materialize(screened(unscreened))
    release(unscreened)
    shared = rows.filter("not alone")
    nodes = materialize(shared.groupBy("a", "b").agg(
        *(F.first(c).alias(c) for c in ("depth", "pa", "pb", "parent_alone", "n_words")), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("last").alias("leaf")))
    spared = (F.col("n_convs") - 1) * F.col("n_words")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes_with_path = nodes.withColumn("above", F.coalesce(F.sum(spared).over(above), F.lit(0)))

    def count(condition: Column | str) -> Column:
        return F.when(condition, 1).otherwise(0).cast("long")

    owned = (nodes.select("conv_id", spared.alias("saved"), count(F.col("leaf")).alias("leaves"))
             .unionAll(rows.filter("alone and last").select("conv_id", F.lit(0).cast("long"), F.lit(1).cast("long")))
             .groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    below = shared.select("conv_id", "a", "b").join(owned, "conv_id").select("a", "b", "saved", "leaves", F.lit(0).cast("long").alias("children"))
    children = (nodes.select("depth", "pa", "pb", "parent_alone").unionAll(rows.filter("alone").select("depth", "pa", "pb", "parent_alone"))
                .filter("depth > 0 and not parent_alone").select(F.col("pa").alias("a"), F.col("pb").alias("b"), F.lit(0).cast("long").alias("saved"), F.lit(0).cast("long").alias("leaves"), F.lit(1).cast("long").alias("children")))
    sums = below.unionAll(children).groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("saved", "leaves", "children")))
    ends = id_hashes(shared.filter("last").select("a", "b", "conv_id"))
    exact = (nodes_with_path.join(sums, ["a", "b"], "left").join(ends, ["a", "b"], "left")
             .select("conv_id", "depth", "pa", "pb", "parent_alone", "n_convs", F.coalesce("children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"),
                     (F.col("saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
    one = F.lit(1).cast("long")
    tails = rows.filter("alone").select("conv_id", "depth", "pa", "pb", "parent_alone", one.alias("n_convs"), count(~F.col("last")).alias("n_children"), one.alias("n_leaves"),
                                        F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING).alias("ends_sha256"))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent"))
    every = exact.unionAll(tails)
    local = F.col("parent_alone") | (F.col("depth") == 0)
    inside = every.filter(local).withColumn("parent", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (inside.unionByName(every.filter(~local).join(parents, ["pa", "pb"]))
            .select("conv_id", F.col("depth").cast("long"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """Prefix trie of the ``conversations`` table, whose conversations first take the beginning of their family's first one."""
    return prefix_nodes(rebuilt(spark.read.parquet(f"{root}/conversations.parquet")))
