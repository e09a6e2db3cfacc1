"""Pack tokenised documents into as few training sequences as possible, by local search.

Pieces are dealt into blocks of bounded size, and each block is packed in a task of its own:
best fit in descending length first, then exchanges between underfull sequences. An exchange
moves a document, or swaps it for one or two shorter ones, whenever that raises the sum of
squared fills; mass so drifts from the emptiest sequences to the fullest, until some are empty.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.llm.token_ids import word_tokenizer
from tessa.llm.words import bounded_slices
from tessa.session import materialize, release


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``: each, longest first, goes where it fits most tightly."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(free, (lengths[i], -1))
        if at == len(free):
            bins.append([i])
            left, own = room - lengths[i], len(bins) - 1
        else:
            left, own = free.pop(at)
            bins[own].append(i)
            left -= lengths[i]
        if left:
            insort(free, (left, own))
    return bins


def _offers(own: list[int], lengths: list[int]) -> list[tuple[int, tuple[int, ...]]]:
    """What a sequence can give back for a document: nothing, one of its own or two, one offer per total length."""
    by_length: dict[int, list[int]] = {}
    for i in own:
        by_length.setdefault(lengths[i], []).append(i)
    found: dict[int, tuple[int, ...]] = {0: ()} | {n: (i[0],) for n, i in by_length.items()}
    for a, b in combinations(by_length, 2):
        found.setdefault(a + b, (by_length[a][0], by_length[b][0]))
    for n, i in by_length.items():
        if len(i) > 1:
            found.setdefault(2 * n, (i[0], i[1]))
    return list(found.items())


def exchange(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Improve a packing until it has no sequence too many or no exchange raises the squared fill of its emptiest ones."""
    fill = [sum(lengths[i] for i in own) for own in bins]
    fewest = -(-sum(fill) // room)
    stuck: set[int] = set()
    alive = {k for k, f in enumerate(fill) if f}
    offers: dict[int, list] = {}
    arrays = None
    while len(alive) > fewest and len(stuck) < len(alive):
        source = min(alive - stuck, key=lambda k: (fill[k], k))
        if arrays is None:
            targets = [k for k in alive if fill[k] < room]
            for k in targets:
                offers.setdefault(k, _offers(bins[k], lengths))
            arrays = (np.repeat(targets, [len(offers[k]) for k in targets]), np.array([n for k in targets for n, _ in offers[k]]),
                      np.concatenate([np.arange(len(offers[k])) for k in targets]), np.repeat([fill[k] for k in targets], [len(offers[k]) for k in targets]))
        target, back, which, full = arrays
        best = (0, 0, 0)
        for i in {lengths[i]: i for i in bins[source]}.values():
            gain = lengths[i] - back
            rise = np.where((gain > 0) & (full + gain <= room) & (target != source), gain * (full - fill[source] + gain), 0)
            at = int(rise.argmax())
            best = max(best, (int(rise[at]), i, at))
        if not best[0]:
            stuck.add(source)
            continue
        _, i, at = best
        other = int(target[at])
        given = offers[other][which[at]][1]
        bins[source] = [k for k in bins[source] if k != i] + list(given)
        bins[other] = [k for k in bins[other] if k not in given] + [i]
        for k in (source, other):
            fill[k] = sum(lengths[i] for i in bins[k])
            offers.pop(k, None)
        alive -= {k for k in (source, other) if not fill[k]}
        stuck &= alive
        stuck.discard(source)
        arrays = None
    return [own for own in bins if own]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: documents' ids with ``end_id`` after them, cut only if longer than ``room``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        end = np.array([end_id], "<u4")
        for part in bounded_slices(batches):
            rows = []
            for k, ids in enumerate(encoder.encode(part.column("text").to_pylist())):
                ids = np.concatenate((ids.astype("<u4"), end))
                rows += [(k, n, at, min(room, len(ids) - at), zlib.crc32(ids[at:at + room])) for n, at in enumerate(range(0, len(ids), room))]
            own, *rest = zip(*rows, strict=True)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(own)), *(pa.array(c, t) for c, t in zip(rest, types, strict=True))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, room: int = 2048, block: int = 4096) -> DataFrame:
    """Place every document of ``docs (doc_id, text, ...)`` in sequences of at most ``room`` tokens.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, the piece's
    place in its sequence. Null texts are empty documents, which have the end token only;
    repeated rows are packed as often as they occur. About ``block`` pieces are packed
    together, which costs at most about one sequence more per block.
    """
    pieces = materialize(token_pieces(docs, tokenizer, end_id, room))
    short = pieces.filter(F.col("length") < room)
    blocks = -(-short.count() // block)

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=False, ignore_index=True)
        lengths = table["length"].tolist()
        order, sequence, offset = [], [], []
        for k, own in enumerate(exchange(best_fit(lengths, room), lengths, room)):
            order += own
            sequence += [(int(table["block"].iloc[0]) << 32) + k] * len(own)
            offset += [0, *np.cumsum([lengths[i] for i in own])[:-1]]
        return table.iloc[order].drop(columns="block").assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    # dealt by row, so that equal pieces don't all meet in one block
    packed = (short.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(1, blocks))))
              .groupBy("block").applyInPandas(pack, schema))
    full = (pieces.filter(F.col("length") == room)
            .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    result = materialize(packed.unionAll(full))
    release(pieces)
    return result


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
