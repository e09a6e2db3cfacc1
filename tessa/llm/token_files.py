"""Token ids of a corpus in flat binary files that a training job memory-maps.

A folder holds, per partition, the ids of its documents in a row (``.ids``, unsigned
integers of 2 or 4 bytes), where each document begins (``.offsets``, 64-bit, one more for
the end) and the documents' own ids (``.docs``, 64-bit). All are little-endian.
The manifest lists the partitions in order; prefix sums over their token counts are their
bases, so document k of a partition starts at ``base + offsets[k]`` in the corpus.

Every attempt of a task writes files of its own name, and only a finished attempt reports
them, so a lost executor leaves at most unlisted files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tessa.llm.token_ids import word_tokenizer
from tessa.llm.words import bounded_slices
from tessa.session import table_dir

_MANIFEST = "partition int, path string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write ``docs (doc_id, text, ...)`` in ascending ``doc_id`` order; returns the manifest.

    ``folder`` must be shared by all executors. Every document ends with ``end_id``; a null
    text is an empty one. Rows of equal ``doc_id`` follow each other in text order, and rows
    without one come first and are stored under -1. An empty table has an empty manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        partition = TaskContext.get().partitionId()
        name = f"{place}/part-{partition:06d}-{uuid.uuid4().hex}"
        encoder = word_tokenizer(tokenizer)
        end = np.array([end_id], encoder.dtype)
        n_docs = n_tokens = 0
        with ExitStack() as stack:
            files = None
            for part in bounded_slices(batches):
                if files is None:
                    store.create_dir(place, recursive=True)
                    files = [stack.enter_context(store.open_output_stream(f"{name}.{kind}")) for kind in ("ids", "offsets", "docs")]
                    files[1].write(np.zeros(1, "<i8").tobytes())
                ids = encoder.encode(part.column("text").to_pylist())
                stops = n_tokens + np.cumsum([len(own) + 1 for own in ids])
                files[0].write(np.concatenate([x for own in ids for x in (own, end)]).tobytes())
                files[1].write(stops.astype("<i8").tobytes())
                files[2].write(part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(ids), int(stops[-1])
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"partition": partition, "path": name, "width": encoder.dtype.itemsize,
                                               "n_docs": n_docs, "n_tokens": n_tokens}],
                                             pa.schema([("partition", pa.int32()), ("path", pa.string()), ("width", pa.int32()),
                                                        ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    rows = sorted(tuple(r) for r in ordered.mapInArrow(write, _MANIFEST).collect())  # one small row per partition
    return spark.createDataFrame(rows, _MANIFEST)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files alone.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as 4-byte integers.
    """
    rows, base = [], 0
    for r in manifest.orderBy("partition").collect():
        rows.append((r.path, r.width, r.n_docs, base))
        base += r.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for batch in batches:
            for row in batch.to_pylist():
                with ExitStack() as stack:
                    files = {kind: stack.enter_context(pa.memory_map(f"{row['path']}.{kind}") if local else store.open_input_file(f"{row['path']}.{kind}"))
                             for kind in ("ids", "offsets", "docs")}
                    for k in range(0, row["n_docs"], 4096):
                        n = min(4096, row["n_docs"] - k)
                        at = np.frombuffer(files["offsets"].read_at(8 * (n + 1), 8 * k), "<i8")
                        own = np.frombuffer(files["docs"].read_at(8 * n, 8 * k), "<i8").copy()
                        ids = np.frombuffer(files["ids"].read_at(int(at[-1] - at[0]) * row["width"], int(at[0]) * row["width"]), f"<u{row['width']}")
                        sums = [zlib.crc32(ids[i:j].astype("<u4")) for i, j in zip(at[:-1] - at[0], at[1:] - at[0], strict=True)]
                        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(at[:-1] + row["base"]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                                                         ["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = manifest.sparkSession
    listed = spark.createDataFrame(rows, "path string, width int, n_docs long, base long")
    return listed.repartition(max(1, len(rows))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token files in the session's shared folder and list each document in them."""
    folder = table_dir(spark, f"token-files-{uuid.uuid4().hex}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer, end_id=1)
    return read_token_files(manifest, folder)
