"""Number of tokens of every document, counted once per distinct word instead of once per text.

A sentence-piece model whose pieces never reach over the beginning of a word cuts a text word by
word, where a word takes the spaces before it along. So its token count is the sum, over its distinct words, of
occurrences times pieces. Documents are read once, in slices. A slice keeps the word frequencies of its
documents as packed arrays and asks for the pieces of its distinct words; words of all slices
meet by hash, and each is cut once. Token ids of texts never exist.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessa.llm.words import bounded_slices, span_hashes, strings, text_bytes
from tessa.session import materialize

SPACE = ord(" ")
#: Bytes of text whose documents share one list of distinct words.
SLICE_BYTES = 12 << 20


@lru_cache(maxsize=1)
def piece_model(path: str) -> SentencePieceProcessor:
    """The model of a file, loaded once per Python process; an error if its pieces cross the beginning of a word."""
    model = SentencePieceProcessor(model_file=path)
    if any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{path} has pieces that hold the end of a word and the next one")
    return model


def pack(values: np.ndarray) -> bytes:
    """4-byte integers, compressed with all their lowest bytes first, as the high ones are mostly zeros."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``(words in text order, words per text)``: runs of other characters, each with the spaces before it.

    A text that isn't empty gets one space more in front, as the model adds it. The sign that models write for
    a space counts as one.
    """
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "▁", " ")
    space, nothing = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
    raw, at = text_bytes(texts)
    begins = raw == SPACE
    begins[1:] &= raw[:-1] != SPACE
    begins[at[:-1][np.diff(at) > 0]] = True
    starts = np.flatnonzero(begins)
    return strings(raw, np.diff(starts, append=len(raw))), np.diff(np.searchsorted(starts, at))


def word_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice of documents: its distinct words in hash order, and how often which document has which."""
    for part in bounded_slices(batches, most=SLICE_BYTES):
        words, per_text = spaced_words(part.column("text"))
        coded = words.dictionary_encode()
        raw, at = text_bytes(coded.dictionary)
        order = np.argsort(span_hashes(raw, at[:-1], at[1:]), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.repeat(np.arange(part.num_rows), per_text) * len(order) + place[coded.indices.to_numpy()]
        pairs, times = np.unique(pairs, return_counts=True)
        doc, word = np.divmod(pairs, max(1, len(order)))
        size = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
        raw, at = text_bytes(coded.dictionary.take(pa.array(order)))
        yield pa.RecordBatch.from_pydict({
            "slice": [uuid.uuid4().hex], "n_words": [len(order)], "words": [zstandard.compress(raw.tobytes())], "lengths": [pack(np.diff(at))],
            "doc_id": pa.ListArray.from_arrays([0, part.num_rows], part.column("doc_id")),
            "n_bytes": pa.ListArray.from_arrays([0, part.num_rows], size),
            "distinct": [pack(np.bincount(doc, minlength=part.num_rows))], "word": [pack(np.diff(word.astype("<u4"), prepend=np.uint32(0)))], "times": [pack(times)]})


def count_tokens(docs: DataFrame, model: str, limit: int, group: int = 2_000_000) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs (doc_id, text, ...)``.

    ``n_tokens`` is the length of what the model of the file ``model`` makes of the whole text, without
    begin and end signs; ``over_limit`` tells if it is more than ``limit``. A null text is an
    empty one, with 0 tokens. Repeated rows and rows without an id are counted like any other. About ``group``
    words are cut into pieces together; every slice sends each of its distinct words once.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    slices = materialize(docs.select("doc_id", "text").mapInArrow(
        word_frequencies, f"slice string, n_words long, words binary, lengths binary, doc_id array<{kind}>, n_bytes array<bigint>, distinct binary, word binary, times binary"))
    asked = slices.agg(F.sum("n_words")).first()[0] or 0
    groups = np.uint64(max(1, -(-asked // group)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, words, lengths in zip(*(batch.column(c).to_pylist() for c in ("slice", "words", "lengths")), strict=True):
                raw, lengths = np.frombuffer(zstandard.decompress(words), np.uint8), unpack(lengths)
                at = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
                # the words stand in hash order, so those of one group follow each other
                own = (span_hashes(raw, at[:-1], at[1:]) >> np.uint64(32)) * groups >> np.uint64(32)
                first = np.flatnonzero(np.diff(own, prepend=groups))
                ends = np.append(first[1:], len(own))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(first), pa.string()), pa.array(own[first].astype(np.int64)),
                                                  pa.array([zstandard.compress(raw[at[i]:at[j]].tobytes()) for i, j in zip(first, ends, strict=True)], pa.binary()),
                                                  pa.array([pack(lengths[i:j]) for i, j in zip(first, ends, strict=True)], pa.binary())], ["slice", "part", "words", "lengths"])

    def cut(table: pa.Table) -> pa.Table:
        lengths = [unpack(x) for x in table.column("lengths").to_pylist()]
        raw = b"".join(map(zstandard.decompress, table.column("words").to_pylist()))
        coded = strings(np.frombuffer(raw, np.uint8), np.concatenate(lengths)).dictionary_encode()
        encoder = piece_model(model)
        pieces = np.empty(len(coded.dictionary), np.int64)
        for k in range(0, len(pieces), 4096):
            texts = [w[1:] for w in coded.dictionary[k:k + 4096].to_pylist()]
            # a single space at the end of a text is a piece, but nothing is left of it here
            pieces[k:k + 4096] = [len(ids) if t else 1 for t, ids in zip(texts, encoder.encode(texts, num_threads=1), strict=True)]
        answers = [pack(a) for a in np.split(pieces[coded.indices.to_numpy()], np.cumsum([len(x) for x in lengths])[:-1])]
        return pa.table({"slice": table.column("slice"), "part": table.column("part"), "pieces": pa.array(answers, pa.binary())})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, answers in enumerate(batch.column("answers").to_pylist()):
                pieces = np.concatenate([np.zeros(0, np.int64), *(unpack(a["pieces"]) for a in answers or [])]).astype(np.int64)
                distinct, word, times = (unpack(batch.column(c)[k].as_py()) for c in ("distinct", "word", "times"))
                word = np.cumsum(word, dtype=np.uint32)  # kept as differences, which wrap around where a document begins
                sums = np.concatenate(([0], np.cumsum(pieces[word] * times)))
                ends = np.cumsum(distinct, dtype=np.int64)
                tokens = sums[ends] - sums[ends - distinct]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[k].values, batch.column("n_bytes")[k].values, pa.array(tokens), pa.array(tokens > limit)],
                                                 ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    answers = (slices.select("slice", "words", "lengths").mapInArrow(deal, "slice string, part long, words binary, lengths binary")
               .groupBy("part").applyInArrow(cut, "slice string, part long, pieces binary")
               .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("part", "pieces"))).alias("answers")))
    return (slices.drop("n_words", "words", "lengths").join(answers, "slice", "left")
            .mapInArrow(total, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` table, with those that don't fit in 4,096 tokens marked."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 4096)
