"""How far the vocabularies of a corpus's sources lie apart, and which terms set each source off.

Every source of a language gives each kept term a smoothed share. Two sources differ by the sum
of the differences of their shares over all terms. A share depends only on how often the term occurs in the
source, so terms are replaced by indicator columns, one per source and count level. The product of this
0/1 matrix with its own transpose counts, for each pair of levels of each pair of sources, the terms
that have both; multiplied by the price of such a pair of levels, these joint tables give all sums at once.
The matrix is multiplied in blocks of terms and sources, so that no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessa.llm.words import bounded_slices, strings, word_spans
from tessa.session import materialize

#: Bytes of terms: ASCII letters and every character beyond ASCII.
LETTERS = np.ones(256, bool)
LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Text whose terms are counted together before they are shuffled.
SLICE_BYTES = 1 << 24
#: Parts that shares are counted in.
PARTS = 1_000_000_000
#: Terms and sources of one block of the matrix. Its products count terms, so 4-byte floats hold them exactly.
TERMS, SOURCES = 256, 32


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, source, term, n, docs)`` per slice of documents, and one row without a term for each group that occurs."""
    for part in bounded_slices(batches, most=SLICE_BYTES):
        raw, starts, ends, per_text = word_spans(part.column("text"), LETTERS)
        terms = strings(LOWER[raw[LETTERS[raw]]], ends - starts).dictionary_encode()
        lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        size = len(terms.dictionary) + 1
        pairs, times = np.unique(np.repeat(np.arange(part.num_rows), per_text) * size + terms.indices.to_numpy(), return_counts=True)
        own = group[pairs // size] * size + pairs % size
        order = np.argsort(own, kind="stable")
        keys, first, docs = np.unique(own[order], return_index=True, return_counts=True)
        n = np.add.reduceat(times[order], first) if len(first) else times
        groups = np.unique(group)
        keys = np.concatenate((keys, groups * size + size - 1))
        n, docs = (np.concatenate((x, np.zeros(len(groups), np.int64))) for x in (n, docs))
        group, term = np.divmod(keys, size)
        yield pa.RecordBatch.from_arrays([
            lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
            terms.dictionary.take(pa.array(term, mask=term == size - 1)).cast(pa.string()), pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def shares(n: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """``1 + floor(PARTS * (n + 5) / (total + 5 * kept))``, three digits at a time so that no product overflows."""
    whole, rest = np.divmod(n + 5, total + 5 * kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 5 * kept)
        whole = whole * 1000 + digits
    return whole + 1


def level_sums(p: np.ndarray) -> np.ndarray:
    """Sum over terms of ``|p[t, a] - p[t, b]|`` for all columns a and b, by products of indicator matrices."""
    terms, sources = p.shape
    sums = np.zeros((sources, sources), np.int64)
    for t in range(0, terms, TERMS):
        blocks = []
        for s in range(0, sources, SOURCES):
            own = p[t:t + TERMS, s:s + SOURCES]
            levels, column = np.unique(own + (np.arange(own.shape[1]) << 32), return_inverse=True)
            hot = np.zeros((own.shape[0], len(levels)), np.float32)
            hot[np.arange(own.shape[0])[:, None], column.reshape(own.shape)] = 1
            begins = np.searchsorted(levels, np.arange(own.shape[1]) << 32)
            blocks.append((s, hot, levels & 0xFFFFFFFF, begins))
        for i, (s, hot, price, begins) in enumerate(blocks):
            for s2, hot2, price2, begins2 in blocks[i:]:
                joint = (hot.T @ hot2).astype(np.int64) * np.abs(price[:, None] - price2)
                block = np.add.reduceat(np.add.reduceat(joint, begins, axis=0), begins2, axis=1)
                sums[s:s + len(begins), s2:s2 + len(begins2)] += block
                if s2 != s:
                    sums[s2:s2 + len(begins2), s:s + len(begins)] += block.T
    return sums


def _prices(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Rows of one block of terms of a language: sums for every pair of its sources, and what each source has more of."""
    sources, total, kept = groups.column("source").combine_chunks(), groups.column("total").to_numpy(), groups.column("kept")[0].as_py()
    coded = terms.column("term").combine_chunks().dictionary_encode()
    n = np.zeros((len(coded.dictionary), len(sources)), np.int64)
    n[coded.indices.to_numpy(), pc.index_in(terms.column("source").combine_chunks(), sources).to_numpy()] = terms.column("n").to_numpy()
    p = shares(n, total, kept) if kept else n
    q = shares(n.sum(axis=1), groups.column("lang_total")[0].as_py(), kept)[:, None] if kept else n
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    t, s = np.nonzero((n > 0) & (p > q))
    more = (p - q)[t, s]
    source = sources.take(pa.array(np.concatenate((a, s))))
    return pa.table({"lang": pa.array([groups.column("lang")[0].as_py()] * len(source), pa.string()), "source": source,
                     "part": pa.array(["pair"] * len(a) + ["term"] * len(s), pa.string()),
                     "item": pa.concat_arrays([sources.take(pa.array(b)), coded.dictionary.take(pa.array(t))]),
                     "value": np.concatenate((level_sums(p)[a, b], more))})


def divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, block_rows: int = 200_000) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the sources of each language of ``docs (text, lang, source, ...)``.

    Terms are runs of letters, A to Z in lower case; those in fewer than ``least_docs`` documents (rows) of their
    language are left out. A source gives each kept term ``shares`` of its own count. Part ``pair`` ranks all other sources of
    the language by the summed difference of shares, part ``term`` the ``top`` terms whose share in the source
    lies furthest above that in the whole language. Null texts, languages and sources count as empty. A language
    without kept terms has pairs of value 0; an empty table has no rows.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = (texts.mapInArrow(term_counts, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    counts = materialize(counts.withColumn("docs", F.sum("docs").over(Window.partitionBy("lang", "term")))
                         .filter((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"))
    blocks = -(-counts.count() // block_rows) or 1
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.countDistinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    groups = groups.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    groups = groups.toDF(*groups.columns)  # columns of their own, as both sides below come from the counts
    priced = (counts.filter("term is not null").withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).groupBy("lang", "block")
              .cogroup(groups.groupBy("lang", "block")).applyInArrow(_prices, "lang string, source string, part string, item string, value long"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).filter((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of the ``documents`` table within each language."""
    return divergence(spark.read.parquet(f"{root}/documents.parquet"))
