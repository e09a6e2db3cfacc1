"""Text building blocks: tokens, stop words, stems, term counts, TF-IDF and similarity.

Documents stay long tables keyed by id: ``(doc, token)`` and ``(doc, term, tf, weight)``.
Tokenising and stop-word removal are JVM-side expressions; stemming runs once per distinct
token in an Arrow-batched UDF and is joined back, so Python work grows with the vocabulary,
not the corpus. Counts are pre-aggregated per document before any join on the term.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessa.functions.porter import stem as porter_stem
from tessa.session import materialize

LETTER_RUNS = "[A-Za-z]+"


def default_stop_words() -> list[str]:
    """The engine's standard English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(text: Column, pattern: str = LETTER_RUNS) -> Column:
    """Maximal runs of ASCII letters, lower-cased; NULL or empty text gives an empty array."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
    return F.transform(runs, lambda t: F.lower(t))


def remove_stop_words(df: DataFrame, tokens: str, out: str, words: Sequence[str] | None = None) -> DataFrame:
    """Drop stop words from an array column, keeping repeats and order of the others."""
    remover = StopWordsRemover(inputCol=tokens, outputCol=out, caseSensitive=False)
    if words is not None:
        remover.setStopWords(list(words))
    return remover.transform(df)


@F.pandas_udf(T.StringType())
def _stem_udf(words: pd.Series) -> pd.Series:
    return words.map(porter_stem)


def token_counts(docs: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """``(id, token, n)``: occurrences of each token per document."""
    return (docs.select(id_col, F.explode(tokens).alias("token"))
            .groupBy(id_col, "token").agg(F.count("*").alias("n")))


def stem_tokens(counts: DataFrame, id_col: str, min_len: int = 2) -> DataFrame:
    """``(id, term, tf)``: token counts re-summed by Porter stem; short stems dropped.

    Each distinct token is stemmed once; the small vocabulary table is then joined back
    (broadcast when adaptive execution sees that it is small).
    """
    vocab = counts.select("token").distinct().withColumn("term", _stem_udf(F.col("token")))
    return (counts.join(vocab, "token")
            .filter(F.length("term") >= min_len)
            .groupBy(id_col, "term").agg(F.sum("n").cast("long").alias("tf")))


def term_stats(tf: DataFrame, id_col: str, min_df: int = 3) -> DataFrame:
    """``(term, cf, df, pruned)``: corpus and document frequency of every term."""
    return (tf.groupBy("term").agg(F.sum("tf").cast("long").alias("cf"), F.count(id_col).alias("df"))
            .withColumn("pruned", F.col("df") < min_df))


def prune_terms(tf: DataFrame, stats: DataFrame) -> DataFrame:
    """Keep the (document, term) rows of terms that are not pruned, with their df."""
    return tf.join(stats.filter(~F.col("pruned")).select("term", "df"), "term")


def tf_idf(tf_with_df: DataFrame, n_docs: int) -> DataFrame:
    """Unsmoothed, unnormalised ``tf * log2(N / df)``."""
    return tf_with_df.withColumn("weight", F.col("tf") * F.log2(F.lit(float(n_docs)) / F.col("df")))


def doc_norms(weights: DataFrame, id_col: str) -> DataFrame:
    """Euclidean norm of each document vector."""
    return weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k (a global top-k report)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w))


# ---- similar documents ---------------------------------------------------------------

SIMILAR_SCHEMA = "film_id long, neighbour_id long, similarity double"


def _unit_vectors(weights: DataFrame, id_col: str, terms: DataFrame) -> DataFrame:
    """One row per document: the numbers of its terms and their weights divided by the document's norm."""
    return (weights.select(F.col(id_col).alias("film_id"), "term", "weight").join(terms, "term").groupBy("film_id")
            .agg(F.collect_list(F.struct("number", "weight")).alias("tw"))
            .select("film_id", F.col("tw.number").alias("terms"),
                    F.transform(F.col("tw.weight"),
                                lambda x: F.try_divide(x, F.sqrt(F.aggregate(F.col("tw.weight"), F.lit(0.0),
                                                                             lambda a, y: a + y * y)))).alias("unit")))


def _block_scores(q_row, q_term, q_w, c_row, c_term, c_w, nq: int, nc: int, max_pairs: int, flags: bool = True):
    """Dense ``nq x nc`` dot products and, with ``flags``, shared-term flags from two posting lists.

    Candidate postings are sorted by term; query postings, which come by row, are expanded
    against them in chunks of about ``max_pairs`` products, so a chunk touches few rows and
    fits the processor's cache however common a term is.
    """
    order = np.argsort(c_term, kind="stable")
    c_row, c_term, c_w = c_row[order], c_term[order], c_w[order]
    left = np.searchsorted(c_term, q_term, side="left")
    right = np.searchsorted(c_term, q_term, side="right")
    counts = right - left
    sims = np.zeros(nq * nc)
    hits = np.zeros(nq * nc if flags else 0, dtype=np.int64)
    csum = np.cumsum(counts)
    start = 0
    while start < len(counts):
        base = int(csum[start - 1]) if start else 0
        stop = max(int(np.searchsorted(csum, base + max_pairs, side="right")), start + 1)
        cnt = counts[start:stop]
        total = int(cnt.sum())
        if total:
            rep = np.repeat(np.arange(start, stop), cnt)
            offs = np.arange(total) - np.repeat(np.cumsum(cnt) - cnt, cnt)
            cpos = np.repeat(left[start:stop], cnt) + offs
            low, high = int(q_row[start]) * nc, (int(q_row[stop - 1]) + 1) * nc
            key = q_row[rep] * nc + c_row[cpos] - low
            sims[low:high] += np.bincount(key, weights=q_w[rep] * c_w[cpos], minlength=high - low)
            if flags:
                hits[low:high] += np.bincount(key, minlength=high - low)
        start = stop
    return sims.reshape(nq, nc), hits.reshape(nq, nc) > 0 if flags else None


def _postings(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every entry of the documents' vectors."""
    rows = np.repeat(np.arange(len(frame)), frame["terms"].map(len).to_numpy())
    return rows, np.concatenate(frame["terms"].to_list()), np.concatenate(frame["unit"].to_list()).astype(float)


def _best(sims: np.ndarray, shared: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest shared similarities of each row, the first column among equals, undefined ones last."""
    left = np.where(shared, np.nan_to_num(sims, nan=-2.0), -np.inf)
    every, found = np.arange(len(left)), []
    for _ in range(min(k, left.shape[1])):
        column = left.argmax(axis=1)
        some = left[every, column] > -np.inf
        if not some.any():
            break
        found.append((every[some], column[some]))
        left[every, column] = -np.inf
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (every[:0], every[:0])


def _block_top_k(k: int, digits: int, tile: int, max_pairs: int = 200_000):
    def score(key: tuple, queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame({"film_id": np.zeros(0, np.int64), "neighbour_id": np.zeros(0, np.int64), "similarity": np.zeros(0)})
        cands = cands.sort_values("film_id")
        others = [(c["film_id"].to_numpy(), *_postings(c)) for c in (cands[i:i + tile] for i in range(0, len(cands), tile))]
        kept = [best]
        for first in range(0, len(queries), tile):
            part = queries[first:first + tile]
            q_ids, found = part["film_id"].to_numpy(), best
            qr, qt, qw = _postings(part)
            floor = pd.Series(0.0, index=q_ids)  # of a similarity that can still be among the best
            for c_ids, cr, ct, cw in others:
                least, other = floor.to_numpy()[:, None], q_ids[:, None] != c_ids[None, :]
                some_open = not least.all()
                sims, shared = _block_scores(qr, qt, qw, cr, ct, cw, len(q_ids), len(c_ids), max_pairs, flags=some_open)
                if some_open:
                    sims = np.round(sims, digits)
                    row, column = _best(sims, shared & other, k)
                else:
                    row, column = np.nonzero((sims > least - 10.0 ** (1 - digits)) & other)
                new = pd.DataFrame({"film_id": q_ids[row], "neighbour_id": c_ids[column], "similarity": np.round(sims[row, column], digits)})
                found = (pd.concat([found, new]).sort_values(["similarity", "neighbour_id"], ascending=[False, True], na_position="last")
                         .groupby("film_id").head(k))
                full = found.groupby("film_id")["similarity"].agg(["size", "min"])
                floor.update(full.loc[(full["size"] == k) & (full["min"] > 10.0 ** (2 - digits)), "min"])
            kept.append(found)
        return pd.concat(kept)
    return score


def block_count(docs: int, tile: int) -> int:
    """Blocks of a document set: of one tile each up to 8, then 8 that grow to 16 tiles, so that few copies of each vector are sent."""
    tiles = max(1, math.ceil(docs / tile))
    return min(tiles, max(8, math.ceil(tiles / 16)))


def similar_documents(weights: DataFrame, id_col: str, k: int = 5, block_docs: int = 2000,
                      n_docs: int | None = None, digits: int = 12,
                      candidates: DataFrame | None = None) -> DataFrame:
    """Exact top-``k`` cosine neighbours of every document among documents sharing a term.

    A blocked sparse matrix product: documents are hashed into the blocks of ``block_count``;
    every (query block, candidate block) pair is one task that multiplies the two blocks'
    unit vectors, ``block_docs`` by ``block_docs`` documents at a time, and keeps the ``k`` best
    candidates per query. The per-block lists are then merged per query. No row-level pair
    is ever materialised as a Spark row, however common a term is. A task holds two blocks of
    vectors and one tile of scores, and a vector is sent once per block of the other side.
    Ties are broken by the smaller id after rounding to ``digits`` decimals. Block pairs
    are placed with an explicit partition count so that adaptive execution does not merge
    these small-in-bytes, heavy-in-work groups into a few tasks.

    With ``candidates`` (weights of another document set, same columns), the neighbours of
    each document of ``weights`` are searched among the candidates instead; a candidate
    with the query's own id is still skipped.
    """
    used = weights.select("term") if candidates is None else weights.select("term").unionAll(candidates.select("term"))
    terms = materialize(used.distinct().withColumn("number", F.monotonically_increasing_id()))
    vectors = materialize(_unit_vectors(weights, id_col, terms))
    cand_vectors = vectors if candidates is None else materialize(_unit_vectors(candidates, id_col, terms))
    n = n_docs if n_docs is not None else vectors.count()
    n_c = n if candidates is None else cand_vectors.count()
    q_blocks, c_blocks = block_count(n, block_docs), block_count(n_c, block_docs)

    def block(b):
        return F.pmod(F.xxhash64("film_id"), F.lit(b)).cast("int")

    queries = vectors.select(block(q_blocks).alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("cb"),
                             "film_id", "terms", "unit")
    cands = cand_vectors.select(F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"),
                                block(c_blocks).alias("cb"), "film_id", "terms", "unit")
    pairs = q_blocks * c_blocks
    partial = (queries.repartition(pairs, "qb", "cb").groupBy("qb", "cb")
               .cogroup(cands.repartition(pairs, "qb", "cb").groupBy("qb", "cb"))
               .applyInPandas(_block_top_k(k, digits, block_docs), SIMILAR_SCHEMA))
    w = Window.partitionBy("film_id").orderBy(F.col("similarity").desc_nulls_last(), F.col("neighbour_id"))
    return (partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .withColumnRenamed("film_id", id_col))
