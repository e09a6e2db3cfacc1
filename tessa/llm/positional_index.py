"""Positional inverted index of a corpus, and benchmark decontamination with it.

The index is a table of segments. A segment covers the documents of one slice of the corpus
and holds, for each of their words, the places where it stands in the slice's word sequence.
A phrase is found by intersecting its words' lists, each shifted by the word's offset,
beginning with the rarest; a segment that lacks one of the words is left at once. Segments are
searched where they are read, so common words never travel and never meet in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.llm.words import ALPHANUMERIC, bounded_slices, give_back, word_hashes
from tessa.session import materialize, release

#: Words of phrases that one search pass holds in memory; more are searched in further passes.
PHRASE_WORDS = 1 << 22

_MATCHES = "array<struct<item_id:string,start:bigint,end:bigint>>"


def build_index(docs: DataFrame) -> DataFrame:
    """Segments for ``docs (doc_id, text, ...)``, one row each; store them before searching.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A to Z lower-cased.
    Null and empty texts have no words but stay listed; other columns are ignored.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            words, counts = word_hashes(part.column("text"), ALPHANUMERIC)
            places = np.argsort(words, kind="stable").astype("<i4")
            terms, first = np.unique(words[places], return_index=True)
            columns = [pa.array([uuid.uuid4().hex]), pa.array([part.column("doc_id").to_pylist()], pa.list_(part.column("doc_id").type)),
                       *(pa.array([x.tobytes()], pa.binary()) for x in (counts.astype("<i8"), terms, np.append(first, len(words)).astype("<i4"), places))]
            yield pa.RecordBatch.from_arrays(columns, ["segment", "doc_ids", "n_words", "terms", "first", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        index, f"segment string, doc_ids array<{kind}>, n_words binary, terms binary, first binary, places binary")


class Segment:
    """The inverted lists of one segment."""

    def __init__(self, terms: bytes, first: bytes, places: bytes):
        self.terms = np.frombuffer(terms, "<u8")
        self.first = np.frombuffer(first, "<i4")
        self.places = np.frombuffer(places, "<i4")

    def lists(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per phrase (a row of words) whether all words occur, and the number of each word's list."""
        if len(self.terms) == 0:
            return np.zeros(len(phrases), bool), np.zeros(phrases.shape, int)
        at = np.searchsorted(self.terms, phrases)
        return (self.terms.take(at, mode="clip") == phrases).all(axis=1), at

    def _ascending(self, lists: np.ndarray) -> list[int]:
        return sorted(range(len(lists)), key=lambda k: self.first[lists[k] + 1] - self.first[lists[k]])

    def _places(self, number: int) -> np.ndarray:
        return self.places[self.first[number]:self.first[number + 1]]

    def exact(self, lists: np.ndarray) -> np.ndarray:
        """Where the words stand one after the other."""
        found = None
        for k in self._ascending(lists):
            shifted = self._places(lists[k]) - k
            if found is None:
                found = shifted
            else:
                found = found[shifted.take(np.searchsorted(shifted, found), mode="clip") == found]
            if len(found) == 0:
                break
        return found

    def near(self, lists: np.ndarray, within: int) -> list[tuple[int, int]]:
        """Shortest ranges of at most ``within`` words around the rarest word that hold all words."""
        lists = np.unique(lists)
        order = self._ascending(lists)
        found = []
        for place in self._places(lists[order[0]]):
            around = []
            for k in order:
                own = self._places(lists[k])
                own = own[np.searchsorted(own, place - within + 1):np.searchsorted(own, place + within)]
                if len(own) == 0:
                    break
                around += [(int(p), k) for p in own]
            else:
                around.sort()
                best, seen, begin = None, {}, 0
                for p, k in around:
                    seen[k] = seen.get(k, 0) + 1
                    while len(seen) == len(order) and (seen[around[begin][1]] > 1):
                        seen[around[begin][1]] -= 1
                        begin += 1
                    if len(seen) == len(order) and around[begin][0] <= place <= p:
                        best = min(best or (within + 1, 0), (p + 1 - around[begin][0], around[begin][0]))
                if best and best[0] <= within:
                    found.append((best[1], best[1] + best[0]))
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _windows(texts: pa.Array, size: int | None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: windows of consecutive words as rows, and the text that each comes from."""
    words, counts = word_hashes(texts, ALPHANUMERIC)
    rows: dict[int, list] = {}
    begin = 0
    for item, n in enumerate(counts.tolist()):
        length = min(n, size or n)
        if length:
            own = np.lib.stride_tricks.sliding_window_view(words[begin:begin + n], length)
            rows.setdefault(length, []).append((own, np.full(len(own), item)))
        begin += n
    return {n: tuple(np.concatenate(c) for c in zip(*own, strict=True)) for n, own in rows.items()}


def find_phrases(index: DataFrame, items: DataFrame, window: int | None = None, within: int | None = None) -> DataFrame:
    """Where the words of ``items (item_id, text)`` occur in an index.

    Returns one row per indexed document, ``(doc_id, n_words, matches)``; a match names an item and
    the range of document words that it covers, with overlapping ranges of an item merged. Items
    are searched whole, or by every run of ``window`` words (whole if they have fewer). With
    ``within``, the words may stand in any order within so many words. Items without words match
    nothing; an item without an id is reported as null.
    """
    def search(texts: list, names: list):
        phrases = _windows(pa.array(texts, pa.string()), window)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            give_back()
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1)
                    counts = np.frombuffer(row.column("n_words")[0].as_py(), "<i8")
                    stops = np.cumsum(counts)
                    segment = Segment(*(row.column(c)[0].as_py() for c in ("terms", "first", "places")))
                    spans: dict[tuple[int, int], list] = {}
                    for length, (words, owner) in phrases.items():
                        whole, lists = segment.lists(words)
                        for w in np.flatnonzero(whole):
                            ranges = ([(int(p), int(p) + length) for p in segment.exact(lists[w])] if within is None
                                      else segment.near(lists[w], within))
                            for begin, end in ranges:
                                doc = int(np.searchsorted(stops, begin, side="right"))
                                if end <= stops[doc]:
                                    base = int(stops[doc] - counts[doc])
                                    spans.setdefault((doc, int(owner[w])), []).append((begin - base, end - base))
                    matches: list[list] = [[] for _ in counts]
                    for (doc, item), own in sorted(spans.items()):
                        matches[doc] += [{"item_id": names[item], "start": b, "end": e} for b, e in _merged(own)]
                    kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row.column("segment")[0].as_py()] * len(counts)), pa.array(np.arange(len(counts))),
                         row.column("doc_ids")[0].values, pa.array(counts), pa.array(matches, kind)],
                        ["segment", "row", "doc_id", "n_words", "matches"])
        return run

    doc_id = index.schema["doc_ids"].dataType.elementType.simpleString()
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // (4 * PHRASE_WORDS)) or 1
    found = []
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()  # bounded by PHRASE_WORDS
        found.append(index.mapInArrow(search([r.text for r in block], [r.item_id for r in block]),
                                      f"segment string, row long, doc_id {doc_id}, n_words long, matches {_MATCHES}"))
    if passes == 1:
        return found[0].select("doc_id", "n_words", "matches")
    return (reduce(DataFrame.unionAll, found).groupBy("segment", "row", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("matches")).alias("matches")).select("doc_id", "n_words", "matches"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document repeats benchmark ``items``.

    Returns ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``: words inside any run of
    ``window`` consecutive item words, the number of items concerned, the SHA-256 of their sorted,
    comma-joined ids, and whether hits make up ``percent`` or more of the words.
    """
    index = materialize(build_index(docs))
    covered = F.aggregate(
        F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")),
        lambda a, m: F.struct((a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], a["reach"]))).alias("n"),
                              F.greatest(a["reach"], m["end"]).alias("reach")),
        lambda a: a["n"])
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: F.coalesce(m["item_id"], F.lit("")))))
    result = materialize(find_phrases(index, items, window=window).select("doc_id", "n_words", covered.alias("n_hit"), names.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated")))
    release(index)
    return result


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document of the folder by its ``benchmark`` items."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
