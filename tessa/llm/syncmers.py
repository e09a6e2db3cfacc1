"""Document fingerprints from closed syncmers, as column expressions only.

Every run of ``k`` words is looked at alone: it becomes an anchor if the smallest word hash in
it stands at its first or last place. Whether a run is chosen so doesn't depend on the text
around it, and two texts that share a passage share the passage's anchors, each with its place.
A fingerprint keeps the smallest anchor hashes, so its size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 5
#: Anchors kept in a fingerprint.
KEPT = 64


def word_codes(text: Column) -> Column:
    """Hashes of the text's words between ASCII white space."""
    return F.transform(F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != ""), lambda w: F.xxhash64(w))


def anchors(codes: Column, k: int = K) -> Column:
    """``array<struct<place, code>>``: the places, from 0, of closed syncmers of ``k`` words, and their hashes.

    A text with words but no such run, as those of under ``2 * k - 2`` words may be, is one anchor as a whole.
    """
    def chosen(i: Column) -> Column:
        least = F.array_min(F.slice(codes, i, k))
        return (least == F.get(codes, i - 1)) | (least == F.get(codes, i + (k - 2)))

    n = F.size(codes)
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.lit(1), n - (k - 1))), chosen)
    runs = F.transform(places, lambda i: F.struct((i - 1).alias("place"), F.xxhash64(F.slice(codes, i, k)).alias("code")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(codes).alias("code")))
    none = F.array().cast("array<struct<place:int,code:bigint>>")
    return F.when(n == 0, none).when((n < k) | ((n < 2 * k - 2) & (F.size(places) == 0)), whole).otherwise(runs)


def fingerprint(found: Column, kept: int = KEPT) -> Column:
    """The ``kept`` smallest distinct 32-bit codes of anchors, ascending, as one string of hexadecimal digits."""
    codes = F.transform(found, lambda a: F.shiftrightunsigned(a["code"], 32))
    return F.array_join(F.transform(F.slice(F.sort_array(F.array_distinct(codes)), 1, kept), lambda c: F.lpad(F.hex(c), 8, "0")), "")


def likeness(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated Jaccard similarity, from 0 to 1, of the anchors behind two fingerprints; 1 for two empty ones."""
    parts = [F.when(x == "", F.array().cast("array<string>")).otherwise(F.regexp_extract_all(x, F.lit("(.{8})"), F.lit(1))) for x in (a, b)]
    union = F.slice(F.sort_array(F.array_union(*parts)), 1, kept)
    return F.when(a == b, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(*parts), union)) / F.size(union))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of a text column; null texts count as empty and get an empty one."""
    columns = [c for c in docs.columns if c != name]
    coded = docs.select(*columns, word_codes(F.coalesce(text, F.lit(""))).alias("_codes"))
    found = coded.select(*columns, anchors(F.col("_codes")).alias("_anchors"))
    return found.select(*columns, fingerprint(F.col("_anchors")).alias(name))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with the ``columns`` of the row with the next smaller ``key``, as ``next_*``; the smallest wraps to the largest.

    Rows are dealt into ranges of the key that end at keys which occur, and the row at such an end
    also goes to the range above it, so no range needs another. Rows without a key are left out.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col(key).isNotNull())
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = docs.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)]).alias("ends"), F.max(key).alias("last")).first()
    ends = sorted({*(row.ends or []), *([] if row.last is None else [row.last])})
    bounds = F.array(*map(F.lit, ends)).cast(f"array<{docs.schema[key].dataType.simpleString()}>")
    own = F.size(F.filter(bounds, lambda b: b < F.col(key)))
    above = F.when(F.array_contains(bounds, F.col(key)), (own + 1) % F.lit(max(1, len(ends))))
    dealt = docs.withColumn("_range", F.explode(F.array_compact(F.array(F.struct(own.alias("at"), F.lit(False).alias("extra")),
                                                                        F.when(above.isNotNull(), F.struct(above.alias("at"), F.lit(True).alias("extra")))))))
    order = Window.partitionBy("_range.at").orderBy("_range.extra", F.desc(key))
    following = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.filter("not _range.extra").drop("_range")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, and how they hold against an edit of half the text.

    The edit replaces a document's second half by the beginning of the document with the next
    smaller id. ``near_edited`` and ``near_next`` compare the fingerprint with the edited text's and that document's.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(docs), "doc_id", ["text", "fingerprint"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                           F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    return with_fingerprint(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
