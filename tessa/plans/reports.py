"""Reports built from stored documents: property reviews from saved map pages, and the
report link of the newest message in each mail folder.

Both work on tables of stored text, not on live browsers or mailboxes: pages and messages
are rows, so extraction is a set of JVM-side regular-expression and array expressions
that run in parallel over any number of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessa.operators.tables import keep_first
from tessa.sources.sinks import dated_name, overwrite_table

# Markup of a saved review page: the page-level rating and review count, then one block
# per review with its stars (an aria-label), its date and an optional text.
PAGE_RATING = r'<div class="rating">\s*([0-9.]+)\s*</div>'
PAGE_COUNT = r'<div class="count">\s*([0-9][0-9,]*)\s+reviews?\s*</div>'
REVIEW_BLOCK = r'(<div class="review">.*?</div>\s*<!--/review-->)'
REVIEW_STARS = r'aria-label="\s*([0-9])\s+stars?\s*"'
REVIEW_DATE = r'<span class="date">([^<]*)</span>'
REVIEW_TEXT = r'<span class="text">([^<]*)</span>'

LINK_LINE = 18


def leading_int(text: F.Column) -> F.Column:
    """The first number of a text, thousands separators allowed; NULL when there is none."""
    digits = F.regexp_replace(F.regexp_extract(text, r"([0-9][0-9,]*)", 1), ",", "")
    return F.nullif(digits, F.lit("")).try_cast("long")


def extract_reviews(pages: DataFrame, key: str, html: str = "html") -> DataFrame:
    """One row per review block of each page, with the page's rating and review count.

    A page without a readable review keeps one row with NULL review fields.
    """
    page = pages.select(key, F.regexp_extract(F.col(html), PAGE_RATING, 1).alias("_rating"),
                        leading_int(F.regexp_extract(F.col(html), PAGE_COUNT, 1)).alias("review_count"),
                        F.regexp_extract_all(F.regexp_replace(F.col(html), r"\n", " "), F.lit(REVIEW_BLOCK), 1)
                        .alias("_blocks"))
    rows = page.select(key, F.nullif("_rating", F.lit("")).try_cast("double").alias("rating"), "review_count",
                       F.posexplode_outer("_blocks").alias("review_no", "_block"))
    return rows.select(
        key, "rating", "review_count", F.col("review_no").cast("int"),
        F.nullif(F.regexp_extract("_block", REVIEW_STARS, 1), F.lit("")).try_cast("int").alias("stars"),
        F.nullif(F.trim(F.regexp_extract("_block", REVIEW_DATE, 1)), F.lit("")).alias("review_date"),
        F.nullif(F.trim(F.regexp_extract("_block", REVIEW_TEXT, 1)), F.lit("")).alias("review_text"))


def review_rows(properties: DataFrame, pages: DataFrame, key: str = "bu") -> DataFrame:
    """Reviews per property; a property without a page gets one placeholder row.

    ``found`` tells whether the property's page was found. Columns are named, so the
    header always matches the values.
    """
    reviews = extract_reviews(pages, key)
    return (properties.join(reviews.withColumn("found", F.lit(True)), key, "left")
            .withColumn("found", F.coalesce(F.col("found"), F.lit(False))))


def review_success(rows: DataFrame, key: str = "bu") -> DataFrame:
    """Properties searched, found, and the share found: each property counted once."""
    per = rows.groupBy(key).agg(F.max("found").alias("found"))
    return per.agg(F.count("*").alias("properties"), F.count(F.when(F.col("found"), 1)).alias("found"),
                   F.avg(F.col("found").cast("double")).alias("success_rate"))


def review_table(properties: DataFrame, pages: DataFrame, key: str = "bu", summary: str | None = None) -> DataFrame:
    """Review rows of every property; the success counts are written to ``summary`` when given."""
    rows = review_rows(properties, pages, key)
    if summary:
        overwrite_table(review_success(rows, key), summary)
    return rows


def report_link(body: F.Column, line: int = LINK_LINE) -> F.Column:
    """Line ``line`` (zero-based) of a message body, without surrounding blanks and angle
    brackets; NULL when the body is shorter."""
    raw = F.get(F.split(body, r"\r?\n"), line)
    return F.nullif(F.regexp_replace(raw, r"^[\s<>]+|[\s<>]+$", ""), F.lit(""))


def latest_links(messages: DataFrame, as_of: dt.date, stem: str = "report") -> DataFrame:
    """Newest message per folder (by received time, then message id), its report link and
    the dated file name the report is saved under."""
    newest = keep_first(messages, ["folder"], [F.col("received").desc(), F.col("message_id").desc()])
    return newest.select("folder", "message_id", "received", report_link(F.col("body")).alias("link"),
                         F.concat(F.lit(dated_name(stem, as_of)), F.lit("_"), F.col("folder").cast("string"),
                                  F.lit(".csv")).alias("file_name"))

