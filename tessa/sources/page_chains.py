"""Records from stored API responses that are chained by page tokens.

A response is JSON, ``{resource: {"data": [records], "next_token": text}}``. The next page of a
chain lies at the chain's first address with ``next_token`` added; a null token ends the chain.
Responses are a table of ``address`` and ``body``, so all chains are followed together by joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessa.session import materialize, release


def page_address(first: Column, token: Column) -> Column:
    """Address of a chain's page: its first address, with the page's token unless that is NULL."""
    mark = F.when(first.contains("?"), "&").otherwise("?")
    return F.when(token.isNull(), first).otherwise(F.concat(first, mark, F.lit("next_token="), F.url_encode(token)))


def chain_pages(starts: DataFrame, responses: DataFrame, resource: str) -> DataFrame:
    """Addresses of all pages on the chains that begin at ``starts (address)``.

    Every round doubles the distance looked ahead, so a chain of n pages takes about log2(n) rounds.
    A chain that leads back into itself ends there.
    """
    first = F.regexp_replace("address", "[?&]next_token=.*$", "")
    token = F.get_json_object("body", f"$.{resource}.next_token")
    ahead = materialize(responses.filter(token.isNotNull()).select("address", page_address(first, token).alias("next")).distinct())
    reached = materialize(starts.select("address").distinct())
    count = reached.count()
    while True:
        further = reached.join(ahead, "address").select(F.col("next").alias("address"))
        more = materialize(reached.union(further).distinct())
        release(reached)
        reached, before, count = more, count, more.count()
        if count == before:
            release(ahead)
            return reached
        twice = materialize(ahead.join(ahead.select(F.col("address").alias("next"), F.col("next").alias("after")), "next")
                            .select("address", F.col("after").alias("next")))
        release(ahead)
        ahead = twice


def read_chains(starts: DataFrame, responses: DataFrame, resource: str, record: StructType) -> DataFrame:
    """One row per record of every page on the chains from ``starts``, with the columns of ``record``.

    A page that is missing, or that has another form, raises an error when the result is read.
    """
    pages = chain_pages(starts, responses, resource).join(responses.select("address", "body"), "address", "left")
    envelope = f"struct<`{resource}`: struct<data: array<{record.simpleString()}>, next_token: string>>"
    data = F.from_json("body", envelope, {"mode": "FAILFAST"})[resource]["data"]
    complete = F.array_contains(F.json_object_keys(F.get_json_object("body", f"$.{resource}")), "next_token")
    wrong = F.raise_error(F.concat(F.lit(f"no page of {resource!r} at "), F.col("address")))
    return pages.select(F.when(complete & data.isNotNull(), data).otherwise(wrong).alias("data")).select(F.inline("data"))
