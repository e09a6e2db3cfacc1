import json

import pytest
from pyspark.sql import types as T

from tessa.sources.page_chains import read_chains

RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])


def _responses(spark, pages):
    return spark.createDataFrame([(address, json.dumps(body)) for address, body in pages], "address string, body string")


def _page(ids, token):
    return {"fields": {"data": [{"id": k, "value": "0.0" if k % 2 else None} for k in ids], "next_token": token}}


def test_chains_are_followed_over_empty_pages(spark):
    # made-up API responses for the test
    long_chain = [("f/1?sparse=true" + (f"&next_token=t{k}" if k else ""), _page([] if k == 3 else [k, k], f"t{k + 1}" if k < 10 else None))
                  for k in range(11)]
    pages = [*long_chain, ("f/2", _page([100], "a b")), ("f/2?next_token=a+b", _page([101], None)), ("f/3", _page([200], None))]
    starts = spark.createDataFrame([("f/1?sparse=true",), ("f/2",)], "address string")
    rows = sorted(tuple(r) for r in read_chains(starts, _responses(spark, pages), "fields", RECORD).collect())
    ids = sorted([k for k in range(11) if k != 3] * 2 + [100, 101])
    assert rows == [(k, "0.0" if k % 2 else None) for k in ids]


@pytest.mark.parametrize("body", [{"error": "made up"}, {"fields": {"next_token": None}}, {"fields": {"data": []}}, {"fields": []}])
def test_other_responses_raise(spark, body):
    starts = spark.createDataFrame([("f/1",)], "address string")
    with pytest.raises(Exception, match="no page of|MALFORMED|Malformed"):
        read_chains(starts, _responses(spark, [("f/1", body)]), "fields", RECORD).collect()


def test_missing_page_raises(spark):
    starts = spark.createDataFrame([("f/1",)], "address string")
    with pytest.raises(Exception, match="no page of"):
        read_chains(starts, _responses(spark, [("f/1", _page([1], "gone"))]), "fields", RECORD).collect()
