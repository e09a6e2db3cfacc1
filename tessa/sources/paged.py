"""Paged API sources as a Spark Python data source.

An endpoint returns pages ``{"data": [...], "next_token": "..."}``; a chain of pages is
followed until the token is empty. ``format("paged")`` reads one chain per partition key
(for example one per field id), so independent chains are fetched by different tasks; a
chain is serial by nature, and a retried task reads its chain again from the start.

Transports:

- ``file``: pages stored under ``base/resource/<key or _>/<token or first>.json``, for
  landed pages and tests;
- ``https``: ``GET base/resource?key=...&token=...`` with a bearer token read from the
  environment variable named by ``token_env``, so the secret never enters a plan or log.

Options: ``transport``, ``base``, ``resource``, ``keys`` (comma-separated, optional) and
``token_env``. Rows keep the schema's field order; missing fields read as NULL, and a
field holding an object or list is passed on as its JSON text unless the schema says
otherwise.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructType


class ChainPartition(InputPartition):
    def __init__(self, key: str | None):
        super().__init__(key)
        self.key = key


def fetch_page(options: dict, key: str | None, token: str | None) -> dict:
    transport = options.get("transport", "file")
    base, resource = options["base"].rstrip("/"), options["resource"]
    if transport == "file":
        path = os.path.join(base, resource, key or "_", f"{token or 'first'}.json")
        with open(path, encoding="utf-8") as fh:
            return json.load(fh)
    if transport == "https":
        query = {k: v for k, v in (("sparse", "true" if key else None), ("next_token", token)) if v}
        url = f"{base}/{resource}" + (f"/{key}" if key else "") + (f"?{urllib.parse.urlencode(query)}" if query else "")
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        secret = os.environ.get(options.get("token_env", ""), "")
        if secret:
            req.add_header("Authorization", f"Bearer {secret}")
        with urllib.request.urlopen(req, timeout=float(options.get("timeout", "60"))) as resp:
            return json.loads(resp.read().decode("utf-8"))
    raise ValueError(f"unknown transport {transport!r}")


def envelope(page: dict, resource: str) -> dict:
    """The part of a response with ``data`` and ``next_token``: below the resource's last name, or the response itself."""
    inner = page.get(resource.rsplit("/", 1)[-1], page) if isinstance(page, dict) else None
    if not isinstance(inner, dict) or "data" not in inner:
        raise ValueError(f"a page of {resource!r} holds no data")
    return inner


def _cell(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType) and isinstance(value, (dict, list)):
        return json.dumps(value, sort_keys=True)
    return value


class PagedReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.options = schema, options

    def partitions(self):
        keys = [k.strip() for k in self.options.get("keys", "").split(",") if k.strip()]
        return [ChainPartition(k) for k in keys] or [ChainPartition(None)]

    def read(self, partition: ChainPartition):
        token = None
        fields = self.schema.fields
        while True:
            page = envelope(fetch_page(self.options, partition.key, token), self.options["resource"])
            for item in page.get("data") or []:
                yield tuple(_cell(item.get(f.name), f.dataType) for f in fields)
            token = page.get("next_token")
            if not token:
                break


class PagedDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged"

    def schema(self):
        raise ValueError("the paged source needs a schema: spark.read.format('paged').schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedReader(schema, dict(self.options))


def read_paged(spark: SparkSession, schema: StructType, base: str, resource: str, keys: list | None = None,
               transport: str = "file", token_env: str | None = None) -> DataFrame:
    """All items of every page chain of ``resource``; one chain (and partition) per key."""
    spark.dataSource.register(PagedDataSource)
    reader = (spark.read.format("paged").schema(schema).option("transport", transport).option("base", base)
              .option("resource", resource))
    if keys:
        reader = reader.option("keys", ",".join(str(k) for k in keys))
    if token_env:
        reader = reader.option("token_env", token_env)
    return reader.load()
