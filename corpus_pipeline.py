"""Prepare a document table for language-model training, stage by stage.

Every stage takes the session, the documents that the stage before kept, and the folder that holds
``documents``, ``labels`` and ``benchmark``. Its result is written as Parquet and read again for the next.
All stages but the last return documents with their columns unchanged. Rows are told apart by numbers of
their own, as ids may repeat or be null, and other columns may have any name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.llm import packing, positional_index, secrets, similar_sets, toxicity
from tessa.session import materialize, table_dir


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that numbers the rows, stored so that the numbers stay, and its name."""
    name = "row_number"
    while name in (c.lower() for c in docs.columns):
        name += "_"
    return materialize(docs.withColumn(name, F.monotonically_increasing_id())), name


def _boxed(docs: DataFrame) -> DataFrame:
    """Only ``text`` and a column ``others`` with all other columns, whose names then clash with nothing."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others"))


def _unboxed(boxed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return boxed.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the folder's labels, predicts to be toxic."""
    scored = toxicity.score_toxicity(_boxed(docs), toxicity.folder_model(spark, sf_dir))
    return _unboxed(scored.filter("predicted = 0"), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates (five-word shingles, similarity 0.8): that with the smallest id."""
    rows, number = _numbered(docs)
    ids = rows.select(F.col(number).alias("row"), "doc_id")
    classes = similar_sets.similarity_classes(rows.select(F.col(number).alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (ids.join(classes.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(number)))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which 5% or more repeats the folder's benchmark items."""
    rows, number = _numbered(docs)
    found = positional_index.contamination(rows.select(F.col(number).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.filter("contaminated").select(F.col("doc_id").alias(number)), number, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; no document goes. ``n_chars`` follows the new text."""
    clean = secrets.redact(_boxed(docs), secrets.train(secrets.starter_findings(spark)))
    if "n_chars" in docs.columns:
        size = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("others.n_chars")).cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("others", F.col("others").withField("n_chars", size))
    return _unboxed(clean, docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; their results stay in the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = table_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
