"""Resident employment: industry label codes, lemmatised job titles, and an industry
classifier whose predictions a hand-kept title lookup can override.

Titles become lower-case ASCII-letter words; each word is replaced by its noun lemma
through a lexicon join (``lemmatize``), so the Python-free plan scales with the number of
distinct words. The classifier is an MLlib pipeline (counts over the training vocabulary,
then a multilayer perceptron), trained on an exact stratified 80% of labelled rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessa.operators import classify as C
from tessa.operators.perceptron import fit_perceptron
from tessa.operators.tables import keep_first
from tessa.operators.text import tokenize
from tessa.session import materialize, table_dir
from tessa.sources.readers import read_table
from tessa.sources.sinks import overwrite_table

# Regular noun endings and their singular forms, tried in turn on every word; a candidate
# counts only when the lexicon holds it (the detachment rules of WordNet's morphology).
NOUN_SUFFIX_RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                     ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]

DATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_COLUMNS = ["earliestmovein", "leasestartdate", "leaseenddate", "moveoutdate"]


def lemma_table(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(word, lemma)`` for distinct words: the shortest lexicon entry among the word and
    its suffix-rule candidates (ties: alphabetical), else the word itself."""
    cands = [F.struct(F.lit(0).alias("rule"), F.col("word").alias("cand"))]
    for i, (suffix, repl) in enumerate(NOUN_SUFFIX_RULES, start=1):
        cands.append(F.struct(F.lit(i).alias("rule"), F.when(
            F.col("word").endswith(suffix) & (F.length("word") > len(suffix)),
            F.concat(F.expr(f"substring(word, 1, length(word) - {len(suffix)})"), F.lit(repl))).alias("cand")))
    exploded = words.select("word", F.explode(F.array(*cands)).alias("c")).select("word", "c.cand")
    known = exploded.join(lexicon.select(F.col("entry").alias("cand")).distinct(), "cand", "left_semi")
    best = known.groupBy("word").agg(F.min_by("cand", F.struct(F.length("cand"), F.col("cand"))).alias("lemma"))
    return words.join(best, "word", "left").select("word", F.coalesce("lemma", "word").alias("lemma"))


def lemmatize(df: DataFrame, id_col: str, text: Column, lexicon: DataFrame | None = None) -> DataFrame:
    """``(id, lemmas)``: the text's words in order, each replaced by its noun lemma.

    Without a lexicon, the distinct words of the texts themselves serve as one, so a plural
    maps to its singular when the singular is also used somewhere.
    """
    words = df.select(id_col, F.posexplode(tokenize(text)).alias("pos", "word"))
    vocab = words.select("word").distinct()
    table = lemma_table(vocab, lexicon if lexicon is not None else vocab.select(F.col("word").alias("entry")))
    mapped = words.join(table, "word")
    collected = mapped.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("_pl"))
    return (df.select(id_col).join(collected, id_col, "left")
            .select(id_col, F.coalesce(F.col("_pl.lemma"), F.array().cast("array<string>")).alias("lemmas")))


def label_codes(df: DataFrame, label: str) -> DataFrame:
    """Zero-based code of each distinct non-NULL label in ascending code-point order."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count("*").alias("n"))
    return counts.select(label, (F.dense_rank().over(Window.orderBy(label)) - 1).cast("int").alias("code"), "n")


def title_key(position: Column) -> Column:
    """Job title without surrounding white space, lower-cased: the lookup key."""
    return F.lower(F.regexp_replace(position, r"^\s+|\s+$", ""))


def override_lookup(lookup: DataFrame) -> DataFrame:
    """``(title_key, industry)``: trimmed lower-case title; the last row in file order wins."""
    ordered = lookup.select(title_key(F.col("position")).alias("title_key"), "industry",
                            F.input_file_name().alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return keep_first(ordered, ["title_key"], [F.col("_file").desc(), F.col("_row").desc()]).select(
        "title_key", "industry")


def fit_industry_model(train: DataFrame, label: str, hidden: tuple[int, ...] = (128, 64), seed: int = 42,
                       max_iter: int = 100, width: int = 2048):
    """Word counts into a multilayer perceptron; labels indexed in ascending order and decoded back to text.

    Words are hashed to ``width`` inputs, so words not seen in training have a place too, and the
    model's size on the driver doesn't depend on the vocabulary."""
    indexer = StringIndexer(inputCol=label, outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    vectorizer = HashingTF(inputCol="lemmas", outputCol="features", numFeatures=width)
    layers = [width, *hidden, len(indexer.labels)]
    mlp = fit_perceptron(vectorizer.transform(indexer.transform(train)), "features", "label_idx", layers, seed, max_iter)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(stages=[indexer, vectorizer, mlp, decode])


# ---- registered reports -------------------------------------------------------------

def industry_label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code of each employer industry label, and its row count."""
    jobs = read_table(spark, root, "resident_job")
    return label_codes(jobs, "employerindustry").withColumnRenamed("employerindustry", "industry")


def title_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """Each resident's job title as lower-case words replaced by their noun lemmas."""
    jobs = read_table(spark, root, "resident_job")
    lem = lemmatize(jobs, "resident_id", F.col("position"))
    return jobs.select("resident_id", "position").join(lem, "resident_id")


def industry_classifier(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42,
                        out: str | None = None) -> DataFrame:
    """Predicted industry of residents without one; a lookup title overrides the model.

    Trains on an exact stratified 80% of labelled rows, writes the held-out accuracy next
    to the scored table, and overwrites the scored table.
    """
    jobs = read_table(spark, root, "resident_job")
    lookup = override_lookup(read_table(spark, root, "title_override"))
    feats = materialize(jobs.join(lemmatize(jobs, "resident_id", F.col("position")), "resident_id"))
    labelled = feats.filter(F.col("employerindustry").isNotNull())
    split = C.stratified_split(labelled, "resident_id", "employerindustry", test_share, seed)
    parts = labelled.join(split.select("resident_id", "is_test"), "resident_id")
    train, test = parts.filter(~F.col("is_test")), parts.filter(F.col("is_test"))
    model = fit_industry_model(train, "employerindustry", seed=seed)
    base = out or table_dir(spark, "resident_industry")
    scored_test = model.transform(test)
    per_label = scored_test.groupBy("employerindustry").agg(
        F.count("*").alias("_n"),
        F.sum((F.col("predicted_label") == F.col("employerindustry")).cast("long")).alias("_ok"))
    quality = per_label.agg((F.sum("_ok") / F.sum("_n")).alias("accuracy"), F.sum("_n").alias("test_rows"),
                            (F.max("_n") / F.sum("_n")).alias("majority_share"))
    overwrite_table(quality, f"{base}_quality")
    live = feats.filter(F.col("employerindustry").isNull())
    predicted = model.transform(live).select("resident_id", F.col("predicted_label"))
    keyed = live.withColumn("title_key", title_key(F.col("position")))
    result = (keyed.join(predicted, "resident_id", "left").join(lookup, "title_key", "left")
              .select("resident_id", "leasingentityid", "position",
                      F.coalesce(F.col("industry"), F.col("predicted_label")).alias("industry"),
                      *[F.to_date(F.try_to_timestamp(F.col(c), F.lit(DATE_TIME_FORMAT))).alias(c)
                        for c in DATE_COLUMNS]))
    return overwrite_table(result, base)


# ---- The same results in DuckDB SQL, for the tests -------------------------------------

INDUSTRY_LABEL_CODES_SQL = """
SELECT employerindustry AS industry, CAST(dense_rank() OVER (ORDER BY employerindustry) - 1 AS INTEGER) AS code,
       count(*) AS n
FROM resident_job WHERE employerindustry IS NOT NULL GROUP BY employerindustry
"""
