"""Film-synopsis corpus: labels, stemmed terms, TF-IDF, Rocchio genre classifier, similar
synopses and corpus profiles.

The corpus is built once per job (``build_corpus``): labelled documents, per-document stem
counts before pruning, and the TF-IDF table after pruning. The latter two are written to
the session's shared checkpoint folder and read back, so the stemming UDF runs once, later
stages start from storage, and a lost executor never replays the text pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessa.operators import classify as C
from tessa.operators import text as T
from tessa.operators.stats import equal_width_bins, profile, summarize
from tessa.operators.tables import recode
from tessa.session import materialize, table_dir
from tessa.sources.readers import read_table
from tessa.sources.sinks import overwrite_table

# Raw genre (trimmed, lower-cased) to class number, and class number to class name.
GENRE_CLASS = {
    "action": 1, "thriller": 1,
    "adventure": 2, "mystery": 2,
    "comedy": 3,
    "crime": 4,
    "drama": 5, "romance": 5, "adult": 5,
    "history": 6, "biography": 6, "war": 6, "news": 6,
    "horror": 7,
    "music": 8, "musical": 8,
    "sci-fi": 9, "fantasy": 9,
    "documentary": 10, "short": 10,
    "reality-tv": 11, "family": 11, "animation": 11, "sport": 11, "talk-show": 11, "game-show": 11,
    "western": 12,
}
CLASS_NAME = {1: "Action", 2: "Adventure", 3: "Comedy", 4: "Crime", 5: "Drama", 6: "History",
              7: "Horror", 8: "Music", 9: "Sci-Fi", 10: "Documentary", 11: "Other", 12: "Western"}

MIN_DF = 3
RARE_CF = 10


def clean_genre(col: F.Column) -> F.Column:
    """Genre without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def distinct_films(spark: SparkSession, root: str) -> DataFrame:
    """One row per film id (repeated rows of the raw corpus are exact copies)."""
    return read_table(spark, root, "film_synopsis").dropDuplicates(["film_id"])


def labelled(films: DataFrame) -> DataFrame:
    """Films whose genre maps to one of the twelve classes, with class number and name."""
    label = recode(clean_genre(F.col("genre")), GENRE_CLASS, passthrough=False).cast("int")
    named = films.select("film_id", "title", "description", label.alias("label"))
    return (named.filter(F.col("label").isNotNull())
            .withColumn("label_name", recode(F.col("label"), CLASS_NAME, passthrough=False).cast("string")))


@dataclass
class Corpus:
    docs: DataFrame       # film_id, title, description, label, label_name
    tf_raw: DataFrame     # film_id, term, tf (before pruning)
    stats: DataFrame      # term, cf, df, pruned
    tfidf: DataFrame      # film_id, term, tf, df, weight (after pruning)
    n_docs: int


def build_corpus(spark: SparkSession, root: str, stop_words: list[str] | None = None,
                 min_df: int = MIN_DF) -> Corpus:
    """Labelled documents, stem counts, term statistics and TF-IDF weights."""
    docs = labelled(distinct_films(spark, root))
    tokens = docs.select("film_id", T.tokenize(F.col("description")).alias("tokens"))
    kept = T.remove_stop_words(tokens, "tokens", "kept", stop_words)
    tf_raw = materialize(T.stem_tokens(T.token_counts(kept, "film_id", "kept"), "film_id"))
    stats = T.term_stats(tf_raw, "film_id", min_df)
    n_docs = docs.count()
    tfidf = materialize(T.tf_idf(T.prune_terms(tf_raw, stats), n_docs))
    return Corpus(docs, tf_raw, stats, tfidf, n_docs)


# ---- registered reports -------------------------------------------------------------

def synopsis_labels(spark: SparkSession, root: str) -> DataFrame:
    """Clean labelled corpus: one row per film with its class."""
    return labelled(distinct_films(spark, root))


def synopsis_terms(spark: SparkSession, root: str) -> DataFrame:
    """Stem counts per synopsis after stop words and rare-stem pruning."""
    return build_corpus(spark, root).tfidf.select("film_id", "term", "tf")


def synopsis_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed TF-IDF weight of each stem in each synopsis."""
    return build_corpus(spark, root).tfidf.select("film_id", "term", "tf", "weight")


def corpus_term_stats(spark: SparkSession, root: str) -> DataFrame:
    """Corpus and document frequency of every stem before pruning."""
    return build_corpus(spark, root).stats


def corpus_stats(spark: SparkSession, root: str) -> DataFrame:
    """Documents, token and term counts of the processed corpus, in one row."""
    c = build_corpus(spark, root)
    terms = c.stats.agg(F.sum("cf").alias("total_tokens"), F.count("*").alias("distinct_terms"),
                        F.sum("df").alias("doc_term_pairs"),
                        F.count(F.when(F.col("pruned"), 1)).alias("pruned_terms"),
                        F.count(F.when(F.col("cf") <= RARE_CF, 1)).alias("rare_terms"))
    return terms.select(F.lit(c.n_docs).cast("long").alias("documents"),
                        F.coalesce(F.col("total_tokens"), F.lit(0)).cast("long").alias("total_tokens"),
                        F.col("distinct_terms").cast("long"),
                        F.coalesce(F.col("doc_term_pairs"), F.lit(0)).cast("long").alias("doc_term_pairs"),
                        F.col("pruned_terms").cast("long"), F.col("rare_terms").cast("long"),
                        (F.col("distinct_terms") - F.col("pruned_terms")).cast("long").alias("kept_terms"))


def term_importance(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` stems with the largest summed TF-IDF weight."""
    totals = build_corpus(spark, root).tfidf.groupBy("term").agg(F.sum("weight").alias("total"))
    return T.top_k(totals, [F.col("total").desc(), F.col("term").asc()], k).select(
        F.col("rank").cast("int"), "term", "total")


def rare_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` least frequent stems of the corpus."""
    stats = build_corpus(spark, root).stats
    return T.top_k(stats, [F.col("cf").asc(), F.col("term").asc()], k).select(
        F.col("rank").cast("int"), "term", "cf")


def description_length_summary(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Retained stems per synopsis: count, extremes, mean, median and a histogram."""
    c = build_corpus(spark, root)
    lengths = (c.docs.select("film_id")
               .join(c.tfidf.groupBy("film_id").agg(F.sum("tf").alias("length")), "film_id", "left")
               .select(F.coalesce(F.col("length"), F.lit(0)).alias("length")))
    hist = equal_width_bins(lengths, "length", bins).select(
        F.concat(F.lit("bin_"), F.col("bin").cast("string")).alias("stat"), F.col("n").cast("double").alias("value"))
    return summarize(lengths, "length").unionByName(hist)


def title_year(title: F.Column) -> F.Column:
    """Release year: the first four of the last six characters of the untrimmed title,
    commas removed, as an integer; 0 when that is not a number."""
    piece = F.regexp_replace(F.substring(F.right(title, F.lit(6)), 1, 4), ",", "")
    return F.coalesce(piece.try_cast("int"), F.lit(0))


def title_year_histogram(spark: SparkSession, root: str, bins: int = 20, after: int = 1960) -> DataFrame:
    """Films per title year, and equal-width bins of the years after ``after``."""
    years = distinct_films(spark, root).select(title_year(F.col("title")).alias("year"))
    per_year = years.groupBy("year").agg(F.count("*").alias("n")).select(
        F.lit("year").alias("kind"), F.col("year").cast("int"), F.col("n").cast("long"))
    hist = equal_width_bins(years.filter(F.col("year") > after), "year", bins).select(
        F.lit("bin").alias("kind"), F.col("bin").cast("int").alias("year"), F.col("n").cast("long"))
    return per_year.unionByName(hist)


def genre_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each raw genre and of each class.

    The shares divide by a total over the grouped rows, one row per genre or class, so the
    unpartitioned window runs over a few dozen rows, never over the corpus.
    """
    films = distinct_films(spark, root)
    genres = films.select(clean_genre(F.col("genre")).alias("value")).filter(F.col("value").isNotNull())
    g = genres.groupBy("value").agg(F.count("*").alias("n"))
    classes = labelled(films).groupBy(F.col("label_name").alias("value")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy()
    return (g.select(F.lit("genre").alias("level"), "value", "n", (F.col("n") / F.sum("n").over(whole)).alias("share"))
            .unionByName(classes.select(F.lit("class").alias("level"), "value", "n",
                                        (F.col("n") / F.sum("n").over(whole)).alias("share"))))


def corpus_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape, type and non-NULL count of every column of the raw corpus."""
    return profile(read_table(spark, root, "film_synopsis"))


def genre_prototypes(spark: SparkSession, root: str) -> DataFrame:
    """Summed TF-IDF vector of each class over the whole corpus."""
    c = build_corpus(spark, root)
    return C.rocchio_fit(c.tfidf, c.docs, "film_id", "label")


def predictions(c: Corpus, prototypes: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    return C.rocchio_predict(c.tfidf, prototypes, c.docs if docs is None else docs, "film_id", "label")


def genre_predict_all(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class of every synopsis by highest cosine to the class prototypes."""
    c = build_corpus(spark, root)
    protos = materialize(C.rocchio_fit(c.tfidf, c.docs, "film_id", "label"))
    return predictions(c, protos)


def genre_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True by predicted class counts, zeros included."""
    return C.confusion_matrix(genre_predict_all(spark, root))


def genre_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and means."""
    return C.classification_report(genre_predict_all(spark, root))


def stratified_split(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Train or test for each labelled synopsis, exactly ceil(20%) test rows per class."""
    return C.stratified_split(synopsis_labels(spark, root), "film_id", "label", test_share, seed)


def genre_rocchio_eval(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42,
                       out: str | None = None) -> DataFrame:
    """Fit prototypes on the stratified training part and report on the held-out part.

    The fitted prototypes are written as a table for later scoring of new documents.
    """
    c = build_corpus(spark, root)
    split = materialize(C.stratified_split(c.docs, "film_id", "label", test_share, seed))
    train = split.filter(~F.col("is_test")).select("film_id", "label")
    test = split.filter(F.col("is_test")).select("film_id", "label")
    protos = overwrite_table(C.rocchio_fit(c.tfidf, train, "film_id", "label"),
                             out or table_dir(spark, "genre_prototypes"))
    return C.classification_report(predictions(c, protos, test))


def genre_capped_sample(spark: SparkSession, root: str, cap: int = 500) -> DataFrame:
    """Balanced sample: the ``cap`` smallest film ids of each class, with their rank."""
    w = Window.partitionBy("label").orderBy("film_id")
    docs = synopsis_labels(spark, root).select("film_id", "label")
    return (docs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap)
            .select("film_id", "label", F.col("rank").cast("int")))


def genre_min_size_classes(spark: SparkSession, root: str, min_size: int = 1000) -> DataFrame:
    """Synopses of classes with at least ``min_size`` documents, with the class size.

    The class-size table has one row per class of the fixed twelve-class map, so it is
    broadcast to the documents without a shuffle of the corpus.
    """
    docs = synopsis_labels(spark, root).select("film_id", "label")
    sizes = docs.groupBy("label").agg(F.count("*").alias("class_size")).filter(F.col("class_size") >= min_size)
    return docs.join(F.broadcast(sizes), "label").select("film_id", "label", "class_size")


def similar_synopses(spark: SparkSession, root: str, k: int = 5, block_docs: int = 2000) -> DataFrame:
    """The ``k`` most similar other synopses of each synopsis by TF-IDF cosine."""
    c = build_corpus(spark, root)
    near = T.similar_documents(c.tfidf, "film_id", k, block_docs, n_docs=c.n_docs)
    meta = c.docs.select(F.col("film_id").alias("neighbour_id"), "title", "label_name")
    return (near.join(meta, "neighbour_id", "left")
            .select("film_id", F.col("rank").cast("int"), "neighbour_id", "similarity", "title", "label_name"))


# ---- The same results in DuckDB SQL, for the tests (parts that need no stemming) ------

_GENRE_CASE = "CASE lower(trim(genre, ' \t\n\r'))\n" + "\n".join(
    f"    WHEN '{g}' THEN {n}" for g, n in GENRE_CLASS.items()) + "\n  END"
_NAME_CASE = "CASE label\n" + "\n".join(f"    WHEN {n} THEN '{name}'" for n, name in CLASS_NAME.items()) + "\n  END"

SYNOPSIS_LABELS_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id) AS rn FROM film_synopsis) WHERE rn = 1),
l AS (SELECT film_id, title, description, CAST({_GENRE_CASE} AS INTEGER) AS label FROM f)
SELECT film_id, title, description, label, {_NAME_CASE} AS label_name FROM l WHERE label IS NOT NULL
"""

GENRE_CAPPED_SAMPLE_SQL = f"""
SELECT film_id, label, CAST(rank AS INTEGER) AS rank FROM (
  SELECT film_id, label, row_number() OVER (PARTITION BY label ORDER BY film_id) AS rank
  FROM ({SYNOPSIS_LABELS_SQL})) WHERE rank <= 500
"""

GENRE_MIN_SIZE_CLASSES_SQL = f"""
SELECT film_id, label, class_size FROM (
  SELECT film_id, label, count(*) OVER (PARTITION BY label) AS class_size FROM ({SYNOPSIS_LABELS_SQL}))
WHERE class_size >= 1000
"""

GENRE_CLASS_COUNTS_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id) AS rn FROM film_synopsis) WHERE rn = 1),
g AS (SELECT lower(trim(genre, ' \t\n\r')) AS value, count(*) AS n FROM f WHERE genre IS NOT NULL GROUP BY 1),
c AS (SELECT label_name AS value, count(*) AS n FROM ({SYNOPSIS_LABELS_SQL}) GROUP BY 1)
SELECT 'genre' AS level, value, n, n / sum(n) OVER () AS share FROM g
UNION ALL SELECT 'class', value, n, n / sum(n) OVER () FROM c
"""

CORPUS_PROFILE_SQL = """
SELECT 'film_id' AS "column", 'bigint' AS type, count(*) AS rows, count(film_id) AS non_null FROM film_synopsis
UNION ALL SELECT 'title', 'string', count(*), count(title) FROM film_synopsis
UNION ALL SELECT 'genre', 'string', count(*), count(genre) FROM film_synopsis
UNION ALL SELECT 'description', 'string', count(*), count(description) FROM film_synopsis
"""

TITLE_YEAR_HISTOGRAM_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY film_id) AS rn FROM film_synopsis) WHERE rn = 1),
y AS (SELECT coalesce(TRY_CAST(replace(substr(right(title, 6), 1, 4), ',', '') AS INTEGER), 0) AS year FROM f),
a AS (SELECT * FROM y WHERE year > 1960),
b AS (SELECT min(year) AS lo, max(year) AS hi FROM a),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(CAST(floor((a.year - b.lo) / ((b.hi - b.lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
           FROM a, b),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT 'year' AS kind, year, count(*) AS n FROM y GROUP BY year
UNION ALL
SELECT 'bin', grid.bin, count(binned.bin) FROM grid LEFT JOIN binned ON grid.bin = binned.bin GROUP BY grid.bin
"""


# ---- new texts against a fitted model ---------------------------------------------------

def query_weights(corpus: Corpus, queries: DataFrame, id_col: str = "query_id", text: str = "text",
                  stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF vectors of new texts under the corpus' frozen vocabulary and document counts.

    The texts go through the corpus pipeline (tokens, stop words, stems); stems outside
    the corpus' kept vocabulary are dropped and weights use the corpus' N and df, so a
    corpus document run through here gets exactly its corpus vector.
    """
    tokens = queries.select(F.col(id_col).alias("film_id"), T.tokenize(F.col(text)).alias("tokens"))
    kept = T.remove_stop_words(tokens, "tokens", "kept", stop_words)
    tf = T.stem_tokens(T.token_counts(kept, "film_id", "kept"), "film_id")
    vocab = corpus.stats.filter(~F.col("pruned")).select("term", "df")
    return T.tf_idf(tf.join(vocab, "term"), corpus.n_docs)


def classify_and_recommend(corpus: Corpus, prototypes: DataFrame, queries: DataFrame, candidates: DataFrame,
                           id_col: str = "query_id", text: str = "text", k: int = 5) -> DataFrame:
    """Predicted class and the ``k`` most similar candidate synopses of each new text.

    ``candidates`` is a TF-IDF table ``(film_id, term, weight)`` of the documents to
    recommend from; query ids should not collide with candidate ids.
    """
    w = materialize(query_weights(corpus, queries, id_col, text))
    docs = queries.select(F.col(id_col).alias("film_id"), F.lit(None).cast("int").alias("label"))
    pred = C.rocchio_predict(w, prototypes, docs, "film_id", "label").select(
        "film_id", "predicted", F.col("score").alias("class_score"))
    near = T.similar_documents(w, "film_id", k, candidates=candidates)
    meta = corpus.docs.select(F.col("film_id").alias("neighbour_id"), "title", "label_name")
    return (pred.join(near, "film_id", "left").join(meta, "neighbour_id", "left")
            .select(F.col("film_id").alias(id_col), "predicted",
                    recode(F.col("predicted"), CLASS_NAME, passthrough=False).cast("string").alias("predicted_name"),
                    "class_score", F.col("rank").cast("int"), "neighbour_id", "similarity", "title", "label_name"))


def synopsis_recommendations(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Held-out synopses treated as new titles: class from prototypes fitted on the training
    part, and five similar training synopses to recommend."""
    c = build_corpus(spark, root)
    split = materialize(C.stratified_split(c.docs, "film_id", "label", test_share, seed))
    train = split.filter(~F.col("is_test")).select("film_id", "label")
    test = split.filter(F.col("is_test")).select("film_id")
    protos = materialize(C.rocchio_fit(c.tfidf, train, "film_id", "label"))
    queries = c.docs.join(test, "film_id", "left_semi").select(F.col("film_id").alias("query_id"),
                                                                F.col("description").alias("text"))
    candidates = materialize(c.tfidf.join(train, "film_id", "left_semi").select("film_id", "term", "weight"))
    return classify_and_recommend(c, protos, queries, candidates)
