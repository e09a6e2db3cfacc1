"""Secrets in documents, with a random forest that removes false positives.

Every long run of letters, digits and signs that isn't a plain word is a candidate, and so is any
value that is quoted or assigned after a word such as "password". The forest judges each place of
a candidate by its length, its changes between kinds of characters, how much of it ordinary
words cover, whether it is part of a path, and the words around it. Only column expressions
and Spark's own forest are used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CANDIDATE = r"()(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}+={0,2})"
#: Words that speak for a secret, and for a harmless value, shortly before a candidate.
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth(?!ors?\\b)|bearer"
HARMLESS_WORDS = "sha|md5|commit|checksum|digest|hash|uuid|guid|revision|build|version|etag|integrity|base64|image|order|invoice"
_KEY = rf"(?i:{SECRET_WORDS})[A-Za-z0-9_-]{{0,12}}+[\"']?"
#: What leads to a value that is assigned or quoted after a secret word, and the value: all within its quotes, or up to
#: white space without the punctuation that ends it.
ASSIGNED = (rf"({_KEY}(?:\s{{0,3}}(?::=|=>|[=:])\s{{0,3}}|\s{{1,3}}(?=[\"']))(?i:(?:bearer|basic)\s)?(?:\"(?=[^\"\n]+\")|'(?=[^'\n]+'))?)(?!{_KEY}\s{{0,3}}[=:])"
            r"((?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|[^\s\"']\S*?(?=[\"',;.)\]}]{0,3}(?:\s|$)))")
#: Shorter secrets are only replaced where they stand alone.
LONG = 16
#: Ordinary words that identifiers, paths and file names are made of.
DICTIONARY = ("about account action address application array base before bottom build button case change check class client code color common "
              "component config connection content context control count create current data date default delete description design detail device "
              "document download element email error event example field file filter first font format function group handler header height "
              "image index info input install interface item label language layout length level library license line link list load local "
              "manager media message method model module mouse name network number object option order output package page parameter parent "
              "path permission phone picture position process product profile program project property provider query reader record reference "
              "report request resource response result right screen script search select server service session setting source start state "
              "static status stream string style submit summary support system table target task template test text theme time title type "
              "update upload user value version video view width window world").split()

FEATURES = ("length", "changes", "digits", "capitals", "variety", "hexadecimal", "dictionary", "signs", "in_path", "assigned", "quoted", "secret_word", "harmless_word")


def features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    """Numbers by which a candidate is judged, from it and the text on either side."""
    n = F.length(value)
    low = F.lower(value)
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    number = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return {
        "length": n.cast("double"),
        "changes": (F.length(runs) - 1) / n,
        "digits": 1 - F.length(F.regexp_replace(value, "[0-9]", "")) / n,
        "capitals": 1 - F.length(F.regexp_replace(value, "[A-Z]", "")) / n,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / n,
        "hexadecimal": number(low.rlike("^[0-9a-f]+$")),
        "dictionary": 1 - F.length(F.regexp_replace(low, "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / n,
        "signs": F.length(F.regexp_replace(value, r"[\p{L}\p{N}]", "")) / n,
        "in_path": number(before.rlike(r"[/\\.]$") | after.rlike(r"^(\.[a-z]|[/\\])") | (F.length(value) - F.length(F.translate(value, "/", "")) > 2)),
        "assigned": number(before.rlike(r"[=:]\s*[\"']?$")),
        "quoted": number(before.rlike(r"[\"']$") & after.rlike(r"^[\"']")),
        "secret_word": number(F.lower(before).rlike(f"({SECRET_WORDS})[^ ]{{0,12}} ?[=:]? ?[\"']?$")),
        "harmless_word": number(F.lower(before).rlike(f"({HARMLESS_WORDS})[^ ]{{0,12}} ?[=:]? ?[\"']?$")),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """``(text_code, value, before, after)``: the candidates of each distinct text, at every place with the 40 characters on either side.

    Texts are named by a hash, so repeated texts and ids need no care; null texts have no candidates.
    """
    mark = "\x01"
    plain = F.translate("text", mark, " ")
    marked = F.explode(F.array(*(F.struct(F.regexp_replace(plain, p, f"$1{mark}$2{mark}").alias("text"), F.lit(p == ASSIGNED).alias("assigned"))
                                 for p in (CANDIDATE, ASSIGNED))))
    parts = (docs.select(F.xxhash64("text").alias("text_code"), marked.alias("m")).filter(F.contains("m.text", F.lit(mark)))
             .select("text_code", "m.assigned", F.split("m.text", mark).alias("parts")))  # every second part is a candidate
    ends = F.transform("parts", lambda p: F.when(F.length(p) > 80, F.concat(F.substring(p, 1, 40), F.substring(p, -40, 40))).otherwise(p))
    # 80 parts hold 40 candidates, so 40 characters at least
    found = parts.withColumn("ends", ends).select("text_code", "assigned", F.explode(F.transform(
        F.sequence(F.lit(2), F.size("parts") - 1, F.lit(2)),
        lambda i: F.struct(F.get("parts", i - 1).alias("value"),
                           F.substring(F.array_join(F.slice("ends", F.greatest(F.lit(1), i - 80), F.least(F.lit(80), i - 1)), ""), -40, 40).alias("before"),
                           F.substring(F.array_join(F.slice("ends", i + 1, F.lit(80)), ""), 1, 40).alias("after")))).alias("c"))
    return found.filter(F.col("assigned") | F.col("c.value").rlike("[0-9]|[a-z][A-Z]")).select("text_code", "c.*").distinct()


def starter_findings(spark: SparkSession, rows: int = 10_000) -> DataFrame:
    """Labelled findings ``(value, before, after, secret)`` to begin with: made-up credentials and made-up harmless values."""
    seed = F.col("id").cast("string")
    digest = F.sha1(seed)
    coded = F.regexp_replace(F.base64(F.unhex(F.sha2(seed, 256))), "=", "")
    word = lambda k: F.initcap(F.element_at(F.array(*map(F.lit, DICTIONARY)), (F.pmod(F.xxhash64("id", F.lit(k)), F.lit(len(DICTIONARY))) + 1).cast("int")))
    pick = lambda *texts: F.element_at(F.array(*map(F.lit, texts)), (F.pmod(F.xxhash64("id"), F.lit(len(texts))) + 1).cast("int"))
    secret = pick("the token = \"", "token: ", "api_key='", "password = ", "SECRET_KEY=\"", "Authorization: Bearer ", "aws secret access key ", "credentials: ", "auth_token=")
    given = pick("password = \"", "password: ", "pwd='", "the secret: ", "token=\"", "auth_token=", "passwd=", "credentials: '", "password \"")
    sign = F.element_at(F.array(*map(F.lit, "!@#.$%&*?")), (F.pmod(F.xxhash64("id", F.lit(5)), F.lit(9)) + 1).cast("int"))
    size = lambda least, most: (F.pmod(F.xxhash64("id", F.lit(6)), F.lit(most - least + 1)) + least).cast("int")
    cut = lambda text, least, most: F.substring(text, F.lit(1), size(least, most))
    letters = F.translate(cut(digest, 3, 12), "0123456789", "aeiounrstl")  # stands for words of any language
    kinds = [(given, F.concat(cut(coded, 2, 8), sign, F.substring(coded, 20, 4)), 1), (given, F.concat(word(1), cut(F.abs(F.xxhash64("id")).cast("string"), 1, 4), sign), 1),
             (given, cut(digest, 6, 20), 1), (given, F.concat(F.lower(word(1)), sign, F.lower(word(2)), cut(F.abs(F.xxhash64("id")).cast("string"), 1, 3)), 1),
             (given, letters, 0), (given, F.initcap(letters), 0), (given, F.lower(word(1)), 0), (given, word(1), 0), (given, F.concat_ws(" ", F.lower(word(1)), F.lower(word(2)), F.lower(word(3))), 0),
             (given, pick("1", "12", "512", "4096", "${TOKEN}", "<password>", "null", "getToken()", "***"), 0),
             (secret, digest, 1), (secret, F.substring(coded, 1, 40), 1), (secret, F.md5(seed), 1), (secret, F.substring(coded, 5, 24), 1),
             (pick("in commit ", "sha1: ", "revision = ", "the checksum "), digest, 0), (pick("md5 ", "etag: \"", "uuid ", "guid="), F.md5(seed), 0),
             (pick("src=\"/static/", "see https://example.org/", "from ./build/"), F.concat(F.lower(word(1)), F.lit("/"), F.lower(word(2)), F.lit("-"), F.substring(digest, 1, 8)), 0),
             (pick("call ", "the class ", "of the ", "token = "), F.concat(word(1), word(2), word(3), word(4)), 0),
             (pick("order ", "on the ", "and ", "invoice: "), F.lpad(F.abs(F.xxhash64("id", F.lit(9))).cast("string"), 16, "4"), 0),
             (pick("image/png;base64,", "integrity=\"sha256-", "digest: "), coded, 0)]
    made = F.element_at(F.array(*(F.struct(v.alias("value"), b.alias("before"), F.lit(y).alias("secret")) for b, v, y in kinds)), (F.col("id") % len(kinds) + 1).cast("int"))
    return spark.range(rows).select(made.alias("m"), pick("\" and", " the", "'", " ", "\n", ".").alias("after")).select("m.value", "m.before", "after", "m.secret")


def train(findings: DataFrame, trees: int = 30, depth: int = 7) -> RandomForestClassificationModel:
    """Forest from labelled findings ``(value, before, after, secret)``; rows with a null are left out."""
    rows = findings.dropna(subset=["value", "before", "after", "secret"])
    numbers = rows.select(F.col("secret").cast("double").alias("label"), *(c.alias(n) for n, c in features(F.col("value"), F.col("before"), F.col("after")).items()))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(numbers).select("label", "features")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(table)


def judge(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Candidates with the ``probability`` that each is a secret."""
    columns = found.columns
    numbers = found.select("*", *(c.alias(n) for n, c in features(F.col("value"), F.col("before"), F.col("after")).items()))
    judged = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(numbers))
    return judged.select(*columns, F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))


def redact(docs: DataFrame, model: RandomForestClassificationModel, threshold: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, and the values in a column ``secrets``.

    ``secrets`` lists ``value`` and ``probability``, is empty for clean and for null texts, and takes
    the place of an input column of that name.
    """
    secrets = (judge(candidates(docs), model).filter(F.col("probability") >= threshold)
               .groupBy("text_code", "value").agg(F.max("probability").alias("probability")).groupBy("text_code")
               .agg(F.sort_array(F.collect_list(F.struct(F.length("value").alias("size"), "value", "probability")), asc=False).alias("_found")))
    coded = docs.drop("secrets").withColumn("_code", F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    # findings grow with the corpus, so they are never broadcast
    joined = coded.join(secrets.hint("merge"), F.col("_code") == F.col("text_code"), "left")
    exact = lambda v: F.concat(F.lit(r"\Q"), F.replace(v, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = lambda v: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), exact(v), F.lit(r"(?![\p{L}\p{N}])"))
    any_of = F.array_join(F.transform("_found", lambda s: F.when(s["size"] < LONG, alone(s["value"])).otherwise(exact(s["value"]))), "|")
    text = F.when(F.col("_found").isNull(), F.col("text")).otherwise(
        F.regexp_replace("text", any_of, F.lit(mark.replace("\\", r"\\").replace("$", r"\$"))))
    values = F.coalesce(F.transform("_found", lambda s: F.struct(s["value"].alias("value"), s["probability"].alias("probability"))),
                        F.array().cast("array<struct<value:string,probability:double>>"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "secrets"), values.alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without secrets: ``(doc_id, text, secrets)``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return redact(docs, train(starter_findings(spark)))
