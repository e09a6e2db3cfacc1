"""Syncmer fingerprints against a plain model, and secrets on texts made up for the test."""

import hashlib

from pyspark.sql import functions as F

from tessa.llm.secrets import candidates, judge, redact, starter_findings, train
from tessa.llm.syncmers import K, anchors, document_fingerprints, with_fingerprint, word_codes


def test_anchors_are_closed_syncmers(spark):
    texts = ["a b c d e f g h i j k l m n o p", " one\ttwo ", "", None, "x x x x x x x"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    coded = df.select("id", word_codes(F.coalesce("text", F.lit(""))).alias("codes")).cache()
    rows = coded.select("id", "codes", anchors(F.col("codes")).alias("found")).orderBy("id").collect()
    for r in rows:
        runs = range(len(r.codes) - K + 1)
        want = [i for i in runs if min(r.codes[i:i + K]) in (r.codes[i], r.codes[i + K - 1])] or ([0] if r.codes else [])
        assert [a.place for a in r.found] == want
    assert len(rows[1].codes) == 2


def test_short_texts_differ(spark):
    texts = [" ".join(f"{a}{n}{k}" for a in "abcdefg"[:n]) for n in (5, 6, 7) for k in range(20)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = with_fingerprint(df.withColumn("codes", word_codes(F.col("text")))).collect()
    without_run = {len(r.codes) for r in rows if not any(min(r.codes[i:i + K]) in (r.codes[i], r.codes[i + K - 1]) for i in range(len(r.codes) - K + 1))}
    assert without_run == {5, 6, 7}
    assert len({r.fingerprint for r in rows} - {""}) == len(texts)


def test_edited_documents(spark, tmp_path):
    words = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
    rows = [(k * 3, " ".join(words[(k * 37 + i * (k % 9 + 1)) % 100] for i in range(120))) for k in range(40)]
    rows += [(500, rows[0][1]), (501, None), (502, "É"), (503, "🙂bc"), (504, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    down = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(down, down[1:] + down[:1], strict=True):
        text, after, half = text or "", after or "", len(text or "") // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert got[500].fingerprint == got[0].fingerprint
    assert sum(r.near_edited > r.near_next for r in got.values()) > 35


def test_forest_tells_secrets_from_harmless_values(spark):
    findings = starter_findings(spark, 3000)
    model = train(findings.limit(2000))
    held = judge(findings.exceptAll(findings.limit(2000)), model)
    assert held.filter("(probability >= 0.5) = (secret = 1)").count() > 0.97 * held.count()
    value = hashlib.sha1(b"made up").hexdigest()
    rows = [(1, f'The token = "{value}" and {value}.', "a"), (2, f"in commit {value} we", "b"), (3, None, "c"), (4, "", "d"), (5, "Donaudampfschifffahrtsgesellschaft", "e"),
            (1, f'The token = "{value}" and {value}.', "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = sorted((r.doc_id, r.text or "", len(r.secrets)) for r in redact(df, model).collect())
    clean = 'The token = "[secret]" and [secret].'
    assert got == [(1, clean, 1), (1, clean, 1), (2, rows[1][1], 0), (3, "", 0), (4, "", 0), (5, rows[4][1], 0)]
    assert redact(df.limit(0), model).count() == 0


def test_every_place_of_a_value_is_judged(spark):
    value, model = hashlib.sha1(b"made up too").hexdigest(), train(starter_findings(spark))
    texts = [f'in commit {value} we set token = "{value}" again', f"see https://example.org/{value}/x and sha1: {value} ok"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text for r in redact(df, model).collect()}
    assert got == {0: 'in commit [secret] we set token = "[secret]" again', 1: texts[1]}
    inside = candidates(spark.createDataFrame([(1, f"🙂x{value} then token={value}")], "doc_id int, text string")).collect()
    assert {(r.value, r.before, r.after) for r in inside} == {(f"x{value}", "🙂", " then token=" + value[:28]), (value, (f"x{value} then token=")[-40:], "")}


def test_short_passwords_with_signs(spark):
    # made-up passwords
    secret = {'login with password = "hu!7Kq@x" now': "hu!7Kq@x", "credentials: password: Winter.2031! and go": "Winter.2031!", "pwd='a$9\\\\E#z4' ok": "a$9\\\\E#z4"}
    harmless = ["password: required", "la password: mirando", "token: Haus.", "The author: Smith", "tokens: 512 in all", "a password is needed", 'the secret "about this report"']
    df = spark.createDataFrame([(t,) for t in [*secret, *harmless]], "text string")
    got = [r.text for r in redact(df.withColumn("doc_id", F.lit(1)), train(starter_findings(spark))).collect()]
    assert sorted(got) == sorted([*(t.replace(v, "[secret]") for t, v in secret.items()), *harmless])
