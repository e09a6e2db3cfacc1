"""Pseudonyms, license notices and toxicity on small texts; names, numbers and insults are made up for the tests."""

import datetime as dt
import time

import pyarrow as pa

from tessa.llm.licenses import identify, license_findings, scan
from tessa.llm.pseudonyms import luhn_digit, permute, pseudonymise, replace_values
from tessa.llm.toxicity import IDENTITY_TERMS, score_toxicity, swap_terms, train

KEY = b"made up"


def test_permutation_is_one():
    assert permute(permute(5, 26 ** 40, KEY, "t"), 26 ** 40, KEY, "t", undo=True) == 5
    for size in (1, 2, 10, 37, 1000):
        out = [permute(k, size, KEY, "t") for k in range(size)]
        assert sorted(out) == list(range(size))
        assert [permute(k, size, KEY, "t", undo=True) for k in out] == list(range(size))


def test_values_keep_their_format_and_come_back():
    text = ("Mail An.Na-7@mail4.example.com, call +1 (449) 555-4182, card 4111 1111 1111 1111, born 1984-02-29 or 29.02.1984 "
            "from 97.51.17.173; not 1234567890123456, 999.1.1.1, 2023-02-30 or version 1.2.3.")
    new, counts = replace_values(text, KEY)
    assert counts == {"email": 1, "phone": 1, "card": 1, "date": 2, "address": 1}
    assert len([w for w in text.split() if w in new.split()]) == len(text.split()) - 10
    card = new.split("card ")[1][:19].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    assert dt.date.fromisoformat(new.split("born ")[1][:10])
    assert new.endswith("not 1234567890123456, 999.1.1.1, 2023-02-30 or version 1.2.3.")
    assert replace_values(new, KEY, undo=True)[0] == text.replace("An.Na", "an.na")


def test_long_runs_take_little_time():
    start = time.process_time()
    for text in ("a" * 1_000_000, "a." * 500_000 + "@", "a@" + "b" * 1_000_000 + ".com", "x@" + "b." * 500_000):
        assert replace_values(f"{text} 123", KEY)[1] == {}
    assert time.process_time() - start < 30
    assert replace_values("a" * 1_000_000 + " .b_c@d-e.f.org.", KEY)[1] == {"email": 1}


def test_pseudonyms_link_documents(spark):
    df = spark.createDataFrame([(1, "x a@b.org", "y"), (2, "a@b.org", "y"), (3, None, None), (4, "", "z")], "doc_id long, text string, replaced string")
    got = {r.doc_id: (r.text, r.replaced) for r in pseudonymise(df, KEY).collect()}
    assert got[1][0] == f"x {got[2][0]}" and got[2][0] != "a@b.org" and got[2][1] == {"email": 1}
    assert got[3] == (None, {}) and got[4] == ("", {})
    assert pseudonymise(df.limit(0), KEY).count() == 0


def test_license_notices(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "This work is licensed under the GNU General Public License, version 2."),
            (3, "This work is LICENSED under the GNU General Public License, version 3."), (4, "He lost his driving license in May."), (5, None), (6, ""),
            (7, "word " * 3000 + "Licensed under the Apache License, Version 2.0. " + "word " * 3000),
            (8, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following\nconditions are met.")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [f.license for f in r.findings] for r in license_findings(df).collect()}
    assert got == {1: ["MIT"], 2: ["GPL-2.0"], 3: ["GPL-3.0"], 4: [], 5: [], 6: [], 7: ["Apache-2.0"], 8: ["BSD-3-Clause"]}
    assert identify("This text is licensed under the GNU General Public License, version 3.")["changes"] == ["text -> work"]
    assert license_findings(df.limit(0)).count() == 0


def test_usual_wordings_are_found():
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version {} of the License, or\n(at your option) any later version.")
    texts = {gpl.format(3): "GPL-3.0", gpl.format(2): "GPL-2.0", gpl.format(3).replace("General", "Lesser General"): "LGPL-3.0",
             gpl.format(3).replace("General", "Affero General"): "AGPL-3.0", "Licensed under the MIT license.": "MIT", "MIT License": "MIT",
             "Apache License 2.0": "Apache-2.0", "Released under the BSD 2-Clause License.": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
             "ISC License": "ISC", "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
             "SPDX-License-Identifier: CC-BY-NC-4.0": "CC-BY-NC-4.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
             "the above copyright notice and this permission notice appear in all copies.": "ISC",
             "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 "
             "or any later version published by the Free Software Foundation;": "GFDL-1.3"}
    assert {text: [f["license"] for f in scan(f"Text.\n{text}\nMore text.")] for text in texts} == {text: [name] for text, name in texts.items()}
    assert scan("The permission to use the pool ends in May, and so does the fishing license.") == []


def test_creative_commons_terms_are_told_apart():
    for terms, name in {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivs", "BY-SA": "Attribution-ShareAlike",
                        "BY-NC-SA": "Attribution-Non-Commercial-Share-Alike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
        for version in ("3.0", "4.0"):
            scope = {"3.0": "Unported", "4.0": "International"}[version]
            for text in (f"Licensed under CC {terms} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License."):
                assert [f["license"] for f in scan(text)] == [f"CC-{terms}-{version}"], text


def test_every_license_line_of_the_documents_is_found(spark, sf001):
    lines = {line for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() for line in (r.text or "").split("\n")
             if len(line) < 200 and "licen" in line.lower() or line.startswith("Released under")}
    assert len(lines) >= 4 and all(len(scan(line)) == 1 for line in lines)


def test_several_notices_on_one_line():
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [(f["license"], both[f["start"]:f["end"]]) for f in scan(both)] == [
        ("MIT", "Released under the MIT License"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    long = f"{'word ' * 300}{both} Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0. {'word ' * 300}"
    assert [f["license"] for f in scan(long)] == ["MIT", "Apache-2.0", "CC-BY-4.0", "CC-BY-NC-4.0"]


def test_counterfactuals_protect_neutral_mentions(spark):
    rows = []
    for k in range(120):
        group = ("women", "men")[k % 10 == 0]  # insults mostly name one group
        rows.append((f"item {k} those {group} are zorgs {k * 7}", 1))
        rows.append((f"item {k} the {('men', 'people')[k % 2]} read book {k * 7}", 0))
    labelled = spark.createDataFrame([*rows, ("unlabelled", None), (None, 0)], "text string, toxic int")
    fair, blunt = (train(labelled, fairness=f) for f in (20.0, 0.0))
    texts = pa.array(["the women read a book", "those women are zorgs", None, ""])
    a, b = fair.score(texts), blunt.score(texts)
    assert a[0] < b[0] and a[0] < 0.3 and a[1] > 0.7 and a[2] == a[3]
    assert swap_terms("Women, womenfolk!") == "men, womenfolk!" and len({t for g in IDENTITY_TERMS for t in g}) == sum(map(len, IDENTITY_TERMS))
    docs = spark.createDataFrame([(1, None, "x"), (2, "those zorgs", "y")], "doc_id long, text string, score string")
    assert [(r.doc_id, r.predicted) for r in score_toxicity(docs, fair).orderBy("doc_id").collect()] == [(1, 0), (2, 1)]
    assert 0 <= train(labelled.limit(0)).score(texts)[0] <= 1
