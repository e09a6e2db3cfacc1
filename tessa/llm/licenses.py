"""License notices in documents, found by conditional compression.

Passages that speak of licensing are compressed twice: alone, and with each known notice as
the compressor's dictionary. The notice that saves most is the best candidate; a comparison
word by word then confirms it and lists what differs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tessa.llm.words import bounded_slices

#: Usual notices of common licenses, by SPDX identifier; several wordings are separated by a blank line.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); "
                  "you may not use this file except in compliance with the License.",
    "MIT": "Released under the MIT License.\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
           "and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                    "conditions are met.\n\nReleased under the BSD 3-Clause License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

#: Terms of the Creative Commons licenses, and their versions with the name of their scope.
_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
          "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_SCOPES = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
NOTICES |= {f"CC-{short}-{version}": f"This work is licensed under a Creative Commons {long} {version} {scope} License.\n\nLicensed under CC {short} {version}."
            for short, long in _TERMS.items() for version, scope in _SCOPES.items()}

NOTICES |= {
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
           "the above copyright notice and this permission notice appear in all copies.",
    "GFDL-1.3": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
                "Version 1.3 or any later version published by the Free Software Foundation.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
}

#: Headers of source files under the GNU licenses, and short names as they stand in headings and after "licensed under the".
_GNU = {"GPL-3.0": ("General", 3), "GPL-2.0": ("General", 2), "LGPL-3.0": ("Lesser General", 3), "AGPL-3.0": ("Affero General", 3)}
_NAMES = {"MIT": "MIT License", "Apache-2.0": "Apache License 2.0", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License",
          "BSD-3-Clause": "BSD 3-Clause License", "MPL-2.0": "Mozilla Public License 2.0"}
for _id in NOTICES:
    NOTICES[_id] += f"\n\nSPDX-License-Identifier: {_id}"
    if _id in _GNU:
        NOTICES[_id] += "-only\n\nSPDX-License-Identifier: {0}-or-later\n\nSPDX-License-Identifier: {0}".format(_id)
        NOTICES[_id] += ("\n\nThis program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
                         "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.").format(*_GNU[_id])
    if _id in _NAMES:
        NOTICES[_id] += f"\n\nLicensed under the {_NAMES[_id]}.\n\n{_NAMES[_id]}"

#: Words that tell licenses of almost the same wording apart.
DECISIVE = {"by", "sa", "nd", "nc", "sharealike", "noderivatives", "noncommercial", "lesser", "affero"}

#: A passage is only compressed if it holds one of these.
CUES = (b"licen", b"permission is", b"permission to use", b"redistribution and use", b"copyright and related")
_CUE = re.compile("|".join(c.decode() for c in CUES), re.IGNORECASE)


@lru_cache(maxsize=8)
def _dictionaries(notices: tuple[tuple[str, str], ...]) -> list[tuple[str, str, zstandard.ZstdCompressor]]:
    found = []
    for name, texts in notices:
        for text in texts.split("\n\n"):
            raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            found.append((name, text, zstandard.ZstdCompressor(level=19, dict_data=raw, write_content_size=False)))
    return found


def _words(text: str) -> list[tuple[str, int, int]]:
    """Words in lower case, each with its begin and end."""
    joined = re.sub(r"(?i)\b(non|no|share)-(?=commercial|deriv|alike)", lambda m: m[1] + "\0", text)
    found = [(m[0].lower().replace("\0", ""), m.start(), m.end()) for m in re.finditer(r"[\w\0]+(?:\.\d+)*", joined)]
    return [("noderivatives" if w == "noderivs" else w, a, b) for w, a, b in found]


def _cued(text: str, words: list[tuple[str, int, int]]) -> list[int]:
    """Numbers of the words at which a cue begins."""
    return [k for m in _CUE.finditer(text) for k, (_, a, b) in enumerate(words) if a <= m.start() < b]


def _decisive(words: list[str]) -> set[str]:
    return {w for w in words if w[0].isdigit() or w in DECISIVE}


def identify(passage: str, notices: Mapping[str, str] = NOTICES, similarity: float = 0.9, at: int = 0) -> dict | None:
    """License of the notice that holds the first cue from place ``at`` of a passage on.

    Gives its name, where the notice starts and ends, the share of the passage's bytes that the
    known notice saves, the likeness of wording and the differences. Notices are tried from the
    largest saving down, and the first of ``similarity`` or more wins; words around the notice
    don't count, but a different version or name does.
    """
    words = _words(passage)
    cue = next((k for k in _cued(passage, words) if words[k][2] > at), None)
    if cue is None:
        return None
    known, raw = _dictionaries(tuple(notices.items())), passage.encode()
    plain = len(zstandard.ZstdCompressor(level=19, write_content_size=False).compress(raw))
    ranked = sorted(((plain - len(c.compress(raw))) / plain, -k) for k, (_, _, c) in enumerate(known))
    for saved, k in reversed(ranked):
        if saved <= 0:
            break
        name, text, _ = known[-k]
        spans = _words(text)
        wording = [w for w, _, _ in spans]
        spare = int(2 * len(wording) * (1 - similarity) / similarity)  # more extra words would lower the likeness too far
        for place in _cued(text, spans):
            low = max(0, cue - place - spare)
            own = [w for w, _, _ in words[low:cue - place + len(wording) + spare]]
            blocks = [b for b in SequenceMatcher(None, own, wording, autojunk=False).get_matching_blocks() if b.size]
            if not blocks:
                continue
            begin, end = max(0, blocks[0].a - blocks[0].b), min(len(own), blocks[-1].a + len(wording) - blocks[-1].b)
            match = SequenceMatcher(None, own[begin:end], wording, autojunk=False)
            if begin <= cue - low < end and match.ratio() >= similarity and _decisive(own[begin:end]) == _decisive(wording):
                changes = [f"{' '.join(own[begin + a:begin + b])} -> {' '.join(wording[c:d])}" for tag, a, b, c, d in match.get_opcodes() if tag != "equal"]
                return {"license": name, "start": words[low + begin][1], "end": words[low + end - 1][2], "saved": saved,
                        "likeness": match.ratio(), "changes": changes}
    return None


def scan(text: str | None, notices: Mapping[str, str] = NOTICES) -> list[dict]:
    """Findings of a text in order, each from the first to the last word of its notice.

    Every cue outside the notices found so far is looked at, first in its line and then with
    the lines around it, as a notice may run on.
    """
    low = (text or "").encode().lower()
    if not any(cue in low for cue in CUES):
        return []
    found, done = [], 0
    for cue in _CUE.finditer(text):
        if cue.start() < done:
            continue
        begin, end = max(done, cue.start() - 150), cue.start() + 350
        line = max(begin, text.rfind("\n", begin, cue.start()) + 1), text.find("\n", cue.start(), end)
        for a, b in dict.fromkeys([(line[0], line[1] if line[1] >= 0 else end), (begin, end)]):
            if best := identify(text[a:b], notices, at=cue.start() - a):
                done = a + best["end"]
                found.append(best | {"start": a + best["start"], "end": done})
                break
    return found


def license_findings(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``(doc_id, findings)`` for every row of ``docs (doc_id, text, ...)``; null and empty texts have no findings."""
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("saved", pa.float64()),
                               ("likeness", pa.float64()), ("changes", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([scan(t, notices) for t in part.column("text").to_pylist()], kind)],
                                             ["doc_id", "findings"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, findings array<struct<license:string,start:bigint,end:bigint,saved:double,likeness:double,changes:array<string>>>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document of the folder."""
    return license_findings(spark.read.parquet(f"{root}/documents.parquet"))
