"""Personal data replaced by keyed pseudonyms of the same format.

A Feistel network permutes the values of each format under a secret key: card numbers stay
card numbers with a valid check digit, dates stay dates, addresses stay addresses. Equal
values get equal pseudonyms in every document, so links between documents survive, and who
holds the key can undo them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessa.llm.words import bounded_slices

ROUNDS = 10


def permute(value: int, size: int, key: bytes, purpose: str, undo: bool = False) -> int:
    """Keyed permutation of the numbers below ``size``.

    A balanced Feistel network permutes a square that covers them; values that land outside
    are sent on until they come back inside.
    """
    if size < 2:
        return value
    half = math.isqrt(size - 1) + 1
    rounds = range(ROUNDS)
    while True:
        left, right = divmod(value, half)
        for r in reversed(rounds) if undo else rounds:
            part = left if undo else right
            digest = hashlib.blake2b(f"{purpose}|{size}|{r}|{part}".encode(), key=key, digest_size=16).digest()
            step = int.from_bytes(digest, "big") % half
            left, right = ((right - step) % half, left) if undo else (right, (left + step) % half)
        value = left * half + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """Check digit that makes ``digits`` and it a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(text: str, new: str) -> str:
    """``text`` with its digits replaced by those of ``new``, in order."""
    source = iter(new)
    return re.sub(r"\d", lambda _: next(source), text)


def _number(digits: str, key: bytes, purpose: str, undo: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, f"{purpose}{len(digits)}", undo)).zfill(len(digits)) if digits else ""


def _card(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _number(digits[:-1], key, "card", undo)
    return _digits(text, body + luhn_digit(body))


def _phone(text: str, key: bytes, undo: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    country = re.match(r"\+(\d{1,3})(?!\d)", text)
    kept = country[1] if country else ""
    return _digits(text, kept + _number(digits[len(kept):], key, f"phone{kept}", undo))


def _address(text: str, key: bytes, undo: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _email(text: str, key: bytes, undo: bool) -> str | None:
    def moved(part: str, purpose: str) -> str:
        """Letters and digits permuted together, each within its alphabet, signs in place."""
        sizes = [10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 1 for c in part]
        value, size = 0, 1
        for c, n in zip(part.lower(), sizes, strict=True):
            value = value * n + (int(c) if n == 10 else ord(c) - 97 if n == 26 else 0)
            size *= n
        value = permute(value, size, key, f"{purpose}{''.join('d' if n == 10 else 'a' if n == 26 else c for c, n in zip(part, sizes, strict=True))}", undo)
        out = []
        for c, n in zip(reversed(part), reversed(sizes), strict=True):
            value, k = divmod(value, n)
            out.append(str(k) if n == 10 else chr(97 + k) if n == 26 else c)
        return "".join(reversed(out))

    name, host = text.rsplit("@", 1)
    body, ending = host.rsplit(".", 1)
    return f"{moved(name, 'name')}@{moved(body, 'host')}.{ending}"


_FIRST, _LAST = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def _date(text: str, key: bytes, undo: bool) -> str | None:
    for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"):
        try:
            day = dt.datetime.strptime(text, form).toordinal()
        except ValueError:
            continue
        if _FIRST <= day <= _LAST:
            new = dt.date.fromordinal(_FIRST + permute(day - _FIRST, _LAST - _FIRST + 1, key, "date", undo))
            return new.strftime(form)
    return None


#: Formats in the order in which they are looked for, each with its pattern and replacement; a value that fails its check stays.
FORMATS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    # Names, host labels and hosts have bounded lengths, so long runs of letters take time in proportion.
    "email": (r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,63}", _email),
    "date": (r"(?<![\d.])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d-])", _date),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])", _phone),
    "card": (r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in FORMATS.items()))
#: Every format holds an @ or three digits or signs in a row; most texts without them are passed over.
_HINT = re.compile(r"@|\d[\d./-]\d?[\d./-]?|\d{3}")


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes, undo: bool = False) -> str | None:
    """Pseudonym of one value, or None if it isn't valid for its format; ``undo`` gives the value back."""
    return FORMATS[kind][1](value, key, undo)


def replace_values(text: str, key: bytes, undo: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each format were replaced."""
    counts: dict[str, int] = {}

    def new(match: re.Match) -> str:
        value = pseudonym(match.lastgroup, match[0], key, undo)
        if value is None:
            return match[0]
        counts[match.lastgroup] = counts.get(match.lastgroup, 0) + 1
        return value

    return _ANY.sub(new, text) if _HINT.search(text) else text, counts


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a map ``replaced`` from format to number of values.

    Null texts stay null and replace nothing; a column ``replaced`` of the input gives way.
    """
    docs = docs.drop("replaced")
    kind = pa.map_(pa.string(), pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches):
            done = [(None, {}) if t is None else replace_values(t, key) for t in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            part = part.set_column(at, part.schema.field(at), pa.array([t for t, _ in done], part.schema.field(at).type))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([list(c.items()) for _, c in done], kind)], [*part.schema.names, "replaced"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("replaced", T.MapType(T.StringType(), T.IntegerType()))]))


def document_pseudonyms(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """The ``documents`` table without personal data: ``(doc_id, text, replaced)``.

    Without a ``key``, that of the setting ``tessa.pseudonym.key`` is used, or else a public one,
    which links equal values but hides nothing from those who know it.
    """
    key = key or spark.conf.get("tessa.pseudonym.key", "tessa").encode()
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
