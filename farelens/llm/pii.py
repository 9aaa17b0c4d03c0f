"""Finding personal data: patterns propose spans, checksums confirm them, nearby words settle the rest.

The plain kinds `email`, `ip`, `card` and `phone` are decided by their pattern
and checksum alone. Further spans come from what those patterns leave: numbers
that ran together, bank account numbers (IBAN) and identity numbers. These
carry a score that a checksum and context words raise, and count from
`threshold` on.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "id_number")
SPANS = "array<struct<kind: string, start: int, end: int, score: double, plain: boolean>>"

#: From the @ on; the name before it is read backwards, so long runs without an @ cost nothing.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NAME = frozenset(string.ascii_letters + string.digits + "._%+-")
DOTTED = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3,}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
ID_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that make a kind likelier within `REACH` characters before or after a span.
CONTEXT = {
    "card": re.compile(r"\b(?:card|credit|debit|visa|mastercard|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(?:iban|bank|account|konto|compte|cuenta)\b", re.I),
    "id_number": re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I),
}
REACH = 40


def luhn(number: str) -> bool:
    """Whether the digits pass the Luhn check; other characters are skipped."""
    digits = [ord(c) - 48 for c in number if c.isdigit()]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an IBAN's remainder is 1."""
    plain = account.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def digit_count(text: str) -> int:
    return sum(c.isdigit() for c in text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in NAME:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in DOTTED.finditer(text):
        parts = list(re.finditer("[0-9]+", m[0]))
        for i in range(0, len(parts) - 3, 4):
            if all(len(p := part[0].lstrip("0")) <= 3 and int(p or 0) <= 255 for part in parts[i:i + 4]):
                yield m.start() + parts[i].start(), m.start() + parts[i + 3].end()


def split_runs(text: str, start: int, end: int, fits) -> Iterator[tuple[int, int]]:
    """Stretches of whole groups inside a run of numbers that `fits` accepts, leftmost and longest first.

    `fits` accepts no more than 19 digits, so longer stretches are not tried.
    """
    groups = [(start + m.start(), start + m.end()) for m in re.finditer(r"[^ 0-9]*[0-9][^ ]*", text[start:end])]
    i = 0
    while i < len(groups):
        last, digits = i, 0
        while last < len(groups) and (digits := digits + digit_count(text[slice(*groups[last])])) <= 19:
            last += 1
        ends = [j for j in range(last, i, -1) if fits(text[groups[i][0]:groups[j - 1][1]])]
        if ends:
            yield groups[i][0], groups[ends[0] - 1][1]
        i = ends[0] if ends else i + 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that pass as an IBAN. Words behind the number may look like its last groups, so shorter runs count too."""
    at = 0
    while m := IBAN.search(text, at):
        end = m.end()
        while end > m.start() and not mod_97(text[m.start():end]):
            end = max(m.start(), text.rfind(" ", m.start(), end))
        if end > m.start():
            yield m.start(), end
        at = max(end, m.start() + 1)


def find_spans(text: str, threshold: float = 0.7) -> list[tuple[str, int, int, float, bool]]:
    """All spans of one text as (kind, start, end, score, plain), by kind as listed, then start."""
    found = [("email", a, b, 1.0, True) for a, b in emails(text)]
    found += [("ip", a, b, 1.0, True) for a, b in addresses(text)]
    runs = []
    for m in DIGITS.finditer(text):
        if 16 <= digit_count(m[0]) <= 19 and luhn(m[0]):
            found.append(("card", *m.span(), 1.0, True))
        else:
            runs.append(m.span())
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= digit_count(m[0]) <= 15:
            found.append(("phone", *m.span(), 1.0, True))
        else:
            runs.append(m.span())

    def propose(kind: str, start: int, end: int, score: float) -> None:
        near = text[max(0, start - REACH):start] + " " + text[end:end + REACH]
        score += 0.3 * bool(CONTEXT[kind].search(near))
        if score >= threshold and not any(start < b and a < end for _, a, b, _, _ in found):
            found.append((kind, start, end, score, False))

    for start, end in runs:
        for a, b in split_runs(text, start, end, lambda s: s[0] == "+" and 8 <= digit_count(s) <= 15):
            propose("phone", a, b, 0.7)
        for a, b in split_runs(text, start, end, lambda s: re.fullmatch(r"[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3}", s)
                               and luhn(s)):
            propose("card", a, b, 0.7)
    for a, b in accounts(text):
        propose("iban", a, b, 0.7)
    for m in ID_NUMBER.finditer(text):
        propose("id_number", *m.span(), 0.5)
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column, threshold: float = 0.7) -> Column:
    """Array of the personal data spans of a text, in code points with the end exclusive.

    `plain` tells the spans that pattern and checksum alone decide. NULL and
    empty texts have none.
    """

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            yield pd.Series([find_spans(body, threshold) if body else [] for body in bodies], dtype=object)

    return find(text.cast("string"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first is named."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    step = lambda out, s: F.when(s["start"] >= out["done"], F.struct(
        F.concat(out["text"], F.substring(text, out["done"] + 1, s["start"] - out["done"]), F.lit("<"), s["kind"], F.lit(">"))
        .alias("text"), s["end"].alias("done"))).otherwise(F.struct(out["text"].alias("text"), F.greatest(out["done"], s["end"]).alias("done")))
    return F.aggregate(ordered, start, step, lambda out: F.concat(out["text"], F.substring(text, out["done"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and digest of the plain spans, and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:4]],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
