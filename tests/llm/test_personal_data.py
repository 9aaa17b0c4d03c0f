"""Personal data spans against the plain patterns, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from farelens.llm import pii

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= pii.digit_count(s) <= 19 and pii.luhn(s)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= pii.digit_count(s) <= 15),
}


def plain_spans(text):
    return [(kind, *m.span()) for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text) if fits(m[0])]


def test_plain_spans_equal_the_patterns_on_random_texts():
    rng = random.Random(3)
    parts = ["@", ".", "a", "b.c", "-", " ", "+", "1", "42", "255", "0", "(", ")", "é", "4111111111111111", "x@y.z", "1.2.3.4", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert [s[:3] for s in pii.find_spans(text) if s[4]] == plain_spans(text), text


def test_checksums():
    assert pii.luhn("4111 1111 1111 1111") and not pii.luhn("4111 1111 1111 1112")
    assert pii.mod_97("GB82 WEST 1234 5698 7654 32") and not pii.mod_97("GB82 WEST 1234 5698 7654 33")


def test_numbers_that_ran_together_and_context_words():
    # Numbers are made up for the test.
    both = "call +1 (555) 010-2345 4111111111111111 now"
    assert [(k, both[a:b]) for k, a, b, _, _ in pii.find_spans(both)] == [("card", "4111111111111111"), ("phone", "+1 (555) 010-2345")]
    apart = "+1 5 5 5 0 1 0 2 3 4 5 4111111111111111"
    assert [(k, apart[a:b]) for k, a, b, _, _ in pii.find_spans(apart)] == [("card", "4111111111111111"), ("phone", "+1 5 5 5 0 1 0 2 3 4 5")]
    assert pii.find_spans("part 078-05-1120 of the set") == []
    assert [s[0] for s in pii.find_spans("her SSN is 078-05-1120")] == ["id_number"]


def test_account_numbers_before_upper_case_words():
    # The numbers are the usual printed examples, the texts are made up for the test.
    spanish, british = "ES91 2100 0418 4502 0005 1332", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{spanish} BIC X", f"{spanish} SWIFT CODE", f"{spanish.replace(' ', '')} BIC", f"{spanish} {british}", f"AB12 CODE PART {british}"):
        found = [text[a:b] for kind, a, b, _, _ in pii.find_spans(text) if kind == "iban"]
        assert found == [n for n in (spanish, spanish.replace(" ", ""), british) if n in text], text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "+" * 100_000, "A1" * 100_000,
                 "+1" + " -" * 100_000 + " 1", "+1" + " 2" * 100_000):
        pii.find_spans(text)


def test_redacted_text(spark):
    rows = spark.createDataFrame([("é mail a@b.org, then 1.2.3.4",), (None,), ("",)], "text string")
    got = rows.select(pii.redact(F.col("text"), pii.personal_data(F.col("text")))).collect()
    assert [r[0] for r in got] == ["é mail <email>, then <ip>", None, ""]
