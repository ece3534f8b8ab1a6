"""Certain spans against plain patterns applied one by one; redaction; the judge's trees."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from riskloom.llm.pii import KINDS, Judge, certain_spans, find_personal_data, fit_judge, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up personal data and near misses.
PARTS = ["a@b.c", "@", ".", "x.y@mail-1.example.com", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "256.1.1.1",
         "+1 (202) 555-0143", "(202) 555-0143", "+", " ", "-", "7", "é🙂", "\n", "01.02.03.04.05", "0" * 15, "  ", "@b.c.@d.e"]


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _valid(kind: str, body: str) -> bool:
    digits = re.sub("[^0-9]", "", body)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in body.split(".")),
            "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), n, m.end()) for n, kind in enumerate(KINDS)
                  for m in re.finditer(PLAIN[kind], text) if _valid(kind, m[0]))


def test_certain_spans_equal_plain_patterns(spark):
    draw = random.Random(11)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(10))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", certain_spans(F.col("text")).alias("s"))
    for row in rows.collect():
        assert [tuple(s) for s in row.s] == plain_spans(row.text), row.text


@pytest.mark.parametrize("body", ["1" * 300_000, "1 " * 100_000, "a." * 100_000, "+1(" * 50_000, "a@" * 100_000])
def test_long_runs_are_linear(spark, body):
    spark.createDataFrame([(body,)], "text string").select(F.size(certain_spans(F.col("text")))).collect()


def test_redaction_and_learned_spans(spark):
    # Made-up numbers: the same format with and without a country code.
    texts = [f"call +1 (2{i % 90 + 10}) 555-0{i % 900 + 100} now" for i in range(400)] + [
        f"part {i % 900 + 100} 4{i % 90 + 10} 0{i % 90 + 10}" for i in range(200)] + [None, "", "call (202) 555-0143 now"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, Spans string")
    judge = fit_judge(docs)
    found = {r.doc_id: r for r in redact(find_personal_data(docs.drop("Spans"), judge)).collect()}
    assert found[0].text == "call [PHONE] now"
    assert found[600].text is None and found[601].text == ""
    assert found[602].text == "call [PHONE] now"
    assert not found[602].certain and len(found) == len(texts)


def test_many_matches_take_linear_time(spark):
    # A made-up list of 100,000 addresses; the square of that number would take hours.
    body = "é".join(f" u{i}@mail.example.com" for i in range(100_000))
    docs = spark.createDataFrame([(body,)], "text string")
    began = time.monotonic()
    row = redact(find_personal_data(docs, Judge())).select("text", F.size("certain").alias("n")).first()
    assert row.n == 100_000 and row.text == "é".join([" [EMAIL]"] * 100_000)
    assert time.monotonic() - began < 60


def test_disguised_data_is_found_and_near_misses_stay(spark):
    # Made-up people: the corpus writes out their data, the other texts disguise it.
    def card(i):
        body = f"4{i * 7919 % 10**14:014d}"
        return next(body + d for d in "0123456789" if _luhn(body + d))

    corpus = [f"{'write to' if i % 2 else 'see'} p{i}.x@mail{i % 7}.example.com or +1 ({i % 800 + 200}) 555-{i:04d}, "
              f"paid by {card(i)} then" for i in range(600)]
    judge = fit_judge(spark.createDataFrame([(t,) for t in corpus], "text string"))
    cards = [".".join(re.findall("....", card(i))) for i in range(1000, 1040)]
    # The last one has too many digits for the strict pattern, which runs on into the address.
    hidden = [f"{before} {data} today" for i in range(40) for before in ("see", "call") for data in (
        f"jane{i} (at) example (dot) com", f"({i + 300}) 555-01{i:02d}", f"{i + 300}-555-01{i:02d}", cards[i])] + ["+1 (476) 555-6291 10.20.30.40"]
    clean = [f"{i} cups @ noon. Then order no. {i + 1000} 555 {i + 100}" for i in range(40)] + [
        f"code {c[:-1]}{(int(c[-1]) + 1) % 10} here" for c in cards] + ["2024-01-02 10.20.30", "1.5 2.5 3.5", "10 000 000 people"]
    rows = spark.createDataFrame([(t, t in hidden) for t in hidden + clean], "text string, hidden boolean")
    found = find_personal_data(rows, judge).selectExpr("text", "hidden", "size(spans) > size(certain) as found").collect()
    assert all(r.found for r in found if r.text.startswith("+1"))
    right = sum(r.found and r.hidden for r in found)
    assert right >= 0.95 * len(hidden), [r.text for r in found if r.hidden and not r.found][:5]
    assert right >= 0.95 * sum(r.found for r in found), [r.text for r in found if r.found and not r.hidden][:5]


def test_overlapping_spans_and_byte_order_marks(spark):
    # Made-up text: a character that could pass for a byte-order mark, and spans inside each other.
    text = "\ufeff🙂ab\ufeffcdefgh"
    docs = spark.createDataFrame([(text, [(2, 0, 8), (3, 1, 4), (7, 2, 9)])],
                                 "text string, spans array<struct<start: int, kind: int, end: int>>")
    assert redact(docs).first().text == text[:2] + "[EMAIL]" + text[9:]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert fit_judge(docs) == Judge()
    assert redact(find_personal_data(docs, Judge())).count() == 0
