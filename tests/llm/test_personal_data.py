import random
import re

import pytest
from pyspark.sql import functions as F

from cinestar.llm.personal_data import KINDS, find_personal_data, mask_personal_data, span_report

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for k, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), k, m.end()))
    return sorted(found)


# All addresses and numbers below are made up for the test.
ODD = [None, "", "no data", "a@b.c_d@e.f a@b.c%x@d.e", "1.2.3.4.5.6.7.8 1.2..3.4.5.6 256.1.1.1 0255.01.1.1", "x1.1.1.1y", "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (743) 555-3824, +12 3", "é😀 me@x.org 😀 10.0.0.1", "1 " * 20_000, "a" * 50_000 + "@", "1" * 50_000, "a.b@" + "c." * 5_000 + "d"]


def test_well_formed_data_equals_a_plain_search(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("0123456789.@+- ()ab%é", k=rng.randint(1, 80))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_one_text_with_thousands_of_finds(spark):
    text = " ".join(f"user{i}@host.org 10.0.{i % 250}.{i // 250}" for i in range(16_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_personal_data(docs).first()
    assert [(s["start"], s["kind"], s["end"]) for s in row["spans"]] == expected(text)
    assert mask_personal_data(docs).first()["text"] == " ".join(["[email] [ip]"] * 16_000)


@pytest.fixture(scope="module")
def learned(spark):
    """Many numbers that follow the same words, and some without a country code."""
    rows = [(i, f"You can phone number: +1 (200) 555-{1000 + i} today") for i in range(30)]
    rows += [(100, "his phone number 200 555 7777."), (101, "the order total 200 555 7777 of"), (101, "the order total 200 555 7777 of"), (None, None)]
    return spark.createDataFrame([(d, t, "kept", 5) for d, t in rows], "doc_id long, text string, value string, start int")


def test_reliable_patterns_reveal_unseen_identifiers(learned):
    rows = {r["doc_id"]: r for r in span_report(learned).collect()}
    assert len(rows) == 33 and rows[100]["n_phone"] == 0 and rows[100]["spans"] == "phone:17:29"
    assert rows[101]["spans"] == "" and rows[0]["spans"] == "phone:22:39" and rows[None]["spans"] == ""


def test_words_and_names_of_any_length(spark):
    name = "long.name" * 20
    rows = [(i, f"Please write to{':' * 200}user{i}@host.org") for i in range(30)] + [(99, f"Please write to{' ' * 200}{name} [at] host.org")]
    found = {r["doc_id"]: r["spans"] for r in span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99] == f"email:215:{215 + len(name) + 14}"


def test_masking_keeps_rows_and_columns(learned):
    masked = mask_personal_data(learned)
    assert masked.columns == learned.columns and masked.count() == 34
    assert masked.where("doc_id = 3").first()["text"] == "You can phone number: [phone] today"
    assert masked.where("doc_id = 100").first()["text"] == "his phone number [phone]."
    assert masked.where(F.col("doc_id").isNull()).first()["text"] is None


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert span_report(empty).count() == 0 and mask_personal_data(empty).count() == 0
    assert KINDS == tuple(FORMS)
