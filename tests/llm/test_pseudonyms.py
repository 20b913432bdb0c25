from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from aerotag.llm.pseudonyms import permuted_number, permuted_text, with_pseudonyms

KEY = "a key for tests"


def luhn(s):
    digits = [int(c) for c in reversed(s) if c.isdigit()]
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(17 * 43).select(permuted_number(F.col("id"), 17, 43, KEY).alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(17 * 43))
    texts = spark.range(1000).select(permuted_text(F.format_string("%03d", "id"), KEY).alias("t"))
    assert len({r.t for r in texts.collect()}) == 1000


def test_values_keep_their_format_and_stay_linked(documents):
    # Values made up for the test.
    values = ["ann.lee7@mail3.example.com", "+1 (017) 555-7713", "97.51.17.173", "4539578763621486", "6011000990139424", "4539 5787 6362 1486", "1984-02-29", "29.02.1984", "29/02/1984", "078-05-1120", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    clean = ["", None, "Version 3.14 of 2024, section 12.5.1", "1985-02-30", "no digits", "12 345", "$$$ \\1 10"]
    first = documents([f"Call {v}, or not." for v in values] + clean)
    got = {r.doc_id: r for r in with_pseudonyms(first.withColumn("found", F.lit(1)), KEY).collect()}
    both = with_pseudonyms(documents([" x ".join(values)]), KEY).first()
    new = [got[i].text[5:-9] for i in range(len(values))]
    assert both.text == " x ".join(new) and both.replaced == len(values)
    for old, now in zip(values, new, strict=True):
        assert old != now and len(old) == len(now) or old.count(".") == 3
    assert re.fullmatch(r"[a-z]{3}\.[a-z]{3}\d@mail3\.example\.com", new[0])
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[1])
    assert all(0 <= int(o) <= 255 for o in new[2].split("."))
    assert [luhn(n) for n in new[3:6]] == [luhn(v) for v in values[3:6]] == [0, 0, 0]
    days = [dt.datetime.strptime(d, f).date() for d, f in zip(new[6:9], ("%Y-%m-%d", "%d.%m.%Y", "%d/%m/%Y"), strict=True)]
    assert len(set(days)) == 1
    assert re.fullmatch("[0-9a-f]{40}", new[10])
    assert [got[len(values) + i].text for i in range(len(clean))] == clean
    assert got[0].found == 1


def test_another_key_gives_other_pseudonyms(documents):
    docs = documents(["4539578763621486"])
    assert with_pseudonyms(docs, KEY).first().text != with_pseudonyms(docs, "other").first().text
    assert with_pseudonyms(documents([]), KEY).count() == 0


def test_only_valid_numbers_are_replaced(documents):
    # Made up for the test: cards with a wrong digit, a book number, a time stamp, an order number, impossible social security numbers.
    others = ["4539578763621487", "4539 5787 6362 1487", "9783161484100", "1704067200123", "2024000000012345", "000-12-3456", "666-12-3456", "123-00-4567", "123-45-0000"]
    kept = with_pseudonyms(documents([f"No {v} here" for v in others]), KEY).orderBy("doc_id").collect()
    assert [(r.text, r.replaced) for r in kept] == [(f"No {v} here", 0) for v in others]
    mixed = with_pseudonyms(documents(["4539578763621487 4539578763621486 1985-02-30"]), KEY).first()
    first, second, third = mixed.text.split()
    assert (first, third, mixed.replaced) == ("4539578763621487", "1985-02-30", 1) and second != "4539578763621486" and luhn(second) == 0
    numbers = [f"{a:03d}-{g:02d}-{s:04d}" for a in (1, 665, 667, 999) for g in (1, 50, 99) for s in (1, 9999)]
    new = with_pseudonyms(documents([" ".join(numbers)]), KEY).first().text.split()
    assert len(set(new)) == len(numbers)
    assert all(re.fullmatch(r"(?!000|666)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new)
