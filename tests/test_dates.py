"""The ISO day rule against a plain-Python statement of it, on generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

from starmart.functions.dates import date_key, iso_day

RULE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?", re.S)


def python_day(text):
    if text is None:
        return None
    match = RULE.fullmatch(text.strip(" "))
    if not match:
        return None
    try:
        return dt.date(*(int(g) for g in match.groups()))
    except ValueError:
        return None


def generated_texts(n=5000, seed=11):
    rnd = random.Random(seed)
    # Year 0000 is a valid day for Spark but Python's date cannot hold it, so
    # the generated years start at 0001.
    texts = [None, "", " ", "2020-02-29", "2021-02-29", "0001-01-01", "2020-1-1T", "2020-01-01T00:00:00Z"]
    for _ in range(n):
        year = rnd.choice(["2020", "1999", "0001", "12345", "202", "2024"])
        month = rnd.choice(["1", "01", "12", "13", "0", "00", "001", "6"])
        day = rnd.choice(["1", "01", "28", "29", "30", "31", "32", "0", "7"])
        sep = rnd.choice(["-", "-", "-", "/", "."])
        tail = rnd.choice(["", "", " 12:00:00 AM", "T00:00:00", "x", " ", "\n12"])
        pad = rnd.choice(["", " ", "  "])
        texts.append(f"{pad}{year}{sep}{month}{sep}{day}{tail}{pad}")
    return texts


def test_iso_day_matches_the_rule(spark):
    texts = generated_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.d, r.k) for r in df.select("i", iso_day("t").alias("d"), date_key(iso_day("t")).alias("k")).collect()}
    for i, text in enumerate(texts):
        want = python_day(text)
        key = None if want is None else want.year * 10000 + want.month * 100 + want.day
        assert got[i] == (want, key), repr(text)
