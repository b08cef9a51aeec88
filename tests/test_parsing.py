"""Field cleaning and strict parsing against plain-Python statements of the
same rules, over random field text (signs, spaces, quotes, tabs, non-ASCII
digits, impossible dates, out-of-range numbers)."""

from __future__ import annotations

import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from payfold.functions.columns import clean_text, parse_datetime, parse_long, rounded_ratio

PIECES = ["0", "1", "7", "9", "12", "2500", "9223372036854775807", "9223372036854775808", "-", "+", " ",
          '"', "\t", ".", "e", ",", "_", "１", "٣", "a", "\n", "x"]
DATE_PIECES = ["2024", "2023", "0000", "1999", "-", "02", "29", "30", "31", "13", "01", " ", "09", ":", "00",
               "23", "24", "59", "60", '"', "T", "/"]


def python_clean(text):
    return None if text is None else text.strip('" ')


def python_long(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -2 ** 63 <= value < 2 ** 63 else None


def python_datetime(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        parsed = datetime.strptime(text if len(text) > 10 else text + " 00:00:00", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed


def random_texts(pieces, seed, count=400):
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))))
    out += [None, "", '""', ' "12" ', "+5", "-0", "007", "1_000", "12,500", "1e3", "1.5"]
    return out


def test_integer_parsing_matches_rules(spark):
    texts = random_texts(PIECES, 1)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_long(clean_text("t"))).collect()]
    assert got == [python_long(python_clean(t)) for t in texts]


def test_datetime_parsing_matches_rules(spark):
    texts = random_texts(DATE_PIECES, 2, 600)
    texts += ["2024-02-29", "2023-02-29", "2023-04-31 10:00:00", "2023-12-31 23:59:59", "2023-01-01 24:00:00",
              "2023-01-01 23:59:60", '"2021-06-01 09:00:00"', "2021-6-1", "31/12/2021"]
    texts = [t for t in texts if t is None or not t.strip('" ').startswith("0000")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_datetime(clean_text("t"))).collect()]
    assert got == [python_datetime(python_clean(t)) for t in texts]


def test_rounded_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10 ** 12, 10 ** 12), rng.randint(1, 10 ** 6)) for _ in range(300)]
    pairs += [(201, 200), (-201, 200), (1, 8), (-1, 8), (5, 1000), (0, 3), (2 ** 62, 3)]
    df = spark.createDataFrame(pairs, "s bigint, n bigint")
    got = [r[0] for r in df.select(rounded_ratio("s", "n")).collect()]

    def expected(s, n):
        units = (200 * abs(s) + n) // (2 * n)
        return (1 if s > 0 else -1 if s < 0 else 0) * units / 100
    assert got == [expected(s, n) for s, n in pairs]
    zero = df.sparkSession.createDataFrame([(-1, 1000)], "s bigint, n bigint").select(rounded_ratio("s", "n")).first()[0]
    assert str(zero) == "0.0"
