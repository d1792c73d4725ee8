"""Text parsers against plain-Python statements of the same rules, on many generated texts."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from estrela.functions import lenient_int, locale_decimal

ALPHABET = "0123456789+-.,eE NA"


def _texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = ["7", "007", "7.0", "7.6", "1e+05", "-1", "NA", "", " 7 ", "2147483647", "2147483648", "-2147483648", ",5", "1.234,5"]
    for _ in range(n):
        size = rng.randint(0, 9)
        out.append("".join(rng.choice(ALPHABET) for _ in range(size)))
    return out


def _reference_lenient_int(text: str | None) -> int | None:
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    try:
        value = value.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if len(value.as_tuple().digits) > 38:
        return None
    whole = int(value)
    return whole if -(2**31) <= whole < 2**31 else None


def _reference_locale_decimal(text: str | None) -> Decimal | None:
    if text is None:
        return None
    translated = text.replace(".", "").replace(",", ".")
    body = translated[1:] if translated[:1] in "+-" else translated
    digits = body.replace(".", "", 1)
    if not digits or not digits.isdigit() or body.count(".") > 1 or not body.replace(".", "").isdigit():
        return None
    value = Decimal(translated).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 10 else None


def test_lenient_int_matches_reference(spark):
    texts = _texts(1, 1500)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", lenient_int("t").alias("v")).collect()}
    mismatches = {t: (got[t], _reference_lenient_int(t)) for t in texts if got[t] != _reference_lenient_int(t)}
    assert not mismatches


def test_locale_decimal_matches_reference(spark):
    texts = _texts(2, 1500)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", locale_decimal(F.col("t")).alias("v")).collect()}
    mismatches = {t: (got[t], _reference_locale_decimal(t)) for t in texts if got[t] != _reference_locale_decimal(t)}
    assert not mismatches


def _date_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = ["2024-02-29", "2023-02-29", "2024-13-01", "2024-00-10", "0000-01-01", "2024-1-5", "31/01/2024", ""]
    for _ in range(n):
        y, m, d = rng.randint(1890, 2030), rng.randint(0, 13), rng.randint(0, 32)
        sep = rng.choice(["-", "-", "-", "/", " "])
        out.append(f"{y:04d}{sep}{m:02d}{sep}{d:02d}" if rng.random() < 0.9 else f"{y}{sep}{m}{sep}{d}")
    return out


def _reference_date(text: str):
    import datetime as dt
    import re

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or text.startswith("0000"):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


def test_strict_date_matches_reference(spark):
    from estrela.functions import strict_date

    texts = _date_texts(3, 1500)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", strict_date("t").alias("v")).collect()}
    mismatches = {t: (got[t], _reference_date(t)) for t in texts if got[t] != _reference_date(t)}
    assert not mismatches


def test_time_check_matches_reference(spark):
    import re

    from estrela.functions import is_hhmmss

    rng = random.Random(4)
    texts = [f"{rng.randint(0, 30):02d}:{rng.randint(0, 70):02d}:{rng.randint(0, 70):02d}" for _ in range(500)]
    texts += ["12:30", "7:05:00", "12:30:00 ", "", "23:59:59", "24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", is_hhmmss("t").alias("v")).collect()}

    def ok(t: str) -> bool:
        m = re.fullmatch(r"([0-9]{2}):([0-9]{2}):([0-9]{2})", t)
        return bool(m) and int(m[1]) < 24 and int(m[2]) < 60 and int(m[3]) < 60

    assert {t: got[t] for t in texts} == {t: ok(t) for t in texts}
