"""Round trips of delimited text: any fields written with CSV quoting parse back unchanged."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_fields, strict_integer

FIELD = st.text(alphabet=st.sampled_from(list('ab ;"çÃ1-+.')), max_size=6)
ROWS = st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=25)


def write_line(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", quotechar='"', lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_quoted_fields_round_trip(spark, rows):
    lines = [write_line(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", parse_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        want = [f if f != "" else None for f in fields]
        if fields == [""]:
            # A lone empty field is written as an empty line.
            want = [None] if lines[i] == "" else want
        assert got[i] == want, (lines[i], got[i], want)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.integers(-(2**33), 2**33).map(str), FIELD), min_size=1, max_size=30))
def test_strict_integer_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_integer(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        s = t.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        ok = body.isdigit() and body.isascii() and " " not in s
        v = int(s) if ok else None
        if v is not None and not -(2**31) <= v < 2**31:
            v = None
        assert got[i] == v, (t, got[i], v)
