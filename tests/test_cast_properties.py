"""Lenient casts agree with a plain-Python statement of the rule on random text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.functions.casts import lenient_double, lenient_int

_RULE = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
_SPACE = " \t\n\r\f\x0b"


def expected_double(text):
    if text is None:
        return None
    core = text.strip(_SPACE)
    return float(core) if _RULE.fullmatch(core) else None


def expected_int(text):
    d = expected_double(text)
    if d is None or math.isinf(d) or abs(d) >= 2 ** 31:
        return None
    return int(d)


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,$Rn/a\tx", max_size=12)),
    min_size=50, max_size=200,
)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_lenient_casts_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(lenient_double("v").alias("d"), lenient_int("v").alias("i")).collect()
    for v, row in zip(values, got):
        d = expected_double(v)
        if d is None:
            assert row.d is None, v
        else:
            assert row.d is not None and math.isclose(row.d, d, rel_tol=1e-15), v
        assert row.i == expected_int(v), v
