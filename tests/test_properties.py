"""Property checks of the amount and id parsers against Python's exact arithmetic.

The generated strings are made up for the tests.
"""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txlake.functions.parsing import parse_amount, parse_int

NUMBER = r"\A[ ]{0,2}[+-]?([0-9]{1,18}\.?[0-9]{0,4}|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?[ ]{0,2}\Z"


def expected_amount(text: str):
    with decimal.localcontext() as ctx:
        ctx.prec = 400
        try:
            q = decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        except decimal.InvalidOperation:
            return None
        return q if abs(q) < decimal.Decimal(10) ** 16 else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.from_regex(NUMBER), min_size=1, max_size=200))
def test_amounts_match_exact_decimal_rounding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [expected_amount(t) for t in texts]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{1,12}[ ]{0,2}\Z"),
                          st.text(alphabet="0123456789.eE-+ abc", max_size=8)), min_size=1, max_size=200))
def test_ids_are_whole_32_bit_numbers_or_null(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]

    def expected(t: str):
        s = t.strip(" ")
        body = s[1:] if s[:1] in "+-" else s
        if not body or not body.isdigit() or not body.isascii():
            return None
        v = int(s)
        return v if -2**31 <= v < 2**31 else None

    assert got == [expected(t) for t in texts]
