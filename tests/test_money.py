"""Cent rounding of decimal columns against Python's decimal module."""

from decimal import ROUND_HALF_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from kontor.functions.money import round_half_down_cents, round_half_up_cents
from kontor.schemas import VALUE_TYPE

amounts = st.integers(min_value=-(10 ** 17) + 1, max_value=10 ** 17 - 1).map(lambda u: Decimal(u) / Decimal(10 ** 6))
EXACT = [Decimal(x) for x in ("0.005", "0.015", "-0.015", "-0.005", "0.006", "0.004999", "-0.004999", "0", "1.005",
                               "99999999999.995", "-99999999999.995")]


@settings(max_examples=30, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_rounding_matches_decimal(spark, values):
    values = values + EXACT
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,6)")
    assert df.schema["v"].dataType == VALUE_TYPE
    got = df.select("v", round_half_down_cents("v").alias("down"), round_half_up_cents("v").alias("up")).collect()
    for r in got:
        assert r.down == r.v.quantize(Decimal("0.01"), rounding=ROUND_HALF_DOWN), r
        assert r.up == r.v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), r
