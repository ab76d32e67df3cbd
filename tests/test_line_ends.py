"""Text that ends in a carriage return, as lines of Windows files do, is read as it stands.  All lines are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions import numbers, text
from eventide.operators.rules import parse_rule
from eventide.plans.timed import parse_timed_records


def test_carriage_returns_are_part_of_the_text(spark):
    def value(column, given):
        return spark.createDataFrame([(given,)], "t string").select(column(F.col("t")).alias("x")).first().x

    for parse in (numbers.parse_int64, numbers.parse_int32, numbers.parse_signed_int32):
        assert value(parse, "12\r") is None and value(parse, "12\n") is None and value(parse, "12") == 12
    assert value(text.by_space, "a  \r") == ["a", "", "\r"]
    assert value(lambda c: F.array(*parse_rule(c)), "a,b,\r") == ["a", "b"]
    rows = spark.createDataFrame([(1, "1,x,2026-03-02 00:00:00,\r"), (2, "1,x,2026-03-02 00:00:00\r")], "seq long, line string")
    assert [r.valid for r in parse_timed_records(rows).orderBy("seq").collect()] == [True, False]
