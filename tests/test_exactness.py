"""Words, totals and JSON at the edges of their rules. All inputs are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.functions.json import decode_columns, parse
from keyflow.functions.text import tokenize_words
from keyflow.operators.aggregates import running_changelog, sum_by_key
from keyflow.operators.scans import offset_blocks

MOST = 2**63 - 1


def test_symbols_made_from_letters_separate_words(spark):
    df = spark.createDataFrame([("x\U0001f170y aⒷc d_e Ñu 1,5",)], "t string")
    assert df.select(tokenize_words("t")).first()[0] == ["x", "y", "a", "c", "d_e", "ñu", "1", "5"]


def test_totals_that_fit_do_not_raise(spark):
    rows = spark.createDataFrame([("a", 0, 0, MOST), ("a", 0, 1, -MOST), ("a", 0, 2, MOST)], "k string, partition int, offset long, v long")
    assert sum_by_key(rows.coalesce(1), "k", "v").first().total == MOST
    blocks = offset_blocks("partition", "offset", 2)
    series = running_changelog(rows, ["k"], [F.col("offset")], blocks, F.col("v"))
    assert [r.total for r in series.orderBy("offset").collect()] == [MOST, 0, MOST]
    with pytest.raises(Exception, match="(?i)overflow"):
        sum_by_key(rows.where("v > 0"), "k", "v").collect()


@pytest.mark.parametrize("text", ['{"id":"1"} x', '{"id":"1"}{"id":"2"}', '{"id":"1"}]', '{"id":"1"},2', "", "{"])
def test_text_after_the_json_is_rejected(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse("t").isNull()).first()[0]
    assert decode_columns(df, F.col("t"), {"id": "text"}).first().valid is False


@pytest.mark.parametrize("number", ["1.50", "1e3", "1.0", "7", "-2", "123456789012345678901234567890123456789012"])
def test_numbers_keep_their_text(spark, number):
    df = spark.createDataFrame([(f' {{"id" : {number}, "title":null}} ',)], "t string")
    row = decode_columns(df, F.col("t"), {"id": "text", "title": "text"}).first()
    assert (row.id, row.title, row.valid) == (number, None, True)
