"""CSV exports: byte-order mark, CRLF, quoted line breaks, doubled quotes and NULL tokens."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructField, StructType

from parcelpulse.sources.csv import read_csv_table


def test_csv_quirks(spark, tmp_path):
    # Made-up rows: a BOM before the header, CRLF ends, no final newline.
    text = ('﻿id,score,note,price\r\n'
            'a,5,"two\nlines",10.50\r\n'
            'b, 4 ,"say ""hi""",NA\r\n'
            'c,NA,"",')
    (tmp_path / "t.csv").write_bytes(text.encode("utf-8"))
    schema = StructType([StructField("id", StringType()), StructField("score", IntegerType()),
                         StructField("note", StringType()), StructField("price", DecimalType(12, 2))])
    rows = sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path), schema).collect())
    assert [r[0] for r in rows] == ["a", "b", "c"]
    assert rows[0][2] == "two\nlines" and str(rows[0][3]) == "10.50"
    assert rows[1][1:] == (4, 'say "hi"', None)
    assert rows[2][1:] == (None, None, None)


def test_csv_two_columns_two_rows(spark, tmp_path):
    (tmp_path / "c.csv").write_text("product_category_name,product_category_name_english\ncasa,home\nlivros,books\n")
    df = read_csv_table(spark, str(tmp_path), with_position=True)
    got = [(r.product_category_name, r.product_category_name_english) for r in df.orderBy("_pos").collect()]
    assert got == [("casa", "home"), ("livros", "books")]


def test_csv_files_with_other_column_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\ny,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, str(tmp_path)).collect()


def test_csv_without_line_breaks_is_read_in_slices(spark, tmp_path):
    (tmp_path / "l.csv").write_bytes(b"\xef\xbb\xbfid,name\r\n" + b"".join(b'%d,"n, %d"\r\n' % (i, i) for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv_table(spark, str(tmp_path), line_breaks=False)
        assert df.rdd.getNumPartitions() > 1
        assert {(r.id, r.name) for r in df.collect()} == {(str(i), f"n, {i}") for i in range(20_000)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(ValueError):
        read_csv_table(spark, str(tmp_path), with_position=True, line_breaks=False)
