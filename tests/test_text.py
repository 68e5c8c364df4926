"""Text expressions and HTML helpers on small made-up inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from chatlake.functions import html
from chatlake.functions.text import first_url, phrase_count


def test_phrase_count_examples(spark):
    rows = [("Donut DONUTS", "donut", 2), ("aaaaa", "aa", 2), ("a.b axb", "a.b", 1), (None, "donut", 0), ("x", "X", 0)]
    df = spark.createDataFrame(rows, "content string, phrase string, want bigint")
    got = df.select(phrase_count(F.col("content"), F.col("phrase")).alias("n"), "want").collect()
    assert [r.n for r in got] == [r.want for r in got]


def test_phrase_count_matches_python(spark):
    texts = ["it's a DONUT donut", "Ünïcode CAFÉ café", "<b>donut</b>donutdonut", "", "your  mom your mom"]
    phrases = ["donut", "café", "your mom", "it's", " pls"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    for p in phrases:
        got = [r.n for r in df.select(phrase_count(F.col("content"), p).alias("n")).collect()]
        assert got == [t.lower().count(p) for t in texts]


def test_first_url(spark):
    rows = ["see https://a.example/x?y=1&amp;z now", "HTTP://UPPER.example no", 'x "http://q.example/"> tail', "none", None]
    df = spark.createDataFrame([(r,) for r in rows], "content string")
    got = [r.u for r in df.select(first_url(F.col("content")).alias("u")).collect()]
    assert got == ["https://a.example/x?y=1&amp;z", None, 'http://q.example/">', None, None]


def test_plain_text_example():
    assert html.plain_text("<b>a</b><br>b &amp;lt; &#65;&#x42;") == "ab &lt; AB"
    assert html.plain_text("<script>if (a < b) x();</script>&unknownref; <!-- c -->t") == "if (a < b) x();&unknownref; t"
    assert html.plain_text(None) is None


def test_img_sources():
    content = '<IMG SRC="//h.example/a.png"><img alt=x><img src=""><p>&lt;img src=no&gt;</p><img src="a&amp;b">'
    assert html.img_sources(content) == ["//h.example/a.png", None, "", "a&b"]
    assert html.img_sources(None) == []
