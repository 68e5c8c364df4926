"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

from chatlake.operators import content, stats, store
from chatlake.sources import tables


def test_approx_top_posters_bounds(spark, sf_medium):
    messages = store.current_messages(tables.message_docs(spark, sf_medium), columns=["owner_user_name"])
    exact = {r.author: r["count"] for r in stats.posts_per_author(messages).collect()}
    n = sum(exact.values())
    got = {r.author: r["count"] for r in stats.approx_top_posters(messages).collect()}
    assert len(got) <= 25
    for author, estimate in got.items():
        assert abs(estimate - exact[author]) <= 0.005 * n
    c25 = sorted(exact.values(), reverse=True)[24]
    for author, c in exact.items():
        if c > c25 + 0.01 * n:
            assert author in got


def test_approx_top_posters_of_more_authors_than_are_tracked(spark):
    rows = [("hot",)] * 3000 + [(f"u{i}",) for i in range(30_000)]
    df = spark.createDataFrame(rows, "owner_user_name string").repartition(4)
    got = {r.author: r["count"] for r in stats.approx_top_posters(df).collect()}
    assert abs(got["hot"] - 3000) <= 0.005 * 33_000


def test_approx_image_count_within_five_percent(spark, sf_medium):
    messages = store.current_messages(tables.message_docs(spark, sf_medium), columns=["content"])
    exact = content.image_catalog(messages).count()
    estimate = content.approx_image_count(messages).collect()[0].estimate
    assert abs(estimate - exact) <= 0.05 * exact
