"""Readers: saved page files and the labelled page archive."""

from __future__ import annotations

import os
import tempfile

from chatlake.sources import tables


def test_read_page_files_numbers_pages_by_stem(spark):
    root = tempfile.mkdtemp(prefix="pages-test-")
    os.makedirs(f"{root}/a/b")
    # Made-up saved pages; the empty file and the '_'-prefixed file are skipped by the file scan.
    files = {"a/12.html": "<html>x\ny</html>", "a/b/7.html": "<p>z</p>", "a/notes.html": "n", "a/skip.txt": "t", "a/_x.html": "h", "a/0.html": ""}
    for name, body in files.items():
        with open(f"{root}/{name}", "w") as fh:
            fh.write(body)
    got = sorted((os.path.basename(r.url), r.seq, r.body) for r in tables.read_page_files(spark, root).collect())
    assert got == [("12.html", 12, "<html>x\ny</html>"), ("7.html", 7, "<p>z</p>"), ("notes.html", 0, "n")]


def test_page_kinds(spark):
    urls = [
        "https://chat.example.net/transcript/5",
        "https://chat.example.net/transcript/5/2024/1/2",
        "https://chat.example.net/messages/9/history",
        "https://chat.example.net/users/3",
        "https://chat.example.net/rooms/info/5",
        "https://chat.example.net/rooms/pingable/5",
        "https://chat.example.net/rooms/5",
        "https://chat.example.net/rooms/5/x",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.kind for r in tables.with_page_kind(df).collect()]
    assert got == ["transcript_landing", "transcript", "history", "profile", "room_info", "pingable", "present", "other"]


def test_read_messages_json_lines_equals_parquet(spark, odd_dir):
    docs = tables.message_docs(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="docs-json-") + "/docs"
    docs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    back = tables.read_messages(spark, path, fmt="json")
    assert back.schema == docs.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, docs.collect()))
