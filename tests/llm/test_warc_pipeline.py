"""WARC files as a round trip, and the corpus pipeline from end to end on invented documents."""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftcast.llm import warc


def test_pages_survive_the_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_RECORDS", 20)
    html = [None, "", "\r\n\r\nWARC/1.1\r\n", "é" * 10, "<p>same</p>"] + [f"<p>{i}</p>" * (i % 50) for i in range(120)] + ["<p>same</p>"] * 9
    rows = [(7 * i - 50, None if i % 9 == 0 else f"http://x.test/{i}\n", h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, shard string")
    root = tempfile.mkdtemp(prefix="warc-")
    folders = [warc.write_pages(pages.repartition(n), f"{root}/{n}", file_bytes=2_000) for n in (3, 8)]
    got = {r.page_id: r for r in warc.read_pages(spark, folders[0]).collect()}
    first = {}
    for page_id, _, h, _ in sorted(rows, key=lambda r: r[0]):
        payload = (h or "").encode()
        r, response = got.pop(page_id), first.setdefault(payload, page_id)
        assert r.payload_bytes == len(payload) and r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if response == page_id else ("revisit", response))
        assert r.html == (payload.decode() if response == page_id else None)
    assert not got
    brief = warc.read_pages(spark, folders[0], with_html=False)
    assert "html" not in brief.columns and brief.count() == len(rows)
    files = [{f: open(f"{folder}/{f}", "rb").read() for f in os.listdir(folder) if not f.startswith(".")} for folder in folders]
    assert files[0] == files[1] and len(files[0]) > 5 and not any(f.startswith("_temporary") for f in files[0])


def test_shard_numbers_equal_a_linear_count(spark):
    for bounds in ([], [5], [-3, 0, 5], list(range(-40, 60, 7))):
        got = spark.range(-50, 70).select("id", warc._bounds_up_to(bounds, F.col("id")).alias("n")).collect()
        assert all(r.n == sum(b <= r.id for b in bounds) for r in got)


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_pages(spark, warc.write_pages(empty, tempfile.mkdtemp(prefix="warc-") + "/none")).collect() == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, spark.createDataFrame(stage(spark, kept, sf_small).collect(), docs.schema)
        assert kept.columns == docs.columns and 0 < kept.count() <= 2 * before.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in kept.collect()}


def test_rows_with_null_and_repeated_ids(spark, sf_small):
    """Invented texts: every distinct one stays once, whatever its id."""
    texts = [" ".join(f"{word}{i}" for word in ("river", "stone", "garden", "window", "paper", "morning", "bread")) for i in range(8)]
    ids = [None, None, 5, 5, 5, 9, -3, None]
    rows = [*zip(ids, texts), (5, texts[2]), (None, texts[0]), (9, texts[6])]
    docs = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    named = corpus_pipeline.with_unique_ids(docs).collect()
    assert sorted(r.text for r in named) == sorted(t for _, t in rows)
    assert len({r.doc_id for r in named} - {None}) == len(rows) and {5, 9, -3} < {r.doc_id for r in named}
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = spark.createDataFrame(stage(spark, kept, sf_small).collect(), docs.schema)
    assert sorted(r.text for r in kept.collect()) == texts
    mixed = corpus_pipeline.mix_sources(spark, kept, sf_small).groupBy("doc_id").count().collect()
    assert len(mixed) == len(texts) and max(r["count"] for r in mixed) == 2


@pytest.mark.parametrize("ids, kind", [([None, None], "long"), ([2**63 - 1, 4, 4, None], "long"), ([2**31 - 2, 1, 1, None], "int")])
def test_new_ids_fit_their_type(spark, ids, kind):
    docs = spark.createDataFrame([(i, "x") for i in ids], f"doc_id {kind}, text string")
    got = [r.doc_id for r in corpus_pipeline.with_unique_ids(docs).collect()]
    assert len(set(got) - {None}) == len(ids) and {*ids} - {None} <= {*got}
