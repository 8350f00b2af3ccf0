"""Mixing, sharding and nearest neighbours against plain computations on small invented rows."""

from __future__ import annotations

import math
import random
import re
import zlib

import numpy as np
import pytest

from shiftcast.llm import running
from shiftcast.llm.kd_shards import kd_shards
from shiftcast.llm.mixing import apply_mix, plan_mix
from shiftcast.llm.neighbours import nearest_neighbours

DOCS = "doc_id long, text string, lang string, source string, size string"


def rows(n: int = 400) -> list[tuple]:
    rng = random.Random(3)
    out = [(n + i, t, None, s, "clash") for i, (t, s) in enumerate([(None, None), ("", "a"), (" \n", "empty"), ("x y z", "ü")])]
    for i in range(n):
        source = "big" if i % 3 == 0 else rng.choice(["a", "b", "B", "ü", None])
        text = "copy of one text " * 20 if i % 5 == 0 else " ".join("w" * rng.randint(1, 9) for _ in range(rng.randint(1, 60)))
        out.append((i, text, rng.choice(["en", "de", None]), source, "clash"))
    return out


def targets(sizes: dict) -> dict:
    """Raise shares step by step: what is above a source's limit goes to the rest by weight."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not over:
            return out | share
        for s in over:
            out[s] = 2.0 * sizes[s]
            left -= out[s]
        open_ -= over
    return out


def test_mix_meets_each_budget(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_ROWS", 16)
    data = rows()
    docs = spark.createDataFrame(data, DOCS)
    plan = {r.doc_id: r for r in plan_mix(docs.repartition(7)).collect()}
    size = {d[0]: len(re.findall(r"[^\x20\x09-\x0D]+", d[1] or "")) for d in data}
    sources = {}
    for d in data:
        sources.setdefault(d[3], []).append(d[0])
    want = targets({s: sum(size[i] for i in ids) for s, ids in sources.items()})
    assert plan.keys() == size.keys()
    for s, ids in sources.items():
        assert sum(plan[i].taken for i in ids) == round(want[s])
        for i in ids:
            assert plan[i].size == size[i] and plan[i].target == pytest.approx(want[s])
            assert 0 <= plan[i].taken <= 2 * size[i]
    again = {r.doc_id: r.taken for r in plan_mix(docs.repartition(3)).collect()}
    assert again == {i: r.taken for i, r in plan.items()}
    mixed = apply_mix(docs, plan_mix(docs))
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert words == {i: r.taken for i, r in plan.items() if r.taken}


def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(running, "BLOCK_ROWS", 16)
    data = rows(3000)
    got = kd_shards(spark.createDataFrame(data, DOCS), 7).collect()
    text = {d[0]: (d[1] or "").encode() for d in data}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in text.items()}
    assert len(got) == len(data)
    for shard in range(7):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert sum(r.size for r in own) == pytest.approx(sum(r.size for r in got) / 7, rel=0.02)


def test_copies_share_a_shard(spark):
    """Pairs and triples of copies from several sources stay whole; the copies of one text with a third of all bytes are dealt out."""
    rng = random.Random(5)
    texts = [" ".join(str(rng.random()) for _ in range(rng.randint(1, 40))) for _ in range(900)]
    texts += [t for t in texts[:300] for _ in range(rng.randint(1, 2))] + ["hot " * 60] * 1200
    docs = [(i, t, rng.choice(["en", "de", None]), rng.choice("abc"), "clash") for i, t in enumerate(texts)]
    got = kd_shards(spark.createDataFrame(docs, DOCS).repartition(5), 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    shards, sizes = {}, [0] * 8
    for r in got:
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r.size
    assert len(shards.pop("hot " * 60)) > 1
    assert all(len(s) == 1 for s in shards.values())
    assert max(sizes) - min(sizes) < 0.08 * sum(sizes) / 8


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("shiftcast.llm.neighbours.CANDIDATE_BLOCK", 90)
    monkeypatch.setattr("shiftcast.llm.neighbours.QUERY_BLOCK", 5)
    rng = np.random.default_rng(2)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(size=12)] for i in range(300)}
    vectors |= {20: vectors[10], 21: vectors[10], 31: [2 * x for x in vectors[10]]}
    sound = dict(vectors)
    odd = {500: None, 510: [], 520: [0.0] * 12, 530: [math.nan] * 12, 540: [None] * 12, 550: [math.inf] * 12, 560: [1.0, 2.0]}
    df = spark.createDataFrame([(i, v, "clash") for i, v in (vectors | odd).items()], "vec_id long, embedding array<float>, tile string")
    got = {}
    for r in nearest_neighbours(df, "vec_id % 10 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    ids, m = np.array(list(sound)), np.array(list(sound.values()))
    assert got.keys() == {i for i in sound if i % 10 == 0}
    for q, found in got.items():
        x = np.array(sound[q])
        cosine = (m * x).sum(axis=1) / (np.linalg.norm(m, axis=1) * np.linalg.norm(x))
        want = sorted((-round(c, 12), i) for c, i in zip(cosine.tolist(), ids.tolist()) if i != q)[:5]
        assert [i for i, _ in found] == [i for _, i in want]
        assert [s for _, s in found] == pytest.approx([-c for c, _ in want], abs=1e-12)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert plan_mix(docs).collect() == [] and kd_shards(docs).collect() == []
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect() == []
