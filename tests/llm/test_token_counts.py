"""Documents found in flat token files against the lists they were written from."""

import os
import random
import tempfile

import numpy as np

from shiftcast.llm.token_counts import count_tokens, read_blocks


def test_counts_across_blocks(spark):
    rng, folder, want = random.Random(2), tempfile.mkdtemp(prefix="tokens-"), {}
    for name in ("a", "b", "c"):
        sizes = [] if name == "c" else [rng.choice([0, 1, 3, 40]) for _ in range(60)]
        ids = [i for n in sizes for i in [*range(10, 10 + n), 7]] + [5, 5]  # two ids after the last separator
        np.array(ids, "<u4").tofile(os.path.join(folder, name))
        want[name] = sizes
    got = {name: [] for name in want}
    rows = count_tokens(read_blocks(spark, folder, block_bytes=64), 7).collect()
    for r in sorted(rows, key=lambda r: (r.file, r.block, r.place)):
        name = os.path.basename(r.file)
        assert r.start == sum(got[name]) + len(got[name])
        got[name].append(r.n_tokens)
    assert got == want


def test_file_over_two_gigabytes(spark):
    """A sparse file, which takes no disk: zeros with two separators, one of them beyond 2 GiB."""
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "large 100%")
    ends = [1_000, (1 << 29) + 5]
    with open(path, "wb") as out:
        for end in ends:
            out.seek(4 * end)
            out.write(np.array([7], "<u4").tobytes())
    rows = count_tokens(read_blocks(spark, os.path.dirname(path)), 7).orderBy("start").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(0, ends[0]), (ends[0] + 1, ends[1] - ends[0] - 1)]


def test_store_that_only_spark_opens(spark):
    folder = tempfile.mkdtemp(prefix="tokens-")
    np.array([5, 5, 7, 7, 5, 7], "<u4").tofile(os.path.join(folder, "a"))
    spark.conf.set("fs.viewfs.mounttable.tokens.link./in", f"file://{folder}")
    rows = count_tokens(read_blocks(spark, "viewfs://tokens/in", block_bytes=8), 7).orderBy("start").collect()
    assert [r.n_tokens for r in rows] == [2, 0, 1]
