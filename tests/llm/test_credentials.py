"""Credential rules against plain patterns, and learned formats on strings that training didn't see.

All credentials here are made up for the test.
"""

from __future__ import annotations

import random
import re

import numpy as np

from shiftcast.llm.automata import Grammar
from shiftcast.llm.credentials import RULES, find_credentials

PLAIN = {
    "assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
               r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def by_rule(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(PLAIN.values())
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


def test_grammar_separates_formats():
    rng = random.Random(0)
    word = lambda letters, n: "".join(rng.choices(letters, k=n))
    keys = [f"key-{word('0123456789', 12)}" for _ in range(200)]
    grammar = Grammar(keys)
    tables = grammar.tables()

    def score(text: str) -> float:
        return float(tables.score(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0])

    assert 5 <= len(grammar.states) < 40  # the fixed part keeps its order, the digits share their states
    assert score("key-836492740012") > score("836492740012key-") + 10
    assert score("key-836492740012") > score("key-abcdefabcdef") + 20
    assert np.isfinite(Grammar([]).tables().score(np.empty(0, np.uint8), np.array([0, 0]))).all()


def test_spans(spark):
    rng = random.Random(4)
    hexed = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    word = lambda: "".join(rng.choices("aeiounrstlé", k=rng.randint(2, 24)))
    made_up = [None, "", "token=", "ToKen'  : \"ab12_/", "password=short secret: longer1", "api_key=token=abcdef", "apikey = " + "x" * 50_000,
               "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "AKIAAKIA" + "Q" * 12, "ſecret=abcdefgh", "toKen=abcdefgh", "f" * 24, "f" * 23, "F" * 30]
    texts = made_up + [f"{word()} é {word()} token = \"{hexed(40)}\" {word()}" for _ in range(150)]
    texts += [" ".join(word() for _ in range(60)) for _ in range(150)]
    bare = len(texts)
    texts += [f"{word()} ü {hexed(22)}, {word()}" for _ in range(50)]  # too short for the rule
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_credentials(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].by_rule] == by_rule(text), text
    found = [[texts[i][s.start:s.end] for s in got[i].by_format] for i in range(bare, len(texts))]
    assert sum(f == [texts[bare + i].split()[2].strip(",")] for i, f in enumerate(found)) >= 48
    assert not any(got[i].by_format for i in range(len(made_up), bare))
    assert list(RULES) == list(PLAIN)


def test_tables_without_credentials_or_rows(spark):
    for rows in ([], [(1, None)], [(1, "plain words alone"), (2, "averyveryverylongword")]):
        got = find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(got) == len(rows) and not any(r.by_rule or r.by_format for r in got)
