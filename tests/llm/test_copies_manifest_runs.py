"""Exact copies, manifests and repeated words against brute force, on small invented rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from platewise.llm import manifest
from platewise.llm.exact_copies import _clash, chunks, mark_copies
from platewise.llm.manifest import check_rows
from platewise.llm.periodic_runs import find_runs, shorten_runs
from platewise.llm.queries import changed_rows, word_runs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, rest string"


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts with copies, repeated ids, long texts, nulls and clashing column names."""
    draw = random.Random(3)
    long = " ".join(str(draw.randrange(10**6)) for _ in range(9000))
    texts = [long, long, long + "!", "!" + long, long[:30000] + "?" + long[30000:], "x" * 50000, "x" * 50001,
             None, "", " ", "a", "a", "ñandú", "ñandú", "A", "a b " * 900]
    texts += [draw.choice(["one", "two", "three"]) for _ in range(700)]
    out = [(i, t, draw.choice(["es", "en", None, "ñ"]), draw.choice(["web", None]),
            draw.choice([None, i]), "clash", "clash") for i, t in enumerate(texts)]
    return out + [out[0], out[5], out[5], (None, "a", None, None, None, None, None),
                  (None, "only here", "zu", None, 1, None, None)]


def expected_groups(rows: list[tuple]) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    return groups


def test_copies_equal_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mark_copies(docs.withColumn("whole", docs.text)).collect()
    groups = expected_groups(rows)
    assert len(found) == len(rows)
    stay = defaultdict(int)
    for row in found:
        ids = groups[row.whole or ""]
        largest = max((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size) == (largest, len(ids))
        assert row.rest == ("clash" if row.doc_id is not None else None)
        if row.kept:
            assert row.doc_id == largest
            stay[row.whole or ""] += 1
    assert stay == {text: 1 for text in groups}


def test_clashing_identifiers_are_replaced(spark):
    docs = spark.createDataFrame([(i, f"row {i % 30}") for i in range(60)], "doc_id long, text string")
    assert _clash(docs.select("text"), key=0, width=1)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in mark_copies(docs, width=1).collect()} \
        == {(i, i % 30 + 30, 2) for i in range(60)}


def test_copies_of_no_rows(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_passages_share_chunks(rows):
    long = rows[0][1].encode()
    whole, moved = chunks(long), chunks(b"some words before " + long)
    assert b"".join(whole) == long and len(whole) > 5
    assert len(set(whole) - set(moved)) <= 2
    assert chunks(b"") == [] and b"".join(chunks(b"x" * 50000)) == b"x" * 50000


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf its siblings as (before, after) from the bottom up."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = nodes[i // 2 * 2:i // 2 * 2 + 2]
            way.append((run[0] if i % 2 else "", run[1] if len(run) > 1 and i % 2 == 0 else ""))
        at = [i // 2 for i in at]
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected_checks(rows: list[tuple]) -> list[tuple]:
    def leaf(doc_id, text, lang, source, n, *_):
        return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n, text)))

    parts = defaultdict(list)
    for row in rows:
        changed = row[:4] + (row[4] + 1 if row[4] is not None and (row[0] or 0) % 7 == 0 else row[4],)
        parts[row[2]].append((row[0] is not None, row[0] or 0, leaf(*row), leaf(*changed), row[0]))
    names = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(parts[lang])]) for lang in names}
    root, tops = tree([trees[lang][0] for lang in names])
    out = []
    for lang, top in zip(names, tops):
        for (_, _, old, new, doc_id), way in zip(sorted(parts[lang]), trees[lang][1]):
            node = new
            for before, after in way + top:
                node = H(before, node, after)
            out.append((doc_id, old, trees[lang][0], root, H(*(b + a for b, a in way + top)), node, node == root))
    return out


def order(row: tuple) -> tuple:
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_manifest_equals_brute_force(spark, rows, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = rows[7:90] if levels == 1 else rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr(
        "*", "n_chars + if(coalesce(doc_id, 0) % 7 = 0, 1, 0) as n_chars_now")
    found = [tuple(r) for r in changed_rows(docs).collect()]
    assert sorted(found, key=order) == sorted(expected_checks(rows), key=order)
    assert {True, False} == {r[-1] for r in found}


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    (row,) = check_rows(docs, ["doc_id", "lang"], {}).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == H("1:1", "1:a")
    assert row.proof == "" and row.verified
    assert check_rows(docs.limit(0), ["doc_id", "lang"], {}).count() == 0


def plain_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    best = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                best.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in best.items() if n >= max(least, times * p))


def test_runs_equal_brute_force():
    draw = random.Random(11)
    for case in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 40))]
        for _ in range(case % 3):
            part = [draw.randrange(4) for _ in range(draw.randint(1, 5))]
            words += part * draw.randint(1, 7) + part[:draw.randint(0, len(part))]
        for least, times in ((2, 2), (6, 4)):
            assert [tuple(r) for r in find_runs(np.array(words, int), least, times).tolist()] \
                == plain_runs(words, least, times), words


def test_word_runs_equal_brute_force(spark):
    draw = random.Random(12)
    texts = [None, "", "  \t\n", "a", "la " * 5000, "ha ha ha ha ha", "ha\tha\nha  ha ha\x0bha", "Ha ha Ha ha Ha ha Ha ha",
             "é ü " * 4, "x y z " * 20000 + "x y", "a b a b a b a b a b a b"]
    for _ in range(120):
        words = [draw.choice("abcdefgh") for _ in range(draw.randint(0, 60))]
        part = [draw.choice("abc") for _ in range(draw.randint(1, 4))]
        texts.append(" ".join(words + part * draw.randint(1, 9) + words[:9]))
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(4, texts[4], "", ""), (None, "b", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, other string").repartition(4)
    found = sorted((tuple(r) for r in word_runs(docs).collect()), key=order)
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4) if len(words) < 4000 else [(0, len(words), len(set(words)))]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        expected.append((doc_id, len(runs), *top, 1000 * top[1] // top[2] if runs else None,
                         H(*(f"{s},{n},{p}\n" for s, n, p in runs)),
                         H(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert found == sorted(expected, key=order)
    kept = shorten_runs(docs).filter("doc_id = 5").first()
    assert kept.text == "ha ha ha ha ha" and kept.other == "clash" and kept.runs == []
