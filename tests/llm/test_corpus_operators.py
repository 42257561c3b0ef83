"""Operators on texts against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platewise.llm import ngram_join
from platewise.llm.decontamination import find_leaks
from platewise.llm.language import identify, learn_languages
from platewise.llm.ngram_join import keep_one, near_duplicates
from platewise.llm.packing import pack_documents
from platewise.llm.quality import rate, train
from platewise.llm.lattice import Lattice, Pieces
from platewise.llm.scoring import score_documents
from platewise.llm.substring_dedup import remove_repeats
from platewise.llm.tables import WIDE_BYTES, wide_rows
from platewise.llm.token_codes import Codes, encode_ids, read_tokens, write_tokens
from platewise.llm.tokens import Encoder
from platewise.llm.urls import judge_urls
from platewise.llm.vector_search import nearest
from platewise.llm.words import _BASE, _BYTE_CODES, _powers

SCHEMA = "doc_id long, text string, n_words string, row string"


def vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented word lists: fresh texts, near copies of one text, shared passages and odd rows."""
    draw = random.Random(5)
    vocab = [f"w{i}" for i in range(400)]
    fresh = [[draw.choice(vocab) for _ in range(draw.randint(1, 120))] for _ in range(60)]
    base = [draw.choice(vocab) for _ in range(150)]
    copies = []
    for i in range(80):
        copy = list(base)
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(150)] = f"edit{i}x{draw.randrange(999)}"
        copies.append(copy)
    passage = [draw.choice(vocab) for _ in range(20)]
    shared = [f + passage + f[:3] for f in fresh[:12]]
    texts = [" ".join(t) for t in fresh + copies + shared]
    texts += ["", None, "  ", "one", "one two", "a b c d\n\te", "A B C D e", "x " * 3000, "é" * 5000]
    found = [(i, t, "extra", "clash") for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, texts[5], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = folded(text)
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.component_id == group.get(row.doc_id)
        assert row.doc_id is None or row.n_shingles == len(sets[row.doc_id])
    kept = [r.doc_id for r in keep_one(docs).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted(set(group.values()))


def test_a_large_group_of_near_copies_takes_few_comparisons_per_member(spark, monkeypatch):
    """Invented copies of one text, each with some of the same changes."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(900)}" for _ in range(150)]
    changes = [(draw.randrange(150), f"edit{i}") for i in range(14)]
    texts = []
    for i in range(400):
        copy = list(base)
        for place, word in draw.sample(changes, 5):
            copy[place] = word
        texts.append((i, " ".join(copy)))
    compared, similar = [], ngram_join._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_similar", counted)
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row["component_id"] for row in found} == {0}
    assert sum(compared) < 12 * len(texts)


@pytest.mark.parametrize("size", [4, 13])
def test_repeated_passages_match_all_windows(docs, rows, size):
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - size + 1):
            if i is not None:
                first[tuple(w[k:k + size])] = min(i, first.get(tuple(w[k:k + size]), i))
    want = Counter()
    for i, text, *_ in rows:
        w, gone = words(text), set()
        for k in range(len(w) - size + 1):
            if i is not None and first[tuple(w[k:k + size])] < i:
                gone |= set(range(k, k + size))
        want[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    result = remove_repeats(docs, size)
    assert result.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text)))
                   for r in result.collect()) == want


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(file):
    texts = ["", None, " ", "  a  b ", "\n\nIt's 12 o'clock", "x <|endoftext|> y", "a  b", "é́ ñ",
             "日本 語", "tab\t\tend\r\n", "  "] * 2
    encoder = Encoder(vocabulary(file))
    for start, ids, bounds in encoder.encode(pa.array(texts)):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            want = encoder.tokenizer.encode(texts[start + i] or "", add_special_tokens=False).ids
            assert ids[a:b].tolist() == want


def test_codes_give_any_range():
    ids = np.random.default_rng(1).integers(0, 70000, 3000).astype(np.uint32)
    ids[::3] %= 200
    codes = Codes(encode_ids(ids))
    for a, b in [(0, 3000), (0, 0), (511, 513), (1024, 1025), (2999, 3000), (700, 1900)]:
        assert codes.read(a, b).tolist() == ids[a:b].tolist()
    assert Codes(encode_ids(ids[:0])).read(0, 0).tolist() == []


def test_token_file_and_packing_keep_every_id(spark, docs, rows, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(docs, path, vocabulary("word_bpe_49k.json"), end_id=1)
    tokenizer = Encoder(vocabulary("word_bpe_49k.json")).tokenizer
    want = Counter()
    for i, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want[i, struct.pack(f"<{len(ids)}I", *ids)] += 1
    stored = read_tokens(spark, path).orderBy("start").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in stored) == want
    ids = [r.doc_id for r in stored if r.doc_id is not None]
    assert ids == sorted(ids)
    assert [r.start for r in stored] == np.cumsum([0] + [r.n_tokens for r in stored])[:-1].tolist()

    pieces = pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=256).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) == -(-sum(p.length for p in pieces) // 256)
    whole = {i: b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i),
                                                      key=lambda p: p.start)) for i in range(3)}
    assert all((i, ids) in want for i, ids in whole.items())


def test_scores_count_words_exactly(docs, rows):
    held_out = F.col("doc_id") % 10 == 0
    learned = [folded(t) for i, t, *_ in rows if i is not None and i % 10]
    count = Counter(w for t in learned for w in t)
    tokens, kinds = sum(count.values()) + len(learned), len(count) + 1
    base = {}
    for i, text, *_ in rows:
        each = [count[w] for w in folded(text)] + [len(learned)]
        base[i, len(each), sum(c > 0 for c in each)] = sum(
            np.log10((c + 0.1) / (tokens + 0.1 * (kinds + 1))) for c in each)
    found = score_documents(docs, held_out, vocabulary("piece_bpe_32k.model")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.base_score == pytest.approx(base[r.doc_id, r.n_tokens, r.n_known])
        assert r.train_tokens == tokens and np.isfinite(r.score) and r.score < 0


def test_classifiers_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    learn = F.col("doc_id") % 3 != 0
    rated = rate(docs, train(docs, labels, learn)).filter(~learn).join(labels, "doc_id") \
        .select((F.col("score") >= 0.3).cast("int").alias("p"), "quality").collect()
    assert np.mean([r.p == r.quality for r in rated]) > 0.95
    found = identify(docs, learn_languages(docs.filter(learn))).join(docs.filter(~learn), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/")]
    urls = {"https://Example.ORG/es/1?q": ("example.org", "/es/1", "example.org/es/", "block"),
            "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://x.com/de/#top": ("x.com", "/de/", "com/de/", "block"),
            "http://x.org": ("x.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_nearest_vectors_match_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=40).tolist()) for i in range(300)] + \
        [(300, None), (301, [None] * 40), (302, [float("nan")] * 40), (None, [1.0] * 40), (7, [0.5] * 40), (303, [1.0])]
    vectors += [(400 + i, vectors[i][1]) for i in range(20)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    good = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in vectors[:300] + vectors[304:305] + vectors[306:]]
    want = Counter()
    for i, q in good:
        if i % 50 == 0:
            best = sorted((-int(q @ v), j) for j, v in good if j != i)[:10]
            want.update((i, k + 1, j, -s) for k, (s, j) in enumerate(best))
    assert Counter(map(tuple, nearest(table, table.filter("vec_id % 50 = 0")).collect())) == want


def test_reworded_benchmark_questions(spark):
    # invented questions for this test
    item = "If Anna buys 12 apples and gives 12 apples to Tom how many apples are left after 3 days"
    changed = item.replace("Anna", "Maria").replace("12", "17").replace("Tom", "Ben")
    broken = changed.replace("17 apples to", "18 apples to")
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"some text before {item} and after"), (2, f"other\ntext {changed}"), (3, broken), (4, None),
         (5, ""), (6, "nothing of the kind is here at all"), (1, f"some text before {item} and after"), (None, item)],
        "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True}


def test_benchmark_question_with_a_word_inserted(spark):
    # an invented question for this test, with a name and a word of a date on both sides of the insertion
    item = "Nadia sold kites to 48 of her friends in April, and then she sold half as many kites in May. " \
        "How many kites did Nadia sell altogether in April and May?"
    docs = spark.createDataFrame([(1, item.replace("then", "then later")), (2, item)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (round(r.coverage, 2), r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert found == {1: (0.85, False), 2: (1.0, False)}


def test_benchmark_question_with_other_names_at_sentence_starts(spark):
    # an invented question for this test
    item = "Tom has 12 apples. Tom gives 5 to Ben. How many apples does Tom have left?"
    renamed = item.replace("Tom", "Maria").replace("12", "30").replace("5", "8")
    docs = spark.createDataFrame(
        [(1, renamed), (2, f"A question: {renamed}"), (3, renamed.replace("Maria gives", "Lena gives"))],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.coverage, r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert found == {1: (1.0, True), 2: (1.0, True)}


def test_long_passage_of_a_benchmark_item(spark):
    item = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    parts = {1: item[7:52], 2: item[20:33], 3: item[20:32], 4: item[:9] + ["other"] + item[9:18]}
    docs = spark.createDataFrame([(i, " ".join(["before", *p, "after"])) for i, p in parts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: round(r.coverage * 55) for r in find_leaks(docs, benchmark).collect()}
    assert found == {1: 41, 2: 9}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    word_ids = vocabulary("word_bpe_49k.json")
    write_tokens(none, str(tmp_path / "none"), word_ids)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "url string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (near_duplicates(none), keep_one(none), remove_repeats(none), read_tokens(spark, str(tmp_path / "none")),
                   pack_documents(none, word_ids), score_documents(none, F.lit(False), vocabulary("piece_bpe_32k.model")),
                   rate(none, train(none, labels, F.lit(True))), identify(none, {}), judge_urls(pages, []),
                   nearest(vectors, vectors), find_leaks(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert result.count() == 0


def test_lattice_sums_all_segmentations():
    pieces = Pieces(vocabulary("piece_bpe_32k.model"))
    lattice = Lattice(pieces, np.zeros_like(pieces.prior))
    # Invented words; the longer ones would once have been cut.
    for word in (b"a", b"restaurant", "ñandú".encode(), b"https://example.org/" + b"menu/today" * 9, b"x" * 300):
        codes = np.frombuffer(word, np.uint8)
        ways = np.array([1.0] + [0.0] * len(word), np.longdouble)
        for j in range(1, len(word) + 1):
            for i in range(max(0, j - pieces.longest), j):
                key = (_BYTE_CODES[codes[i:j]] * _powers(_BASE, j - i)).sum(dtype=np.uint64) + np.uint64(j - i)
                for entry in pieces.find(np.array([key]))[1]:
                    ways[j] += ways[i] * np.exp(np.longdouble(lattice.weight[entry, 2 * (i > 0) + (j < len(word))]))
        found = lattice.log_probability(codes, np.array([0]), np.array([len(word)]))[0]
        assert np.isclose(found, float(np.log(ways[-1])))
        spread = lattice.expected(codes, np.array([0]), np.array([len(word)]), np.ones(1))
        assert spread[:, :2].sum() == pytest.approx(1) and spread[:, [0, 2]].sum() == pytest.approx(1)


def test_python_workers_get_few_bytes_of_wide_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    wide = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    with wide_rows(spark):
        sent = [r.bytes for r in wide.mapInArrow(sizes, "bytes long").collect()]
    assert sum(sent) >= 300 * 100_000
    assert max(sent) <= WIDE_BYTES + 200_000
