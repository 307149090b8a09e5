"""Lexical search, quality scores and word runs on rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronolake.llm import lexical_search, quality, queries, word_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    numbers = np.random.default_rng(seed).integers(0, vocabulary, words)
    return " ".join("ÄwW"[n % 3] + str(n) + ",."[: n % 3] for n in numbers)


def terms(text):
    return Counter(TERM.findall((text or "").translate(CAPITALS)))


def expected_ranks(docs, items, top):
    counted = [(i, terms(text)) for i, text in docs]
    n = sum(bool(c) for _, c in counted)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 100 - 75 + 75 * c.total() * n // length
            score = sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, k in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top])]
    return Counter(out)


DOCS = [(i, prose(i, 5 + 7 * i)) for i in range(60)] + [
    (100, prose(3, 26)), (101, prose(3, 26)), (101, prose(3, 26)), (None, prose(3, 26)), (102, None), (103, ""),
    (104, " ,. "), (105, "one-two ONE"), (106, prose(6, 60_000)), (107, "straße STRASSE é")]
ITEMS = [(1, prose(3, 26)), (2, "One two, two"), (3, None), (4, ""), (5, "--"), (6, "absent"), (None, prose(9, 30)),
         (7, "STRAßE"), (8, prose(200, 300))]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 2, 3) for i, t in DOCS],
                                 "doc_id long, text string, score int, query int, item_id int").repartition(3)


@pytest.mark.parametrize("block_bytes", [1 << 17, 200])
def test_ranks_match_a_full_comparison(spark, docs, block_bytes):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = lexical_search.ranked_documents(docs, items, 5, block_bytes)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert Counter(map(tuple, got.collect())) == expected_ranks(DOCS, ITEMS, 5)


def test_scoring_few_rows_at_a_time_gives_the_same(monkeypatch):
    asked = lexical_search.Queries(pa.array([text for _, text in ITEMS]))
    batch = pa.record_batch({"doc_id": pa.array([i for i, _ in DOCS]), "text": pa.array([t for _, t in DOCS])})
    search = lexical_search.scorer(asked, pa.array([i for i, _ in ITEMS]), np.arange(1, len(asked.first)), 60, 9000, 3)
    whole = next(search(iter([batch])))
    monkeypatch.setattr(lexical_search, "CELLS", 1)
    assert next(search(iter([batch]))) == whole and whole.num_rows == 3 * 3 + 1 + 1


def test_equal_items_count_once_and_texts_of_one_id_rank_apart(spark, docs):
    items = spark.createDataFrame([("a", "one two"), ("a", "one two"), ("a", "é")], "item_id string, text string")
    got = Counter((r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.ranked_documents(docs, items).collect())
    assert got == {("a", 1, 105): 1, ("a", 1, 107): 1}


def test_nothing_to_search(docs):
    items = docs.select("item_id", "text")
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs.filter("doc_id in (102, 103, 104)"), items).count() == 0


def test_quality_on_held_out_texts(spark):
    """Poor texts are made up of marks, or of one phrase again and again."""
    good = [(2 * i, prose(i, 80) + "\n" + prose(i + 1, 50)) for i in range(400)]
    poor = [(2 * i + 1, " ".join(w + "$$" for w in prose(i, 60).split()) if i % 2 else prose(i, 6) * 12) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in good + poor] + [(None, "x", 0.5), (9000, None, 0.5), (9001, "", 0.5)],
                                 "doc_id long, text string, quality double")
    labels = spark.createDataFrame([(i, 1 - i % 2, "x") for i in range(800)] + [(1, 0, "y"), (None, 1, ""), (3, None, "")],
                                   "doc_id long, quality int, text string")
    score = quality.fit(docs, labels, F.col("doc_id") % 5 != 0)
    rows = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert len(rows) == 803 and all(0 <= s <= 1 for s in rows.values())
    assert rows[9000] == rows[9001]
    held_out = [(rows[i] > 0.5) == (i % 2 == 0) for i in range(0, 800, 5)]
    assert np.mean(held_out) > 0.97


def test_quality_without_labels_or_texts(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    score = lambda d, l: [r[0] for r in docs.select(quality.fit(d, l)("text")).collect()]
    assert set(score(docs, labels.limit(0))) == {0.5}
    assert set(score(docs.limit(0), labels)) == {0.5}
    assert all(s > 0.5 for s in score(docs, labels))    # one label only


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repeating(seed: int) -> list[str]:
    """Words with repeated parts, repeats inside repeats and unrelated words between them."""
    rng, words = np.random.default_rng(seed), []
    for _ in range(rng.integers(1, 6)):
        base = rng.integers(0, rng.choice([1, 2, 3, 500]) + 1, rng.integers(1, 90))
        words += np.resize(np.append(np.zeros(rng.integers(0, 40), int), base), rng.integers(1, 400)).tolist()
    return ["aAbBcC"[w % 6] + str(w // 6) for w in words]


def test_runs_match_a_full_comparison(spark):
    texts = [repeating(seed) for seed in range(150)]
    rows = [(i, " \n"[i % 2].join(words), 0) for i, words in enumerate(texts)]
    odd = [(1000, None, 0), (1001, "", 0), (1002, " \t ", 0), (1003, "x " * 23, 0), (1004, "x " * 24, 0),
           (1004, "x " * 24, 0), (1005, " ".join(map(str, range(50_000))), 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", word_runs.word_runs().alias("found")).collect()}
    for i, words in enumerate(texts):
        runs = expected_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs and found[i]["n_words"] == len(words)
        dropped = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert bytes(found[i]["collapsed"]).decode() == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [len(found[i]["runs"]) for i, *_ in odd] == [0, 0, 0, 0, 1, 1, 0]
    assert bytes(found[1004]["collapsed"]) == b"x" and bytes(found[1000]["collapsed"]) == b""
    assert docs.limit(0).select(word_runs.word_runs()).count() == 0


def test_transform_multiplies_exactly():
    """Also at the largest remainders, where sums come closest to 64 bits."""
    rows = np.random.default_rng(1).integers(0, word_runs.PRIME, (4, 64)).astype(np.uint64)
    rows[0], rows[1, ::2] = word_runs.PRIME - 1, 0
    product = word_runs.restore(word_runs.transform(rows[:2]) * word_runs.transform(rows[2:]) % np.uint64(word_runs.PRIME))
    for a, b, got in zip(rows[:2].tolist(), rows[2:].tolist(), product.tolist()):
        assert got == [sum(a[i] * b[(k - i) % 64] for i in range(64)) % word_runs.PRIME for k in range(64)]


def test_run_report_names_the_run_that_repeats_most(spark):
    text = " ".join(["a b c d"] * 8 + ["x"] + ["e f"] * 16 + ["y"] + ["g h"] * 16)
    docs = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 33, 32, 2, 16_000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] != rows[2]["runs_sha256"] == rows[3]["runs_sha256"] == rows[3]["collapsed_sha256"]


def test_queries_over_a_data_folder(spark, odd):
    ranks = queries.ranked_documents(spark, odd)
    assert ranks.columns == ["item_id", "rank", "doc_id", "score"]
    assert ranks.groupBy("item_id").agg(F.max("rank").alias("n")).filter("n != 10").isEmpty()
    scores = queries.quality_scores(spark, odd)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    truth = scores.filter("held_out").join(queries.read(spark, odd, "labels"), "doc_id").filter("quality is not null")
    assert truth.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
