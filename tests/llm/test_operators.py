"""Corpus operators on small rows made up for these tests, odd ones included."""

import collections
import os
import pickle
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronolake.llm import (decontamination, embedding_links, licenses, mixing, repeated_passages,
                            sharding, shingle_join, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, shard int, found string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 50_000, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, blank and long texts, clashing columns."""
    base = prose(1, 200)
    near = base.replace(base.split()[100], "changed")
    texts = [(1, base), (2, near), (3, base), (4, prose(2, 300)), (4, prose(2, 300)), (4, prose(3, 80)),
             (5, None), (6, ""), (7, " \n "), (None, prose(4, 60)), (8, "one two"), (9, "One  TWO"),
             (10, prose(5, 120) + " " + base), (11, prose(6, 30_000))]
    return spark.createDataFrame([(i, t, "en", 9, "x") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_domain_shares_take_texts_in_slices():
    texts = pa.array([prose(i, 400) for i in range(4_000)]).cast(pa.binary())
    domains = mixing.Domains(texts[:200], ["a", "b"] * 100)
    tracemalloc.start()
    shares = domains.shares(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
    assert np.allclose(shares[-5:], domains.shares(texts[-5:])) and shares.shape == (4_000, 2)
    assert domains.shares(texts[:0]).shape == (0, 2)


def test_pack_round_trip():
    rng = np.random.default_rng(0)
    for width in (0, 1, 7, 16, 31):
        values = rng.integers(0, 1 << width, (5, token_files.BLOCK), endpoint=False).astype(np.uint32)
        assert (token_files.unpack(token_files.pack(values, width), width) == values).all()


def test_blocks_round_trip_with_outliers():
    ids = np.random.default_rng(1).integers(0, 300, 4 * token_files.BLOCK).astype(np.uint32)
    ids[::97] = 4_000_000_000
    data, index = token_files.encode_blocks(ids, 0.95)
    assert index["exceptions"].sum() > 0
    assert (token_files.decode_blocks(data, index) == ids).all()


def test_token_files(docs, empty):
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    got = token_files.read_documents(token_files.write_tokens(docs, vocabulary, 2)).orderBy("start").collect()
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start = 0
    for row, want in zip(got, rows, strict=True):
        ids = tokenizer.encode(want["text"] or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(row) == (want["doc_id"], start, len(ids), crc)
        start += len(ids)
    assert token_files.read_documents(token_files.write_tokens(empty, vocabulary, 2)).count() == 0


def test_similar_documents(docs, empty):
    rows = shingle_join.similar_documents(docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] != 4}
    assert len(rows) == docs.count()
    assert [group[i] for i in (1, 2, 3)] == [1, 1, 1]
    assert (group[5], group[6], group[7]) == (5, 6, 7)
    assert (group[8], group[9]) == (8, 8)
    assert (group[10], group[11], group[None]) == (10, 11, None)
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r[0]) for r in kept.select("doc_id").collect()) == sorted(
        map(str, [1, 4, 4, 5, 6, 7, None, 8, 10, 11]))
    assert shingle_join.similar_documents(empty).count() == 0


def test_groups_match_brute_force():
    rng = np.random.default_rng(3)
    sets = []
    for family in range(4):
        base = rng.choice(1 << 30, 60, replace=False)
        for _ in range(15):
            changed = base.copy()
            places = rng.choice(60, rng.integers(0, 16), replace=False)
            changed[places] = rng.integers(1 << 30, 1 << 31, len(places))
            sets.append(np.unique(changed))
    want = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(np.intersect1d(a, b))
            if 100 * both >= 75 * (len(a) + len(b) - both):
                want[want == want[i]] = want[j]
    got = shingle_join.group_sets(sets)
    assert ((got[:, None] == got) == (want[:, None] == want)).all()


def test_large_blocks_are_compared_in_parts(docs):
    whole = shingle_join.similar_documents(docs).select("doc_id", "component_id").collect()
    parts = shingle_join.similar_documents(docs, block_ngrams=100).select("doc_id", "component_id").collect()
    assert sorted(whole, key=str) == sorted(parts, key=str)


def test_benchmark_passages(spark, docs, empty):
    base = prose(1, 200).split()
    items = spark.createDataFrame([(7, " ".join(base[20:40])), (8, "ONE two"), (8, "ONE two"), (9, None), (None, "")],
                                  "item_id long, text string")
    for block_bytes in (1 << 20, 60):       # a benchmark in one pass, and in several
        found = decontamination.find_passages(docs, items, block_bytes=block_bytes)
        rows = {r["doc_id"]: r["found"] for r in found.collect()}
        assert rows[1]["items"] == ["7"] and [tuple(s) for s in rows[1]["spans"]] == [(20, 39)]
        assert [tuple(s) for s in rows[10]["spans"]] == [(140, 159)]
        assert rows[9]["items"] == ["8"] and rows[5]["n_words"] == 0 and rows[11]["items"] == []
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.filter("doc_id in (1, 3, 8, 9, 10)").isEmpty()
    assert decontamination.find_passages(empty, items).count() == 0
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_shards(docs, empty):
    placed = sharding.shard_documents(docs, 3)
    rows = placed.collect()
    assert len(rows) == docs.count() and sorted(placed.columns) == sorted(docs.columns)
    assert len({r["shard"] for r in rows if r["doc_id"] in (1, 3)}) == 1
    slots = sharding.slots(placed, ["doc_id"]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r["s"] == list(range(len(r["s"]))) for r in slots.collect())
    assert sharding.shard_documents(empty).count() == 0


def test_packing_opens_few_bins():
    runs, opened = sharding.pack_groups([(7, 3), (5, 3), (3, 6)], 10)
    assert opened == 6 and runs[0] == (0, 0)
    sizes = [(s, 40) for s in range(900, 10, -7)]
    capacity = sharding.smallest_capacity(sizes, 24)
    assert capacity <= 1.001 * sum(s * c for s, c in sizes) / 24 + 1


def test_toxicity(spark, empty):
    """Toxic texts hold one of two made-up insults."""
    rows = [(i, prose(i, 60) + (" zorgface grubnik" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, "x"), (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    left = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    # 120 texts are toxic, 60 of them without a label.
    assert len({i for i in left if i is not None and i < 600 and i % 5 == 0}) <= 6
    assert len(left) > 470 and {None, 1000} <= left
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.drop_toxic(empty, labels).count() == 0


def test_toxic_texts_may_be_commoner_than_their_labels(spark):
    """A tenth of the labelled texts is toxic, but a fifth of all: most of them must still be found."""
    toxic = lambda i: i % 10 == 0 or (i >= 2000 and i % 10 in (3, 6))
    words = lambda i: " ".join(f"w{n}" for n in np.random.default_rng(i).integers(0, 300, 60))
    docs = spark.createDataFrame([(i, words(i) + (" zorgface grubnik snurdle" if toxic(i) else "")) for i in range(4000)],
                                 "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(2000)], "doc_id long, toxic int")
    left = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).select("doc_id").collect()}
    held_out = [i for i in range(2000, 4000) if toxic(i)]
    assert len(left & set(held_out)) < 0.05 * len(held_out)
    assert len(left) > 0.98 * sum(not toxic(i) for i in range(4000))


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_a_rare_domain_grows_twentyfold(spark, least):
    """Two domains with words of their own; the rare one holds one text in two hundred."""
    rows = [(i, " ".join(f"{'ab'[i % 200 == 0]}{n}" for n in np.random.default_rng(i).integers(0, 50, 40))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = docs.select("doc_id", F.substring("text", 1, 1).alias("domain"))
    rated = mixing.rated_documents(docs, labels, lambda now: now * np.array([1, 20]), least).select("mix.*")
    got = {r["domain"]: r for r in rated.groupBy("domain").agg(F.sum("tokens").alias("now"), F.max(F.abs("gap")).alias("gap"),
                                                                F.sum(F.col("tokens") * F.col("rate")).alias("mixed")).collect()}
    assert got["b"]["mixed"] / got["b"]["now"] == pytest.approx(20, rel=0.02) and got["b"]["gap"] <= mixing.TOLERANCE
    assert got["a"]["mixed"] / got["a"]["now"] == pytest.approx(1, rel=0.01)


def test_targets_out_of_reach_leave_a_gap(spark):
    """No rate below 1 is allowed, so a domain can't be halved."""
    table = spark.createDataFrame([(10, [1.0, 0.0]), (10, [0.0, 1.0])], "tokens long, shares array<double>")
    _, gaps = mixing.fit_rates(table, 2, lambda now: now * np.array([0.5, 3]), 1.0)
    assert gaps[0] == pytest.approx(1) and abs(gaps[1]) < 0.01


def test_stages_keep_columns_with_the_names_they_use(spark):
    names = ["_id", "_key", "_n", "_text", "_score", "_found", "_mix", "_copies", "_copy", "group_key", "position"]
    docs = spark.createDataFrame([(i, prose(i, 20), *range(i, i + len(names))) for i in range(20)],
                                 "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit("x").alias("domain"))
    items = docs.filter("doc_id = 3").select(F.col("doc_id").alias("item_id"), "text")
    want = {r["doc_id"]: r for r in docs.collect()}
    for kept in (shingle_join.keep_one_of_each(docs), decontamination.drop_contaminated(docs, items), mixing.mix_documents(docs, labels),
                 toxicity.drop_toxic(docs, labels), sharding.shard_documents(docs).drop("shard").select(docs.columns)):
        assert kept.columns == docs.columns
        assert all(r == want[r["doc_id"]] for r in kept.collect())


def test_mixing_meets_targets(spark, empty):
    """Two made-up domains with words of their own, one nine times the other."""
    rows = [(i, " ".join(f"{'ab'[i % 10 == 0]}{n}" for n in np.random.default_rng(i).integers(0, 50, 40)))
            for i in range(500)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = docs.filter("doc_id < 200").select("doc_id", F.substring("text", 1, 1).alias("domain"))
    rated = mixing.rated_documents(docs, labels, lambda now: now.sum() * np.array([0.6, 0.4])).select("mix.*").groupBy("domain").agg(
        F.sum(F.col("tokens") * F.col("rate")).alias("tokens")).collect()
    got = {r["domain"]: r["tokens"] for r in rated}
    assert abs(got["a"] / (got["a"] + got["b"]) - 0.6) < 0.03
    mixed = mixing.mix_documents(docs, labels)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 501
    assert mixing.mix_documents(docs, labels.limit(0)).count() == 501
    assert mixing.mix_documents(empty, labels).count() == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    unit = rng.standard_normal((400, 16))
    unit[200:300] = unit[:100] + 0.15 * rng.standard_normal((100, 16))
    unit[300:350] = unit[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(unit)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_links.linked_vectors(vectors, leaf_rows=50, part_rows=30).collect()}
    scaled = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    want = (scaled @ scaled.T >= 0.9).sum(axis=1) - 1
    links = np.array([got[i]["n_links"] for i in range(400)])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum()
    assert got[349]["component_id"] == 0 and got[0]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert embedding_links.linked_vectors(vectors.limit(0)).count() == 0


def test_repeated_passages(docs, empty):
    rows = {r["doc_id"]: r["spans"] for r in repeated_passages.repeated_passages(docs).collect()}
    assert [tuple(s) for s in rows[3]] == [(0, 199)]
    assert [tuple(s) for s in rows[10]] == [(120, 319)]
    assert rows[11] == rows[5] == rows[8] == []
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_passages_match_a_brute_force_search(spark):
    """Passages set between different words, where the nearest suffix is not always the best match."""
    passage, other, rng = prose(40, 70).split(), prose(41, 60).split(), np.random.default_rng(5)
    texts = []
    for i in range(60):
        low, high = rng.integers(0, 15), 70 - rng.integers(0, 15)
        texts.append(prose(100 + i, 30).split() + passage[low:high] + prose(200 + i, 20).split()
                     + other[:int(rng.integers(40, 61))] * int(rng.integers(1, 3)))
    runs = [[tuple(t[k:k + 50]) for k in range(len(t) - 49)] for t in texts]
    owners = {}
    for i, found in enumerate(runs):
        for run in found:
            owners.setdefault(run, set()).add(i)
    expected = {i: {k + j for k, run in enumerate(found) if len(owners[run]) > 1 for j in range(50)}
                for i, found in enumerate(runs)}
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: {k for s in r["spans"] for k in range(s["first"], s["last"] + 1)}
             for r in repeated_passages.repeated_passages(rows).collect()}
    assert found == expected


def test_passage_between_common_phrases(spark):
    """Letters with one core between common phrases; two of them share both phrases."""
    core, rng = prose(50, 44).split(), np.random.default_rng(6)
    before, after = ([prose(seed + i, 5) for i in range(60)] for seed in (300, 400))
    texts = [" ".join([prose(1000 + i, 20), before[a], *core, after[b], prose(5000 + i, 20)])
             for i, (a, b) in enumerate(rng.integers(0, 60, (2000, 2)))]
    owners = {}
    runs = [{tuple(t[k:k + 50]) for k in range(len(t) - 49)} for t in map(str.split, texts)]
    for found in runs:
        for run in found:
            owners[run] = owners.get(run, 0) + 1
    expected = {i for i, found in enumerate(runs) if any(owners[run] > 1 for run in found)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_passages.repeated_passages(rows).collect() if r["spans"]} == expected


def test_licences(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), ("c/x.py", "code"), (None, "code"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/d/x.py", "")], "path string, text string")
    got = {r["path"]: r["licence"] for r in licenses.scan_licences(files).collect()}
    assert got == {"a/LICENSE": "MIT", "a/b/x.py": "MIT", "a/b/y.py": "MIT", "a/b/z.py": "Apache-2.0", "c/x.py": None,
                   None: None, "a/b/c/COPYING": "GPL-3.0", "a/b/c/d/x.py": "GPL-3.0"}
    assert licenses.scan_licences(files.limit(0)).count() == 0


def test_standard_licence_headers(spark):
    gpl = ("/*\n * Copyright (C) 2020 A. Writer\n *\n * This program is free software{} you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation{} either "
           "version {} of the License, or\n * (at your option) any later version.\n */\nint main() {{}}")
    bsd = ("Copyright (c) 2020, A. Writer\n\nRedistribution and use in source and binary forms, with or without\nmodification, "
           "are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain "
           "the above copyright notice.\n")
    files = spark.createDataFrame([
        ("1.c", gpl.format(":", ",", 3), "GPL-3.0"), ("2.c", gpl.format(";", ";", 2), "GPL-2.0"),
        ("3.js", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL "
                 "was not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.\n", "MPL-2.0"),
        ("4.h", "/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", "GPL-2.0"),
        ("5.py", "# SPDX-License-Identifier: LGPL-2.1-or-later\n", "LGPL-2.1"), ("6.py", "# SPDX-License-Identifier: ISC\n", None),
        ("old/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n"
                        " Copyright (C) 1989, 1991 Free Software Foundation, Inc.\n", "GPL-2.0"),
        ("old/a/b.c", "int y;", "GPL-2.0"), ("old/a/b.c", "int y;", "GPL-2.0"), ("two/LICENSE", bsd, "BSD-2-Clause"),
        ("three/LICENSE", bsd + "\n3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to "
         "endorse or promote products derived from\n   this software without specific prior written permission.\n", "BSD-3-Clause"),
        ("long.txt", "the words of a long text " * 50_000, None)], "path string, text string, licence string")
    got = [(r["path"], r["licence"]) for r in licenses.scan_licences(files).collect()]
    assert sorted(got, key=str) == sorted(((r["path"], r["licence"]) for r in files.collect()), key=str)


def test_texts_encode_as_the_tokenizer_does():
    from tokenizers import Tokenizer
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces = Tokenizer.from_file(vocabulary), token_files._pieces(vocabulary)
    parts = ["ab", "Ça", "x1", "'s", "\n", "\n", " ", " ", "  ", ".", ",", "$$", "\t", "日本", "<|endoftext|>", "!?", "\r\n", "_"]
    rng = np.random.default_rng(3)
    for size in rng.integers(0, 12, 3000):
        text = "".join(rng.choice(parts, size))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert token_files.encode_text(text, pieces) == np.array(ids, "<u4").tobytes(), text


def test_larger_tables_get_more_trees():
    assert [embedding_links.tree_count(n, 400) for n in (1, 10_000, 1_000_000, 3_000_000)] == [6, 6, 14, 16]
