"""Ranked search for the words of query texts, by one automaton over all documents.

The terms of all queries form an Aho-Corasick automaton whose patterns begin
and end with a guard, the edge of a word. No pattern has a guard inside, so
after any guard the automaton is in one and the same state, and a letter that
fits no pattern leads to a state that waits for the next guard. Words can
therefore be read side by side: numpy moves all words of many texts by one
letter at a time. Term counts come straight from the texts; there is no index.

Documents are read twice for each block of queries: to count the documents that
hold each term, and to score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.words import IS_ALNUM_WORD, LOWER, text_slices, texts_as_binary, word_bounds

TOP = 10
BLOCK_BYTES = 128 << 10     # query text searched for at a time; a longer query is a block of its own
CELLS = 1 << 21             # scores that a task holds at a time
WAITING, GUARDED = 0, 1     # states: until the next guard, and right after one
N_DOCS, N_TERMS = -1, -2    # stand for terms in the rows of corpus counts


def terms_in(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes of texts, first byte and end of each term, and which terms a text owns."""
    data = LOWER[data]
    start, end, _ = word_bounds(data, edges, IS_ALNUM_WORD)
    return data, start, end, np.searchsorted(start, edges)


class Automaton:
    """Guarded automaton of distinct terms, numbered in their given order."""

    def __init__(self, terms: list[bytes]):
        letters = sorted(set(b"".join(terms)))
        self.letter = np.zeros(256, np.int64)       # 0: in no term
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.width = len(letters) + 1
        links: dict[tuple[int, int], int] = {}
        closing = {}
        for number, term in enumerate(terms):
            state = GUARDED
            for letter in self.letter[list(term)].tolist():
                state = links.setdefault((state, letter), len(links) + 2)
            closing[state] = number
        self.next = np.full((len(links) + 2) * self.width, WAITING, np.int32)
        if links:
            self.next[[state * self.width + letter for state, letter in links]] = list(links.values())
        self.term = np.full(len(links) + 2, -1, np.int64)     # found when a guard follows the state
        self.term[list(closing)] = list(closing.values())

    def read(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Term number of each word, -1 where it is none."""
        found = np.full(len(start), -1, np.int64)
        word, at, state = np.arange(len(start)), start, np.full(len(start), GUARDED, np.int64)
        while len(word):
            state = self.next[state * self.width + self.letter[data[at]]].astype(np.int64)
            at = at + 1
            closed = at == end[word]
            found[word[closed]] = self.term[state[closed]]
            going = ~closed & (state != WAITING)
            word, at, state = word[going], at[going], state[going]
        return found


class Queries:
    """Distinct terms of query texts: which queries hold each, and how often."""

    def __init__(self, texts: pa.Array):
        held: dict[bytes, dict[int, int]] = {}
        for low, _, data, edges in text_slices(texts):
            data, start, end, first = terms_in(data, edges)
            owner = low + np.repeat(np.arange(len(edges) - 1), np.diff(first))
            raw = data.tobytes()
            for query, a, b in zip(owner.tolist(), start.tolist(), end.tolist()):
                queries = held.setdefault(raw[a:b], {})
                queries[query] = queries.get(query, 0) + 1
        self.automaton = Automaton(list(held))
        self.count = len(texts)
        self.first = np.cumsum([0, *map(len, held.values())])
        self.query = np.array([q for x in held.values() for q in x], np.int64)
        self.repeats = np.array([n for x in held.values() for n in x.values()], np.int64)


def postings(queries: Queries, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """For parts of a batch: row numbers, terms in each row, and as (row, term, count) which query terms."""
    size = len(queries.first)
    for low, high, data, edges in text_slices(batch["text"]):
        data, start, end, first = terms_in(data, edges)
        term = queries.automaton.read(data, start, end)
        row = np.repeat(np.arange(high - low), np.diff(first))
        both, count = np.unique((row * size + term)[term >= 0], return_counts=True)
        yield np.arange(low, high), np.diff(first), both // size, both % size, count


def corpus_counts(queries: Queries):
    """For ``mapInArrow``: one row per task and term with the number of its documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, terms = np.zeros(len(queries.first), np.int64), 0, 0
        for batch in batches:
            for _, length, _, term, _ in postings(queries, batch):
                holding += np.bincount(term, minlength=len(holding))
                docs, terms = docs + int((length > 0).sum()), terms + int(length.sum())
        seen = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append(seen, [N_DOCS, N_TERMS]), "n": np.append(holding[seen], [docs, terms])})

    return count


def best(query: np.ndarray, score: np.ndarray, no_id: np.ndarray, doc_id: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` best rows of each query, best first."""
    order = np.lexsort((doc_id, no_id, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < top]


def scorer(queries: Queries, ids: pa.Array, weight: np.ndarray, docs: int, terms: int, top: int):
    """For ``mapInArrow``: the ``top`` best documents of each query in a task."""
    def scores(length, row, term, count) -> np.ndarray:
        m = 100 - 75 + 75 * length * docs // terms
        gain = 1_000_000_000 * count // (1000 * count + 8 * m[row])
        held = queries.first[term + 1] - queries.first[term]
        entry = np.arange(held.sum()) + np.repeat(queries.first[term] - np.cumsum(held) + held, held)
        out = np.zeros(len(length) * queries.count, np.int64)
        np.add.at(out, np.repeat(row, held) * queries.count + queries.query[entry],
                  np.repeat(gain * weight[term], held) * queries.repeats[entry])
        return out.reshape(len(length), queries.count)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)]
        least = np.ones(queries.count, np.int64)        # scores below can't be among the best
        group = max(CELLS // max(queries.count, len(queries.query)), 1)
        for batch in batches:
            no_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            doc_id = batch["doc_id"].fill_null(0).to_numpy()
            for rows, length, row, term, count in postings(queries, batch):
                for low in range(0, len(rows), group):
                    a, b = np.searchsorted(row, [low, low + group])
                    now = scores(length[low:low + group], row[a:b] - low, term[a:b], count[a:b])
                    at, query = np.nonzero(now >= least)
                    new = rows[low + at]
                    found = [np.concatenate(x) for x in zip(found, (query, now[at, query], no_id[new], doc_id[new]))]
                    kept = best(*found, top)
                    found = [x[kept] for x in found]
                    full = np.flatnonzero(np.bincount(found[0], minlength=queries.count) == top)
                    least[full] = found[1][np.searchsorted(found[0], full, side="right") - 1]
        query, score, no_id, doc_id = found
        yield pa.record_batch({"item_id": ids.take(pa.array(query)), "query": query,
                               "doc_id": pa.array(doc_id, mask=no_id), "score": score})

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents that fit each query text best: ``item_id, rank, doc_id, score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. A
    term weighs more the fewer documents hold it, and counts less the longer a document is. All
    scores are integers, so they are the same in every run. Equal scores rank by ascending
    ``doc_id``, a null id last. Null texts and texts without terms find nothing and are not found.
    Repeated documents are ranked one by one; of equal items one counts, and different texts under
    one ``item_id`` get a ranking each.
    """
    kind = items.schema["item_id"].dataType
    result = T.StructType([T.StructField("item_id", kind), T.StructField("query", T.LongType()),
                           T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.expr(texts_as_binary()).alias("text"))
    asked = items.select("item_id", F.expr(texts_as_binary()).alias("text")).filter("length(text) > 0").distinct()
    blocks = max(math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes), 1)
    found = []
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        queries = Queries(part["text"].combine_chunks())
        counts = dict(docs.select("text").mapInArrow(corpus_counts(queries), "term long, n long")
                      .groupBy("term").agg(F.sum("n")).collect())
        n_docs, n_terms = counts.get(N_DOCS, 0), counts.get(N_TERMS, 0)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(term, 0) + 1)))
                           for term in range(len(queries.first) - 1)], np.int64)
        if n_terms and len(weight):
            found.append(docs.mapInArrow(scorer(queries, part["item_id"].combine_chunks(), weight, n_docs, n_terms, top),
                                         result).withColumn("block", F.lit(block)))
    if not found:
        return docs.sparkSession.createDataFrame(
            [], T.StructType([result[0], T.StructField("rank", T.IntegerType()), *result[2:]]))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
