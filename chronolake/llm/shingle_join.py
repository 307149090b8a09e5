"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join runs in three steps, none of which lists pairs:

1. A document with more than ``1 - t`` of its n-grams found nowhere else has
   no partner at similarity ``t``. One count over n-grams settles most of a
   corpus.
2. The rest are cut into blocks that keep partners together. Each n-gram names
   a leader, the smallest set that has it. A set may ignore its rarest leaders
   while they stand for less than ``t / (1 + t)`` of its n-grams: two partners
   share more n-grams than both ignore together, so they keep a common leader.
3. In each block the sets, rarest n-grams first, form a prefix tree. A query
   set walks it once; sets with a common beginning share the overlap counted
   there, and a branch ends when what is left cannot reach the threshold.

Sets are held as 64-bit fingerprints of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronolake.llm.components import components
from chronolake.llm.storage import stored, unused
from chronolake.llm.words import (IS_SPACED_WORD, U64, mix, shingles, split_words, text_slices,
                                  texts_as_binary)

NGRAM_WORDS = 5
PERCENT = 75
COUNTED_EIGHTHS = 3             # n-grams looked up in other texts; a quarter at least must be to settle a text
BLOCK_NGRAMS = 2_000_000        # n-grams of a block that one task compares
BATCH_NGRAMS = 500_000          # n-grams after which a task hands its rows on
CENTRE_QUERIES = 8              # queries among which a block's centre is chosen
BROADCAST_ROWS = 1_000_000      # candidate keys sent to all tasks; more are joined by a shuffle


def ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram fingerprints) of each text."""
    for low, _, data, edges in text_slices(texts):
        words = split_words(data, edges, IS_SPACED_WORD)
        first = words.first.tolist()
        for row, (a, b) in enumerate(zip(first, first[1:]), low):
            yield row, np.unique(shingles(words.code[a:b], size))


def set_id(ngrams: np.ndarray) -> int:
    """Fingerprint of a whole set; equal sets have equal ids."""
    with np.errstate(over="ignore"):
        return int(mix(np.array([mix(ngrams ^ U64(0x5555)).sum() + U64(len(ngrams))], U64)).view(np.int64)[0])


def _sizes(size: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for _, s in ngram_sets(batch["text"], size)]
            counts, ids = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(ids, pa.int64())],
                ["doc_id", "text_key", "n_shingles", "set_id"])
    return sizes


def _counted_ngrams(size: int):
    """(n-gram, set) rows for the n-grams in the lowest COUNTED_EIGHTHS of the hash range.

    A rule over the hashes keeps the same n-grams in every document, so those
    found once there are found once anywhere.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, ids, held = [], [], 0
            for _, ngrams in ngram_sets(batch["text"], size):
                low = ngrams[:np.searchsorted(ngrams, U64(COUNTED_EIGHTHS << 61))].view(np.int64)
                grams.append(low)
                ids.append(np.full(len(low), set_id(ngrams)))
                held += len(low)
                if held > BATCH_NGRAMS:
                    yield pa.RecordBatch.from_arrays([np.concatenate(grams), np.concatenate(ids)],
                                                     ["ngram", "set_id"])
                    grams, ids, held = [], [], 0
            if held:
                yield pa.RecordBatch.from_arrays([np.concatenate(grams), np.concatenate(ids)],
                                                 ["ngram", "set_id"])
    return rows


def _whole_sets(size: int):
    def table(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "set_id": pa.array([r[0] for r in rows], pa.int64()),
            "ngrams": pa.array([r[1] for r in rows], pa.list_(pa.int64()))})

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for _, ngrams in ngram_sets(batch["text"], size):
                rows.append((set_id(ngrams), ngrams.view(np.int64)))
                held += len(ngrams)
                if held > BATCH_NGRAMS:
                    yield table(rows)
                    rows, held = [], 0
            if rows:
                yield table(rows)
    return sets


class PrefixTree:
    """Sets as sorted paths, rarest member first; neighbours share their beginnings."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.uint32)
        rank[np.argsort(count, kind="stable")] = np.arange(len(values), dtype=np.uint32)
        alone = int((count == 1).sum())     # members of one set only rank below this
        ranked = np.split(rank[place.reshape(-1)], np.cumsum(self.sizes)[:-1])
        paths = [np.sort(r[r >= alone]) for r in ranked]
        self.order = np.array(sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()))
        self.paths = [paths[i] for i in self.order]
        self.sizes = self.sizes[self.order]
        self.lengths = np.array([len(p) for p in self.paths])
        self.shared = np.zeros(len(paths), np.int64)   # beginning shared with the path before
        for i in range(1, len(paths)):
            a, b = self.paths[i - 1], self.paths[i]
            short = min(len(a), len(b))
            differ = a[:short] != b[:short]
            self.shared[i] = differ.argmax() if differ.any() else short
        self.member = np.zeros(len(values), bool)
        self.overlap = np.zeros(self.lengths.max() + 1, np.int64)

    def partners(self, query: int, among: np.ndarray) -> list[int]:
        """Places in ``among`` (ascending) whose set reaches the threshold with ``query``."""
        t, size, found = self.percent, int(self.sizes[query]), []
        # Members that no other set has cannot overlap: at the root, these many are left.
        most = np.minimum(self.lengths[query], self.lengths[among])
        among = among[most * (100 + t) >= t * (size + self.sizes[among])]
        if not len(among):
            return found
        common = np.zeros(len(among), np.int64)     # beginning shared with the candidate before
        if len(among) > 1:
            common[1:] = np.minimum.reduceat(self.shared[:among[-1] + 1], among[:-1] + 1)
        self.member[self.paths[query]] = True
        spare = (100 - t) * size // t       # members a partner may have that the query lacks
        known, dead = 0, None
        for place, depth in zip(among.tolist(), common.tolist()):
            known = min(known, depth)
            if dead is not None and depth >= dead:
                continue                    # still below the branch that ended
            dead = None
            path = self.paths[place]
            overlap = self.overlap[:len(path) + 1]
            overlap[known + 1:] = overlap[known] + np.cumsum(self.member[path[known:]])
            known = len(path)
            both = int(overlap[-1])
            if 100 * both >= t * (size + int(self.sizes[place]) - both):
                found.append(place)
            elif len(path) - both > spare:
                dead = int(np.argmax(np.arange(len(path) + 1) - overlap > spare))
        self.member[self.paths[query]] = False
        return found


def group_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """A group number per set: sets joined by chains of similar sets share one.

    Every pair of sets in different groups has been ruled out: once a set with
    many partners is known, the sets of its group need no query of their own;
    all others are compared with every set outside their group.
    """
    tree = PrefixTree(sets, percent)
    group = np.arange(len(sets))
    centre, most = -1, 0
    # Sets with the fewest members of their own are the likeliest centres.
    for turn, query in enumerate(np.argsort(tree.lengths / np.maximum(tree.sizes, 1))[::-1].tolist()):
        if turn >= CENTRE_QUERIES and centre >= 0 and group[query] == group[centre]:
            continue
        found = tree.partners(query, np.flatnonzero(group != group[query]))
        if found:
            group[np.isin(group, group[found])] = group[query]
            if turn < CENTRE_QUERIES and len(found) > most:
                centre, most = query, len(found)
    out = np.empty(len(sets), np.int64)
    out[tree.order] = group
    return out


def _joined(percent: int):
    def joined(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        group = group_sets([np.asarray(s) for s in table["ngrams"].to_numpy()], percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        return pa.table({"set_id": ids, "root": least[group]})
    return joined


def _candidates(docs: DataFrame, sized: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_id``, ``ngrams`` of the sets that may have a partner other than their equals."""
    single = (docs.select("text").mapInArrow(_counted_ngrams(size), "ngram long, set_id long")
              .groupBy("ngram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
              .filter("set_id = other").groupBy("set_id").agg(F.count("*").alias("single")))
    left = (sized.filter("n_shingles > 0")
            .groupBy("set_id").agg(F.min("n_shingles").alias("n"), F.min("doc_id").alias("doc_id"))
            .join(single, "set_id", "left")
            .filter(100 * F.coalesce("single", F.lit(0)) <= (100 - percent) * F.col("n")))
    left = stored(left.select("doc_id", F.col("set_id").alias("wanted")), "candidates")
    keys = left.select("doc_id").distinct()
    keys = F.broadcast(keys) if left.count() <= BROADCAST_ROWS else keys
    texts = docs.select("doc_id", "text").join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]), "left_semi")
    sets = texts.mapInArrow(_whole_sets(size), "set_id long, ngrams array<long>")
    # Repeated document ids may bring sets that are not wanted, or one set twice.
    return stored(sets.join(left.select(F.col("wanted").alias("set_id")), "set_id", "left_semi")
                  .dropDuplicates(["set_id"]), "candidate_sets")


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, ``component``: sets that must be compared share a component."""
    grams = sets.select("set_id", F.size("ngrams").alias("n"), F.explode("ngrams").alias("ngram"))
    leaders = (grams.groupBy("ngram").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
               .filter("leader < last").select("ngram", "leader"))
    led = grams.join(leaders, "ngram").groupBy("set_id", "leader").agg(
        F.count("*").alias("led"), F.first("n").alias("n"))
    rarest = Window.partitionBy("set_id").orderBy("led", "leader")
    kept = led.withColumn("ignored", F.sum("led").over(rarest)).filter(
        (100 + percent) * F.col("ignored") >= percent * F.col("n"))
    return components(kept, "set_id", "leader")


def similar_documents(docs: DataFrame, ngram_words: int = NGRAM_WORDS, percent: int = PERCENT,
                      block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``.

    ``root`` names the group itself and ``text_key`` is the text's xxhash64.

    Words are runs of characters other than ASCII blanks, with A-Z lower-cased.
    A text's set holds its distinct runs of ``ngram_words`` words, or all its
    words as one run if it has fewer. Two texts are linked when their sets'
    Jaccard similarity is at least ``percent`` hundredths, and ``component_id``
    is the smallest ``doc_id`` reachable by links. Null and wordless texts have
    an empty set (``n_shingles`` 0) and keep their own id. Rows with one
    ``doc_id`` are separate documents; a null id never becomes a component id
    unless all of the group are null. Other columns are ignored.

    A block of more than ``block_ngrams`` n-grams is compared in parts, each
    pair of parts in a task of its own, and the parts' groups are joined.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                       F.expr(texts_as_binary()).alias("text"))
    sized = stored(docs.mapInArrow(_sizes(ngram_words), "doc_id long, text_key long, n_shingles long, set_id long"),
                   "ngram_sets")
    sets = _candidates(docs, sized, ngram_words, percent)
    placed = sets.join(_blocks(sets, percent).withColumnRenamed("node", "set_id"), "set_id")
    parts = placed.groupBy("component").agg(
        F.ceil(F.sum(F.size("ngrams")) * 2 / F.lit(block_ngrams)).alias("parts"))
    parts = stored(parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts"))),
                   "blocks")
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda p: F.struct(F.least(p, own).alias("a"), F.greatest(p, own).alias("b")))
    groups = (placed.join(parts, "component").withColumn("pair", F.explode(pairs))
              .groupBy("component", "pair").applyInArrow(_joined(percent), "set_id long, root long"))
    if parts.filter("parts > 1").isEmpty():
        roots = stored(groups, "groups")
    else:
        roots = components(groups, "set_id", "root").toDF("set_id", "root")
    full = sized.join(roots, "set_id", "left").withColumn(
        "root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")))
    least = full.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return full.join(least, "root", "left").select(
        "doc_id", "text_key", "n_shingles", "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, ngram_words: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of similar texts, columns unchanged.

    The row with the smallest ``doc_id`` stays; among rows with that id, one.
    Null and wordless texts all stay.
    """
    text, doc_id, key, n = unused(docs, "_text", "_id", "_key", "_n")
    docs = docs.withColumn(text, F.xxhash64("text"))
    groups = similar_documents(docs, ngram_words, percent).filter("n_shingles > 0")
    rows = groups.groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("n"))
    kept = stored(rows.groupBy("root").agg(F.min(F.struct("doc_id", "text_key", "n")).alias("row"))
                  .select(F.col("row.doc_id").alias(doc_id), F.col("row.text_key").alias(key),
                          F.col("row.n").alias(n)), "kept")
    keys = F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
    found = docs.join(keys, docs["doc_id"].eqNullSafe(F.col(doc_id)) & (docs[text] == F.col(key)), "left")
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    chosen = found.filter(F.col(n).isNotNull() | wordless)
    if not kept.filter(F.col(n) > 1).isEmpty():
        # Only rows that the table repeats need sorting out.
        many = F.coalesce(F.col(n), F.lit(1)) > 1
        chosen = chosen.filter(~many).unionByName(chosen.filter(many).dropDuplicates([doc_id, key]))
    return chosen.drop(text, doc_id, key, n)
