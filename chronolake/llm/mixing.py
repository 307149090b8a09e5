"""Document rates that bring a corpus to target token totals by domain.

A classifier learned from a labelled table gives each document a share in every
domain. Projected gradient steps then fit one non-negative rate per document, so that
the expected tokens of each domain match the targets. Each step moves every rate
against the gradient of the squared gaps, which depends only on the document's
own shares; so a step is one sum over the corpus and no rates are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored, unused
from chronolake.llm.toxicity import BITS, features
from chronolake.llm.words import IS_SPACED_WORD, split_words, text_slices, texts_as_binary

LABELLED_ROWS = 3_000       # most labelled texts that the classifier learns from
TOLERANCE = 0.002           # share of a domain's target by which it may miss it
SHORTEST = 0.02             # part of a step below which there is no use in trying
PROGRESS = 0.05             # least part of the squared gaps that a step has to remove
SOFTNESS = 0.8              # power of the text's length by which evidence is discounted


class Domains:
    """A naive Bayes classifier over the words and word beginnings of texts."""

    def __init__(self, texts: pa.Array, labels: list[str]):
        self.names = sorted(set(labels))
        found, counts = features(texts)
        owner = np.repeat(np.searchsorted(self.names, labels), counts)
        seen = np.bincount(owner * (1 << BITS) + found, minlength=len(self.names) << BITS)
        seen = seen.reshape(len(self.names), -1) + 0.1
        logp = np.log(seen / seen.sum(axis=1, keepdims=True))
        # Relative to the mean domain. Unseen features say nothing: they share a last column of zeros.
        known = np.unique(found)
        self.column = np.full(1 << BITS, len(known), np.int32)
        self.column[known] = np.arange(len(known), dtype=np.int32)
        self.weights = np.zeros((len(self.names), len(known) + 1), np.float32)
        self.weights[:, :-1] = (logp - logp.mean(axis=0))[:, known]
        self.prior = np.log(np.bincount(np.searchsorted(self.names, labels)) / len(labels))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Posterior share of every domain in each text. Memory is bounded by a slice of the texts, not by all."""
        return np.concatenate([np.zeros((0, len(self.names))), *(
            self._shares(texts.slice(low, high - low)) for low, high, _, _ in text_slices(texts))])

    def _shares(self, texts: pa.Array) -> np.ndarray:
        found, counts = features(texts)
        found = self.column[found]
        ends = np.cumsum(counts)
        score = np.empty((len(counts), len(self.names)))
        for i, weights in enumerate(self.weights):
            total = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
            score[:, i] = (total[ends] - total[ends - counts]) / np.maximum(counts, 1) ** SOFTNESS
        score += self.prior
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def count_tokens(texts: pa.Array) -> np.ndarray:
    """Words of each text."""
    counts = [np.diff(split_words(data, edges, IS_SPACED_WORD).first) for _, _, data, edges in text_slices(texts)]
    return np.concatenate([np.zeros(0, np.int64), *counts])


def rates_after(shares: np.ndarray, moves: np.ndarray, least: float) -> np.ndarray:
    """Rates after the summed gradient steps of each domain, projected to ``least`` or more."""
    return np.maximum(1 - shares @ moves, least)


def even_out(tokens: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Target tokens that raise small domains: shares to a power, none below what there is."""
    share = np.maximum(tokens, 1e-9) ** power
    return share * (tokens / share).max()


def learn_domains(texts: DataFrame, labelled: DataFrame, most: int = LABELLED_ROWS) -> Domains | None:
    """A classifier from ``texts`` (``doc_id``, binary ``text``) and ``labelled`` (``doc_id``, ``domain``).

    Rows with nulls are ignored, and at most ``most`` are drawn by a hash of
    their ids. Returns None when no labelled text is found.
    """
    drawn = (labelled.filter("doc_id is not null and domain is not null").groupBy("doc_id")
             .agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    learnt = texts.join(F.broadcast(drawn), "doc_id").toArrow()
    return Domains(learnt["text"].combine_chunks(), learnt["domain"].to_pylist()) if len(learnt) else None


def fit_rates(table: DataFrame, size: int, targets=even_out, least: float = 0.0,
              tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Moves for ``rates_after``, from ``tokens`` and ``shares`` in ``size`` domains, and the gaps that remain.

    ``targets`` maps the tokens now in each domain (in name order) to the tokens wanted.
    A gap is what a domain has beyond its target, as a share of it. Steps go on until all gaps are
    within ``tolerance``, or until none makes them notably smaller: then the targets can't be met.
    """
    def total(weigh) -> np.ndarray:
        """Sum over documents of a row of numbers for each."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares = batch["shares"].flatten().to_numpy().reshape(-1, size)
                sums = weigh(batch["tokens"].to_numpy(), shares)
                yield pa.RecordBatch.from_arrays([np.arange(len(sums)), sums], ["place", "value"])
        rows = (table.mapInArrow(partial, "place long, value double").groupBy("place")
                .agg(F.sum("value").alias("value")).orderBy("place").collect())
        return np.array([r["value"] for r in rows]) if rows else np.zeros(size + size * size)

    def measure(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each domain, and how they answer to moves: rates held at ``least`` don't."""
        def weigh(tokens: np.ndarray, shares: np.ndarray) -> np.ndarray:
            free = shares[1 - shares @ moves >= least]
            weight = tokens[1 - shares @ moves >= least]
            return np.concatenate([(tokens * rates_after(shares, moves, least)) @ shares,
                                   ((free * weight[:, None]).T @ free).reshape(-1)])
        sums = total(weigh)
        return sums[:size], sums[size:].reshape(size, size)

    moves = np.zeros(size)
    have, answer = measure(moves)
    wanted = np.maximum(targets(total(lambda n, p: n @ p) if least > 1 else have), 1e-9)
    gaps, length = (have - wanted) / wanted, 1.0
    while np.abs(gaps).max(initial=0) > tolerance and length > SHORTEST:
        # The gradient is scaled by the answer, in units of the targets, so that small domains get there
        # as fast. Domains that don't answer any more are left alone.
        scale = np.sqrt(wanted)
        step = np.linalg.lstsq(answer / scale / scale[:, None], gaps * scale, rcond=1e-6)[0] / scale
        have, after = measure(moves + length * step)
        new = (have - wanted) / wanted
        if (new ** 2).sum() < (1 - PROGRESS) * (gaps ** 2).sum():
            moves, gaps, answer, length = moves + length * step, new, after, min(2 * length, 1.0)
        else:
            length /= 4
    return moves, gaps


CLASSIFIED = "struct<tokens:bigint, shares:array<double>>"
RATED = "struct<tokens:bigint, domain:string, share:double, rate:double, gap:double>"


def rated_documents(docs: DataFrame, labelled: DataFrame, targets=even_out, least: float = 0.0,
                    name: str = "mix") -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with a column ``name``: tokens, likeliest domain, its share, the rate, and the domain's gap.

    Rates are at or above ``least`` and bring the domains to ``targets`` tokens. ``gap`` is by what
    share of its target the domain still misses it: near 0 unless the targets can't be met.
    Null and empty texts have no tokens and the commonest domains' shares.
    An existing column of that name is replaced. Without labelled texts, rates are 1.
    """
    texts = docs.select("doc_id", F.expr(texts_as_binary()).alias("text"))
    domains = learn_domains(texts, labelled)
    if domains is None:
        tokens = F.arrow_udf(lambda text: pa.array(count_tokens(text)), "long")(F.expr(texts_as_binary()))
        nothing = F.lit(None)
        return docs.withColumn(name, F.struct(
            tokens.alias("tokens"), nothing.cast("string").alias("domain"), nothing.cast("double").alias("share"),
            F.lit(1.0).alias("rate"), nothing.cast("double").alias("gap")))
    names, size = np.array(domains.names, object), len(domains.names)

    def classify(text: pa.Array) -> pa.Array:
        shares = pa.FixedSizeListArray.from_arrays(domains.shares(text).reshape(-1), size)
        return pa.StructArray.from_arrays([pa.array(count_tokens(text)), shares.cast(pa.list_(pa.float64()))],
                                          ["tokens", "shares"])

    # Texts are classified once; the steps and the rates start from the stored shares.
    table = stored(docs.withColumn(name, F.arrow_udf(classify, CLASSIFIED)(F.expr(texts_as_binary()))),
                   "domain_shares")
    moves, gaps = fit_rates(table.select(F.col(name)["tokens"].alias("tokens"), F.col(name)["shares"].alias("shares")),
                            size, targets, least)

    def rate(classified: pa.Array) -> pa.Array:
        shares = classified.field("shares").flatten().to_numpy().reshape(-1, size)
        return pa.StructArray.from_arrays(
            [classified.field("tokens"), pa.array(names[shares.argmax(axis=1)], pa.string()),
             pa.array(shares.max(axis=1, initial=0)), pa.array(rates_after(shares, moves, least)),
             pa.array(gaps[shares.argmax(axis=1)])],
            ["tokens", "domain", "share", "rate", "gap"])

    return table.withColumn(name, F.arrow_udf(rate, RATED).asNondeterministic()(F.col(name)))


def copies(rate: str):
    """Whole copies of a row for its rate; a hash of the row settles the fraction."""
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(F.col(rate) + chance).cast("int")


def mix_documents(docs: DataFrame, labelled: DataFrame, targets=even_out, least: float = 1.0) -> DataFrame:
    """``docs`` with each row repeated by its rate, columns unchanged.

    With ``least`` at 1 every document stays and small domains are repeated.
    """
    mix, copy = unused(docs, "_mix", "_copy")
    rated = rated_documents(docs, labelled, targets, least, mix)
    return rated.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies(f"{mix}.rate")))).drop(mix, copy)
