"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over words and word stems.  A term's weight grows with
how much more its presence depends on the label of the examples than chance
explains; the others, by far the most, weigh nothing.  For
each document the labelled examples of highest cosine are found exactly with a
block-max inverted index: a block of examples is visited only if the largest
cosine that it could hold may improve the result.  The neighbours vote with
their cosine as weight, and are returned as evidence.  Votes become
probabilities by a logistic curve, fitted to labelled examples that are judged
by all examples but themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
BLOCK = 64
COLUMNS = 1024  # terms with the longest lists, kept as columns of a matrix
TEXTS = 256  # texts compared at once
ROUNDING = 1e-5  # more than the error of single-precision sums
CHANCE = 6.63  # the statistic that one in a hundred terms exceeds without depending on the label


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _terms(word: str) -> tuple[str, ...]:
    """A word and its first characters (``abcd-``)."""
    return word, *(word[:n] + "-" for n in STEMS if len(word) >= n)


class Vocabulary:
    """Numbers of known terms, with the ones of words seen before at hand."""

    def __init__(self, terms: list[str], remembered: int = 500_000):
        self._numbers, self._seen, self._most = {t: i for i, t in enumerate(terms)}, {}, remembered

    def __len__(self) -> int:
        return len(self._numbers)

    def numbers(self, word: str) -> tuple[int, ...]:
        hit = self._seen.get(word)
        if hit is None:
            if len(self._seen) >= self._most:
                self._seen.clear()
            hit = self._seen[word] = tuple(self._numbers[t] for t in _terms(word) if t in self._numbers)
        return hit

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's terms, ascending, and how often each occurs."""
        found, times, seen = [], [], self._seen
        for word, n in Counter(words_of(text)).items():
            terms = seen.get(word)
            if terms is None:
                terms = self.numbers(word)
            if terms:  # most words have no known term
                found += terms
                times += [n] * len(terms)
        numbers, places = np.unique(np.array(found, dtype=np.int32), return_inverse=True)
        return numbers, np.bincount(places, times, len(numbers))


def label_dependence(toxic: Column, harmless: Column, n1: int, n0: int) -> Column:
    """Likelihood-ratio statistic of a term held by so many of ``n1`` toxic and ``n0`` harmless texts."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    held, n = toxic + harmless, max(1, n1 + n0)
    return 2 * (part(toxic, held * n1 / n) + part(harmless, held * n0 / n)
                + part(n1 - toxic, (n - held) * n1 / n) + part(n0 - harmless, (n - held) * n0 / n))


def telling_terms(examples: DataFrame) -> dict[str, float]:
    """The terms whose presence depends on the label, with how far their statistic exceeds chance.

    Terms are counted on the executors; only the telling ones reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen.update((t, toxic.as_py()) for t in {t for w in set(words_of(text.as_py())) for t in _terms(w)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in seen], pa.string()), pa.array([x for _, x in seen], pa.int32()),
                 pa.array(seen.values(), pa.int64())], names=["term", "toxic", "texts"])

    sizes = dict(examples.groupBy("toxic").count().collect())
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    counted = (examples.select("text", F.col("toxic").cast("int")).mapInArrow(count, "term string, toxic int, texts long")
               .groupBy("term").agg(F.sum(F.col("texts") * F.col("toxic")).alias("a"), F.sum("texts").alias("n")))
    dependence = label_dependence(F.col("a"), F.col("n") - F.col("a"), n1, n0)
    return dict(counted.select("term", (dependence - CHANCE).alias("excess")).where("excess > 0").collect())


def document_frequencies(docs: DataFrame, known: Broadcast, text: str = "text") -> np.ndarray:
    """How many rows of ``docs`` hold each known term, counted over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers_of = known.value.numbers
        seen = np.zeros(len(known.value), dtype=np.int64)
        for batch in batches:
            for body in batch.column(0):
                held = set(chain.from_iterable(map(numbers_of, set(words_of(body.as_py())))))
                seen[np.fromiter(held, dtype=np.int64, count=len(held))] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(seen[held])], names=["term", "rows"])

    counted = (docs.select(docs[text]).mapInArrow(count, "term int, rows long")
               .groupBy("term").agg(F.sum("rows").alias("rows")).toArrow())
    rows = np.zeros(len(known.value), dtype=np.int64)
    rows[counted["term"].to_numpy()] = counted["rows"].to_numpy()
    return rows


def log_odds(share):
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def calibrated_curve(shares: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and offset of the logistic curve from the votes' log-odds to the label.

    The penalty holds the curve near the votes themselves where there are few
    examples.
    """
    x = np.stack([log_odds(shares), np.ones(len(shares))], axis=1)
    start = np.array([1.0, 0.0])
    curve = start.copy()
    for _ in range(50):  # Newton's steps, none longer than 1
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (p - toxic) + penalty * (curve - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), slope)
        curve -= step / max(1.0, np.abs(step).max())
    return float(max(curve[0], 0.0)), float(curve[1])


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples."""

    def __init__(self, known: Vocabulary, weights: np.ndarray, ids: list[int], labels: np.ndarray,
                 places: np.ndarray, numbers: np.ndarray, counts: np.ndarray, lengths: np.ndarray, prior: float,
                 curve: tuple[float, float] = (1.0, 0.0)):
        """The example at ``places[i]`` holds term ``numbers[i]`` ``counts[i]`` times; ``lengths`` are those of the
        examples' vectors, ``prior`` is the share of toxic texts among those without any known term, and ``curve``
        the slope and offset that turn the log-odds of the votes into those of the score."""
        self.known, self.weights, self.ids, self.labels = known, weights, ids, labels
        self.lengths, self.prior, self.curve = lengths, prior, curve
        order = np.argsort(numbers, kind="stable")
        # The smallest types that hold all values: every executor gets a copy.
        self.places = places.astype(np.min_scalar_type(len(ids)))[order]
        self.counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(known)))])

    @cached_property
    def values(self) -> np.ndarray:
        """The weight of every entry of the lists."""
        values = np.log(self.counts, dtype=np.float32) + 1
        values *= np.repeat(self.weights.astype(np.float32), np.diff(self.starts))
        values /= self.lengths[self.places]
        return values

    @cached_property
    def _columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Column of each term or -1, a matrix of the longest lists, and its maxima per block."""
        longest = np.argsort(-np.diff(self.starts), kind="stable")[:COLUMNS]
        column = np.full(len(self.known), -1, dtype=np.int32)
        column[longest] = np.arange(len(longest))
        matrix = np.zeros((-(-len(self.ids) // BLOCK) * BLOCK, len(longest)), dtype=np.float32)
        for i, term in enumerate(longest):
            here = slice(*self.starts[term:term + 2])
            matrix[self.places[here], i] = self.values[here]
        return column, matrix, matrix.reshape(-1, BLOCK, len(longest)).max(axis=1)

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights, of length 1."""
        numbers, counts = self.known.counts(text)
        weights = (1 + np.log(counts)) * self.weights[numbers]
        return numbers, weights / np.sqrt((weights ** 2).sum()) if len(weights) else weights

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[list[tuple[int, float]]]:
        """(place, cosine) of the ``k`` examples of highest positive cosine, for each vector."""
        if not self.ids:
            return [[] for _ in vectors]
        column, matrix, largest = self._columns
        asked = np.zeros((len(vectors), matrix.shape[1]), dtype=np.float32)
        sums = np.zeros((len(vectors), len(matrix)), dtype=np.float32)
        for i, (numbers, weights) in enumerate(vectors):
            at = column[numbers]
            asked[i, at[at >= 0]] = weights[at >= 0]
            short = numbers[at < 0]
            if len(short):
                starts, ends = self.starts[short], self.starts[short + 1]
                lists = [slice(a, b) for a, b in zip(starts.tolist(), ends.tolist())]
                parts = np.concatenate([self.values[x] for x in lists]) * np.repeat(weights[at < 0], ends - starts)
                sums[i] = np.bincount(np.concatenate([self.places[x] for x in lists]), parts, len(matrix))
        bounds = asked @ largest.T + sums.reshape(len(vectors), -1, BLOCK).max(axis=2) + ROUNDING

        def complete(wanted: np.ndarray) -> None:
            """Add the longest lists to the sums of the wanted blocks."""
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows, here = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                sums[rows, here] += asked[rows] @ matrix[here].T

        def reached(values: np.ndarray) -> np.ndarray:
            """A cosine that ``k`` examples reach."""
            return np.partition(values, -k, axis=1)[:, -k] if k <= values.shape[1] else np.zeros(len(values))

        best_block = bounds.argmax(axis=1)
        first = np.arange(bounds.shape[1]) == best_block[:, None]
        complete(first)
        least_first = reached(sums.reshape(len(vectors), -1, BLOCK)[np.arange(len(vectors)), best_block])
        complete((bounds >= least_first[:, None]) & ~first)
        found = []
        for row, least in zip(sums, reached(sums)):
            places = np.flatnonzero(row >= max(least - ROUNDING, ROUNDING / 100))
            cosines = row[places].astype(float).round(6)  # equal examples stay equal
            best = np.lexsort((places, -cosines))[:k]
            found.append(list(zip(places[best].tolist(), cosines[best].tolist())))
        return found

    def toxic_share(self, votes: list[tuple[float, int]]) -> float:
        """The toxic part of (cosine, label) votes, with one more vote for the prior."""
        return (sum(c * toxic for c, toxic in votes) + self.prior) / (sum(c for c, _ in votes) + 1)

    def judge(self, texts: list[str | None], k: int) -> Iterator[tuple[float, list[dict]]]:
        """The score of each text and the neighbours it rests on."""
        for first in range(0, len(texts), TEXTS):
            for near in self.nearest([self.vector(t) for t in texts[first:first + TEXTS]], k):
                share = self.toxic_share([(c, self.labels[p]) for p, c in near])
                slope, offset = self.curve if near else (1.0, 0.0)
                score = 1 / (1 + np.exp(-slope * log_odds(share) - offset))
                yield float(score), [{"doc_id": self.ids[p], "cosine": c, "toxic": int(self.labels[p])} for p, c in near]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, key: str = "doc_id",
                 text: str = "text", label: str = "toxic", k: int = 9) -> ExampleIndex:
    """Index at most ``max_examples`` labelled documents, chosen by a hash of the id.

    A fifth of them also calibrates the scores of ``k`` neighbours.  How rare a term is, is
    counted over all of ``docs``.  Labels with a null id or value are left out, and of repeated
    ids the larger label counts.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("labelled_id")).agg(F.max(label).alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_examples))
    body = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    # At most max_examples ids and labels, so this side always fits a broadcast.
    examples = stored(body.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
                      .select("id", "text", "toxic"), "toxicity-examples")
    terms = telling_terms(examples)
    vocabulary = Vocabulary(list(terms))
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rarity = np.log((1 + docs.count()) / (1 + document_frequencies(docs, known, text))) + 1
    weights = rarity * np.fromiter(terms.values(), dtype=float, count=len(terms))

    @F.pandas_udf("numbers array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.value.counts(t) for t in texts], columns=["numbers", "counts"])

    table = examples.select("id", "toxic", counted("text").alias("terms")).select("id", "toxic", "terms.*").toArrow()
    known.destroy()
    ids, toxic = table["id"].to_numpy(), table["toxic"].to_numpy()
    sizes = pc.list_value_length(table["numbers"]).to_numpy().astype(np.int64)
    numbers, counts = (pc.list_flatten(table[c]).to_numpy() for c in ("numbers", "counts"))
    order = np.lexsort((ids, toxic))
    bare, order = order[sizes[order] == 0], order[sizes[order] > 0]
    place = np.zeros(len(ids), dtype=np.int32)
    place[order] = np.arange(len(order))
    places = np.repeat(place, sizes)
    values = (np.log(counts) + 1) * weights[numbers]
    lengths = np.sqrt(np.bincount(places, values * values, len(order))).astype(np.float32)
    prior = (toxic[bare].sum() + 0.1) / (len(bare) + 1)
    index = ExampleIndex(vocabulary, weights, ids[order].tolist(), toxic[order].astype(float), places, numbers, counts,
                         lengths, prior)
    checked = examples.where(F.pmod(F.xxhash64("id", F.lit("checked")), F.lit(5)) == 0)
    judged = score_toxicity(checked, index, k + 1, key="id").join(
        checked.select(F.col("id").alias("doc_id"), "toxic"), "doc_id")
    shares, truth = [], []
    for row in judged.select("doc_id", "toxic", "evidence").collect():  # a fifth of the examples
        votes = [(e["cosine"], e["toxic"]) for e in row["evidence"] if e["doc_id"] != row["doc_id"]][:k]
        if votes:
            shares.append(index.toxic_share(votes))
            truth.append(row["toxic"])
    index.curve = calibrated_curve(np.array(shares), np.array(truth, dtype=float))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, k: int = 9, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(doc_id, score, evidence) per document; score is the estimated chance of being
    toxic and evidence the nearest examples with cosine and label.

    Texts without any term of the examples, empty and null ones too, get the
    toxic share of such examples and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<struct<doc_id:long,cosine:double,toxic:int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.judge(texts.tolist(), k)), columns=["score", "evidence"])

    return (docs.select(docs[key].alias("doc_id"), judge(docs[text]).alias("judged"))
            .select("doc_id", "judged.score", "judged.evidence"))
