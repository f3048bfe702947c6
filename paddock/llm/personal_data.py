"""Personal data: known formats, and looser ones judged by boosted trees.

Known formats (e-mail addresses, IP addresses, payment cards, international
phone numbers) are always reported.  Beside them, generous generators propose
spans that may overlap and may be wrong: addresses written with "at" and
"dot", national phone numbers, cards with unusual separators, IPv6 addresses.
Gradient-boosted trees judge each proposal by its format and its surroundings.
A proposal is reported when it reaches its kind's threshold, which is
calibrated on held-out samples for a wanted precision.

The trees are trained by Spark; texts are then scanned where they lie, without
a shuffle.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

#: Kinds in reporting order.
KINDS = ["email", "ip", "card", "phone"]

HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits can only match from its start, so the lookbehind changes nothing but the time taken.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Generators of candidates.
AT = re.compile(r"@|[(\[]at[)\]]|\sat\s")
LOOSE_HOST = re.compile(r"\s?[A-Za-z0-9-]{1,63}(?:(?:\.|\s?[(\[]dot[)\]]\s?|\sdot\s)[A-Za-z0-9-]{2,63})+")
LOOSE_LOCAL = re.compile(r"[\w.%+-]+\s?\Z")
NUMBER = re.compile(r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9])++")
GROUPS = re.compile(r"(?<![0-9:A-Za-z])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9:A-Za-z])")

#: Words that announce each kind, in English, German, French and Spanish.
CUES = {
    "email": "mail email e-mail courriel correo",
    "ip": "ip host server serveur servidor",
    "card": "card visa mastercard karte carte tarjeta",
    "phone": "phone call tel telephone mobile fax telefon handy anruf appelez téléphone teléfono móvil",
}
CUE_WORDS = {word: KINDS.index(kind) for kind, words in CUES.items() for word in words.split()}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all spans in a known format, sorted; end exclusive."""
    spans = []
    free = 0
    at = text.find("@")
    while at >= 0:
        host = HOST.match(text, at + 1)
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL)) if host else 0
        free = host.end() if local else at + 1
        if local:
            spans.append((at - local, 0, free))
        at = text.find("@", free)
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of everything that might be personal data; spans may overlap."""
    for at in AT.finditer(text):
        host = LOOSE_HOST.match(text, at.end())
        local = LOOSE_LOCAL.search(text[max(0, at.start() - 64):at.start()]) if host else None
        if local:
            yield at.start() - len(local[0]), 0, host.end()
    for m in GROUPS.finditer(text) if ":" in text else ():
        yield m.start(), 1, m.end()
    for m in NUMBER.finditer(text):
        if len(m[0]) < 7:
            continue
        pieces = [(m.start(), m.end())]
        if " " in m[0]:
            pieces += [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^ ]{7,}", m[0])]
        for start, end in pieces:
            digits = sum("0" <= c <= "9" for c in text[start:end])
            if 7 <= digits <= 15:
                yield start, 3, end
            if 13 <= digits <= 19:
                yield start, 2, end


FEATURES = ["kind", "length", "digits", "letters", "groups", "shortest group", "longest group", "dots", "slashes",
            "hyphens", "brackets", "colons", "plus", "leading zero", "luhn", "different characters", "at sign",
            "touches a word", "announced", "announced otherwise", "digits around"]


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """FEATURES of one candidate: its own format first, then its surroundings."""
    span = text[start:end]
    groups = [len(g) for g in re.findall(r"[0-9A-Za-z]+", span)] or [0]
    digits = _digits(span)
    before, after = text[max(0, start - 32):start], text[end:end + 16]
    cues = [CUE_WORDS[w] for w in re.findall(r"[\w-]+", before.lower()) if w in CUE_WORDS]
    return [float(v) for v in (
        kind, len(span), len(digits), sum(c.isalpha() for c in span), len(groups), min(groups), max(groups),
        span.count("."), span.count("/"), span.count("-"), span.count("(") + span.count("["), span.count(":"),
        span[:1] == "+", digits[:1] == "0", kind == 2 and passes_luhn(digits), len(set(span)), "@" in span,
        before[-1:].isalnum() or after[:1].isalnum(), kind in cues, any(c != kind for c in cues),
        sum(c.isdigit() for c in before + after))]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as nested (feature, threshold, low branch, high branch) or leaf values, with a threshold per kind."""

    trees: list
    weights: list[float]
    thresholds: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of personal data for each row of features."""
        def value(node, x):
            if isinstance(node, float):
                return np.full(len(x), node)
            number, threshold, low, high = node
            return np.where(x[:, number] <= threshold, value(low, x), value(high, x))
        total = sum((w * value(t, rows) for t, w in zip(self.trees, self.weights)), np.zeros(len(rows)))
        return 1 / (1 + np.exp(-2 * total))


def read_trees(description: str) -> list:
    """The trees in Spark's printed form of a tree ensemble."""
    lines = iter(line.strip() for line in description.splitlines()
                 if re.match(r"\s+(If|Else|Predict)", line))

    def node(line: str):
        if line.startswith("Predict"):
            return float(line.split()[1])
        number, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
        low = node(next(lines))
        next(lines)  # the Else line repeats the condition
        return int(number), float(threshold), low, node(next(lines))

    return [node(line) for line in lines]


def _made_up(rng: random.Random) -> tuple[str, int]:
    """A made-up value and the number of the kind of personal data that it stands for, or -1 for none."""
    def d(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(3, 9)))

    number = d(15)
    card = number + next(c for c in "0123456789" if passes_luhn(number + c))
    wrong = number + str((int(card[-1]) + rng.randint(1, 9)) % 10)
    gap = rng.choice("./")
    at, dot = rng.choice([("@", "."), (" at ", " dot "), ("(at)", "."), ("[at]", "[dot]"), ("(at)", "(dot)")])
    address = ":".join(f"{rng.getrandbits(16):x}" for _ in range(8))
    personal = {
        0: [f"{word()}{at}{word()}{dot}com", f"{word()}.{word()}{at}{word()}{dot}org"],
        1: [address, f"2001:db8::{d(2)}:{d(1)}"],
        2: [card, gap.join(card[i:i + 4] for i in range(0, 16, 4))],
        3: [f"({d(3)}) {d(3)}-{d(4)}", f"0{d(2)} {d(3)} {d(4)}", f"0{d(3)}/{d(6)}", f"00{d(2)} {d(3)} {d(7)}"],
    }
    other = [f"20{d(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"{d(2)}.{d(2)}.20{d(2)}", f"{d(2)}/{d(2)}/{d(4)}",
             f"{d(2)}:{d(2)}:{d(2)}", f"{d(3)}.{d(3)}.{d(3)}", d(rng.randint(7, 19)), wrong,
             " ".join(wrong[i:i + 4] for i in range(0, 16, 4)), f"{d(4)} {d(4)}", f"{d(5)}-{d(4)}",
             " ".join(d(rng.randint(1, 5)) for _ in range(5)), f"{word()} at {word()}.{word()}",
             f"{d(1)}.{d(1)}.{d(2)}-{d(5)}", f"{d(8)}-{d(4)}-{d(4)}"]
    kind = rng.randint(0, 3) if rng.random() < 0.5 else -1
    return rng.choice(personal[kind] if kind >= 0 else other), kind


def labelled_samples(docs: DataFrame, text: str = "text", documents: int = 4000, seed: int = 13) -> DataFrame:
    """(features, label, held_out) of candidates from about ``documents`` documents.

    Each document gives its first 50 candidates, labelled by whether they are in a
    known format, and eight made-up values of either label, written into its
    text at random places, some of them announced by a cue word.
    """
    share = min(1.0, documents / max(1, docs.count()))
    body = F.coalesce(docs[text], F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64(body, F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000).select(
        body.alias("text"))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for read in batch["text"]:
                rng = random.Random(f"{seed}:{hashlib.sha256(read.encode()).hexdigest()}")
                held_out = rng.random() < 0.3
                known = set(known_formats(read))
                rows += [(features(read, *c), int(c in known), held_out) for _, c in zip(range(50), candidates(read))]
                for _ in range(8):
                    value, kind = _made_up(rng)
                    place = rng.randint(0, len(read))
                    cue = rng.choice([*CUE_WORDS, *[""] * len(CUE_WORDS)]) + " "
                    before = read[max(0, place - 64):place] + " " + cue
                    around = f"{before}{value} {read[place:place + 32]}"
                    rows += [(features(around, *c), int(c[1] == kind), held_out) for c in candidates(around)
                             if (c[0], c[2]) == (len(before), len(before) + len(value))]
            yield pd.DataFrame(rows, columns=["features", "label", "held_out"])

    return chosen.mapInPandas(label, "features ARRAY<DOUBLE>, label INT, held_out BOOLEAN")


def fit_trees(samples: DataFrame, trees: int = 20, depth: int = 4, precision: float = 0.995) -> BoostedTrees:
    """Train on the samples that are not held out, then calibrate a threshold per kind on the others.

    A kind's threshold is the lowest score from which on the wanted share of
    its held-out samples is personal data; a kind without one is never
    reported.  Samples of one label only, or none, give a model that reports
    nothing.
    """
    samples = stored(samples, "personal-data-samples").coalesce(2)
    train = samples.where(~F.col("held_out")).select(array_to_vector("features").alias("features"), "label")
    nothing = BoostedTrees([], [], [math.inf] * len(KINDS))
    if train.select("label").distinct().count() < 2:
        return nothing
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=13, minInstancesPerNode=5).fit(train)
    model = BoostedTrees(read_trees(fitted.toDebugString), list(fitted.treeWeights), nothing.thresholds)
    # At most a few dozen samples for each of the documents that the samples were drawn from.
    checked = samples.where("held_out").select("features", "label").toPandas()
    if checked.empty:
        return nothing
    rows = np.stack(checked["features"].to_numpy())
    scores, personal = model.score(rows), checked["label"].to_numpy()
    return BoostedTrees(model.trees, model.weights, [
        _calibrated(scores[rows[:, 0] == k], personal[rows[:, 0] == k], precision) for k in range(len(KINDS))])


def _calibrated(scores: np.ndarray, personal: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the samples are personal data."""
    order = np.argsort(-scores, kind="stable")
    scores, right = scores[order], np.cumsum(personal[order]) / np.arange(1, len(order) + 1)
    last_of_score = np.append(scores[1:] != scores[:-1], True)[:len(scores)]
    good = np.flatnonzero((right >= precision) & last_of_score)
    return float(scores[good[-1]]) if len(good) else math.inf


def find_personal_data(docs: DataFrame, model: BoostedTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, extra): spans in known formats and those that the trees report.

    A span is (start, kind number in KINDS, end) in code points, end
    exclusive, sorted by start.  ``extra`` overlaps neither ``base`` nor
    itself: of overlapping proposals the likeliest is kept, then the longest,
    then the first.  A null text counts as empty.  Every row is scanned for
    itself, repeated ids included; other columns are ignored.
    """
    span = "ARRAY<STRUCT<start: INT, kind: INT, end: INT>>"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            base, extra = [], []
            for read in batch["text"]:
                known = known_formats(read)
                base.append(known)
                extra.append(_reported(read, known, model))
            yield pd.DataFrame({"key": batch["key"], "base": base, "extra": extra})

    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return rows.mapInPandas(scan, f"key {dict(rows.dtypes)['key']}, base {span}, extra {span}").withColumnRenamed(
        "key", key)


def _reported(text: str, known: list[tuple[int, int, int]], model: BoostedTrees) -> list[tuple[int, int, int]]:
    proposed = _apart(candidates(text), known)
    if not proposed or not model.trees:
        return []
    scores = model.score(np.array([features(text, *c) for c in proposed]))
    likely = sorted((-s, c[0] - c[2], c) for s, c in zip(scores, proposed) if s >= model.thresholds[c[1]])
    kept: list[tuple[int, int, int]] = []
    for _, _, span in likely:
        place = bisect.bisect(kept, span)
        if (place == 0 or kept[place - 1][2] <= span[0]) and (place == len(kept) or span[2] <= kept[place][0]):
            kept.insert(place, span)
    return kept


def _apart(proposed: Iterator[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The proposals that touch no known span."""
    if not known:
        return list(proposed)
    starts = np.array([k[0] for k in known])
    reach = np.maximum.accumulate([k[2] for k in known])
    return [c for c in proposed if (n := np.searchsorted(starts, c[2])) == 0 or reach[n - 1] <= c[0]]


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, n_<kind> per kind, base_sha256, spans, n_extra) per scanned document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(key, *[count(kind) for kind in KINDS],
                        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "extra"))).alias("spans"),
                        F.size("extra").cast("long").alias("n_extra"))
