"""Secret scan: known credential patterns plus character models of random strings.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A long unbroken token whose
log-likelihood ratio favours the random model is reported as ``random``,
beside the spans that the known patterns find.  Everything runs as column
expressions; the trained model is one array of log-ratios, one per pair of
ASCII characters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known credential patterns by kind, in reporting order, and the length that the captured value needs.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]
TOKEN = r"[A-Za-z0-9+/_-]{16,}"
SHORT_TOKEN = r"[A-Za-z0-9+/_-]{8,}"
#: Matches hold only the characters listed here, and never a space between two letters or digits.
STRETCH = r"""(?s).{4096}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|\z)|.+"""
ASCII = 128


@dataclass(frozen=True)
class RandomStringModel:
    """Log-likelihood ratios of character pairs (random over ordinary) and the score that a secret exceeds."""

    log_ratios: list[float]
    threshold: float

    def score(self, token: Column) -> Column:
        """Log-likelihood ratio of an ASCII token."""
        # A folded split-and-cast makes the table one constant instead of thousands of literals.
        table = F.split(F.lit(",".join(f"{r:.6g}" for r in self.log_ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(token, ""), F.ascii)
        return F.aggregate(
            codes, F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("last")),
            lambda acc, code: F.struct(
                (acc["sum"] + F.when(acc["last"] < 0, F.lit(0.0)).otherwise(
                    F.get(table, acc["last"] * ASCII + code))).alias("sum"), code.alias("last")),
            lambda acc: acc["sum"])


def train_model(samples: DataFrame, threshold: float = 12.0, smoothing: float = 0.5,
                backoff: float = 8.0) -> RandomStringModel:
    """Fit both models from (token, is_random) rows.

    Only the character-pair counts, at most 128 x 128 per label, reach the
    driver.  Null, empty and non-ASCII samples are left out.
    """
    chars = F.split("token", "")
    pairs = (samples.where(F.col("token").isNotNull() & F.col("is_random").isNotNull()
                           & (F.length("token") == F.octet_length("token")) & (F.length("token") > 1))
             .select("is_random", F.explode(F.arrays_zip(
                 F.slice(chars, F.lit(1), F.size(chars) - 1).alias("a"),
                 F.slice(chars, F.lit(2), F.size(chars) - 1).alias("b"))).alias("pair"))
             .groupBy("is_random", F.ascii("pair.a").alias("a"), F.ascii("pair.b").alias("b")).count())
    alphabet = 64
    counts = {True: [0] * ASCII * ASCII, False: [0] * ASCII * ASCII}
    for row in pairs.collect():
        counts[row["is_random"]][row["a"] * ASCII + row["b"]] = row["count"]

    def log_probabilities(table: list[int]) -> list[float]:
        # Pairs that were never seen fall back on how common their second character is.
        total = sum(table) + smoothing * alphabet
        single = [(sum(table[b::ASCII]) + smoothing) / total for b in range(ASCII)]
        out = []
        for a in range(ASCII):
            row = table[a * ASCII:(a + 1) * ASCII]
            seen = sum(row) + backoff
            out += [math.log((n + backoff * p) / seen) for n, p in zip(row, single)]
        return out

    ratios = [r - o for r, o in zip(log_probabilities(counts[True]), log_probabilities(counts[False]))]
    return RandomStringModel(ratios, threshold)


def labelled_samples(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = 2000) -> DataFrame:
    """(token, is_random) training rows from at most about ``documents`` documents.

    Ordinary identifiers are the documents' own words outside known
    credentials; random strings are hashes of the ids, written as the kinds
    of string that keys come in: hexadecimal, base64, and capitals with digits.
    """
    share = min(1.0, documents / max(1, docs.count()))
    rank = F.pmod(F.xxhash64(docs[key], F.lit("sample")), F.lit(1_000_000))
    chosen = docs.where(rank < share * 1_000_000).select(docs[key].alias("key"), docs[text].alias("text"))
    ordinary = F.coalesce(F.col("text"), F.lit(""))
    for pattern, _, _ in PATTERNS.values():
        ordinary = F.regexp_replace(ordinary, pattern, " ")
    digest = F.sha2(F.col("key").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    capitals = F.regexp_replace(F.upper(F.base64(F.unhex(F.sha2(digest, 256)))), "[^A-Z0-9]", "")
    words = chosen.select(F.explode(F.regexp_extract_all(ordinary, F.lit(SHORT_TOKEN), F.lit(0))).alias("token"),
                          F.lit(False).alias("is_random"))
    random = chosen.select(F.explode(F.array(F.substring(digest, 1, 40), base64, capitals)).alias("token"),
                           F.lit(True).alias("is_random"))
    return words.unionByName(random)


def _stretches(text: Column) -> Column:
    """(at, text) parts of a text, cut about every 4,096 characters at places that no match crosses."""
    parts = F.regexp_extract_all(text, F.lit(STRETCH), F.lit(0))
    none = F.array().cast("array<struct<at:int,text:string>>")
    return F.aggregate(
        parts, F.struct(F.lit(0).alias("end"), none.alias("parts")),
        lambda acc, part: F.struct(
            (acc["end"] + F.length(part)).alias("end"),
            F.array_append(acc["parts"], F.struct(acc["end"].alias("at"), part.alias("text"))).alias("parts")),
        lambda acc: acc["parts"])


def _matches(text: Column, pattern: str, group: int) -> Column:
    """All matches of a pattern, the values they capture and the texts between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else F.array().cast("array<string>")
    return F.struct(matches.alias("matches"), values.alias("values"), F.split(text, pattern, -1).alias("between"))


def _spans(at: Column, found: Column, kind: str, group: int, keep) -> Column:
    """Spans (start, kind number, end) of the matches whose captured value passes ``keep``.

    Positions follow from the lengths of the matches and of the text between
    them, counted from ``at``.
    """
    matches = found["matches"]
    pieces = F.arrays_zip(
        F.transform(F.slice(found["between"], F.lit(1), F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("length"), (found["values"] if group else matches).alias("value"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = F.aggregate(
        pieces, F.struct(at.alias("at"), empty.alias("spans")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["length"]).alias("at"),
            F.when(keep(p["value"]), F.array_append(acc["spans"], F.struct(
                (acc["at"] + p["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                (acc["at"] + p["gap"] + p["length"]).alias("end")))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return F.when(F.size(matches) > 0, spans).otherwise(empty)


def find_secrets(docs: DataFrame, model: RandomStringModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, extra): spans of the known patterns and of random strings.

    A span is (start, kind number in KINDS, end) in code points, end
    exclusive, sorted by start.  Random strings inside or across a known span
    are not reported twice.  A null text counts as empty; other columns are
    ignored.  Long texts are scanned stretch by stretch, so the work grows with their length only.
    """
    searched = PATTERNS | {"random": (TOKEN, 0, 0)}

    def search(part: Column) -> Column:
        return F.struct(part["at"].alias("at"), *[
            _matches(part["text"], pattern, group).alias(kind) for kind, (pattern, group, _) in searched.items()])

    def judge(part: Column) -> Column:
        base = [_spans(part["at"], part[kind], kind, group, lambda v, n=shortest: F.length(v) >= n)
                for kind, (_, group, shortest) in PATTERNS.items()]
        random = _spans(part["at"], part["random"], "random", 0, lambda v: model.score(v) > model.threshold)
        return F.struct(F.array_sort(F.concat(*base)).alias("base"), random.alias("random"))

    def beside_base(part: Column) -> Column:
        return F.filter(part["random"], lambda r: ~F.exists(
            part["base"], lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))

    stretches = _stretches(F.coalesce(docs[text], F.lit("")))
    judged = docs.select(docs[key].alias("doc_id"), F.transform(F.transform(stretches, search), judge).alias("parts"))
    return judged.select("doc_id", F.flatten(F.transform("parts", lambda p: p["base"])).alias("base"),
                         F.flatten(F.transform("parts", beside_base)).alias("extra"))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(found: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random) per scanned document."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in PATTERNS],
                        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("base", "extra"))).alias("spans"),
                        F.size("extra").cast("long").alias("n_random"))
