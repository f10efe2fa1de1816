"""Personal data in texts: fixed patterns plus a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers.  The field then reads the stretches
of words that hold digits or an "@": it scores whole candidate spans by their
features and chooses boundaries and kinds together, so that it also finds
numbers the patterns miss, such as phone numbers without a country code.  It
learns from the patterns' own finds in a sample of the texts.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .samples import passage

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 500        # texts that the field learns from, at most
SAMPLE_CHARS = 20_000     # characters of the passage that each of them gives, from anywhere in it
LEARNED_WORDS = 40        # words that it learns from together; longer stretches are cut
LONGEST = 8               # words in a candidate span, at most
EVIDENCE = 2.0            # log-odds that a span needs beyond being more likely than not

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-@")
# Tried at the first digit of a run only: what fails there fails in all of the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[0-9]+")
_LETTER = re.compile(r"[^\W_]")

Span = tuple[int, int, int]  # start, number of the kind, end


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, leftmost matches without overlap for each kind."""
    found: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:  # only the run of address characters around an "@" can match
        start, end = at, at + 1
        while start > done and text[start - 1] in _EMAIL_CHARS:
            start -= 1
        while end < len(text) and text[end] in _EMAIL_CHARS:
            end += 1
        while start < end:
            m = _EMAIL.match(text, start, end)
            if m:
                found.append((start, 0, m.end()))
            # What fails at the start of a run fails up to its "@".
            start = m.end() if m else text.find("@", start, end) + 1 or end
        done = end
        at = text.find("@", end)
    if _DIGITS.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an "@", as word boundaries."""
    words: list[tuple[int, int]] = []
    end = 0
    clue = _CLUE.search(text)
    while clue:
        start = clue.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        after = clue.end()
        while after < len(text) and not text[after].isspace():
            after += 1
        if words and start - words[-1][1] > 1:
            yield words
            words = []
        words.append((start, after))
        end = after
        clue = _CLUE.search(text, after)
    if words:
        yield words


def core(text: str, start: int, end: int) -> tuple[int, int]:
    """The stretch from the first to the last letter or digit, with what opens it ("+", "(")."""
    first = _LETTER.search(text, start, end)
    if not first:
        return end, start
    at = first.start()
    while at > start and text[at - 1] in "+(":
        at -= 1
    while not _LETTER.match(text[end - 1]):
        end -= 1
    return at, end


def features(span: str, n_words: int) -> list[str]:
    """What a candidate span looks like as a whole."""
    groups = _DIGITS.findall(span)
    digits = "".join(groups)
    out = ["any", f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}", f"words {n_words}"]
    out += [f"has {c}" for c in "@.-( " if c in span]
    out += ["letters"] * any(map(str.isalpha, span))
    out += ["plus"] * span.startswith("+")
    out += ["checksum"] * (13 <= len(digits) <= 19 and luhn(digits))
    out += ["octets"] * (len(groups) == 4 and ".".join(groups) == span and all(int(g[:4]) <= 255 for g in groups))
    out += ["address"] * bool(_EMAIL.fullmatch(span))
    return out


class SpanField:
    """A semi-Markov conditional random field over the words of a stretch.

    A segmentation splits the stretch into single outside words, which score
    0, and entities of at most LONGEST words, which score by their features.
    """

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = defaultdict(float)

    def candidates(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int, int, list[str]]]:
        """Spans as (first word, word after the last, start, end, features); edge punctuation is left off."""
        out = []
        for i in range(len(words)):
            for j in range(i + 1, min(i + LONGEST, len(words)) + 1):
                start, end = core(text, words[i][0], words[j - 1][1])
                if start < words[i][1] and end > words[j - 1][0]:
                    out.append((i, j, start, end, features(text[start:end], j - i)))
        return out

    def score(self, kind: int, found: list[str]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in found)

    def learn(self, examples: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.2) -> None:
        """Maximum likelihood by stochastic gradient steps over (text, spans) examples."""
        data = []
        for text, spans in examples:
            for stretch in stretches(text):
                for at in range(0, len(stretch), LEARNED_WORDS):
                    words = stretch[at:at + LEARNED_WORDS]
                    data.append((len(words), [(c, [k for s, k, e in spans if (s, e) == c[2:4]]) for c in
                                              self.candidates(text, words)]))
        order = random.Random(0)
        for n in range(rounds):
            order.shuffle(data)
            for length, spans in data:
                self._step(length, spans, rate / (1 + n))

    def _step(self, length: int, spans: list, rate: float) -> None:
        arcs = [(c[0], c[1], k, self.score(k, c[4]), c[4], k in gold) for c, gold in spans for k in range(len(KINDS))]
        arcs += [(i, i + 1, -1, 0.0, [], False) for i in range(length)]
        ahead, behind = [0.0] + [-math.inf] * length, [-math.inf] * length + [0.0]
        for i, j, _, s, _, _ in sorted(arcs, key=lambda a: a[1]):
            ahead[j] = _log_add(ahead[j], ahead[i] + s)
        for i, j, _, s, _, _ in sorted(arcs, key=lambda a: -a[0]):
            behind[i] = _log_add(behind[i], behind[j] + s)
        for i, j, k, s, found, gold in arcs:
            if k >= 0:
                step = rate * (gold - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[length])))
                if abs(step) > 1e-6:
                    for f in found:
                        self.weights[k, f] += step

    def best(self, text: str, words: list[tuple[int, int]]) -> list[Span]:
        """Entities of the best segmentation."""
        best: list[tuple[float, int, Span | None]] = [(0.0, 0, None)] + [(-math.inf, 0, None)] * len(words)
        ending = defaultdict(list)
        for c in self.candidates(text, words):
            ending[c[1]].append(c)
        for j in range(1, len(words) + 1):
            best[j] = (best[j - 1][0], j - 1, None)
            for i, _, start, end, found in ending[j]:
                for k in range(len(KINDS)):
                    s = best[i][0] + self.score(k, found) - EVIDENCE
                    if s > best[j][0]:
                        best[j] = (s, i, (start, k, end))
        out, j = [], len(words)
        while j:
            _, i, span = best[j]
            out += [span] if span else []
            j = i
        return out


def _log_add(a: float, b: float) -> float:
    a, b = max(a, b), min(a, b)
    return a if b == -math.inf else a + math.log1p(math.exp(b - a))


def without_prefix(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """An example whose phone numbers have lost their country code, if enough digits remain."""
    out, at, moved = "", 0, []
    for start, kind, end in spans:
        if start < at:
            continue
        span = text[start:end]
        short = re.sub(r"^\+[0-9]{1,3}[ .-]", "", span) if kind == 3 else span
        if sum(map(str.isdigit, short)) < 10 and kind == 3:
            short = span
        out += text[at:start]
        moved.append((len(out), kind, len(out) + len(short)))
        out, at = out + short, end
    return out + text[at:], moved


def fit(df: DataFrame, text: str = "text", order: str = "doc_id") -> SpanField:
    """A field that has learned from a sample of the texts that hold digits or an "@"."""
    key = F.xxhash64(order, text)
    rows = df.where(F.col(text).rlike("[0-9@]")).select(passage(F.col(text), SAMPLE_CHARS, key).alias("t"), key.alias("h"))
    # Hashes first, so that tasks send no more texts than the sample holds.
    last = rows.select("h").distinct().orderBy("h").limit(SAMPLE_TEXTS).agg(F.max("h")).first()[0]
    rows = rows.where(F.col("h") <= F.lit(last)).distinct().sort("h").collect()
    examples = [(r.t, pattern_spans(r.t)) for r in rows]
    field = SpanField()
    field.learn(examples + [without_prefix(*e) for e in examples if any(s[1] == 3 for s in e[1])])
    return field


def find_spans(text: str, field: SpanField) -> list[tuple[Span, bool]]:
    """All personal data in a text, each with whether the field added it.

    Added spans never overlap those of the patterns or one another.
    """
    base = pattern_spans(text)
    added = [s for words in stretches(text) for s in field.best(text, words)
             if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
    return sorted([(s, False) for s in base] + [(s, True) for s in added])


SPANS = "array<struct<kind: string, start: int, end: int, added: boolean>>"


def personal_data(text: Column, field: SpanField) -> Column:
    """Spans of personal data in code points (end exclusive), by start, then kind; null texts have none."""
    weights = dict(field.weights)

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = SpanField()
        own.weights.update(weights)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "added": new}
                             for (a, k, b), new in find_spans(t.as_py() or "", own)] for t in batch], kind)

    return spans(text)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        more = F.concat(done["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.when(span["start"] >= done["at"], more).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def redacted_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced; ``n_chars`` follows the text."""
    found = docs.withColumn("_spans", personal_data(F.col("text"), fit(docs)))
    out = found.withColumn("text", redact(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_spans") > 0, F.char_length("text").cast("long"))
                             .otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the patterns' finds, and all spans."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), fit(docs)).alias("found"))
    base = F.filter("found", lambda s: ~s["added"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
