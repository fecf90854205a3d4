"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed cases are found by fixed patterns. A semi-Markov conditional random field adds
what they miss, such as two card numbers in a row: it scores whole candidate spans by their
features and picks the best set of boundaries and types together. It learns from the
well-formed cases of a bounded sample.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from strideflow.functions.names import quoted
from strideflow.llm.texts import scan

KINDS = ("email", "ip", "card", "phone")
#: The field learns from at most so many documents, chosen by a hash of their text.
SAMPLE_DOCS = 2000
#: Of a longer text, it learns from a piece of so many characters, which may lie anywhere in it.
SAMPLE_LENGTH = 20_000
#: An entity covers at most so many atoms (runs of digits or letters, or single other characters).
LONGEST = 24

Span = tuple[int, int, str]  # start and end (exclusive) in code points, kind

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ATOM = re.compile(r"[0-9]+|[^\W0-9_]+|.", re.S)
EMAIL_LIKE = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
PHONE_LIKE = re.compile(r"\+?\(?[0-9][ ().0-9-]*[0-9]")

FOUND = StructType([StructField("starts", ArrayType(LongType())), StructField("ends", ArrayType(LongType())),
                    StructField("kinds", ArrayType(StringType())),
                    StructField("fixed", ArrayType(LongType())), StructField("clean", StringType())])


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def well_formed(text: str) -> list[Span]:
    """All matches of the fixed patterns that pass their checks, sorted by start, then kind."""
    found: list[Span] = []
    free = 0  # nothing before this position can belong to the next address
    for at in DOMAIN.finditer(text):
        free = max(free, text.rfind("@", free, at.start()) + 1)
        start = free + len(text[free:at.start()].rstrip(LOCAL))
        if start < at.start():
            found.append((start, at.end(), "email"))
            free = at.end()
    found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if _is_address(m[0])]
    found += [(*m.span(), "card") for m in DIGITS.finditer(text) if _is_card(m[0])]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def zones(text: str) -> list[tuple[int, int]]:
    """Stretches of words with a digit or an @; every possible entity lies within one."""
    out: list[tuple[int, int]] = []
    end = 0
    for mark in re.finditer(r"[0-9@][^ \t\r\n]*", text):
        start = max(text.rfind(c, end, mark.start()) + 1 for c in " \t\r\n")
        start = max(start, end)
        if out and text[out[-1][1]:start] in ("", " "):
            out[-1] = (out[-1][0], mark.end())
        else:
            out.append((start, mark.end()))
        end = mark.end()
    return out


class Candidate(NamedTuple):
    first: int  # atoms first .. last - 1
    last: int
    kind: str
    features: tuple[str, ...]


def _features(text: str, before: str, after: str) -> list[tuple[str, tuple[str, ...]]]:
    """The kinds that a span could be, each with the features of the whole span."""
    digits = _digits(text)
    edge = "joined" if before.isalnum() or after.isalnum() else "alone"
    out = []
    if "@" in text and EMAIL_LIKE.fullmatch(text):
        out.append(("email", (edge, f"dots {min(text.partition('@')[2].count('.'), 2)}")))
    elif 4 <= len(digits) and text[-1].isdigit() and "@" not in text:
        if ADDRESS.fullmatch(text):
            more = "dotted" if before == "." or after == "." else "plain"
            out.append(("ip", (edge, more, "in range" if _is_address(text) else "out of range")))
        if 14 <= len(digits) <= 19 and DIGITS.fullmatch(text):
            groups = len(re.findall("[0-9]+", text))
            out.append(("card", (edge, "check digit" if luhn(digits) else "no check digit",
                                 "one group" if groups == 1 else "even groups" if groups in (3, 4, 5) else "odd groups")))
        if 10 <= len(digits) <= 15 and PHONE_LIKE.fullmatch(text):
            out.append(("phone", (edge, "plus" if text[0] == "+" else "no plus",
                                  "grouped" if re.search("[ ().-]", text) else "solid")))
    return out


def candidates(text: str, start: int, end: int) -> tuple[list[int], list[Candidate]]:
    """Atom boundaries of a zone, and every span of at most LONGEST atoms that could be an entity."""
    cuts = [start, *(m.end() for m in ATOM.finditer(text, start, end))]
    # digits and @ up to each atom: most spans hold too few or too many for any kind
    digits, ats = [0], [0]
    for a, b in zip(cuts, cuts[1:]):
        digits.append(digits[-1] + (b - a if "0" <= text[a] <= "9" else 0))
        ats.append(ats[-1] + (text[a] == "@"))
    found = []
    for i in range(len(cuts) - 1):
        if text[cuts[i]].isalnum() or text[cuts[i]] in "+(._%-":
            for j in range(i + 1, min(i + LONGEST, len(cuts) - 1) + 1):
                possible = 10 <= digits[j] - digits[i] <= 19 or ats[j] - ats[i] == 1 or j - i == 7  # an address has 7 atoms
                if possible and text[cuts[j] - 1].isalnum():
                    span = text[cuts[i]:cuts[j]]
                    for kind, features in _features(span, text[cuts[i] - 1:cuts[i]], text[cuts[j]:cuts[j] + 1]):
                        found.append(Candidate(i, j, kind, tuple(f"{kind} {f}" for f in features)))
    return cuts, found


#: Weights before any training: a span must have every mark of its kind to outweigh plain text.
PRIOR = {"email alone": 2.0, "email dots 1": 2.0, "email dots 2": 2.0, "email dots 0": -6.0, "email joined": -6.0,
         "ip alone": 1.0, "ip joined": -6.0, "ip plain": 1.0, "ip dotted": -4.0, "ip in range": 2.0,
         "ip out of range": -6.0, "card alone": 1.0, "card joined": -6.0, "card check digit": 3.0,
         "card no check digit": -6.0, "card one group": 1.0, "card even groups": 1.0, "card odd groups": -3.0,
         "phone alone": 1.0, "phone joined": -6.0, "phone plus": 3.0, "phone no plus": -3.0, "phone grouped": 1.0,
         "phone solid": -1.0}


def _score(weights: dict[str, float], candidate: Candidate) -> float:
    return sum(weights[f] for f in candidate.features)


def best(weights: dict[str, float], atoms: int, spans: list[Candidate]) -> list[Candidate]:
    """The highest-scoring set of spans that do not overlap; plain atoms score 0."""
    ending = defaultdict(list)
    for c in spans:
        ending[c.last].append((c, _score(weights, c)))
    total, choice = [0.0] * (atoms + 1), [None] * (atoms + 1)
    for j in range(1, atoms + 1):
        total[j] = total[j - 1]
        for c, score in ending[j]:
            if total[c.first] + score > total[j]:
                total[j], choice[j] = total[c.first] + score, c
    picked, j = [], atoms
    while j:
        if choice[j] is None:
            j -= 1
        else:
            picked.append(choice[j])
            j = choice[j].first
    return picked[::-1]


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def expected(weights: dict[str, float], atoms: int, spans: tuple[Candidate, ...]) -> list[float]:
    """The probability of each candidate span, by forward and backward sums over segmentations."""
    scores = [_score(weights, c) for c in spans]
    left, right = [0.0] * (atoms + 1), [0.0] * (atoms + 1)
    starting, ending = defaultdict(list), defaultdict(list)
    for c, s in zip(spans, scores):
        starting[c.first].append((c.last, s))
        ending[c.last].append((c.first, s))
    for j in range(1, atoms + 1):
        left[j] = left[j - 1]
        for i, s in ending[j]:
            left[j] = _log_add(left[j], left[i] + s)
    for i in range(atoms - 1, -1, -1):
        right[i] = right[i + 1]
        for j, s in starting[i]:
            right[i] = _log_add(right[i], right[j] + s)
    return [math.exp(left[c.first] + s + right[c.last] - right[0]) for c, s in zip(spans, scores)]


def fit(texts: list[str], steps: int = 40, rate: float = 0.5, pull: float = 0.05) -> dict[str, float]:
    """Weights that make the well-formed spans of the texts likely, pulled towards PRIOR.

    Zones where a pattern matched but failed its check say nothing and are left out.
    Zones alike in all features count as one with a weight.
    """
    seen: Counter = Counter()
    for text in texts:
        good = well_formed(text)
        for start, end in zones(text):
            cuts, spans = candidates(text, start, end)
            inside = {s for s in good if start <= s[0] and s[1] <= end}
            tried = sum(1 for p in (ADDRESS, DIGITS, PHONE) for m in p.finditer(text, start, end) if len(_digits(m[0])) >= 10)
            true = tuple((cuts[c.first], cuts[c.last], c.kind) in inside for c in spans)
            if spans and sum(true) == len(inside) and tried <= len(inside):
                seen[len(cuts) - 1, tuple(spans), true] += 1
    weights = dict(PRIOR)
    total = sum(seen.values()) or 1
    for _ in range(steps):
        gradient = {f: -pull * (weights[f] - PRIOR[f]) for f in weights}
        for (atoms, spans, true), count in seen.items():
            for c, p, t in zip(spans, expected(weights, atoms, spans), true):
                for f in c.features:
                    gradient[f] += (t - p) * count / total
        weights = {f: w + rate * gradient[f] for f, w in weights.items()}
    return weights


def find_personal_data(text: str, weights: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """(all spans, well-formed spans); the field adds only what overlaps no well-formed span."""
    good = well_formed(text)
    begins = [s[0] for s in good]
    reach = list(accumulate((s[1] for s in good), max))  # how far the spans up to each one go
    added: list[Span] = []
    for start, end in zones(text):
        cuts, spans = candidates(text, start, end)
        for c in best(weights, len(cuts) - 1, spans) if spans else ():
            a, b = cuts[c.first], cuts[c.last]
            earlier = bisect_left(begins, b)
            if not earlier or reach[earlier - 1] <= a:
                added.append((a, b, c.kind))
    return sorted(good + added, key=lambda s: (s[0], KINDS.index(s[2]))), good


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its first kind in brackets."""
    pieces, end = [], 0
    for start, stop, kind in spans:
        if start >= end:
            pieces += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*pieces, text[end:]])


def _scan_texts(texts: pa.Array, weights: dict[str, float], clean: bool) -> list:
    """The fields of FOUND for each text; texts without a digit or an @ hold nothing."""
    out: list[list] = [[], [], [], [], []]
    likely = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for k, some in enumerate(likely):
        text = texts[k].as_py() if some else ""
        spans, good = find_personal_data(text, weights) if some else ([], [])
        left = Counter(good)
        fixed = []
        for n, s in enumerate(spans):
            if left[s]:
                left[s] -= 1
                fixed.append(n)
        for column, value in zip(out, ([s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans], fixed,
                                       redacted(text, spans) if clean and spans else None)):
            column.append(value)
    return out


def train(docs: DataFrame, text_column: str = "text", sample_docs: int = SAMPLE_DOCS) -> dict[str, float]:
    """Fit on at most ``sample_docs`` documents that hold a digit or an @, the same in each run.

    Texts of all lengths take part, each with at most ``SAMPLE_LENGTH`` characters.
    """
    text = F.col(quoted(text_column)).cast("string")
    spare = F.length(text) - SAMPLE_LENGTH
    piece = F.when(spare > 0, F.substring(text, (1 + F.pmod(F.xxhash64(text), spare)).cast("int"), F.lit(SAMPLE_LENGTH))).otherwise(text)
    sample = (docs.select(piece.alias("text")).where(F.col("text").rlike("[0-9@]"))
              .withColumn("place", F.xxhash64("text")))
    # ids by hash first, so that sorting never moves texts
    last = sample.select("place").distinct().orderBy("place").limit(sample_docs).agg(F.max("place")).first()[0]
    chosen = [] if last is None else sample.where(F.col("place") <= last).select("text").distinct().collect()
    return fit([r["text"] for r in chosen])


def scan_personal_data(docs: DataFrame, weights: dict[str, float], keep: list[str], text_column: str = "text",
                       clean: bool = False) -> DataFrame:
    """Personal data in each document, as ``row`` (the kept columns) and ``found``.

    ``found`` has ``starts``, ``ends`` (exclusive, code points) and ``kinds`` of all spans
    by start and kind, ``fixed`` (the places in these lists of the well-formed ones) and,
    if asked for, ``clean`` (the redacted text, null if there is nothing to redact). Null
    and empty texts have no spans.
    """
    return scan(docs, text_column, keep, FOUND, lambda texts: _scan_texts(texts, weights, clean))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All documents with personal data replaced by its kind in brackets; other columns stay."""
    found = scan_personal_data(docs, train(docs, text_column), docs.columns, text_column, clean=True)
    text = F.coalesce("found.clean", F.col("row")[text_column])
    return found.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
