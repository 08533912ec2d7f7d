"""Secrets in texts: known forms, and strings too random to be ordinary text.

Known forms are assignments of passwords and keys, access key ids and long runs
of hexadecimal digits.  Beside them, every run of 16 or more characters that
keys are written in is tested.  Its encoding is inferred from the signs it uses.

* A random string passes all of these tests of its encoding: the chi-squared
  test of equal use of all signs, the test of the number of runs, and the test
  of correlation between neighbours.
* Ordinary text hardly ever changes between lower case, upper case, digits and
  other signs within a word.  A string's p-value is the chance that text changes
  as often, or repeats its signs as rarely.  In runs of letters, which may be
  names written likeThisOne, the capital that starts a word is one change.

Digits alone, letters of one case and capitalised words change once at most, so that
nothing tells them from text; they are left out.

A false-discovery rate is then controlled over the whole corpus, separately for
each class of length, since short strings carry less evidence (the procedure of
Benjamini and Hochberg).  Null texts count as empty.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ["assign", "access", "hex", "random"]
UNCHANGING = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
WORD_START = re.compile(r"(?<![A-Z])[A-Z](?=[a-z])")
#: Signs of each encoding, the narrowest first.
ENCODINGS = [re.compile(p) for p in (r"[0-9a-f]+|[0-9A-F]+", r"[A-Z2-7]+=*", r"[A-Za-z]+", r"[A-Za-z0-9]+", r"[A-Za-z0-9+/_=-]+")]
SIGNS = [16, 32, 52, 62, 64]
CLASSES = str.maketrans({**{c: "a" for c in map(chr, range(97, 123))}, **{c: "A" for c in map(chr, range(65, 91))}, **{c: "0" for c in "0123456789"}})
#: The chance that text changes its class from one character to the next, and that two of its letters are equal.
TEXT_CHANGES, TEXT_EQUAL = 0.05, 0.07
PASS, FALSE_DISCOVERIES = 1e-4, 0.01
#: Least lengths of the classes within which false discoveries are controlled.
LENGTHS = [16, 20, 24, 32, 48]


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def at_least(k: int, n: int, p: float) -> float:
    """The chance of k or more successes in n.

    Terms are summed away from the mean, where they shrink, until they no longer change the sum.
    """
    above = k > n * p
    i = k if above else k - 1
    if i < 0 or k > n:
        return float(k <= n)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p))
    total, odds = 0.0, p / (1 - p)
    while total + term > total:
        total += term
        term *= (n - i) / (i + 1) * odds if above else i / (n - i + 1) / odds
        i += 1 if above else -1
    return min(1.0, total) if above else max(0.0, 1 - total)


def looks_random(value: str, signs: int) -> bool:
    """Whether a string passes every test of randomness in an encoding with this number of signs."""
    n, counts = len(value), Counter(value)
    chi = signs / n * sum(c * c for c in counts.values()) - n
    free = signs - 1
    wilson = ((max(chi, 1e-9) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    order = {c: i for i, c in enumerate(sorted(counts))}
    codes = [order[c] for c in value]
    middle = sorted(codes)[n // 2]
    above = [c >= middle for c in codes]
    high = sum(above)
    low, runs = n - high, 1 + sum(a != b for a, b in zip(above, above[1:], strict=False))
    mean = 1 + 2 * high * low / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centre = sum(codes) / n
    square = sum((c - centre) ** 2 for c in codes)
    serial = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:], strict=False)) / max(square, 1e-9)
    scores = (wilson, abs(runs - mean) / spread, abs(serial * n + 1) / math.sqrt(n))
    return len(counts) > 1 and all(normal_tail(z) > PASS for z in scores)


def text_chance(value: str) -> float:
    """The chance that ordinary text looks as random as this string."""
    n, kinds = len(value), value.translate(CLASSES)
    changed = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    if value.isalpha():
        changed -= len(WORD_START.findall(value))
    changes = at_least(changed, n - 1, TEXT_CHANGES)
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(value.lower()).values())
    repeats = normal_tail((pairs * TEXT_EQUAL - equal) / math.sqrt(pairs * TEXT_EQUAL * (1 + n * 0.02)))
    return min(1.0, 2 * min(changes, repeats) if changes < 0.05 else changes)


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]:
    """(start, kind, end) of the known forms, and (start, end, p-value) of other random-looking strings."""
    known = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    known += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS_KEY), (2, HEX)) for m in form.finditer(text)]
    known.sort()
    others, at, reach = [], 0, 0
    for m in KEY_LIKE.finditer(text):
        while at < len(known) and known[at][0] < m.end():  # both lists are in order, so each is read once
            reach = max(reach, known[at][2])
            at += 1
        if UNCHANGING.fullmatch(m[0]) or m.start() < reach:
            continue
        signs = next(n for form, n in zip(ENCODINGS, SIGNS, strict=True) if form.fullmatch(m[0]))
        if looks_random(m[0], signs):
            others.append((m.start(), m.end(), text_chance(m[0])))
    return known, others


SCANNED = "struct<known array<struct<start int, kind int, end int>>, others array<struct<start int, end int, p double>>>"


def scanned(text: Column) -> Column:
    """What `scan` finds in a text column."""
    known = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    others = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())]))

    @F.arrow_udf(SCANNED)
    def spans(texts: pa.Array) -> pa.Array:
        found = [scan(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays([_structs([k for k, _ in found], known), _structs([o for _, o in found], others)], ["known", "others"])

    return spans(text)


def _structs(rows: list[list[tuple]], kind: pa.ListType) -> pa.Array:
    names = [field.name for field in kind.value_type]
    return pa.array([[dict(zip(names, row, strict=True)) for row in found] for found in rows], kind)


def length_class(length: Column) -> Column:
    return sum((length >= n).cast("int") for n in LENGTHS)


def significant(candidates: DataFrame) -> dict[int, float]:
    """For each length class of `candidates(length, p)`, the greatest p-value that counts as a discovery.

    P-values are counted in steps of a tenth of a power of ten, so that the classes' counts are all that is collected.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-30)))), F.lit(300)).cast("int")
    steps = candidates.groupBy(length_class(F.col("length")).alias("class"), step.alias("step")).count().collect()
    limits = {}
    for of in {row["class"] for row in steps}:
        counts = sorted(((r["step"], r["count"]) for r in steps if r["class"] == of), reverse=True)
        total, seen, limits[of] = sum(c for _, c in counts), 0, 0.0
        for at, count in counts:
            seen += count
            if 10 ** (-at / 10) * total <= FALSE_DISCOVERIES * seen:
                limits[of] = 10 ** (-at / 10)
    return limits


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id and its `secrets`, an array of (start, kind, end) in characters, the end exclusive.

    Kinds number `KINDS`; the array is ordered by start, then kind.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id), scanned(F.col(text)).alias("found")).select(id, "found.*").checkpoint()
    candidates = found.select(F.explode("others").alias("c")).select((F.col("c.end") - F.col("c.start")).alias("length"), "c.p")
    limits = significant(candidates)

    def discovered(c: Column) -> Column:
        limit = F.lit(0.0)
        for of, p in limits.items():
            limit = F.when(length_class(c["end"] - c["start"]) == of, p).otherwise(limit)
        return c["p"] <= limit

    def span(start: Column, kind: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), kind.alias("kind"), end.alias("end"))

    added = F.transform(F.filter("others", discovered), lambda c: span(c["start"], F.lit(KINDS.index("random")), c["end"]))
    return found.select(id, F.array_sort(F.concat("known", added)).alias("secrets"))
