"""Mixing documents so that the tokens of each domain meet target weights.

Documents belong to domains softly: a classifier, fitted on a table that labels
some of them, gives every document a probability for each domain.  A document
repeated r times then adds r x tokens x probability to each domain.  The rates r
start at 1 and move against the gradient of the squared distance from the
targets, projected to what is not below zero, until no step lowers it any more.
A step is one number per domain and all steps add up before the projection, so
the rates are known by their sum, and every pass over the documents returns only
sums over domains.  Steps are scaled by the overlap of the domains among the
documents that still count, which takes a few passes instead of hundreds.  Where
no rates can meet the targets, the closest shares are reached and a warning
names what remains.

Tokens are words between white space.  Null texts count as empty and have the
rate that their probabilities give; a domain without labelled documents can't
be met and is reported as an error.
"""

from __future__ import annotations

import warnings
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.llm.features import STRUCTURE, Sparse, text_blocks, text_features

BITS = 18
#: Labelled documents that the classifier is fitted on, dealt over the domains by their shares, and the least for each domain that has as many.
SAMPLE, LEAST = 6000, 200
EPOCHS = 10
BATCH = 32
WORD_VALUE = 0.25
#: How much rates near 1 count against the squared distance from the targets; it settles which of many exact rates are taken.
NEARNESS = 1e-7
#: Greatest distance of a domain's share from its target that goes without a warning.
TOLERANCE = 1e-3


class Domains(NamedTuple):
    names: list[str]
    bias: np.ndarray
    weights: np.ndarray  # feature by domain

    def posterior(self, x: Sparse) -> np.ndarray:
        starts = np.flatnonzero(np.diff(x.owner, prepend=-1))
        z = self.bias + np.add.reduceat(x.value[:, None] * self.weights[x.feature], starts)
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _presence(x: Sparse) -> Sparse:
    """Words count by presence alone, so that one telling word decides in a long text too."""
    return x._replace(value=np.where(x.feature < 1 << BITS, np.float32(WORD_VALUE), x.value))


def draw(known: DataFrame) -> DataFrame:
    """A sample of `known(labelled_id, domain)` with rows of every domain, and the weight that gives each domain its true share."""
    sizes = {row["domain"]: row["count"] for row in known.groupBy("domain").count().collect()}
    total, drawn = sum(sizes.values()), []
    for domain, size in sorted(sizes.items()):
        rows = min(size, max(LEAST, round(SAMPLE * size / total)))
        weight = size / total * min(SAMPLE, total) / rows
        of = known.where(F.col("domain") == domain).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
        drawn.append(of.withColumn("weight", F.lit(weight)))
    return reduce(DataFrame.unionByName, drawn, known.limit(0).withColumn("weight", F.lit(1.0)))


def fit_domains(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text") -> Domains:
    """Learn the domains of `labelled(id, domain)` from the texts of those documents."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id).alias("labelled_id"), F.col(text).alias("text"))
    known = labelled.select(F.col(id).alias("labelled_id"), "domain").where("labelled_id IS NOT NULL AND domain IS NOT NULL")
    drawn = draw(known.join(texts.select("labelled_id"), "labelled_id", "left_semi").checkpoint())

    def rows(batches):
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text")):
                x = _presence(text_features(block, BITS)[0])
                ends = pa.array(np.searchsorted(x.owner, np.arange(block.texts + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (x.feature.astype(np.int32), x.value)]
                own = [batch.column(c).slice(at, block.texts) for c in ("domain", "weight")]
                yield pa.record_batch([*own, *lists], ["domain", "weight", "feature", "value"])
                at += block.texts

    sample = texts.join(F.broadcast(drawn), "labelled_id").select("domain", "weight", "text")
    table = sample.mapInArrow(rows, "domain string, weight double, feature array<int>, value array<float>").toArrow()
    names, y = np.unique(table["domain"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    weights, bias = np.zeros(((1 << BITS) + len(STRUCTURE), len(names)), np.float32), np.zeros(len(names), np.float32)
    seen, random = np.full(weights.shape, 1e-4, np.float32), np.random.default_rng(7)
    share = table["weight"].to_numpy().astype(np.float32)[:, None]
    features, values = (table[c].combine_chunks() for c in ("feature", "value"))
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for part in (order[i : i + BATCH] for i in range(0, len(y), BATCH)):
            f, v = features.take(pa.array(part)), values.take(pa.array(part))
            x = Sparse(np.repeat(np.arange(len(part)), f.value_lengths()), f.flatten().to_numpy(), v.flatten().to_numpy())
            off = share[part] * (Domains(list(names), bias, weights).posterior(x) - np.eye(len(names), dtype=np.float32)[y[part]])
            bias -= 0.05 * off.mean(axis=0)
            by = np.argsort(x.feature, kind="stable")
            used, starts = np.unique(x.feature[by], return_index=True)
            step = np.add.reduceat((off[x.owner] * x.value[:, None])[by], starts)
            seen[used] += step**2
            weights[used] -= 0.2 * step / np.sqrt(seen[used])
    return Domains([str(n) for n in names], bias, weights)


def membership(text: Column, domains: Domains) -> Column:
    """A struct with a text's number of tokens and its probability for each domain."""

    @F.arrow_udf("struct<tokens long, posterior array<double>>")
    def soft(texts: pa.Array) -> pa.Array:
        tokens, posterior = [np.empty(0, np.int64)], [np.empty((0, len(domains.names)))]
        for block in text_blocks(texts):
            x, words = text_features(block, BITS)
            tokens.append(words)
            posterior.append(domains.posterior(_presence(x)))
        tokens, posterior = np.concatenate(tokens), np.concatenate(posterior).astype(float)
        ends = pa.array(np.arange(len(tokens) + 1) * len(domains.names), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(tokens), pa.ListArray.from_arrays(ends, pa.array(posterior.ravel()))], ["tokens", "posterior"]
        )

    return soft(text)


class Rates(NamedTuple):
    moved: np.ndarray  # the sum of all steps, one number per domain
    shares: np.ndarray  # what each domain then holds of the present total


def rate(posterior: Column, rates: Rates) -> Column:
    """The rate of a document after all steps of the projected gradient."""
    moved = sum((posterior[k] * float(m) for k, m in enumerate(rates.moved)), F.lit(0.0))
    return F.greatest(F.lit(0.0), 1.0 - moved)


def fit_rates(members: DataFrame, targets: np.ndarray) -> Rates:
    """Rates that bring the expected tokens of `members(tokens, posterior)` as close to these shares of their total as can be."""
    k, targets = len(targets), np.asarray(targets, float)
    p = [F.col("posterior")[i] for i in range(k)]
    total = float(members.agg(F.sum("tokens")).first()[0] or 0)
    if not total:
        return Rates(np.zeros(k), np.zeros(k))

    def measure(moved: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """The objective after these steps, its gradient, the overlap of domains that still counts, and their shares."""
        held = members.select("tokens", "posterior", rate(F.col("posterior"), Rates(moved, moved)).alias("r"))
        counted = F.when(F.col("r") > 0, F.col("tokens")).otherwise(0)
        sums = [F.sum(F.col("tokens") * F.col("r") * x) for x in (F.col("r"), *p)]
        row = np.array(held.agg(*sums, *(F.sum(counted * x * y) for x in p for y in p)).first(), float) / total
        objective = row[0] / 2 + targets @ moved + NEARNESS / 2 * moved @ moved
        return objective, targets - row[1 : k + 1] + NEARNESS * moved, row[k + 1 :].reshape(k, k), row[1 : k + 1]

    moved = np.zeros(k)
    objective, gradient, overlap, shares = measure(moved)
    while True:
        step = np.linalg.solve(overlap + NEARNESS * np.eye(k), gradient)
        expected, part = gradient @ step, 1.0
        if expected <= 1e-15:
            return Rates(moved, shares)
        found = measure(moved - step)
        while found[0] > objective - 1e-4 * part * expected:
            part /= 2
            if part < 1e-9:  # nothing is left to gain but rounding errors
                return Rates(moved, shares)
            found = measure(moved - part * step)
        moved = moved - part * step
        objective, gradient, overlap, shares = found


class Mixture(NamedTuple):
    domains: Domains
    rates: Rates
    members: DataFrame  # id, tokens and posterior of the documents that it was fitted on


def fit(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id: str = "doc_id", text: str = "text") -> Mixture:
    """Learn the domains and the rates that give each its share `targets[domain]` of the tokens."""
    domains = fit_domains(docs, labelled, id, text)
    scored = docs.select(F.col(id).alias("id"), membership(F.col(text), domains).alias("m"))
    members = scored.select("id", "m.tokens", "m.posterior").checkpoint()
    if set(domains.names) != set(targets):
        if members.isEmpty():
            return Mixture(domains, Rates(np.zeros(0), np.zeros(0)), members)
        raise ValueError(f"targets are for {sorted(targets)}, labelled documents for {domains.names}")
    wanted = np.array([targets[name] for name in domains.names])
    wanted = wanted / wanted.sum()
    rates = fit_rates(members, wanted)
    if np.abs(rates.shares - wanted).max() > TOLERANCE and rates.shares.any():
        reached = ", ".join(f"{name} {share:.4f} for {target:.4f}" for name, share, target in zip(domains.names, rates.shares, wanted, strict=True))
        warnings.warn(f"no rates meet the target shares; the closest are: {reached}", stacklevel=2)
    return Mixture(domains, rates, members)


def copies(rate: Column, id: Column, seed: int = 1) -> Column:
    """How often a document is taken: its rate rounded up or down, by a hash of its id, so that the mean is kept."""
    draw = F.pmod(F.xxhash64(id, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + draw).cast("int")


def weigh(mixture: Mixture, id: str = "doc_id") -> DataFrame:
    """One row per document that the mixture was fitted on: id, tokens, probability of each domain (a map), rate and copies."""
    names = F.array(*(F.lit(n) for n in mixture.domains.names))
    rated = mixture.members.withColumn("rate", rate(F.col("posterior"), mixture.rates))
    return rated.select(
        F.col("id").alias(id), "tokens", F.map_from_arrays(names, "posterior").alias("domains"), "rate", copies(F.col("rate"), F.col("id")).alias("copies")
    )


def mix(docs: DataFrame, mixture: Mixture, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, each as often as its rate says."""
    rows = docs.select(F.struct("*").alias("doc"))
    weighed = rows.withColumn("m", membership(F.col(f"doc.`{text}`"), mixture.domains))
    taken = copies(rate(F.col("m.posterior"), mixture.rates), F.col(f"doc.`{id}`"))
    return weighed.select(F.explode(F.array_repeat("doc", taken)).alias("doc")).select("doc.*")
