"""Mixes documents so that each domain gets its share of all tokens.

A classifier fitted on labelled documents gives every document a probability
for each domain. Projected-gradient least squares then finds a nonnegative
rate per document, close to one, for which the expected tokens of the domains
match their targets. Spark sums over all documents in each step; only these
sums, one per domain, reach the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasebill.llm.staging import staged

# Shares of all tokens that each domain should have.
TARGET_SHARES = {"clean": 0.98, "poor": 0.01, "toxic": 0.01}
LABELLED_ROWS = 20_000
MARKS = "!%$&*#|"
COMMON = 0.02  # share of a domain's documents that have the word
LEAST_DOCUMENTS = 5  # that have the word, in the same domain
SMOOTHING = 0.001  # cost of the squared weights of words
TOLERANCE = 1e-5  # of all tokens
LEAST_RATE = 0.001  # thins documents out, but keeps each of them possible
PATIENCE = 25  # steps without a gap smaller by a hundredth, after which targets count as out of reach

_log = logging.getLogger(__name__)


def domain_of_label() -> Column:
    """The domain that a row of the label table (quality, toxic) stands for."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")


def _words(text: Column) -> Column:
    """Lower-case words without full stops and commas; other marks are words of their own."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for mark in "\n.,":
        plain = F.replace(plain, F.lit(mark), F.lit(" "))
    for mark in MARKS:
        plain = F.replace(plain, F.lit(mark), F.lit(f" {mark} "))
    return F.array_remove(F.split(plain, " "), "")


def _traits(words: Column) -> Column:
    """A text's different words, and the share of repeated ones in tenths as one more."""
    different = F.array_distinct(words)
    repeated = F.floor(10 * (1 - F.size(different) / F.greatest(F.lit(1), F.size(words))))
    return F.concat(different, F.array(F.concat(F.lit("repeated "), repeated.cast("string"))))


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str],
                rows: int = LABELLED_ROWS) -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    """A logistic regression of the domain on the traits of a text, as a vectorizer and a classifier.

    Fitted on at most ``rows`` rows of ``labelled`` (doc_id, domain) whose
    documents are in ``docs``; labels of others count for nothing. Every
    trait that is common in some domain has a weight; smoothing keeps weights
    small where few documents speak for them. Each domain also has one
    document without traits, so that none is impossible.
    """
    present = labelled.where(F.col("domain").isin(domains)).join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = staged(present.orderBy(F.xxhash64("doc_id")).limit(rows), "chosen-labels")
    sizes = {r["domain"]: r["count"] for r in chosen.groupBy("domain").count().collect()}
    found = staged(docs.join(F.broadcast(chosen), "doc_id").select("domain", _traits(_words(F.col("text"))).alias("traits")),
                   "labelled-traits")
    common = reduce(lambda a, b: a | b, [F.col(d) >= max(LEAST_DOCUMENTS, COMMON * sizes.get(d, 0)) for d in domains])
    counts = found.select("domain", F.explode("traits").alias("t")).groupBy("t").pivot("domain", domains).count().na.fill(0)
    traits = sorted(r["t"] for r in counts.where(common).select("t").collect())
    vectorizer = CountVectorizerModel.from_vocabulary(traits or [" "], "traits", "vector", binary=True)
    blank = docs.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, domains))).alias("domain"),
                                              F.array().cast("array<string>").alias("traits"))
    numbered = found.unionByName(blank).withColumn("label", F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1.0)
    regression = LogisticRegression(featuresCol="vector", family="multinomial", regParam=SMOOTHING, standardization=False)
    return vectorizer, regression.fit(vectorizer.transform(numbered.coalesce(8)).select("vector", "label"))


def domain_posteriors(docs: DataFrame, model: tuple[CountVectorizerModel, LogisticRegressionModel],
                      domains: list[str]) -> DataFrame:
    """doc_id, tokens (words) and the probability of every domain, one row per input row; null text is empty."""
    vectorizer, classifier = model
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    traits = words.select("doc_id", F.size("words").cast("long").alias("tokens"), _traits(F.col("words")).alias("traits"))
    found = classifier.transform(vectorizer.transform(traits)).select(
        "doc_id", "tokens", vector_to_array("probability").alias("p"))
    # Rounded, so that alike documents can be counted together.
    rounded = [F.round(F.col("p")[k], 3) for k in range(1, len(domains))]
    return found.select("doc_id", "tokens", (1 - reduce(lambda a, b: a + b, rounded)).alias(f"p_{domains[0]}"),
                        *[p.alias(f"p_{d}") for d, p in zip(domains[1:], rounded)])


def target_tokens(mass: dict[str, float], shares: dict[str, float]) -> dict[str, float]:
    """Tokens wanted per domain: as many as there are, or more if the largest domain would shrink otherwise."""
    largest = max(shares, key=shares.get)
    total = max(sum(mass.values()), mass[largest] / shares[largest]) / sum(shares.values())
    return {d: total * s for d, s in shares.items()}


def _rate(steps: list[list[float]], p: list[Column]) -> Column:
    """A document's rate after ``steps``: each has its momentum, then what it takes off per unit of each domain."""
    if not steps:
        return F.lit(1.0)

    def move(at: Column, step: Column) -> Column:
        down = reduce(lambda a, b: a + b, [x * step[k + 1] for k, x in enumerate(p)])
        new = at["rate"] + step[0] * (at["rate"] - at["before"]) - down
        return F.struct(F.greatest(F.lit(LEAST_RATE), new).alias("rate"), at["rate"].alias("before"))

    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(taken, F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("before")), move, lambda at: at["rate"])


def fit_rates(posteriors: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Adds ``rate``: how often each document should be seen.

    The rates have the least squared distance between the domains' expected
    and wanted tokens, found by projected gradient steps with momentum that
    start at a rate of one: a step moves each rate against the gaps of its
    domains and lifts it back to ``LEAST_RATE`` where it falls below. Gaps are
    weighed by the inverse of the domains' common tokens, so that the first
    step already closes them unless it has to lift a rate. Documents with the
    same probabilities have the same rate and are summed up beforehand.
    Targets that no rates can meet are logged; the rates then come as close
    as they can.
    """
    domains = list(shares)
    p = [F.col(f"p_{d}") for d in domains]
    alike = staged(posteriors.groupBy(*p).agg(F.sum("tokens").alias("tokens")), "alike-posteriors")

    def sums(steps: list[list[float]], *values: Column) -> np.ndarray:
        seen = alike.select(*p, (F.col("tokens") * _rate(steps, p)).alias("seen"))
        return np.array(seen.agg(*[F.coalesce(F.sum(F.col("seen") * v), F.lit(0.0)) for v in values]).first(), dtype=float)

    common = sums([], *[a * b for a in p for b in p]).reshape(len(p), len(p))
    now = before = sums([], *p)
    total = now.sum()
    if not total:
        return posteriors.withColumn("rate", F.lit(1.0))
    wanted = np.array(list(target_tokens(dict(zip(domains, now.tolist())), shares).values()))
    wanted[now == 0] = 0
    weights = np.linalg.pinv(common, hermitian=True)
    cost = lambda at: (at - wanted) @ weights @ (at - wanted)
    steps, pace, least, since = [], 1.0, np.inf, 0
    while np.abs(now - wanted).max() > TOLERANCE * total and since < PATIENCE:
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        momentum = (pace - 1) / faster
        ahead = now + momentum * (now - before)
        steps.append([float(momentum), *(weights @ (ahead - wanted)).tolist()])
        before, now = now, sums(steps, *p)
        # Momentum that leads away from the targets starts anew.
        pace = faster if cost(now) <= cost(before) else 1.0
        least, since = (cost(now), 0) if cost(now) < 0.99 * least else (least, since + 1)
    for domain, has, wants in zip(domains, now, wanted):
        if abs(has - wants) > 1e-3 * total:
            _log.warning("Domain %s gets %.0f expected tokens; its target of %.0f is out of reach", domain, has, wants)
    return posteriors.withColumn("rate", _rate(steps, p))


def copies(rate: Column, favoured: Column) -> Column:
    """A whole number of copies that is the rate on average; a favoured document stays at least once."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = F.floor(rate + chance).cast("int")
    return F.when(favoured, F.greatest(F.lit(1), drawn)).otherwise(drawn)


def mix_documents(docs: DataFrame, labels: DataFrame, shares: dict[str, float] = TARGET_SHARES) -> DataFrame:
    """Posteriors, rate and copies of every row of ``docs`` (doc_id, text), given ``labels`` (doc_id, quality, toxic).

    Texts without words have no weight.
    A domain without any tokens stays without. Repeated rows and null ids get
    rates like any other; other columns are ignored.
    """
    labelled = labels.select("doc_id", domain_of_label().alias("domain"))
    model = fit_domains(docs.select("doc_id", "text"), labelled, list(shares))
    rated = fit_rates(staged(domain_posteriors(docs, model, list(shares)), "domain-posteriors"), shares)
    largest = max(shares, key=shares.get)
    return rated.withColumn("copies", copies(F.col("rate"), F.col(f"p_{largest}") >= 0.5))


def mixed(docs: DataFrame, labels: DataFrame, shares: dict[str, float] = TARGET_SHARES) -> DataFrame:
    """``docs`` with every document as often as its rate asks, all columns kept."""
    drawn = mix_documents(docs, labels, shares).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    found = rows.join(drawn, F.col("doc_id").eqNullSafe(F.col("mixed_id"))).where("copies > 0")
    return found.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
