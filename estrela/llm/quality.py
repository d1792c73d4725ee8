"""Document quality: a text classifier whose verdicts lean on what is known about each site.

The classifier learns from labelled documents which words speak for low
quality or for toxicity, and how such documents look.  Sites then lend
strength: the mean verdict of a host is shrunk towards the global one, that of
each of its sections towards the host, both by an empirical Bayes prior fitted
to how much sites differ.  A site with few documents hardly moves its
documents; a large and consistently bad one does.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from estrela.llm.batches import documents, slices, stored

TARGETS = ("low_quality", "toxic")
#: Labelled documents that the classifier is fitted to, at most.
TRAINING_DOCUMENTS = 10_000
#: Labelled documents that a word must occur in before it counts as evidence.
LEAST_DOCUMENTS = 3
#: How far the record of a site may move a document, in log-odds.
SITE_LIMIT = 1.5
WORD_ENDS = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> tuple[str, ...]:
    """The bare word and its beginnings, which stand for its other forms and compounds."""
    bare = WORD_ENDS.sub("", word)
    return (bare, *(bare[:n] + "-" for n in (4, 6) if len(bare) > n)) if bare else ("",)


class Evidence(dict):
    """Word -> the strongest log-odds among its features; words are looked up once."""

    def __init__(self, log_odds: dict[str, float], limit: int = 500_000):
        super().__init__()
        self.log_odds, self.limit = log_odds, limit

    def __missing__(self, word: str) -> float:
        if len(self) > self.limit:
            self.clear()
        self[word] = value = max(self.log_odds.get(f, 0.0) for f in word_features(word))
        return value


@dataclass
class Classifier:
    """Per target: evidence of words, and a logistic model over a few figures of the document."""

    log_odds: list[dict[str, float]]
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray  # target x (figures + 1)

    def start(self) -> list[Evidence]:
        return [Evidence(t) for t in self.log_odds]

    def logits(self, evidence: list[Evidence], texts: list[str | None]) -> np.ndarray:
        """Log-odds of each target for each text."""
        x = (np.array([figures(t, evidence) for t in texts]).reshape(len(texts), -1) - self.means) / self.scales
        return np.clip(np.c_[x, np.ones(len(x))] @ self.weights.T, -12, 12)


def figures(text: str | None, evidence: list[Evidence]) -> list[float]:
    """What the logistic models see of a text."""
    text = text or ""
    found = text.split()
    distinct = set(text.lower().split())
    n = max(1, len(found))
    out = [
        math.log1p(len(found)),
        len(distinct) / n**0.9,
        sum(map(str.isupper, found)) / n,
        sum(map(str.isalpha, found)) / n,
        found.count("|") / n,
    ]
    for values in evidence:
        odds = np.fromiter(map(values.__getitem__, distinct), float, len(distinct))
        strong = odds[odds > 2.5]
        out += [math.log1p(len(strong)), len(strong) / max(1, len(odds)), float(strong.max(initial=0.0))]
    return out


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _word_evidence(labelled: DataFrame) -> list[dict[str, float]]:
    """Per target the features seen in enough positive documents, with their smoothed log-odds where these are above 1.

    Features are counted where the texts are; the driver gets only those that become evidence.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents of each feature: all of them, then those of each target.
        seen = [Counter() for _ in (None, *TARGETS)]

        def counts() -> pa.RecordBatch:
            found = {"feature": list(seen[0])} | {name: [c[f] for f in seen[0]] for name, c in zip(("n", *TARGETS), seen)}
            return pa.RecordBatch.from_pydict(found, schema=pa.schema([("feature", pa.string()), *[(c, pa.int64()) for c in ("n", *TARGETS)]]))

        for part in slices(batches, 64):
            for text, *labels in zip(*[part[c].to_pylist() for c in ("text", *TARGETS)]):
                features = {f for w in set((text or "").lower().split()) for f in word_features(w)}
                for counter, label in zip(seen, (1, *labels)):
                    if label:
                        counter.update(features)
            if len(seen[0]) > 200_000:
                yield counts()
                seen = [Counter() for _ in seen]
        yield counts()

    each = ", ".join(f"{c} long" for c in ("n", *TARGETS))
    words = labelled.mapInArrow(counted, f"feature string, {each}").groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *TARGETS)])
    total = labelled.agg(F.count("*").alias("n"), *[F.coalesce(F.sum(t), F.lit(0.0)).alias(t) for t in TARGETS]).first()
    out = []
    for target in TARGETS:
        positive, negative = max(1.0, total[target]), max(1.0, total["n"] - total[target])
        odds = F.log((F.col(target) + 0.5) / positive * negative / (F.col("n") - F.col(target) + 0.5))
        strong = words.where(F.col(target) >= LEAST_DOCUMENTS).select("feature", odds.alias("odds")).where("odds > 1")
        out.append({row["feature"]: row["odds"] for row in strong.toLocalIterator()})
    return out


def fit_classifier(labelled: DataFrame) -> Classifier:
    """Fit to a stored table of texts with one 0/1 column per target.

    Words are weighed on the documents whose ``half`` is 0 and the logistic
    models fitted on the others, so that chance words get no credit.  Of the
    latter the driver gets one short row each.
    """
    log_odds = _word_evidence(labelled.where("half = 0"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = [Evidence(t) for t in log_odds]
        for part in slices(batches, 64):
            found = [figures(t, evidence) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": pa.array(found, pa.list_(pa.float64()))} | {t: part[t] for t in TARGETS})

    each = ", ".join(f"{t} double" for t in TARGETS)
    rows = labelled.where("half = 1").mapInArrow(described, f"x array<double>, {each}").collect()
    x = np.array([r["x"] for r in rows] or [figures(None, [Evidence(t) for t in log_odds])])
    means, scales = x.mean(axis=0), x.std(axis=0) + 1e-6
    y = np.array([[r[t] for t in TARGETS] for r in rows] or [[0.0] * len(TARGETS)])
    weights = np.array([_logistic((x - means) / scales, y[:, k]) for k in range(len(TARGETS))])
    return Classifier(log_odds, means, scales, weights)


def train(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Classifier:
    """Fit a classifier to at most ``training_documents`` labelled documents, chosen by the hash of their ids.

    ``labels`` has doc_id, quality (1: good) and toxic (1: toxic); rows with a
    null are left out.  Documents that share a chosen id all take part.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    verdicts = [(1 - F.col("quality")).cast("double").alias("low_quality"), F.col("toxic").cast("double").alias("toxic")]
    order = F.xxhash64("doc_id")
    chosen = known.select("doc_id", F.pmod(order, F.lit(2)).alias("half"), *verdicts).orderBy(order, "doc_id").limit(training_documents)
    # At most ``training_documents`` short rows, so the documents needn't move.
    return fit_classifier(stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled-texts"))


def classify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with a column ``<target>_logit`` for each target, from the text alone."""
    names = [f"{t}_logit" for t in TARGETS]
    rest = docs.drop(*names)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = classifier.start()
        for part in slices(batches):
            logits = classifier.logits(evidence, part["text"].to_pylist())
            for k, name in enumerate(names):
                part = part.append_column(name, pa.array(logits[:, k], pa.float64()))
            yield part

    return rest.mapInArrow(score, StructType([*rest.schema, *[StructField(name, DoubleType()) for name in names]]))


def _shrunk(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (total + strength * prior) / (n + strength)


def site_rates(scored: DataFrame, host: str, section: str) -> DataFrame:
    """Per (host, section) the shift in log-odds that its record suggests for each target.

    A group's mean probability is shrunk towards its parent's: section to
    host, host to all documents.  The prior's strength follows from how much
    hosts differ beyond chance (method of moments).
    """
    p = {t: 1 / (1 + F.exp(-F.col(f"{t}_logit"))) for t in TARGETS}
    sections = scored.groupBy(F.col(host).alias("host"), F.col(section).alias("section")).agg(
        F.count("*").alias("n"), *[F.sum(p[t]).alias(t) for t in TARGETS]
    )
    hosts = sections.groupBy("host").agg(F.sum("n").alias("host_n"), *[F.sum(t).alias(f"host_{t}") for t in TARGETS])
    world = hosts.agg(
        F.sum("host_n").alias("all_n"),
        F.count("*").alias("all_hosts"),
        *[F.sum(f"host_{t}").alias(f"all_{t}") for t in TARGETS],
        *[F.sum(F.col(f"host_{t}") ** 2 / F.col("host_n")).alias(f"square_{t}") for t in TARGETS],
    )
    out = sections.join(hosts, sections["host"].eqNullSafe(hosts["host"])).drop(hosts["host"]).crossJoin(F.broadcast(world))
    shifts = []
    for t in TARGETS:
        rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col(f"all_{t}") / F.col("all_n")))
        chance = rate * (1 - rate)
        between = (F.col(f"square_{t}") - F.col("all_n") * rate**2 - (F.col("all_hosts") - 1) * chance) / F.col("all_n")
        strength = F.greatest(F.lit(5.0), F.least(F.lit(1e6), chance / F.greatest(between, F.lit(1e-9)) - 1))
        of_host = _shrunk(F.col(f"host_{t}"), F.col("host_n"), rate, strength)
        of_section = _shrunk(F.col(t), F.col("n"), of_host, strength)
        shift = F.log(of_section / (1 - of_section)) - F.log(rate / (1 - rate))
        shifts.append(F.greatest(F.lit(-SITE_LIMIT), F.least(F.lit(SITE_LIMIT), shift)).alias(f"{t}_shift"))
    return out.select("host", "section", *shifts)


def judge(scored: DataFrame, *, host: str = "source", section: str = "lang") -> DataFrame:
    """Documents from ``classify`` with the probability of each target and ``rejected``, true where one is above a half.

    ``scored`` is read twice, for the sites' records and for the verdicts, so
    it should be a stored table.  Hosts and sections are columns of it; null
    is a group of its own.  A null text is judged as an empty one.  Columns
    named like the new ones are replaced.
    """
    new = [f"p_{t}" for t in TARGETS]
    kept = [c for c in scored.columns if c not in (*new, "rejected", *[f"{t}_logit" for t in TARGETS])]
    sites = stored(site_rates(scored, host, section), "site-rates")
    joined = scored.join(sites, scored[host].eqNullSafe(sites["host"]) & scored[section].eqNullSafe(sites["section"]), "left")
    odds = [scored[f"{t}_logit"] + F.coalesce(sites[f"{t}_shift"], F.lit(0.0)) for t in TARGETS]
    return joined.select(
        *[scored[c] for c in kept], *[(1 / (1 + F.exp(-o))).alias(n) for o, n in zip(odds, new)], (F.greatest(*odds) > 0).alias("rejected")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every document."""
    docs = documents(spark, source_dir)
    classifier = train(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
    scored = stored(classify(docs.select("doc_id", "text", "source", "lang"), classifier).drop("text"), "scores")
    return judge(scored).select("doc_id", "source", "lang", "p_low_quality", "p_toxic", (~F.col("rejected")).alias("kept"))
