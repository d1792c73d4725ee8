"""Personal data in documents: fixed patterns, and a skip-chain model for what they miss.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  A
conditional random field then looks at every word with a digit or an @.  Words
in a row influence each other, and so do distant words that repeat the same
characters: a number that is a phone number in one place is likely one in
another, where it lacks the plus sign.  Belief propagation over these links
settles the labels of a document together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents, slices

KINDS = ("email", "ip", "card", "phone")
#: An address is a run of these before an @, and a domain after it.
LOCAL_PART = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
TELLING = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]")

#: Documents with labelled words that the model is fitted to, at most.
TRAINING_DOCUMENTS = 2_000
FEATURES = 1 << 12
#: Messages have settled when none changes by more; steps shrink by the second figure each round, so they always do.
SETTLED, SHRINKING = 1e-3, 0.97

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """The check that payment card numbers pass."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the run before each @, as far back as no other match took it, and its domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _byte(part: str) -> bool:
    """Whether a run of digits is a number up to 255, with any zeros before it."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or "0") < 256


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns in order of start and kind; those that fail their check are dropped."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    if DIGITS.search(text):
        spans += [(*m.span(), 1) for m in IP.finditer(text) if all(map(_byte, m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), 2))
        spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


@dataclass
class Chain:
    """The candidate words of one or more documents as one graph."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # word x feature numbers
    edges: np.ndarray  # pairs of words in a row
    skips: np.ndarray  # pairs of a word and its next repeat
    shared: np.ndarray  # pairs of a word and the number of its repeated text


def _shape(word: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[0-9]", "d", re.sub(r"[^\W\d_]", "x", word)))


def _feature(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "replace"), digest_size=4).digest(), "big") % FEATURES


def chain(text: str) -> Chain:
    """Words with a digit or an @, their features, and links in a row and between repeats."""
    found = [m.span() for m in WORD.finditer(text) if TELLING.search(text, *m.span())]
    words = [text[a:b].strip(".,;:!?\"'") for a, b in found]
    shapes = ["", *map(_shape, words), ""]
    near = [a - b <= 2 for (a, _), (_, b) in zip(found[1:], found)]
    features, same = [], {}
    for i, word in enumerate(words):
        digits = "".join(DIGITS.findall(word))
        before = shapes[i] if i and near[i - 1] else ""
        after = shapes[i + 2] if i < len(near) and near[i] else ""
        features.append(
            [_feature("shape", shapes[i + 1]), _feature("digits", len(digits)), _feature("before", before), _feature("after", after), _feature("any")]
        )
        key = digits if len(digits) >= 7 else word.lower()
        if len(key) >= 5:
            same.setdefault(key, []).append(i)
    edges = [(i, i + 1) for i, close in enumerate(near) if close]
    repeated = [places for places in same.values() if len(places) > 1]
    skips = [pair for places in repeated for pair in zip(places, places[1:])]
    shared = [(i, k) for k, places in enumerate(repeated) for i in places]
    pairs = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    return Chain(found, np.array(features, dtype=np.int64).reshape(-1, 5), pairs(edges), pairs(skips), pairs(shared))


def _labels(words: Chain, spans: list[Span]) -> np.ndarray:
    """0, or 1 + the kind of the pattern match that covers most of a word."""
    labels, at = np.zeros(len(words.spans), dtype=np.int64), 0
    for i, (a, b) in enumerate(words.spans):
        while at < len(spans) and spans[at][1] <= a:
            at += 1
        for start, end, kind in spans[at:]:
            if start >= b:
                break
            if min(b, end) - max(a, start) > (b - a) / 2:
                labels[i] = kind + 1
                break
    return labels


@dataclass
class SkipChain:
    """Potentials of the random field, as logarithms."""

    unary: np.ndarray  # feature x label
    row: np.ndarray  # label x label, words in a row
    repeat: np.ndarray  # label x label, repeated words

    def beliefs(self, words: Chain) -> np.ndarray:
        """Label probabilities of each word by loopy sum-product message passing.

        All repeats of a text are linked to one node that stands for it, so a
        clear mention reaches the last of them as fast as the next.
        """
        n = len(words.features)
        scores = self.unary[words.features].sum(axis=1)
        scores = np.concatenate([scores, np.zeros((words.shared[:, 1].max(initial=-1) + 1, scores.shape[1]))])
        ends = np.concatenate([words.edges, words.shared + [0, n]])
        potentials = np.concatenate(
            [np.broadcast_to(self.row, (len(words.edges), *self.row.shape)), np.broadcast_to(self.repeat, (len(words.shared), *self.repeat.shape))]
        )
        source, target = np.r_[ends[:, 0], ends[:, 1]], np.r_[ends[:, 1], ends[:, 0]]
        potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(ends))
        messages, step, change = np.zeros((len(source), scores.shape[1])), 0.5, 1.0
        while len(source) and change > SETTLED:
            total = scores.copy()
            np.add.at(total, target, messages)
            sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potentials, axis=1)
            moved = step * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True) - messages)
            messages, step, change = messages + moved, step * SHRINKING, np.abs(moved).max()
        np.add.at(scores, target, messages)
        return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))[:n]


def fit(texts: Iterable[str]) -> SkipChain:
    """Fit potentials to the pattern matches in ``texts``: word features by logistic regression, links by counting."""
    n = len(KINDS) + 1
    known = [(words := chain(t), _labels(words, pattern_spans(t))) for t in texts]
    chains, labels = [c for c, _ in known], [y for _, y in known]
    row, repeat = np.full((n, n), 0.5), np.full((n, n), 0.5) + 2 * np.eye(n)
    for c, y in zip(chains, labels):
        np.add.at(row, (y[c.edges[:, 0]], y[c.edges[:, 1]]), 1)
        np.add.at(repeat, (y[c.skips[:, 0]], y[c.skips[:, 1]]), 1)
    unary = np.zeros((FEATURES, n))
    if sum(map(len, labels)):
        x, y = np.concatenate([c.features for c in chains]), np.concatenate(labels)
        target = np.eye(n)[y]
        for _ in range(200):
            scores = unary[x].sum(axis=1)
            p = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
            step = np.zeros_like(unary)
            np.add.at(step, x, (target - p)[:, None, :])
            seen = np.bincount(x.ravel(), minlength=FEATURES)[:, None]
            unary += 0.5 * (step - 0.01 * unary) / np.maximum(1, seen)
    # How much likelier two labels meet than by chance; the words' own scores carry the chances.
    ratio = lambda m: np.log(m * m.sum() / np.outer(m.sum(axis=1), m.sum(axis=0)))
    return SkipChain(unary, np.clip(ratio(row), -2, 2), np.clip(ratio(repeat), -3, 3))


def find_spans(text: str | None, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """Pattern matches, and these together with the spans that the model adds.

    An added span is a run of words with the same label that touches no
    pattern match.
    """
    text = text or ""
    base = pattern_spans(text)
    words = chain(text) if "@" in text or DIGITS.search(text) else None
    if words is None or not words.spans:
        return base, base
    beliefs = model.beliefs(words)
    taken, added = _covered(words.spans, base), []
    in_row = {int(b) for _, b in words.edges}
    for i, label in enumerate(beliefs.argmax(axis=1)):
        if label and not taken[i]:
            start, end = words.spans[i]
            if added and i in in_row and added[-1][3] == i - 1 and added[-1][2] == label - 1:
                start = added.pop()[0]
            added.append((start, end, int(label) - 1, i))
    return base, sorted(base + [s[:3] for s in added], key=lambda s: (s[0], s[2]))


def _covered(words: list[tuple[int, int]], spans: list[Span]) -> list[bool]:
    """Whether each word shares a character with one of ``spans``."""
    out, at, reach = [], 0, -1
    for a, b in words:
        while at < len(spans) and spans[at][0] < b:
            reach = max(reach, spans[at][1])
            at += 1
        out.append(reach > a)
    return out


def write_spans(spans: list[Span]) -> str:
    """kind:start:end of each span, in characters with an exclusive end."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> SkipChain:
    """Fit the model to at most ``training_documents`` different texts with a digit or an @, those of smallest hash.

    The hashes alone decide, so no task gathers more texts than these.
    """
    usable = docs.select(F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("hash")).where(F.col("text").rlike("[0-9@]"))
    limit = usable.select("hash").distinct().orderBy("hash").limit(training_documents).agg(F.max("hash")).first()[0]
    chosen = usable.where(F.col("hash") <= F.lit(limit)).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    return fit(row["text"] for row in chosen.toLocalIterator())


def personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """Per document the number of pattern matches of each kind, those matches, and all spans.

    A null text has none.  Rows with a null or repeated ``doc_id`` are
    searched like any other.
    """
    counts = [f"n_{k}" for k in KINDS]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [find_spans(t, model) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part["doc_id"]}
                | {c: pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k, c in enumerate(counts)}
                | {"base_spans": pa.array([write_spans(b) for b, _ in found]), "spans": pa.array([write_spans(s) for _, s in found])}
            )

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_spans string, spans string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents; the pattern matches are told by their checksum."""
    docs = documents(spark, source_dir)
    found = personal_data(docs, train(docs))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
