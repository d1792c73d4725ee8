"""Finding benchmark passages in training documents with a positional inverted index.

The questions come first: from the benchmark's phrases follow the terms that
can ever be asked for.  One pass over the documents counts those terms, so
that every phrase knows its rarest ones.  A second pass stores the postings
(term, text, positions) that can take part in a match, which are those near an
occurrence of some phrase's rarest term.  A phrase is then answered from its
rarest term outwards: each posting, less the term's offset in the phrase,
proposes a start, and a start stands if the second rarest and then all other
terms have postings at their offsets.  Copies of a text share one entry.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents, slices, stored

PHRASE_WORDS = 10
#: Phrases answered per pass over the documents: bounds the terms that every task holds.
PHRASES_PER_PASS = 500_000

#: Bytes that are no letters or digits separate words; letters A-Z become small. Bytes of other scripts stay.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

INDEX = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_key", pa.binary()),
        ("n_words", pa.int64()),
        ("term", pa.string()),
        ("positions", pa.list_(pa.int32())),
    ]
)
INDEX_DDL = "doc_id long, text_key binary, n_words long, term string, positions array<int>"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for null."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def phrases(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Each distinct (item_id, phrase): all runs of ``phrase_words`` words, or a shorter item as a whole."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = {
                (item_id, b" ".join(found[i : i + phrase_words]).decode())
                for item_id, found in zip(part["item_id"].to_pylist(), map(words, part["text"].to_pylist()))
                if found
                for i in range(max(1, len(found) - phrase_words + 1))
            }
            yield pa.RecordBatch.from_pydict(
                {"item_id": pa.array([r[0] for r in rows], pa.string()), "phrase": pa.array([r[1] for r in rows], pa.string())}
            )

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), F.col("text").cast("string"))
    return named.mapInArrow(runs, "item_id string, phrase string").distinct()


def term_counts(docs: DataFrame, terms: frozenset[bytes]) -> DataFrame:
    """How often each of ``terms`` occurs in all documents; absent ones are left out."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in part["text"].to_pylist():
                total.update(filter(terms.__contains__, words(text)))
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array([t.decode() for t in total], pa.string()), "n": pa.array(total.values(), pa.int64())}
        )

    return docs.select("text").mapInArrow(counts, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def index_documents(docs: DataFrame, terms: frozenset[bytes], rare: frozenset[bytes], reach: int) -> DataFrame:
    """One row per document with its number of words, and one per posting list of ``terms`` within ``reach`` words of a ``rare`` one."""

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                found = words(text)
                key = hashlib.blake2b((text or "").encode("utf-8", "replace"), digest_size=16).digest()
                rows.append((doc_id, key, len(found), None, None))
                lists: dict[bytes, list[int]] = {}
                done = 0
                for at in [i for i, w in enumerate(found) if w in rare]:
                    for i in range(max(done, at - reach), min(len(found), at + reach + 1)):
                        if found[i] in terms:
                            lists.setdefault(found[i], []).append(i)
                    done = max(done, min(len(found), at + reach + 1))
                rows += [(None, key, None, term.decode("utf-8", "replace"), places) for term, places in lists.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), INDEX)], schema=INDEX)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(postings, INDEX_DDL)


def find_phrases(postings: DataFrame, asked: DataFrame) -> DataFrame:
    """Exact occurrences (text_key, phrase, start, length) of ``asked`` phrases with their two rarest terms."""
    places = postings.select("text_key", "term", F.explode("positions").alias("position"))
    terms = F.split("phrase", " ")
    starts = (
        places.join(asked.withColumnRenamed("rarest", "term"), "term")
        .select("text_key", "phrase", "second", "second_at", (F.col("position") - F.col("rarest_at")).alias("start"))
        .where("start >= 0")
    )
    second = places.select("text_key", F.col("term").alias("second"), F.col("position").alias("at"))
    likely = starts.withColumn("at", F.col("start") + F.col("second_at")).join(second, ["text_key", "second", "at"])
    needed = likely.select("text_key", "phrase", "start", F.size(terms).alias("length"), F.posexplode(terms).alias("offset", "term"))
    return (
        needed.withColumn("position", F.col("start") + F.col("offset"))
        .join(places, ["text_key", "term", "position"])
        .groupBy("text_key", "phrase", "start", "length")
        .agg(F.count("*").alias("present"))
        .where("present = length")
        .drop("present")
    )


def near_phrases(postings: DataFrame, asked: DataFrame, within: int) -> DataFrame:
    """Texts that hold a phrase's two rarest terms at most ``within`` words apart, in either order."""
    places = postings.select("text_key", "term", F.explode("positions").alias("position"))
    first = places.join(asked.withColumnRenamed("rarest", "term"), "term").select("text_key", "phrase", "second", F.col("position").alias("here"))
    second = places.select("text_key", F.col("term").alias("second"), "position")
    near = F.abs(F.col("position") - F.col("here")) <= within
    return first.join(second, ["text_key", "second"]).where(near).select("text_key", "phrase").distinct()


def rarest_terms(asked: DataFrame, counts: dict[str, int], terms_ddl: str = "struct<a:int,b:int>") -> DataFrame:
    """Add the rarest and second rarest term of each phrase and their offsets; phrases with an absent term go."""

    def choose(phrase: str) -> tuple[int, int] | None:
        found = phrase.split(" ")
        if any(t not in counts for t in found):
            return None
        order = sorted(range(len(found)), key=lambda i: (counts[found[i]], i))
        return order[0], order[min(1, len(order) - 1)]

    chosen = asked.withColumn("at", F.udf(choose, terms_ddl)("phrase")).where("at IS NOT NULL")
    terms = F.split("phrase", " ")
    return chosen.select(
        "phrase",
        terms[F.col("at.a")].alias("rarest"),
        F.col("at.a").alias("rarest_at"),
        terms[F.col("at.b")].alias("second"),
        F.col("at.b").alias("second_at"),
    )


def _search(docs: DataFrame, asked: DataFrame, phrase_words: int) -> tuple[DataFrame, DataFrame]:
    """The index of ``docs`` for these phrases, and their occurrences in it."""
    terms = frozenset(r[0].encode() for r in asked.select(F.explode(F.split("phrase", " "))).distinct().toLocalIterator())
    counts = {r["term"]: r["n"] for r in term_counts(docs, terms).toLocalIterator()}
    chosen = stored(rarest_terms(asked, counts), "phrases")
    rare = frozenset(r[0].encode() for r in chosen.select("rarest").distinct().toLocalIterator())
    index = stored(index_documents(docs, terms, rare, phrase_words - 1), "postings")
    return index, find_phrases(index.where("term IS NOT NULL").dropDuplicates(["text_key", "term"]), chosen)


def contamination(docs: DataFrame, items: DataFrame, *, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """Per document: its words, those inside benchmark phrases, and the items that these phrases belong to.

    ``items`` has item_id and text.  Texts that are null or hold no words
    match nothing.  An item without an id is listed as ``null``.  Documents
    that repeat a row or an id each get a row.
    """
    wanted = stored(phrases(items, phrase_words), "benchmark-phrases")
    distinct = wanted.select("phrase").distinct()
    passes = max(1, math.ceil(distinct.count() / PHRASES_PER_PASS))
    searched = [
        _search(docs, distinct.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == n), phrase_words) for n in range(passes)
    ]
    found = stored(reduce(DataFrame.unionByName, [f for _, f in searched]), "occurrences")
    hit = (
        found.select("text_key", F.explode(F.expr("sequence(start, start + length - 1)")).alias("position"))
        .distinct()
        .groupBy("text_key")
        .agg(F.count("*").alias("n_hit"))
    )
    listed = (
        found.select("text_key", "phrase")
        .distinct()
        .join(wanted, "phrase")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        searched[0][0]
        .where("term IS NULL")
        .select("doc_id", "text_key", "n_words")
        .join(hit.join(listed, "text_key"), "text_key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark phrases in all documents; the items of a document are told by the checksum of their sorted ids."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    return contamination(documents(spark, source_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
