"""Near duplicates: fast similarity sketches, banding, and links confirmed on whole shingle sets.

A sketch has a fixed number of bins.  In each round every shingle is thrown
into a hashed bin and empty bins keep their smallest value; after as many
rounds as there are bins, further rounds aim at one bin each, so all of them
fill.  Two sets agree in a bin about as often as they are similar, and short
sets as reliably as long ones.

Texts with the same shingle set are one node.  Nodes that agree in a whole
band of bins meet in a group.  Groups may be very large, so their members
are first compared with one pivot, which joins most copies into one cluster.  Then
those outside a group's largest cluster are compared with all its members,
until every two members share a cluster or have been compared.  An
outline of a few bytes rules out most of these pairs before any whole set is
fetched, and never one that is similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents, slices, stored
from estrela.llm.word_hashes import joined, mix, word_hashes

BANDS, ROWS = 32, 6
SIMILARITY_PERCENT = 85
SHINGLE_WORDS = 3
#: Words of 64 bits in the outline of a set.
OUTLINE_WORDS = 8
#: Bits of one bitmap, as Spark's bitmap functions make them, and bits per id, of which one is set.
BITMAP_BITS, BITS_PER_ID = 32768, 20
#: 8 MB of bitmaps; with more than 3 million ids they let more other texts pass.
MOST_BITMAPS = 2048

SKETCH_DDL = "doc_id long, n_shingles long, node long, bands array<long>"


def shingle_sets(texts: list[str | None], shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, text after text, and where each text's begin.

    Case of A-Z is ignored.  A text with fewer words than a shingle has its
    whole sequence as its only one; one without words has none.
    """
    words = word_hashes([(t or "").encode("utf-8", "replace") for t in texts], ignore_case=True)
    runs, fits = words.runs(shingle_words), words.fits(shingle_words)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    hashes, owners = [runs[fits[: len(runs)]]], [owner[: len(runs)][fits[: len(runs)]]]
    for n in range(1, shingle_words):
        short = np.flatnonzero(np.diff(words.starts) == n)
        if len(short):
            hashes.append(joined(words.runs(n)[words.starts[short]], np.full(len(short), n, dtype=np.uint64)))
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of each set: sets x bins; rows of empty sets stay at the largest value."""
    empty = np.iinfo(np.uint64).max
    out = np.full((len(starts) - 1, bins), empty, dtype=np.uint64)
    flat, owner = out.reshape(-1), np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for turn in range(2 * bins):
        if not len(hashes):
            break
        thrown = mix(hashes ^ mix(np.array([turn + 1], dtype=np.uint64)))
        place = (thrown >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.full(len(hashes), turn - bins, dtype=np.uint64)
        # Values of earlier rounds are smaller, so only bins still empty take part.
        np.minimum.at(flat, owner * bins + place.astype(np.int64), np.uint64(turn << 32) | (thrown & np.uint64(0xFFFFFFFF)))
        if turn % 2 or turn < 4:
            open_sets = (out == empty).any(axis=1)
            going = open_sets[owner]
            hashes, owner = hashes[going], owner[going]
    return out


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of a sketch's bins."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = joined(keys, parts[:, :, k])
    return keys.view(np.int64)


def _nodes(hashes: np.ndarray, starts: np.ndarray) -> list[int]:
    """A number for each set that only equal sets share."""
    return [
        int.from_bytes(hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest(), "big", signed=True) for a, b in zip(starts, starts[1:])
    ]


def outlines(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set, which of some numbered places an odd number of its shingles fall on, as 64-bit words.

    A shingle that only one of two sets has changes one bit, so outlines differ
    in at most as many bits as the sets do in shingles.
    """
    sets, bits = len(starts) - 1, 64 * OUTLINE_WORDS
    place = np.repeat(np.arange(sets), np.diff(starts)) * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=sets * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(sets, OUTLINE_WORDS)


def sketch_documents(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Per document the size of its shingle set, the set's node and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 512):
            hashes, starts = shingle_sets(part["text"].to_pylist(), shingle_words)
            keys = band_keys(sketches(hashes, starts, bands * rows), bands)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part["doc_id"], "n_shingles": pa.array(np.diff(starts)), "node": pa.array(_nodes(hashes, starts)), "bands": lists}
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sketch, SKETCH_DDL)


def perhaps_wanted(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` is a ``doc_id`` of ``wanted``, and few others.

    Every wanted id sets one bit of some small bitmaps that all tasks get, so
    most other texts needn't be moved to be left out.
    """
    bitmaps = min(1 + wanted.count() * BITS_PER_ID // BITMAP_BITS, MOST_BITMAPS)

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bitmaps * BITMAP_BITS))

    marked = wanted.select(F.floor(place("doc_id") / BITMAP_BITS).alias("number"), F.pmod(place("doc_id"), F.lit(BITMAP_BITS)).alias("bit"))
    marked = marked.groupBy("number").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    bit = F.pmod(place("id"), F.lit(BITMAP_BITS))
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1
    return texts.join(F.broadcast(marked), F.floor(place("id") / BITMAP_BITS) == F.col("number")).where(is_set).select(*texts.columns)


def full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles, outline) of the ``wanted`` nodes, each from the document named beside it."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, starts = shingle_sets(part["text"].to_pylist(), shingle_words)
            # A document id may repeat with another text: only the text with the node's own set counts.
            good = [i for i, (n, m) in enumerate(zip(_nodes(hashes, starts), part["node"].to_pylist())) if n == m]
            yield pa.RecordBatch.from_pydict(
                {
                    "node": part["node"].take(pa.array(good, pa.int64())),
                    "shingles": pa.array([hashes[starts[i] : starts[i + 1]].view(np.int64) for i in good], pa.list_(pa.int64())),
                    "outline": pa.array(list(outlines(hashes, starts)[good]), pa.list_(pa.int64())),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    found = perhaps_wanted(texts, wanted).join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("node", "text")
    return found.mapInArrow(sets, "node long, shingles array<long>, outline array<long>").dropDuplicates(["node"])


def connected(links: DataFrame) -> DataFrame:
    """(node, cluster) for nodes joined by ``links`` (a, b); the cluster is its smallest node.

    Alternates between hanging larger neighbours and smaller neighbours under
    the smallest one, which flattens long chains in few rounds.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"), None
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = stored(small.select("col.a", "col.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("cluster"))
        before = now


def _similar(percent: int, shingles: str, others: str) -> Column:
    common = F.size(F.array_intersect(shingles, others))
    return common * 100 >= (F.size(shingles) + F.size(others) - common) * percent


def _may_be_similar(percent: int) -> Column:
    """False only for sets that differ too much in size, or in the shingles that their outlines tell apart."""
    sizes = F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * percent
    words = [F.bit_count(F.col("outline")[i].bitwiseXOR(F.col("other_outline")[i])) for i in range(OUTLINE_WORDS)]
    return sizes & (sum(words[1:], words[0]) * (100 + percent) <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent))


def shared_bands(nodes: DataFrame) -> DataFrame:
    """(band, node, n) of the bands with n > 1 members; of bands with the same members only one."""
    # Dealt by band once, for the sizes and for the members.
    members = nodes.select("node", F.explode("bands").alias("band")).where("band is not null").repartition("band")
    sizes = members.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
    distinct = sizes.where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")).select("band", "n")
    return members.join(distinct, "band")


def band_homes(placed: DataFrame) -> DataFrame:
    """Per band of several clusters the one with most of its members, its ``home``, and how many are ``outside``."""
    shares = placed.groupBy("band", "cluster").agg(F.count("*").alias("members"))
    largest = shares.groupBy("band").agg(F.max(F.struct("members", "cluster")).alias("home"), F.sum("members").alias("members"))
    return largest.select("band", F.col("home.cluster").alias("home"), (F.col("members") - F.col("home.members")).alias("outside")).where("outside > 0")


def clusters(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, cluster) of all ``members`` (band, n, node, n_shingles, outline, company), joined where similar pairs within bands connect them.

    In the first round the members of a band are compared with one of them,
    the pivot.  ``company`` is how many members a node meets over all its
    bands: the original of many edited copies meets most of them, so the best
    placed member is the first pivot.  From then on only members outside their
    band's largest cluster are pivots: two members that are not both in it
    meet once all of these had their turn.  Up to 16 have it in the second
    round, and sixteen times as many in each further one, since links found on
    the way leave fewer outside.
    """
    labels = stored(members.select("node").distinct().withColumn("cluster", F.col("node")), "clusters")
    compared, most = ["node", "cluster", "n_shingles", "outline"], 1
    while True:
        placed = members.join(labels, "node")
        if most == 1:
            pivots = placed.groupBy("band").agg(F.max(F.struct("company", *compared)).alias("pivot")).select("band", "pivot.*")
        else:
            placed = stored(placed, "band-members")
            homes = stored(band_homes(placed), "band-homes")
            if homes.isEmpty():
                return labels
            turn = F.pmod(F.xxhash64("node", "band"), "outside") < most
            pivots = placed.join(homes, "band").where((F.col("cluster") != F.col("home")) & turn)
        pairs = (
            placed.join(pivots.select("band", *[F.col(c).alias(f"other_{c}") for c in compared]), "band")
            .where((F.col("cluster") != F.col("other_cluster")) & _may_be_similar(percent))
            .select("node", "cluster", "other_node", "other_cluster")
            .distinct()
        )
        # Once few pairs are left, their size on disk lets Spark leave the sets where they are.
        pairs = stored(pairs, "pairs")
        # Both joins read the sets in the same form, so that these are dealt by node only once.
        found = pairs.join(sets.alias("one"), F.col("one.node") == pairs["node"]).join(sets.alias("two"), F.col("two.node") == pairs["other_node"])
        links = found.where(_similar(percent, "one.shingles", "two.shingles"))
        moved = connected(links.select(pairs["cluster"].alias("a"), pairs["other_cluster"].alias("b")))
        moved = moved.select(F.col("node").alias("cluster"), F.col("cluster").alias("root"))
        labels = stored(
            labels.join(moved, "cluster", "left").select("node", F.coalesce("root", "cluster").alias("cluster")), "clusters"
        )
        # Bands whose pivots were all members, or all outside the largest cluster, are decided.
        if most == 1:
            members = members.where("n > 2")
        else:
            members = placed.drop("cluster").join(homes.where(F.col("outside") > most), "band", "left_semi")
        most *= 16


def near_duplicates(
    docs: DataFrame,
    *,
    similarity_percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Per document the size of its shingle set, its component and whether it stays.

    Documents are linked when their sets' Jaccard similarity is at least
    ``similarity_percent``; a component is named after its smallest
    ``doc_id``, and that row stays.  Null texts and texts without words are
    linked with nothing.  Rows that repeat a ``doc_id`` keep its verdict
    each; a null ``doc_id`` stays only if nothing with an id is linked to it.
    With the default bands and rows a pair at 85 % fails to meet once in some
    million cases, more similar ones far less often.  All pairs that meet are
    decided, so a large group of texts that are hardly similar costs
    comparisons in proportion to its square, though most need only the outlines.
    """
    sketched = stored(sketch_documents(docs, shingle_words, bands, rows), "sketches")
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(F.any_value("bands").alias("bands"))
    met = stored(shared_bands(nodes), "bands")
    company = met.groupBy("node").agg(F.sum("n").alias("company"))
    first = sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    wanted = stored(first.join(company, "node"), "compared-nodes")
    sets = stored(full_sets(docs, wanted, shingle_words), "shingle-sets")
    described = wanted.select("node", "company").join(sets.select("node", F.size("shingles").alias("n_shingles"), "outline"), "node")
    members = stored(met.join(described, "node"), "members")
    found = clusters(members, sets, similarity_percent)

    named = found.join(wanted, "node")
    component = named.groupBy("cluster").agg(F.min("doc_id").alias("component_id"))
    linked = found.join(component, "cluster").select("node", "component_id")
    alone = sketched.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    every = alone.join(linked, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    out = sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(every, "node", "left")
    component_id = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(documents(spark, source_dir))
