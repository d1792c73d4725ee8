"""Removing passages that an earlier document already has, wherever they start.

Two texts can share a passage at different offsets.  If it has at least 50
words, it holds one whole block of 25 words of the text it is compared with,
when that text is cut into blocks from its first word on.  So the index has
only these fixed blocks, one word in 25, and every text probes it with the 25
words at each of its positions.  Around a hit, windows of 50 words are
compared step by step in both directions; the windows that an earlier
document has, taken together, are the maximal repeats.

Documents travel in bounded chunks.  A chunk sends its hashes sorted and
packed, once each, so a passage with very many copies costs one entry per
chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents
from estrela.llm.word_hashes import Words, word_hashes

WINDOW_WORDS = 50
CHUNK_BYTES = 8 << 20
BUFFER_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max

PACKED_DDL = "bucket long, chunk long, first binary, second binary"
ANSWER_DDL = "chunk long, step int, keys binary"


def _buffers(table: pa.Table) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The documents of a chunk in pieces of about BUFFER_BYTES: ids (a null one counts as the largest) and texts."""
    ids, texts, size = [], [], 0
    for batch in table.to_batches(max_chunksize=64):
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            ids.append(NO_ID if doc_id is None else doc_id)
            texts.append((text or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= BUFFER_BYTES:
                yield np.array(ids, dtype=np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, dtype=np.int64), texts


def _packed(chunk: int, buckets: int, first: np.ndarray, second: np.ndarray, by: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Rows for ``buckets`` ranges of hashes; ``by`` has the sorted hashes that ``first`` and ``second`` go by."""
    cuts = [np.searchsorted(x, np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)) for x in by]
    parts = [np.split(values, c) for values, c in zip((first, second), cuts)]
    rows = [(b, chunk, x.tobytes(), y.tobytes()) for b, (x, y) in enumerate(zip(*parts)) if len(x) or len(y)]
    return pa.table(
        {
            "bucket": pa.array([r[0] for r in rows], pa.int64()),
            "chunk": pa.array([r[1] for r in rows], pa.int64()),
            "first": pa.array([r[2] for r in rows], pa.binary()),
            "second": pa.array([r[3] for r in rows], pa.binary()),
        }
    )


def _answers(chunks: list[int], step: int, keys: list[np.ndarray]) -> pa.Table:
    some = [(c, k.tobytes()) for c, k in zip(chunks, keys) if len(k)]
    return pa.table(
        {
            "chunk": pa.array([c for c, _ in some], pa.int64()),
            "step": pa.array([step] * len(some), pa.int32()),
            "keys": pa.array([k for _, k in some], pa.binary()),
        }
    )


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), dtype=bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _short(hashes: np.ndarray) -> np.ndarray:
    """The part of a hash that is sent for blocks: its low half, since the bucket tells most of the rest."""
    return hashes.astype(np.uint32)


def _windows(words: Words, ids: np.ndarray, blocks: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, hashes and document ids of the windows that hold one of ``blocks`` (sorted low halves)."""
    size = window // 2
    probes = words.runs(size)
    if not len(blocks) or len(words.hashes) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    hits = np.r_[0, np.cumsum(_found(_short(probes), blocks) & words.fits(size)[: len(probes)])]
    whole = words.runs(window)
    start = np.arange(len(whole))
    near = hits[np.minimum(start + window - size + 1, len(probes))] > hits[start]
    start = np.flatnonzero(near & words.fits(window)[: len(whole)])
    return start, whole[start], np.repeat(ids, np.diff(words.starts))[start]


def _smallest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash in order, with its smallest id."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)]
    return hashes[first], ids[first]


def remove_repeats(docs: DataFrame, *, window_words: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, the ``repeats`` as [start, end) in words, and ``kept_text``.

    A word goes if some window of ``window_words`` words around it also
    occurs in a document with a smaller ``doc_id``.  Kept words are joined by
    one space.  A null text has no words.  A null ``doc_id`` counts as larger
    than any other, and rows with the same ``doc_id`` don't affect each other.
    """
    size = window_words // 2
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-total // chunk_bytes))
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks))
    )

    def blocks_and_probes(key: tuple, table: pa.Table) -> pa.Table:
        blocks, probes = [], []
        for _, texts in _buffers(table):
            words = word_hashes(texts)
            runs, fits = words.runs(size), words.fits(size)
            place = np.arange(len(words.hashes)) - np.repeat(words.starts[:-1], np.diff(words.starts))
            fixed = (place % size == 0)[: len(runs)]
            blocks.append(runs[fits[: len(runs)] & fixed])
            probes.append(runs[fits[: len(runs)] & ~fixed])
        fixed, rolling = np.sort(np.concatenate(blocks)), np.unique(np.concatenate(probes))
        return _packed(key[0].as_py(), chunks, _short(fixed), _short(rolling), (fixed, rolling))

    def shared_blocks(table: pa.Table) -> pa.Table:
        fixed, rolling = ([np.frombuffer(x, np.uint32) for x in table[c].to_pylist()] for c in ("first", "second"))
        blocks, times = np.unique(np.concatenate(fixed), return_counts=True)
        probed = np.zeros(len(blocks) + 1, dtype=bool)
        for probes in rolling:
            if len(blocks):
                at = np.minimum(np.searchsorted(blocks, probes), len(blocks) - 1)
                probed[at[blocks[at] == probes]] = True
        shared = blocks[(times > 1) | probed[:-1]]
        mine = [np.unique(np.r_[a[_found(a, shared)], b[_found(b, shared)]]) for a, b in zip(fixed, rolling)]
        return _answers(table["chunk"].to_pylist(), 1, mine)

    def keys_of(answers: pa.Table, step: int, dtype: type) -> np.ndarray:
        parts = [np.frombuffer(k, dtype) for s, k in zip(answers["step"].to_pylist(), answers["keys"].to_pylist()) if s == step]
        return np.unique(np.concatenate(parts)) if parts else np.zeros(0, dtype=dtype)

    def windows_near_hits(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        blocks = keys_of(answers, 1, np.uint32)
        found = [_smallest(*_windows(word_hashes(texts), ids, blocks, window_words)[1:]) for ids, texts in _buffers(table)]
        hashes, ids = _smallest(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return _packed(key[0].as_py(), chunks, hashes, ids, (hashes, hashes))

    def earlier_windows(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(x, np.uint64) for x in table["first"].to_pylist()]
        ids = [np.frombuffer(x, np.int64) for x in table["second"].to_pylist()]
        every, smallest = _smallest(np.concatenate(hashes), np.concatenate(ids))
        mine = [h[smallest[np.searchsorted(every, h)] < i] for h, i in zip(hashes, ids)]
        return _answers(table["chunk"].to_pylist(), 2, mine)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        blocks, elsewhere = keys_of(answers, 1, np.uint32), keys_of(answers, 2, np.uint64)
        parts = []
        held = [(ids, texts, w := word_hashes(texts), _windows(w, ids, blocks, window_words)) for ids, texts in _buffers(table)]
        here, smallest = _smallest(*(np.concatenate([h[3][k] for h in held]) for k in (1, 2))) if held else (None, None)
        for ids, texts, words, (start, hashes, owner) in held:
            gone = _found(hashes, elsewhere)
            if len(hashes):
                gone |= smallest[np.searchsorted(here, hashes)] < owner
            edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            np.add.at(edges, start[gone], 1)
            np.add.at(edges, start[gone] + window_words, -1)
            removed = np.cumsum(edges)[:-1] > 0
            for doc_id, text, a, b in zip(ids.tolist(), texts, words.starts, words.starts[1:]):
                drop, kept = removed[a:b], text.split()
                turns = np.flatnonzero(np.diff(np.r_[False, drop, False])).reshape(-1, 2) if drop.any() else np.zeros((0, 2), int)
                if len(turns):
                    kept = [w for w, d in zip(kept, drop.tolist()) if not d]
                parts.append(
                    (None if doc_id == NO_ID else doc_id, int(b - a), int(drop.sum()), turns.tolist(), b" ".join(kept).decode("utf-8", "replace"))
                )
        types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.string())
        names = ("doc_id", "n_words", "n_removed", "repeats", "kept_text")
        return pa.table({n: pa.array([p[i] for p in parts], t) for i, (n, t) in enumerate(zip(names, types))})

    packed = keyed.groupBy("chunk").applyInArrow(blocks_and_probes, PACKED_DDL)
    near = packed.groupBy("bucket").applyInArrow(shared_blocks, ANSWER_DDL)
    by_chunk = keyed.groupBy("chunk")
    windows = by_chunk.cogroup(near.groupBy("chunk")).applyInArrow(windows_near_hits, PACKED_DDL)
    earlier = windows.groupBy("bucket").applyInArrow(earlier_windows, ANSWER_DDL)
    result = "doc_id long, n_words long, n_removed long, repeats array<array<int>>, kept_text string"
    return by_chunk.cogroup(near.unionByName(earlier).groupBy("chunk")).applyInArrow(cut, result)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents less the passages that an earlier one has; what is left is told by its checksum."""
    return remove_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
