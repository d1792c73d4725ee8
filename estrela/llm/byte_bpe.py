"""Byte-level BPE: texts to token ids and back.

Texts are cut into pre-tokens, and each is encoded on its own.  Most are
vocabulary entries already: a minimal perfect hash over the vocabulary finds
them, many at a time.  The others start as single bytes in a linked list; a
heap names the neighbours of lowest rank, which join until no two
neighbours form an entry.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import WordCache, documents, slices, tokenizer_file
from estrela.llm.word_hashes import BYTE_VALUES, PLACE_VALUES, mix

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Contractions, letters, digits and other signs, each with one space before it; then white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_WORDS = 200_000
LONGEST_KEPT = 100


def byte_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each non-empty word."""
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return mix(np.add.reduceat(BYTE_VALUES[data] * PLACE_VALUES[place & 0xFFFF], starts))


class PerfectHash:
    """Numbers 0..n-1 for n distinct keys, found again from the keys' hashes alone.

    Keys are thrown into a table twice their number.  Those alone in their
    place stay; the rest are thrown again into a smaller table behind it.  A
    key's number is the count of taken places before its own.
    """

    SPACE = 2

    def __init__(self, hashes: np.ndarray):
        if len(np.unique(hashes)) != len(hashes):
            raise ValueError("two keys share a hash")
        self.sizes, taken = [], []
        while len(hashes):
            size = self.SPACE * len(hashes)
            place = self._places(hashes, len(self.sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            self.sizes.append(size)
            taken.append(alone)
            hashes = hashes[~alone[place]]
        self.taken = np.concatenate(taken)
        self.numbers = np.cumsum(self.taken) - 1

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each key; other hashes give some number too, or -1."""
        out, going, before = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            place = before + self._places(hashes[going], level, size)
            found = self.taken[place]
            out[going[found]] = self.numbers[place[found]]
            going, before = going[~found], before + size
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary file of ``base64 rank`` lines."""

    def __init__(self, path: str, pre_tokens: str = PRE_TOKENS):
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        by_rank = dict(zip(self.ranks.values(), self.ranks))
        self.entries = pa.array([by_rank.get(i) for i in range(max(by_rank) + 1)], pa.large_binary())
        words = list(self.ranks)
        hashes = byte_hashes(words)
        self.places = PerfectHash(hashes)
        order = np.argsort(self.places.look_up(hashes))
        self.placed = [(words[i], self.ranks[words[i]].to_bytes(4, "little")) for i in order]
        self.split = regex.compile(pre_tokens)
        self.words = WordCache(self._encode_words)

    def encode(self, texts: list[str | None]) -> list[bytearray]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        out = [bytearray() for _ in texts]
        for part in self._pre_tokens(texts):
            distinct = {word for _, words in part for word in words}
            self.words.learn(distinct)
            for i, words in part:
                out[i] += b"".join(map(self.words.__getitem__, words))
            for word in distinct:
                if len(word) > LONGEST_KEPT:
                    del self.words[word]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        taken = self.entries.take(pa.array(np.frombuffer(ids, dtype="<u4")))
        return b"" if not len(taken) else taken.buffers()[2].to_pybytes()

    def _pre_tokens(self, texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
        """Pre-tokens with their text's number, in order, in parts of bounded size."""
        part, n = [], 0
        for i, text in enumerate(texts):
            matches = self.split.finditer(text or "")
            while words := [m[0] for m in islice(matches, PART_WORDS)]:
                part.append((i, words))
                n += len(words)
                if n >= PART_WORDS:
                    yield part
                    part, n = [], 0
        yield part

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        words = [w.encode() for w in words]
        out = []
        for word, number in zip(words, self.places.look_up(byte_hashes(words)).tolist()):
            entry, packed = self.placed[number]
            out.append(packed if entry == word else self._merge(word))
        return out

    def _merge(self, word: bytes) -> bytes:
        """Ids of a word that is no entry: neighbours of lowest rank join first, the leftmost on ties."""
        ranks, n = self.ranks, len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # A token is known by where it starts; after[start] is where the next one does.
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after[start] != middle or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            if end < n and (rank := ranks.get(word[start : after[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, after[end]))
            if start and (rank := ranks.get(word[before[start] : end])) is not None:
                heapq.heappush(heap, (rank, before[start], start, end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at : after[at]]].to_bytes(4, "little"))
            at = after[at]
        return b"".join(ids)


@lru_cache(maxsize=1)
def tokenizer(path: str, pre_tokens: str) -> ByteBpe:
    """One tokenizer per Python worker, kept while tasks use the same file."""
    return ByteBpe(path, pre_tokens)


def encode_texts(
    docs: DataFrame, *, tokenizer_folder: str | None = None, vocabulary: str = VOCABULARY, pre_tokens: str = PRE_TOKENS
) -> DataFrame:
    """(doc_id, token_ids) per document; the ids are packed as little-endian unsigned 32-bit integers.

    Strings that name special tokens are ordinary text.  A null or empty text
    has no ids.  Rows with a null or repeated ``doc_id`` are encoded like any
    other; further columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_file(vocabulary, tokenizer_folder), pre_tokens)
        for part in slices(batches):
            ids = pa.array(map(bytes, bpe.encode(part["text"].to_pylist())), pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "token_ids": ids})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, *, tokenizer_folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes that each row's ``token_ids`` stand for, to (doc_id, token_ids)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(tokenizer_file(vocabulary, tokenizer_folder), PRE_TOKENS)
        for part in slices(batches):
            texts = pa.array([bpe.decode(ids or b"") for ids in part["token_ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "token_ids": part["token_ids"], "decoded": texts})

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, token_ids binary, decoded binary")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    return decode_ids(encode_texts(documents(spark, source_dir))).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
