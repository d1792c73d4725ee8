"""Packing documents into training sequences without padding and without mixing documents.

Each tokenised document is cut into pieces whose lengths are powers of two:
as many full sequences as fit, then one piece for every binary digit of what
is left.  A piece is a sequence of its own.  Batches drawn from one length
bucket need no padding, and attention never reaches into another document.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents, slices, tokenizer_file

SEQUENCE_TOKENS = 4096
END_ID = 2

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("token_bytes", pa.binary()),
    ]
)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full pieces of ``longest`` tokens, then the binary digits of the rest, largest first."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, where it isn't the byte's own."""
    own = {*range(ord("!"), ord("~") + 1), *range(ord("\u00a1"), ord("\u00ac") + 1), *range(ord("\u00ae"), ord("\u00ff") + 1)}
    return {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in own)}


class WordEncoder(dict):
    """Space-separated word -> its token ids as little-endian bytes, worked out once per word.

    The vocabulary drops white space and never joins across it, so the ids of
    a text are the ids of its words in order.  A word of common Latin letters
    is one pre-token and goes straight to the tokenizer's merges; any other
    word takes the whole tokenizer.  Most words of a corpus are rare, so the
    store is emptied when it holds ``limit`` words: that bounds its memory.
    """

    LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+([.,:;!?|#$%&*]*)").fullmatch

    def __init__(self, path: str, limit: int = 700_000):
        super().__init__({"": b""})
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.merges, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) > self.limit:
            self.clear()
            self[""] = b""
        if found := self.LATIN(word):
            cut = found.start(1)
            parts = (word[:cut].lower(), word[cut:]) if found[1] else (word.lower(),)
            ids = [t.id for p in parts for t in self.merges.tokenize(p if p.isascii() else p.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = known = array("I", ids).tobytes()
        return known

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text; nothing for a null or empty one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_folder: str | None = None,
    vocabulary: str = "word_bpe_49k.json",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece: its document, place, token bytes (little-endian 32-bit ids) and sequence.

    Every document ends with ``end_id``; one with null or empty text is that
    token alone.  Rows with a null or repeated ``doc_id`` are packed like any
    other.  ``sequence_id`` is unique over the result, ``offset`` is 0 since a
    sequence holds one piece, and ``length`` names its bucket.
    ``sequence_tokens`` must be a power of two.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file(vocabulary, tokenizer_folder))
        for part in slices(batches):
            rows: list[tuple] = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), map(encoder.encode, part["text"].to_pylist())):
                ids += end
                start, tokens = 0, len(ids) // 4
                for length in piece_lengths(tokens, sequence_tokens):
                    rows.append((doc_id, start, length, tokens, ids[4 * start : 4 * (start + length)]))
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    packed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, token_bytes binary"
    )
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_by_length(pieces: DataFrame, folder: str) -> None:
    """Write the result of ``pack_documents`` to the new folder ``folder``, one ``length=<n>`` folder per bucket.

    A training job then reads batches of equal length without padding or
    shuffling.  Tasks write what they hold, so a common length needs no task of its own.
    """
    pieces.write.partitionBy("length").parquet(folder)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document, its ids told by their checksum."""
    return pack_documents(documents(spark, source_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
