"""Token counts of documents under a SentencePiece BPE vocabulary, merged many words at a time.

The merges run on numpy arrays instead of one text after another.  Texts are
cut where no vocabulary piece could ever join two characters, so equal
pre-tokens merge alike and each distinct one is counted once.  Pre-tokens
with the same number of symbols form a matrix; in every step each row joins
its pair of lowest rank (the leftmost on ties), and rows without a
joinable pair leave with the symbols that survived.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import WordCache, documents, slices, tokenizer_file

TOKEN_LIMIT = 4096
SPACE = "▁"
LONGEST_ROW = 256

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


class MergeTable:
    """Which symbol pairs a vocabulary joins, at which rank, and what a lone symbol costs in tokens."""

    NEVER = np.iinfo(np.int32).max

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a\n ﬁ ") != f"{SPACE}{SPACE}a\n{SPACE}ﬁ{SPACE}":
            raise ValueError("only vocabularies that keep texts as they are, behind one leading space, are supported")
        pieces = [
            (model.id_to_piece(i), model.get_score(i))
            for i in range(model.vocab_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        scores = {p: s for p, s in pieces}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        #: Symbols are numbered: pieces first, then single characters that are no piece.
        self.ids = {p: i for i, p in enumerate(scores)}
        self.n_pieces = len(self.ids)
        self.joinable = {(a, b) for p in scores for a, b in zip(p, p[1:])}
        for char in sorted({c for p in scores for c in p} - self.ids.keys()):
            self.ids[char] = len(self.ids)
        pairs = {}
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = (ranks[score], self.ids[piece])
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks, self.joined = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32).T.copy()
        #: Symbol of every code point; code points outside the vocabulary share the last number.
        self.of_char = np.full(0x110000, len(self.ids), dtype=np.int32)
        for symbol, i in self.ids.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = i

    def symbols(self, text: str) -> np.ndarray:
        """The symbol number of each character."""
        return self.of_char[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting symbol of each pair; rank NEVER where the pair doesn't join."""
        keys = left.astype(np.int64) << 20 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], self.NEVER), self.joined[at]

    def cost(self, char: str) -> int:
        """Tokens of a character that joined nothing: itself, or its UTF-8 bytes if the vocabulary lacks it."""
        return 1 if self.ids.get(char, self.n_pieces) < self.n_pieces else len(char.encode("utf-8", "surrogatepass"))


class TokenCounter:
    """Numbers of tokens of texts."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        joinable = self.table.joinable
        if any(b == SPACE and a != SPACE for a, b in joinable) or any("\n" in pair for pair in joinable):
            raise ValueError("only vocabularies whose pieces start at spaces and hold no line breaks are supported")
        self.pre_tokens = re.compile(r"\n| *[^ \n]+| +").findall
        self.words = WordCache(self._count_words)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for a null or empty one."""
        split = [self.pre_tokens(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        self.words.learn(set().union(*split))
        return [sum(map(self.words.__getitem__, words)) for words in split]

    def _cut(self, word: str) -> list[str]:
        """A long pre-token in parts that no piece can span."""
        cuts = [i for i in range(1, len(word)) if (word[i - 1], word[i]) not in self.table.joinable]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _count_words(self, words: list[str]) -> list[int]:
        counts = np.zeros(len(words), dtype=np.int64)
        by_length: dict[int, list[tuple[int, str]]] = {}
        for i, word in enumerate(words):
            word = word.replace(" ", SPACE)
            for part in [word] if len(word) <= 32 else self._cut(word):
                if len(part) > LONGEST_ROW:
                    counts[i] += self._count_long(part)
                else:
                    by_length.setdefault(len(part), []).append((i, part))
        for length, parts in by_length.items():
            for at in range(0, len(parts), 50_000):
                some = parts[at : at + 50_000]
                np.add.at(counts, [i for i, _ in some], self._merge([p for _, p in some], length))
        return counts.tolist()

    def _merge(self, parts: list[str], length: int) -> np.ndarray:
        """Surviving tokens of parts that all have ``length`` characters."""
        table = self.table
        symbols = table.symbols("".join(parts)).reshape(-1, length)
        # Characters outside the vocabulary never join; their further bytes are counted now.
        extra = np.zeros(len(parts), dtype=np.int64)
        for row, column in zip(*np.nonzero(symbols >= table.n_pieces)):
            extra[row] += table.cost(parts[row][column]) - 1
        counts, rows = np.zeros(len(parts), dtype=np.int64), np.arange(len(parts))
        ranks, _ = table.look_up(symbols[:, :-1], symbols[:, 1:])
        while symbols.shape[1] > 1 and len(rows):
            best = ranks.argmin(axis=1)
            going = ranks[np.arange(len(rows)), best] < table.NEVER
            counts[rows[~going]] = symbols.shape[1]
            rows, symbols, ranks, best = rows[going], symbols[going], ranks[going], best[going]
            if not len(rows):
                return counts + extra
            n, width = np.arange(len(rows)), symbols.shape[1]
            _, joined = table.look_up(symbols[n, best], symbols[n, best + 1])
            keep = np.ones(symbols.shape, dtype=bool)
            keep[n, best + 1] = False
            symbols = symbols[keep].reshape(len(rows), width - 1)
            symbols[n, best] = joined
            # One pair is gone; those beside the new symbol have new ranks.
            keep = np.ones(ranks.shape, dtype=bool)
            keep[n, best] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            has_left, has_right = np.flatnonzero(best > 0), np.flatnonzero(best < width - 2)
            at = best[has_left]
            ranks[has_left, at - 1], _ = table.look_up(symbols[has_left, at - 1], symbols[has_left, at])
            at = best[has_right]
            ranks[has_right, at], _ = table.look_up(symbols[has_right, at], symbols[has_right, at + 1])
        counts[rows] = symbols.shape[1]
        return counts + extra

    def _count_long(self, part: str) -> int:
        """The same merges for one very long part, lowest rank first from a heap."""
        table = self.table
        pairs = dict(zip(table.keys.tolist(), zip(table.ranks.tolist(), table.joined.tolist())))
        symbols = table.symbols(part).tolist()
        following, previous = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(part) and (found := pairs.get(symbols[left] << 20 | symbols[right])):
                heapq.heappush(heap, (found[0], left, right, symbols[left] << 20 | symbols[right]))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        count = sum(table.cost(c) for c in part)
        while heap:
            _, left, right, key = heapq.heappop(heap)
            if following[left] != right or symbols[left] < 0 or symbols[left] << 20 | symbols[right] != key:
                continue
            symbols[left], symbols[right] = pairs[key][1], -1
            following[left] = following[right]
            if following[right] < len(part):
                previous[following[right]] = left
            count -= 1
            offer(previous[left], left)
            offer(left, following[left])
        return count


def count_tokens(
    docs: DataFrame, *, tokenizer_folder: str | None = None, vocabulary: str = "piece_bpe_32k.model", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether those exceed ``limit``.

    A null or empty text has no bytes and no tokens.  Rows with a null or
    repeated ``doc_id`` are counted like any other.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file(vocabulary, tokenizer_folder))
        for part in slices(batches):
            texts = part["text"].to_pylist()
            n_bytes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(counter.count(texts), pa.int64())], schema=COUNTS
            )

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(counts, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, source_dir))
