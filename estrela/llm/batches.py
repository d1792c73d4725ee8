"""Small helpers shared by the text operators: slices of Arrow batches, a bounded word cache, shared storage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from estrela.session import ensure_checkpoint_dir, run_token

SLICE_ROWS = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file: in ``folder``, or where TOKENIZER_DIR of this process says."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that few texts are Python strings at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and return it read back.

    Used where several later steps read the same intermediate table: it is
    computed once, survives lost executors, and its size on disk lets Spark
    choose the join.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{run_token()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of landed tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first lengthening of it that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class WordCache(dict):
    """Word -> value, filled in bulk for the words a batch brings that are not known yet.

    ``compute`` maps a list of words to their values.  Most words of a corpus
    are rare, so the cache is emptied when it holds ``limit`` words: that
    bounds memory and costs only a second computation of the frequent ones.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 700_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, words: set[str]) -> None:
        """Make every word of ``words`` a key."""
        if len(self) > self.limit:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, self.compute(new)))
