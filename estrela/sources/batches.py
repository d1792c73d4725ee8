"""Tables kept current batch by batch, without rewriting them for each.

A batch adds a small folder of rows to each table it touches.  What several
batches say about one key is merged when the table is read.  Now and then the
merged rows are written as one version, so a read takes that version and the
few batches after it.  A batch counts once it is recorded, for all tables at
once; one that stops earlier leaves folders nobody reads, and one that was
recorded before a restart is not applied again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.session import run_token
from estrela.sources.tables import current_version, record_version, table_versions

MERGE_EVERY = 20


@dataclass(frozen=True)
class BatchedTables:
    """Tables under ``base``; ``merges`` gives for each how rows of several batches become current rows.

    A merge gets rows of the table's own columns and returns the same
    columns; merging merged rows again changes nothing.  Only one writer at a
    time may apply batches.
    """

    spark: SparkSession
    base: str
    merges: Mapping[str, Callable[[DataFrame], DataFrame]]
    merge_every: int = MERGE_EVERY

    def applied(self, batch: str) -> bool:
        """Whether ``batch`` has been recorded."""
        known = table_versions(self.spark, f"{self.base}/batches")
        return known is not None and not known.where(F.col("source") == batch).isEmpty()

    def last_batch(self) -> str | None:
        """The name of the batch recorded last, if any."""
        last = current_version(self.spark, f"{self.base}/batches")
        return None if last is None else last["source"]

    def add(self, run: str, name: str, rows: DataFrame) -> None:
        """Write ``rows`` of table ``name``; they count once ``commit`` records ``run``."""
        rows.write.parquet(f"{self.base}/{name}/run={run}")

    def read(self, name: str, pending: str | None = None) -> DataFrame | None:
        """Current rows of table ``name``, including those of the unrecorded run ``pending``; None before the first batch."""
        runs = self._runs() + ([pending] if pending else [])
        if not runs:
            return None
        return self.merges[name](self.spark.read.parquet(*[f"{self.base}/{name}/run={run}" for run in runs]))

    def commit(self, run: str, batch: str) -> None:
        """Make the rows of ``run`` part of all tables, under the name ``batch``."""
        record_version(self.spark, f"{self.base}/batches", run, source=batch)
        if len(self._runs()) > self.merge_every:
            self._write_merged()

    def _runs(self) -> list[str]:
        """The last merged version, if any, and the batches after it: a short list."""
        known, merged = table_versions(self.spark, f"{self.base}/batches"), current_version(self.spark, f"{self.base}/merged")
        if known is None:
            return []
        later = known.where(F.col("number") > (int(merged["source"]) if merged else 0)).orderBy("number").collect()
        return [version["run"] for version in ([merged] if merged else []) + later]

    def _write_merged(self) -> None:
        last, run = current_version(self.spark, f"{self.base}/batches"), run_token()
        for name in self.merges:
            self.add(run, name, self.read(name))
        record_version(self.spark, f"{self.base}/merged", run, source=str(last["number"]))
