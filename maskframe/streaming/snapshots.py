"""A keyed table kept as immutable snapshots plus a pointer to the committed one.

Each micro-batch writes a new snapshot folder (old rows whose key is not updated, plus the
updated rows) and then replaces the pointer file in one rename. Readers only follow the
pointer, so they never see a half-written snapshot; a replayed batch whose snapshot is
already committed is skipped, and a half-written one is simply written again. Of the snapshots that
a run wrote, the committed one and the one before it (which a reader may still use) are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from maskframe.sources.storage import delete_own_folder, read_small_text, replace_file, write_small_text

_POINTER = "_COMMITTED"


class SnapshotTable:
    def __init__(self, spark: SparkSession, folder: str, key: list, schema: T.StructType):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.key = key
        self.schema = schema
        self._written: list[str] = []

    def committed_batch(self):
        text = read_small_text(self.spark, f"{self.folder}/{_POINTER}")
        return None if text is None else int(text.strip())

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.folder}/snapshot-{batch_id:012d}"

    def read(self) -> DataFrame:
        batch = self.committed_batch()
        if batch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._snapshot(batch))

    def _commit(self, batch_id: int) -> None:
        tmp = f"{self.folder}/_pointer-{batch_id:012d}.tmp"
        write_small_text(self.spark, tmp, f"{batch_id}\n")
        replace_file(self.spark, tmp, f"{self.folder}/{_POINTER}")

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates`` (one row per key) as the snapshot of ``batch_id``."""
        committed = self.committed_batch()
        if committed is not None and committed >= batch_id:
            return
        cols = [f.name for f in self.schema.fields]
        # The batch feeds both the anti-join and the union: write it once to a staging folder of
        # this batch, so the stateful plan that produced it runs once, then merge from there.
        staging = f"{self.folder}/_updates-{batch_id:012d}"
        updates.select(*cols).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(self.schema).parquet(staging)
        kept = self.read().join(staged.select(*self.key), self.key, "left_anti")
        merged = kept.select(*cols).unionByName(staged)
        merged.write.mode("overwrite").parquet(self._snapshot(batch_id))
        self._commit(batch_id)
        self._written.append(self._snapshot(batch_id))
        while len(self._written) > 2:
            delete_own_folder(self.spark, self._written.pop(0))
        delete_own_folder(self.spark, staging)
