"""Merge-on-read Parquet tables that a streaming query updates incrementally.

Each micro-batch writes only its changed rows as a new segment, so write cost scales with batch
size rather than table size. Reads return the latest row per key. Segments of the same level are
compacted sixteen at a time, which keeps the segment count logarithmic in the number of batches.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from cabstand.operators.joins import join_lookup
from cabstand.operators.rows import latest_per_key
from cabstand.schemas import validate_schema
from cabstand.session import running_query_id
from cabstand.sources.versions import Version, VersionedFolder

TOMBSTONE_COLUMN = "_removed"
SEGMENTS_PER_MERGE = 16
READABLE_VERSIONS = 100

# In append-only tables, compaction only reduces small files, so it stops at this many batches.
MAX_APPENDED_BATCHES = SEGMENTS_PER_MERGE**3

# A point lookup in a clustered table reads one Parquet page of this many rows per segment.
PAGE_ROWS = 1000

_BATCH_COLUMN = "_batch"


class TableLayout(NamedTuple):
    """A table's DDL schema (``columns``), upsert semantics and clustering.

    Without ``key`` the table is append-only. Otherwise each key resolves to the row with the
    greatest ``newest`` columns (by default, the row from the latest batch), and a row whose optional
    ``_removed`` column is true is a tombstone that deletes its key. Segments are sorted by the SQL
    expressions in ``cluster_by``, so that filters on those columns skip most files and pages.
    """

    columns: str
    key: Sequence[str] = ()
    newest: Sequence[str] = (_BATCH_COLUMN,)
    cluster_by: Sequence[str] = ()


class Segment(NamedTuple):
    """The rows of ``batches`` consecutive micro-batches, stored in one version's directory."""

    version: str
    batches: int


class BatchTable:
    """A table that is written exactly once per micro-batch by a single streaming query."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._folder = VersionedFolder(spark, path)
        self._readable: deque[Version] = deque()
        self._expired: list[Version] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchTable:
        """Open an existing table using the layout stored in its metadata."""
        layout = VersionedFolder(spark, path).current().notes["layout"]
        return cls(spark, path, TableLayout(**layout))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Apply a batch's changes idempotently, skipping batches that are already committed."""
        spark = rows.sparkSession
        query_id = running_query_id(spark)
        if self._is_applied(batch_id, query_id):
            # Stateful operators upstream commit their state only if the batch is consumed.
            rows.write.format("noop").mode("append").save()
            return
        validate_schema(rows, self.schema, self._folder.path)
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in rows.columns else lit(False)
        )
        changes = rows.select(
            *self.schema.names,
            lit(batch_id).cast("bigint").alias(_BATCH_COLUMN),
            is_deleted.alias(TOMBSTONE_COLUMN),
        )
        existing_segments = self._segments()
        with self._folder.new_version() as version:
            segment = Segment(version.name, batches=1)
            self._store(changes, segment)
            segments = self._merge_tail(spark, [*existing_segments, segment])
            version.notes.update(
                batch_id=batch_id, query_id=query_id, segments=segments
            )
            version.notes["layout"] = self.layout._asdict()
            version.uses = [segment.version for segment in segments]
        self._expire(version)

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding batch ``before``, as replays require.

        ``where`` and ``lookup_keys`` (semi-joined on all its columns) filter the table before any
        shuffle. If they match a row, they must also match all later versions of that row.
        """
        segments = self._segments(before)
        # Within a stream, use the micro-batch's session, which is configured for efficient lookups.
        spark = self._folder.spark if lookup_keys is None else lookup_keys.sparkSession
        rows = self._scan(spark, segments)
        if where is not None:
            rows = rows.filter(where)
        if lookup_keys is not None and segments:
            rows = join_lookup(
                rows, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
            )
        if len(segments) > 1:
            rows = self._standing(rows)
        return rows.filter(~col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def changes(self) -> DataFrame:
        """Return the rows written by the latest batch."""
        segment = Segment(self._folder.current().name, batches=1)
        return self._scan(self._folder.spark, [segment]).select(*self.schema.names)

    def _is_applied(self, batch_id: int, query_id: str | None) -> bool:
        latest = self._folder.latest()
        if latest and latest.notes["query_id"] != query_id:
            raise ValueError(
                f"{self._folder.path} belongs to a stream with another checkpoint"
            )
        return latest is not None and latest.notes["batch_id"] >= batch_id

    def _segments(self, before: int | None = None) -> list[Segment]:
        for version in self._folder.history():
            if before is None or version.notes["batch_id"] < before:
                return [Segment(*segment) for segment in version.notes["segments"]]
        return []

    def _path(self, segment: Segment) -> str:
        return f"{self._folder.path}/{segment.version}/batches_{segment.batches}"

    def _scan(self, spark: SparkSession, segments: Sequence[Segment]) -> DataFrame:
        storage_schema = (
            f"{self.layout.columns}, {_BATCH_COLUMN} bigint, {TOMBSTONE_COLUMN} boolean"
        )
        rows = spark.read.schema(storage_schema).parquet(*map(self._path, segments))
        return rows if segments else rows.filter(lit(False))

    def _standing(self, rows: DataFrame) -> DataFrame:
        key = self.layout.key
        order_by = self.layout.newest
        return latest_per_key(rows, key, order_by) if key else rows

    def _merge_tail(
        self, spark: SparkSession, segments: list[Segment]
    ) -> list[Segment]:
        """Compact the last 16 batches on every 16th batch, the last 256 on every 256th, etc."""
        total_batches, batches_to_merge = (
            sum(segment.batches for segment in segments),
            1,
        )
        max_batches = total_batches if self.layout.key else MAX_APPENDED_BATCHES
        while (
            batches_to_merge < max_batches
            and total_batches % (batches_to_merge * SEGMENTS_PER_MERGE) == 0
        ):
            batches_to_merge *= SEGMENTS_PER_MERGE
        if batches_to_merge == 1:
            return segments
        retained_segments = [
            segment for segment in segments if segment.batches >= batches_to_merge
        ]
        rows = self._standing(self._scan(spark, segments[len(retained_segments) :]))
        if not retained_segments:
            rows = rows.filter(~col(TOMBSTONE_COLUMN))
        if self.layout.cluster_by:
            # The trailing hash spreads the rows of a hot key across several files.
            partition_exprs = [
                *map(expr, self.layout.cluster_by),
                xxhash64(*rows.columns),
            ]
            rows = rows.repartitionByRange(*partition_exprs)
        merged_segment = Segment(segments[-1].version, batches_to_merge)
        self._store(rows, merged_segment)
        return [*retained_segments, merged_segment]

    def _store(self, rows: DataFrame, segment: Segment) -> None:
        writer = rows.write
        if self.layout.cluster_by:
            writer = rows.sortWithinPartitions(*map(expr, self.layout.cluster_by)).write
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.parquet(self._path(segment))

    def _expire(self, new_version: Version) -> None:
        """Delete versions written by this run that no retained version references.

        Versions left over from earlier runs are listed by ``VersionedFolder.obsolete``.
        """
        self._readable.append(new_version)
        if len(self._readable) <= READABLE_VERSIONS:
            return
        self._expired.append(self._readable.popleft())
        referenced = self._readable[0].uses
        for version in [
            version for version in self._expired if version.name not in referenced
        ]:
            self._expired.remove(version)
            for path in version.made:
                path.remove()
