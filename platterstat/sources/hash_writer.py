"""Sending entries to an external hash server, all or nothing.

``write_entries`` is a Spark data source sink: tasks stage their entries on the
server under names of their own, and only when all tasks have finished are the staged
entries published together. If a task fails for good, nothing staged is published.

The server is reached through a client with three methods:

* ``stage(batch, name, fields)`` keeps ``fields`` of hash ``name`` aside under ``batch``.
* ``publish(batches)`` sets the fields of these batches in their hashes, all at once.
* ``discard(run)`` forgets every batch whose name starts with ``run``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from platterstat.sources.kvstore import ENTRY_COLUMNS

FORMAT_NAME = "hash_server"


@dataclass
class StagedBatch(WriterCommitMessage):
    """What one finished task has staged."""

    batch: str


class HashServerWriter(DataSourceWriter):
    """One write; its name is part of every batch that its tasks stage."""

    def __init__(self, connect: Callable[[], object], batch_size: int):
        self.connect, self.batch_size = connect, batch_size
        self.run = uuid.uuid4().hex

    def write(self, iterator: Iterator[Row]) -> StagedBatch:
        # A repeated task stages under a new name, so what a lost one left is never published.
        batch = f"{self.run}-{uuid.uuid4().hex}"
        client = self.connect()
        pending: dict[str, dict[str, str]] = {}
        size = 0
        for name, field, value in iterator:
            pending.setdefault(name, {})[field] = value
            size += 1
            if size == self.batch_size:
                self._stage(client, batch, pending)
                pending, size = {}, 0
        self._stage(client, batch, pending)
        return StagedBatch(batch)

    @staticmethod
    def _stage(client, batch: str, pending: dict[str, dict[str, str]]) -> None:
        for name, fields in pending.items():
            client.stage(batch, name, fields)

    def commit(self, messages: list[StagedBatch | None]) -> None:
        client = self.connect()
        client.publish([m.batch for m in messages if m is not None])
        client.discard(self.run)

    def abort(self, messages: list[StagedBatch | None]) -> None:
        self.connect().discard(self.run)


def write_entries(entries: DataFrame, connect: Callable[[], object], batch_size: int = 500) -> None:
    """Send (hash, field, value) entries to the server that ``connect()`` reaches.

    ``connect`` is called in every task and must be picklable. Sending the same entries
    again sets the same values. Fields that the entries don't name stay as they are; of
    entries that repeat a hash and field, any one may win.
    """
    class HashServer(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT_NAME

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return HashServerWriter(connect, batch_size)

    entries.sparkSession.dataSource.register(HashServer)
    entries.select(*ENTRY_COLUMNS).write.format(FORMAT_NAME).mode("append").save()
