"""Exactly-once, batch-by-batch handoff of rows between streaming queries.

The sender writes each batch to a staging directory and records it in its commit. The directory is
renamed into the receiver's source path only after the commit succeeds. As a result, failed attempts
are never visible, batches appear atomically, and an interrupted handoff is recovered. Like a
streaming checkpoint, this requires a file system with atomic directory renames.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventlens.files import Location
from eventlens.sinks.store import Commit, Store

_DRAFT, _SENT = "relay/draft-", "relay/sent-"
_UNSENT_BATCHES = "unsent_batches"


def send(rows: DataFrame, commit: Commit) -> None:
    """Stage ``rows`` as the receiver's next batch, to be delivered if ``commit`` succeeds."""
    name = f"{commit.version:012d}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet((commit.root / f"{_DRAFT}{name}").path)
    previous_batches = commit.notes.get(_UNSENT_BATCHES, [])
    unsent = [
        batch
        for batch in previous_batches
        if (commit.root / f"{_DRAFT}{batch}").exists()
    ]
    commit.notes[_UNSENT_BATCHES] = [*unsent, name]


class Receiver:
    """Exposes the batches relayed through a store as a streaming source."""

    def __init__(self, store: Store):
        self._store = store
        self._leftovers = set(store.notes.get(_UNSENT_BATCHES, []))
        self._finished: list[str] = []

    def stream(self, schema: str) -> DataFrame:
        return self._store.spark.readStream.schema(schema).parquet(
            self._folder("*").path
        )

    def deliver(self, await_processing: Callable[[], None]) -> None:
        """Publish committed batches one at a time, waiting for the stream to process each."""
        for name in self._store.notes.get(_UNSENT_BATCHES, []):
            staging_dir = self._store.root / f"{_DRAFT}{name}"
            if staging_dir.exists():
                staging_dir.rename(self._folder(name))
                await_processing()
                if name not in self._leftovers:
                    self._finished.append(name)

    def tidy(self) -> None:
        """Delete this run's processed batches. Do not call while the stream is listing files."""
        while self._finished:
            self._folder(self._finished.pop()).remove()

    def _folder(self, name: str) -> Location:
        return self._store.root / f"{_SENT}{name}"
