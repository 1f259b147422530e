"""Publish a long key log in batches of whole versions.

The position in the log is counted in versions, not in files.  Each batch takes
the next ``versions_per_batch`` versions, and only their folders are read.  What a batch
takes is written to ``<checkpoint>/planned/<batch id>`` before it is published, and
``<checkpoint>/sent/<batch id>`` follows after it.  So a publisher that was
stopped sends the batch in flight again under the same number, and a file topic
replaces it.  The last batch takes what is left.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from changeflow.model import COMMIT_VERSION
from changeflow.sources import files
from changeflow.streaming.publisher import ChangePublisher, resolve_start


class BacklogPublisher:
    """Drives a :class:`ChangePublisher` over the stored versions, a few at a time."""

    def __init__(self, publisher: ChangePublisher, versions_per_batch: int):
        if versions_per_batch < 1:
            raise ValueError("a batch takes one version at least")
        self.publisher = publisher
        self.spark = publisher.spark
        self.versions_per_batch = versions_per_batch

    def _path(self, kind: str, batch_id: int | None = None) -> str:
        folder = f"{self.publisher.checkpoint}/{kind}"
        return folder if batch_id is None else f"{folder}/{batch_id}"

    def _last(self, kind: str) -> int:
        return max((int(name) for name in files.list_files(self.spark, self._path(kind)) if name.isdigit()), default=-1)

    def _plan(self, batch_id: int) -> list[int]:
        """The versions of a batch: as planned before, else the next ones in the log."""
        planned = files.read_text(self.spark, self._path("planned", batch_id))
        if planned:
            return json.loads(planned)
        versions = self.publisher.key_log.versions()
        if batch_id:
            before = json.loads(files.read_text(self.spark, self._path("planned", batch_id - 1)))
            versions = [v for v in versions if v > before[-1]]
        else:
            begin = resolve_start(self.spark, self.publisher.key_log, self.publisher.checkpoint, self.publisher.start)
            versions = [v for v in versions if begin is None or v >= begin]
        versions = versions[: self.versions_per_batch]
        if versions:
            files.write_text(self.spark, self._path("planned", batch_id), json.dumps(versions))
        return versions

    def run_available(self, max_batches: int | None = None) -> int:
        """Publish the versions logged so far, or ``max_batches`` batches of them; returns how many batches were sent."""
        self.publisher.key_log.create()
        sent = 0
        while max_batches is None or sent < max_batches:
            batch_id = self._last("sent") + 1
            versions = self._plan(batch_id)
            if not versions:
                break
            rows = self.publisher.key_log.read().where(F.col(COMMIT_VERSION).between(versions[0], versions[-1]))
            self.publisher.publish_batch(rows, batch_id)
            files.write_text(self.spark, self._path("sent", batch_id), "sent")
            sent += 1
        return sent
