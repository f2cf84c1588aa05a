"""Run pipeline steps against a warehouse and record each attempt in the run log."""

from __future__ import annotations

import inspect
import itertools
import json
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import partial, wraps
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.files import HadoopFolder
from tillhouse.functions.dates import utc_now
from tillhouse.schema import RUN_LOG, Table
from tillhouse.scratch import temporary_scratch
from tillhouse.session import tuned
from tillhouse.sources.manifest import CommitConflict
from tillhouse.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Metrics returned by a step. rows_read and rows_rejected also have dedicated columns in the run log.
Counts = dict[str, int]

CONFLICT_RETRIES = 5

# Each attempt's start and end events are written as small files in a daily folder, then compacted into this table.
_LINEAGE_COLUMNS = {
    "origin": "array<string>",
    "transformation": "string",
    "destination": "array<string>",
}
LOG_ARCHIVE = Table(
    RUN_LOG.layer,
    "run_log_archive",
    {**RUN_LOG.columns, **_LINEAGE_COLUMNS, "counts": "string"},
)
_LAST_ARCHIVED_DAY = "run log is archived up to day"
# Each attempt reserves its number with a file here containing its starting version. The folder is never listed.
_ATTEMPTS = "_attempts"


@dataclass
class Run:
    """A single job execution. Its steps share a ``load_id``; reuse that id to restart the run.

    ``on_step`` is called with each step's name as it starts, to send heartbeats or abort the run by raising.
    """

    warehouse: Warehouse
    feed: str = "sales"
    load_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    scheduled_at: datetime = field(default_factory=utc_now)
    on_step: Callable[[str], None] | None = None

    def step(
        self, name: str, step_fn: Callable[..., Counts], *args: Any, **kwargs: Any
    ) -> Counts:
        """Call ``step_fn(transaction, *args, **kwargs)`` and commit its writes.

        If a concurrent run commits to the same tables first, the step is retried against the new snapshot, keeping
        check-then-insert atomic. Any other error is logged and re-raised.
        """
        for _ in range(CONFLICT_RETRIES):
            with suppress(CommitConflict):
                return self._attempt(name, step_fn, args, kwargs)
        return self._attempt(name, step_fn, args, kwargs)

    def step_once(
        self,
        name: str,
        source_id: str,
        step_fn: Callable[..., Counts],
        *args: Any,
        **kwargs: Any,
    ) -> Counts:
        """Run an idempotent ``step`` that ingests the external input ``source_id`` at most once per load.

        A receipt is committed atomically with the rows. A restart looks for it in the versions since the step's first
        attempt and, if found, returns the recorded counts instead of rerunning the step.
        """
        receipt_key = f"{name} of {source_id}"

        @wraps(step_fn)
        def run_if_not_committed(tx: Transaction) -> Counts:
            first_attempt_version = int(
                _get_log_folder(self.warehouse, _ATTEMPTS).read(
                    f"{self._log_stem(name)}-1"
                )
            )
            for version in range(first_attempt_version + 1, tx.version + 1):
                if counts := self.warehouse.snapshot(version).receipt(
                    self.load_id, receipt_key
                ):
                    return counts
            counts = step_fn(tx, *args, **kwargs)
            tx.set_receipt(receipt_key, counts)
            return counts

        return self.step(name, run_if_not_committed)

    def _attempt(
        self, name: str, step_fn: Callable[..., Counts], args: tuple, kwargs: dict
    ) -> Counts:
        spark = self.warehouse.spark
        with self._logged(name) as record:
            record["transformation"] = _get_qualified_name(step_fn)
            if self.on_step:
                self.on_step(name)
            with tuned(spark), temporary_scratch(spark), self.warehouse.transaction(
                self.load_id
            ) as tx:
                counts = step_fn(tx, *args, **kwargs)
            record.update(
                rows_read=counts.get("rows_read"),
                rows_rejected=counts.get("rows_rejected"),
                counts=counts,
                origin=sorted(tx.origins - tx.destinations),
                destination=sorted(tx.destinations),
            )
        log.info("load %s, step %s: %s", self.load_id, name, counts)
        return counts

    @contextmanager
    def _logged(self, step: str) -> Iterator[dict[str, Any]]:
        """Log an attempt's start and end outside the transaction, so that failures are also recorded."""
        attempts_folder = _get_log_folder(self.warehouse, _ATTEMPTS)
        stem = self._log_stem(step)
        version = str(self.warehouse.version)
        attempt = next(
            number
            for number in itertools.count(1)
            if attempts_folder.create(f"{stem}-{number}", version)
        )
        record = {
            "run_id": time.time_ns(),
            "load_id": self.load_id,
            "feed": self.feed,
            "step": step,
            "scheduled_at": self.scheduled_at.isoformat(),
            "attempt": attempt,
            "status": "running",
        }

        def log_event(event: str) -> None:
            now = utc_now()
            record[f"{event}_at"] = now.isoformat()
            _get_log_folder(self.warehouse, str(now.date())).create(
                f"{stem}-{attempt}-{event}.json", json.dumps(record)
            )

        log_event("started")
        try:
            yield record
            record["status"] = "ok"
        except BaseException as error:
            record.update(
                status="failed", error_text=f"{type(error).__name__}: {error}"
            )
            raise
        finally:
            log_event("ended")

    def _log_stem(self, step: str) -> str:
        return uuid.uuid5(uuid.NAMESPACE_OID, f"{self.load_id}/{step}").hex


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per attempt with the ``RUN_LOG`` columns, lineage and all counts.

    Attempts that are still in progress, or whose process crashed, have the status ``running``.
    """
    snapshot = warehouse.snapshot()
    log_df = snapshot.read(LOG_ARCHIVE).union(
        _read_unarchived_records(warehouse, snapshot)
    )
    log_df = log_df.withColumn("counts", F.from_json("counts", "map<string, bigint>"))
    finished_df = log_df.filter("status != 'running'")
    return finished_df.unionByName(
        log_df.join(finished_df, ["load_id", "step", "attempt"], "left_anti")
    )


def archive_run_log(tx: Transaction, warehouse: Warehouse) -> Counts:
    """Compact past days' log files into the archive table. Archived folders are never read again and can be expired.

    Yesterday is deferred because a run with clock skew could still write to it.
    """
    cutoff_date = utc_now().date() - timedelta(days=2)
    if cutoff_date.toordinal() <= tx.mark(_LAST_ARCHIVED_DAY):
        return {"rows_read": 0}
    log_df = _read_unarchived_records(warehouse, tx).filter(
        F.coalesce("ended_at", "started_at").cast("date") <= cutoff_date
    )
    tx.set_mark(_LAST_ARCHIVED_DAY, cutoff_date.toordinal())
    return {"rows_read": tx.append(LOG_ARCHIVE, log_df.hint("rebalance")).rows}


def _read_unarchived_records(warehouse: Warehouse, snapshot: Snapshot) -> DataFrame:
    log_folder, subfolders = _get_log_folder(warehouse), [""]
    if last_archived_day := snapshot.mark(_LAST_ARCHIVED_DAY):
        subfolders = [
            str(date.fromordinal(day))
            for day in range(last_archived_day + 1, utc_now().toordinal() + 2)
        ]
    paths = [f"{log_folder.path}/{name}" for name in subfolders if log_folder.has(name)]
    return warehouse.spark.read.schema(LOG_ARCHIVE.schema).json(
        paths, recursiveFileLookup=True
    )


def _get_log_folder(warehouse: Warehouse, part: str = "") -> HadoopFolder:
    return HadoopFolder(
        warehouse.spark, f"{warehouse.root}/{RUN_LOG.layer}/{RUN_LOG.name}/{part}"
    )


def _get_qualified_name(step_fn: Callable) -> str:
    step_fn = inspect.unwrap(step_fn)
    function = step_fn.func if isinstance(step_fn, partial) else step_fn
    return f"{function.__module__}.{getattr(function, '__qualname__', type(function).__name__)}"
