"""Lease-based exclusive write locks for folders, on any file system and without a lock server.

A writer creates its own lock file and then checks for others. When two writers race, at least one sees the other,
removes its lock file and retries. The holder renews its lease periodically, so a stopped job's lock soon expires.
"""

import random
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from types import MappingProxyType

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from priceflow.sources import files

LEASE_SECONDS = 120


class TableLockError(RuntimeError):
    """Raised when another job holds the table lock, or may have acquired it after the lease expired."""


class _LockFile:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_claims"
        self._name = uuid.uuid4().hex
        self._renewed = 0.0

    @property
    def lapsed(self) -> bool:
        return time.monotonic() - self._renewed > LEASE_SECONDS

    def _put(self) -> None:
        now = time.monotonic()
        files.touch(self._spark, f"{self._folder}/{self._name}")
        self._renewed = now

    def stands_alone(self) -> bool:
        """Write the lock file and return True if no other writer has an active lease.

        Ages are relative to this file's modification time, so only the file system's clock matters.
        """
        self._put()
        mtimes = files.get_modification_times(self._spark, self._folder)
        own_mtime = mtimes.pop(self._name)
        return all(
            own_mtime - other_mtime > LEASE_SECONDS for other_mtime in mtimes.values()
        )

    def renew_until(self, stop_event: threading.Event) -> None:
        """Renew the lease until stopped or expired. It survives two failed renewals to tolerate transient I/O errors."""
        while not stop_event.wait(LEASE_SECONDS / 4) and not self.lapsed:
            with suppress(Py4JError):
                self._put()

    def confirm(self) -> None:
        if self.lapsed:
            raise TableLockError(
                f"The claim in {self._folder} could not be renewed in time, so another job may have written too. "
                "Audit the table's keys and run the job again."
            )

    def take_back(self) -> None:
        files.remove(self._spark, f"{self._folder}/{self._name}")


_held_locks: ContextVar[Mapping[str, _LockFile]] = ContextVar(
    "held_claims", default=MappingProxyType({})
)


@contextmanager
def claimed(
    spark: SparkSession, folder: str, patience_seconds: float
) -> Iterator[None]:
    """Hold a reentrant lock on `folder` for the block, waiting up to `patience_seconds` to acquire it.

    Raises `TableLockError` on timeout or if the lease expired during the block. Writes are not rolled back.
    """
    if held_lock := _held_locks.get().get(folder):
        held_lock.confirm()
        yield
        held_lock.confirm()
        return

    lock = _LockFile(spark, folder)
    deadline = time.monotonic() + patience_seconds
    while not lock.stands_alone():
        lock.take_back()
        if time.monotonic() > deadline:
            raise TableLockError(f"Another job is writing {folder}.")
        time.sleep(random.uniform(0.05, 0.5))
    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(
        target=lock.renew_until, args=[stop_event], daemon=True
    )
    heartbeat_thread.start()
    token = _held_locks.set({**_held_locks.get(), folder: lock})
    try:
        yield
        lock.confirm()
    finally:
        _held_locks.reset(token)
        stop_event.set()
        heartbeat_thread.join()
        lock.take_back()
