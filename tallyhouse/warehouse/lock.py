"""Mutual exclusion between runs, using a short renewable lease and fencing tokens to reject stale lock holders.

A lease alone isn't enough: a run that is paused past its lease expiry resumes as if it still held the lock. Each run
therefore also acquires the next run number as a fencing token, and may commit only while no higher token exists.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from py4j.protocol import Py4JJavaError

from tallyhouse.sources.files import HadoopFileSystem

LEASE_DURATION = timedelta(seconds=30)
_ENDED_SUFFIX = ".ended"
_log = logging.getLogger(__name__)


class AlreadyRunningError(RuntimeError):
    """Raised when another run holds the warehouse lock."""


@dataclass(frozen=True)
class FencingToken:
    """A run's sequence number. ``took_over`` is true if the previous run never ended and may still be running."""

    files: HadoopFileSystem
    folder: str
    number: int
    took_over: bool

    def check(self) -> None:
        """Raise ``AlreadyRunningError`` if a later run has started, even if it has since ended."""
        if self.files.exists(_path(self.folder, self.number + 1)):
            raise AlreadyRunningError(
                f"run {self.number} has been replaced by {_path(self.folder, self.number + 1)}"
            )


@contextmanager
def leased(
    files: HadoopFileSystem, root: str, lease: timedelta = LEASE_DURATION
) -> Iterator[FencingToken]:
    """Acquire and hold the lock under ``root``, or raise ``AlreadyRunningError`` if an active run holds it.

    The lock is the highest-numbered file in ``locks``, which stores its expiry time. Acquiring or renewing it publishes
    the next numbered file, which only one run can do. A killed run stops renewing, so a restart waits for the remainder
    of one lease. Fencing tokens are files in ``runs`` and are never deleted.
    """
    lock_dir = f"{root}/locks"
    held_locks = [
        _publish(files, lock_dir, _wait_for_lease_expiry(files, lock_dir) + 1, lease)
    ]
    token = _issue_fencing_token(files, f"{root}/runs")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / 3):
            try:
                token.check()
                held_locks.append(_publish(files, lock_dir, held_locks[-1] + 1, lease))
                files.remove(_path(lock_dir, held_locks.pop(0)))
            except AlreadyRunningError:
                return
            except Py4JJavaError:
                _log.warning("could not renew the lease in %s", lock_dir, exc_info=True)

    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        yield token
        token.check()
    finally:
        stop_event.set()
        renewal_thread.join()
        files.publish_text(_path(token.folder, token.number) + _ENDED_SUFFIX, "")
        files.remove(_path(lock_dir, held_locks[-1]))


def _issue_fencing_token(files: HadoopFileSystem, runs_dir: str) -> FencingToken:
    latest_file = max(files.names(runs_dir), default=f"-1{_ENDED_SUFFIX}")
    run_number = _publish(
        files, runs_dir, int(latest_file.removesuffix(_ENDED_SUFFIX)) + 1, timedelta()
    )
    return FencingToken(
        files, runs_dir, run_number, took_over=not latest_file.endswith(_ENDED_SUFFIX)
    )


def _wait_for_lease_expiry(files: HadoopFileSystem, lock_dir: str) -> int:
    """Wait for the current lock to expire or be released, then return the highest lock number."""
    initial_number = _get_latest_lock_number(files, lock_dir)
    while (latest_number := _get_latest_lock_number(files, lock_dir)) <= initial_number:
        try:
            if (
                latest_number < 0
                or float(files.read_text(_path(lock_dir, latest_number))) <= time.time()
            ):
                return latest_number
        except Py4JJavaError:
            if files.exists(_path(lock_dir, latest_number)):
                raise
        time.sleep(0.1)
    raise AlreadyRunningError(f"another run holds {_path(lock_dir, latest_number)}")


def _publish(
    files: HadoopFileSystem, directory: str, number: int, lease: timedelta
) -> int:
    try:
        files.publish_text(
            _path(directory, number), str(time.time() + lease.total_seconds())
        )
    except FileExistsError as exc:
        raise AlreadyRunningError(
            f"another run holds {_path(directory, number)}"
        ) from exc
    return number


def _get_latest_lock_number(files: HadoopFileSystem, lock_dir: str) -> int:
    return max(map(int, files.names(lock_dir)), default=-1)


def _path(directory: str, number: int) -> str:
    return f"{directory}/{number:08d}"
