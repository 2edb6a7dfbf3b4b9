"""What a Python worker keeps between tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def held(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object of ``key``, built at its first use and kept until another one is asked for.

    Spark reuses workers for all jobs of an application.  One place for all
    operators keeps a worker from holding the words that each of them remembers.
    """
    if key not in _held:
        release()
        _held[key] = build()
    return _held[key]


def release() -> None:
    """Let go of what earlier operators left in this worker."""
    _held.clear()


class Memo(dict):
    """Results of ``compute`` by their argument, in a bounded number of bytes.

    Arguments and results are strings or bytes.  Once the newest results fill
    half the bound, they become the old ones and those that were old before
    are forgotten, so words in constant use stay.
    """

    #: Bytes of a dictionary entry and of the headers of its key and value.
    ENTRY = 200

    def __init__(self, compute: Callable[[Any], Any], limit: int = 32 << 20):
        super().__init__()
        self.compute, self.limit = compute, limit
        self.old: dict = {}
        self.bytes = 0

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        self.bytes += len(key) + len(value) + self.ENTRY
        if self.bytes > self.limit // 2:
            self.old = dict(self)
            self.clear()
            self.bytes = len(key) + len(value) + self.ENTRY
        self[key] = value
        return value
