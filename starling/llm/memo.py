"""Results by word, kept by a task's worker."""

from __future__ import annotations

from collections.abc import Callable


LONGEST = 64


class Memo(dict):
    """``memo[key]`` is ``work(key)``; the first ``limit`` results are kept.

    Frequent words turn up early, so they are the ones that stay; a key met
    after the table is full is simply worked out each time, and so is a key longer
    than ``LONGEST``. That bounds the table's bytes as well.
    """

    def __init__(self, work: Callable, limit: int = 400_000):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, key):
        value = self.work(key)
        if len(self) < self.limit and len(key) <= LONGEST:
            self[key] = value
        return value
