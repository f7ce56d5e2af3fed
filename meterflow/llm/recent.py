"""A memory of results that forgets what has not been used for long, and loops over many small objects."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager


@contextmanager
def no_cycles() -> Iterator[None]:
    """Pause the search for reference cycles in code that makes none; with large lists alive it takes half of the time."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class Recent(dict):
    """Results by key. Beyond ``size`` entries only those used since the last clearing stay.

    The size bounds memory alone: a forgotten result is computed again.
    """

    def __init__(self, compute: Callable[[list], Iterable], size: int = 300_000):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def recall(self, key: object) -> object | None:
        """The result of ``key`` if it is still known."""
        found = self.get(key)
        return self.older.get(key) if found is None else found

    def look_up(self, keys: list) -> list:
        """The result of every key; new keys are computed together."""
        if len(self) > self.size:
            self.older.clear()
            self.older.update(self)
            self.clear()
        found = [*map(self.get, keys)]
        missing = [i for i, x in enumerate(found) if x is None]
        if missing:
            older = self.older.get
            wanted = {keys[i] for i in missing}
            self.update([(k, x) for k in wanted if (x := older(k)) is not None])
            new = [k for k in wanted if k not in self]
            self.update(zip(new, self.compute(new), strict=True))
            for i in missing:
                found[i] = self[keys[i]]
        return found
