"""Fault injection for testing that jobs recover from a crash after any write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from meterlake.plans.journal import Journal
from meterlake.sources.lake import Lake


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_after_writes(
    count: int, raised: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Inject a crash after `count` table or journal writes and expect the exception `raised`."""
    write_count = 0

    def inject_crash(write_method):
        def wrapper(*args, **kwargs):
            nonlocal write_count
            write_method(*args, **kwargs)
            write_count += 1
            if write_count == count:
                raise SimulatedCrash

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raised):
        for name in (
            "append",
            "replace",
            "replace_partition",
            "replace_partitions",
            "take_in",
        ):
            patch.setattr(Lake, name, inject_crash(getattr(Lake, name)))
        patch.setattr(Journal, "record", inject_crash(Journal.record))
        yield
