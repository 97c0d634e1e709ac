"""Fault injection helpers for simulating job failures."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from meterflow.sources.outputs import VersionedFolder


@contextmanager
def stopped_before_publishing(name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and publishing ``name``, and assert that the block raises.

    The first ``after`` writes of that table or model succeed.
    """
    original_publish = VersionedFolder.publish
    write_counter = count()

    def publish_or_fail(self: VersionedFolder, **metadata) -> None:
        if self.path.endswith(f"/{name}") and next(write_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_publish(self, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield
