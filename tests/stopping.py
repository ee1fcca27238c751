"""Fault injection that fails a job after its data is written but before it is published."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tidemark.sources.folders import Folder


@contextmanager
def stopped_before_publishing(folder_part: str = "", after: int = 0) -> Iterator[None]:
    """Inject a publish failure and assert that the enclosed block raises it.

    Only folders whose path contains ``folder_part`` are affected. The first ``after`` matching publishes succeed.
    """
    original_create_json = Folder.create_json
    call_counter = count()

    def create_json_or_fail(folder: Folder, name: str, content) -> None:
        if folder_part in folder.path and next(call_counter) >= after:
            raise RuntimeError("stopped by the test")
        original_create_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_json", create_json_or_fail)
        yield
