"""Fault injection for failing a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from sheetmart.sources.files import SharedPath


@contextmanager
def stopped_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure at the block's n-th commit and assert that the block raises it.

    The commit's data files are already written at that point. The failure occurs just before
    the commit is published, or just after if `published` is true.
    """
    original_create_text = SharedPath.create_text
    commit_counter = count(1)

    def commit_or_fail(path: SharedPath, text: str) -> None:
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_create_text(path, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with patch.object(SharedPath, "create_text", commit_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
