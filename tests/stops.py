"""Fault injection that simulates a cluster failure partway through a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stemwood.sources.versioned import VersionedTable


@contextmanager
def stopped_before_writing(table_name):
    """Inject a failure just before a write to ``table_name`` and assert the enclosed job raises."""
    original_write = VersionedTable._write

    def write_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError("stopped for the test")
        original_write(table, *args)

    with patch.object(VersionedTable, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
