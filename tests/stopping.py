"""Fault injection helpers that fail a job at a chosen write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Fail the enclosed job just before it writes the `table` directory. The job must reach that write."""
    with _inject_write_failure(table, after=False):
        yield


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Fail the enclosed job just after it writes the `table` directory. The job must reach that write."""
    with _inject_write_failure(table, after=True):
        yield


@contextmanager
def _inject_write_failure(table: str, after: bool) -> Iterator[None]:
    original_write = DataFrameWriter.parquet

    def write_with_failure(writer: DataFrameWriter, path: str) -> None:
        should_fail = path.endswith(f"/{table}")
        if after or not should_fail:
            original_write(writer, path)
        if should_fail:
            raise RuntimeError(_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        yield
