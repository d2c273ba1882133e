"""Test helper for capturing the physical plans of Parquet writes."""

import pytest
from pyspark.sql import DataFrameWriter


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Return a dict of the latest physical plan per output directory name, updated on each Parquet write."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
