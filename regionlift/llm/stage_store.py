"""Checkpoint store for pipeline stages, so that an interrupted run can resume without repeating completed stages.

Each stage attempt writes to a new folder, `<root>/<stage>/attempt-<n>`, and adds a marker file on completion.
Nothing is overwritten or deleted, and partial output from an interrupted attempt is never read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regionlift.sources import folders

_FINISHED, _INPUTS = "_FINISHED", "_inputs"


@dataclass(frozen=True)
class StageStore:
    spark: SparkSession
    root: str

    @classmethod
    def for_inputs(cls, root: str, *input_dfs: DataFrame) -> StageStore:
        """Open the store at `root`, which must be new or have been created from the same input file paths."""
        spark = input_dfs[0].sparkSession
        input_paths = sorted(path for df in input_dfs for path in df.inputFiles())
        digest = hashlib.sha256("\n".join(input_paths).encode()).hexdigest()
        stored_digests = set(folders.list_children(spark, f"{root}/{_INPUTS}"))
        if not stored_digests:
            folders.touch(spark, f"{root}/{_INPUTS}/{digest}")
        elif stored_digests != {digest}:
            raise ValueError(
                f"{root} holds the results of other input files. Choose a new folder."
            )
        return cls(spark, root)

    def read(self, stage: str) -> DataFrame | None:
        """Return the stage's output, or None if no attempt has completed."""
        for attempt_path in self._attempts(stage):
            if folders.exists(self.spark, f"{attempt_path}/{_FINISHED}"):
                return self.spark.read.parquet(attempt_path)
        return None

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        """Write `df` as the stage's output and return a DataFrame that reads the written files."""
        attempt_path = f"{self.root}/{stage}/attempt-{len(self._attempts(stage)) + 1}"
        df.write.parquet(attempt_path)
        folders.touch(self.spark, f"{attempt_path}/{_FINISHED}")
        return self.spark.read.schema(df.schema).parquet(attempt_path)

    def _attempts(self, stage: str) -> list[str]:
        return [
            f"{self.root}/{stage}/{name}"
            for name in folders.list_children(self.spark, f"{self.root}/{stage}")
        ]
