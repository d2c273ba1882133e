"""Import, merge and export shared flight definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionlift.functions.json_values import repeated_keys_allowed
from regionlift.operators.flights import VALID, with_validation_status
from regionlift.runtime import materialize
from regionlift.sources import flight_files, schemas
from regionlift.sources.tables import PartitionedTable, Table


@dataclass(frozen=True)
class FlightStore:
    """A versioned store of flights under `root`, each with the `file_id` of its latest source file.

    Flights are entered manually and cannot be recomputed, so every change is stored as a new revision.
    An interrupted import loses no data, and earlier revisions remain available after a bad import.
    """

    spark: SparkSession
    root: str

    @property
    def revisions(self) -> PartitionedTable:
        schema = f"{schemas.FLIGHTS}, file_id bigint, revision int"
        return PartitionedTable(
            self.spark,
            f"{self.root}/flights",
            schema,
            "revision",
            ("flight_id",),
            large=True,
        )

    @property
    def rejects(self) -> Table:
        """The files and records rejected by the latest import, with the rejection reason."""
        schema = "file_id bigint, position int, reason string, text string"
        return Table(self.spark, f"{self.root}/flight_rejects", schema)

    def revision(self) -> int:
        """Return the latest revision number, or 0 if the store is empty."""
        return max(map(int, self.revisions.partitions()), default=0)

    def flights(self) -> DataFrame:
        return self.revisions.read([self.revision()]).drop("revision")

    def start_with(self, flights: DataFrame) -> None:
        """Seed the store with `flights` if no revision exists yet."""
        if self.revision() == 0:
            self._store(flights.withColumn("file_id", F.lit(None)))

    def merge(self, files: DataFrame) -> None:
        """Upsert the valid flights in `files`, keeping the latest per id by export time, file id and position.

        If a JSON object has duplicate keys, the last value is used.
        """
        reject_reason = (
            F.when(~F.col("readable"), "unreadable_file")
            .when(F.col("flight_id").isNull(), "no_id")
            .when(F.col("status") != VALID, F.col("status"))
        )
        with repeated_keys_allowed(self.spark):
            validated = materialize(
                with_validation_status(flight_files.parse_files(files)).withColumn(
                    "reason", reject_reason
                )
            )
        self.rejects.replace(validated.dropna(subset="reason"))

        existing = self.flights()
        latest_flight = F.max_by(
            F.struct(*existing.columns), F.struct("exported_at", "file_id", "position")
        )
        accepted = validated.filter(F.col("reason").isNull())
        updates = (
            accepted.groupBy("flight_id")
            .agg(latest_flight.alias("flight"))
            .select("flight.*")
        )
        self._store(
            existing.join(updates, "flight_id", "left_anti").unionByName(updates)
        )

    def export(self) -> str:
        """Write all flights in the shared JSON format and return the output path."""
        path = f"{self.root}/flights_json"
        flight_files.write_files(self.flights(), path)
        return path

    def _store(self, flights: DataFrame) -> None:
        revision = self.revision() + 1
        self.revisions.replace_partitions(
            flights.withColumn("revision", F.lit(revision)), [revision]
        )
