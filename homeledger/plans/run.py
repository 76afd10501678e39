"""Run metadata, added as audit columns to every published row."""

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.columns import RUN_ID, RUN_TIME


@dataclass(frozen=True)
class Run:
    """A run's id and start time, as a naive UTC datetime.

    A ``pinned`` run was supplied by the caller, so a job that refreshes repeatedly reuses it.
    """

    run_id: str
    started_at: datetime
    pinned: bool = True

    @classmethod
    def now(cls) -> "Run":
        return cls(str(uuid4()), datetime.now(UTC).replace(tzinfo=None), pinned=False)

    def following(self) -> "Run":
        return self if self.pinned else Run.now()

    def stamp(self, df: DataFrame) -> DataFrame:
        """Append this run's time and id as the last columns, replacing existing audit columns."""
        return df.drop(RUN_TIME, RUN_ID).select(
            "*",
            F.lit(self.started_at.isoformat()).cast("timestamp_ntz").alias(RUN_TIME),
            F.lit(self.run_id).alias(RUN_ID),
        )


# Default when the caller specifies no run, so that test runs produce deterministic output.
TEST_RUN = Run("test-run", datetime(2024, 2, 1))
