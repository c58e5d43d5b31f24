"""Stream storage partitioned by upload day, so a batch lists and reads only the days it needs.

Each batch writes ``version=<batch id>``, partitioned by day, followed by a manifest of the versions
that contain each day. A day with too many such parts is compacted into the batch's own output. This
keeps the number of directories a batch opens small, regardless of how many batches preceded it.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from formcheck.sources.folders import matching_paths, read_metadata, write_metadata

PARTS_PER_DAY = 8


@dataclass(frozen=True)
class DayStore:
    """A snapshot of the day-partitioned store as of a given batch."""

    spark: SparkSession
    folder: str
    schema: StructType
    batch_id: int
    parts: dict[str, list[int]]  # Maps each day to the versions that contain its rows.

    def rows_of_days(self, days: Iterable[date | str]) -> DataFrame:
        parts = [
            (version, day) for day in map(str, days) for version in self.parts[day]
        ]
        return self._read(parts).drop("is_new")

    def last_batch(self) -> DataFrame:
        parts = [
            (self.batch_id, day)
            for day, versions in self.parts.items()
            if self.batch_id in versions
        ]
        return self._read(parts).filter(col("is_new")).drop("is_new")

    def _read(self, parts: list[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.folder}/version={version}/day={day}" for version, day in parts]
        return self.spark.read.schema(self.schema).parquet(*paths)


def append_by_day(df: DataFrame, folder: str, batch_id: int) -> DayStore:
    """Append a batch whose rows all have a ``date_uploaded``. A replay overwrites its output."""
    spark = df.sparkSession
    df = df.withColumn("is_new", lit(True))
    parts = (
        read_metadata(spark, f"{folder}/version={batch_id - 1}/_parts.json")
        if batch_id
        else {}
    )
    if parts is None:
        raise FileNotFoundError(
            f"{folder} lacks batch {batch_id - 1}, which the stream has run."
        )
    previous_store = DayStore(spark, folder, df.schema, batch_id - 1, parts)

    days_to_compact = [
        day for day, versions in parts.items() if len(versions) >= PARTS_PER_DAY
    ]
    version_dir = f"{folder}/version={batch_id}"
    (
        df.unionByName(
            previous_store.rows_of_days(days_to_compact).withColumn(
                "is_new", lit(False)
            )
        )
        .withColumn("day", col("date_uploaded"))
        .write.mode("overwrite")
        .partitionBy("day")
        .option("partitionOverwriteMode", "static")
        .parquet(version_dir)
    )
    parts = {
        day: versions for day, versions in parts.items() if day not in days_to_compact
    }
    for path in matching_paths(spark, f"{version_dir}/day=*"):
        day = path.rpartition("=")[2]
        parts[day] = [*parts.get(day, []), batch_id]
    write_metadata(spark, f"{version_dir}/_parts.json", parts)
    return replace(previous_store, batch_id=batch_id, parts=parts)
