"""Historical job state, partitioned by event day so that each batch reads only the partitions it needs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopFileSystem
from tillstream.schemas import Table, ddl
from tillstream.sources.consumer import Consumer


def day_number(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


class Journal:
    """Append-only Parquet table partitioned by `day`, stored under a consumer's checkpoint.

    A replayed batch appends its rows again, so the job must tolerate duplicates.
    """

    def __init__(self, spark: SparkSession, consumer: Consumer, table: Table):
        self._spark, self._table = spark, table
        self._folder = f"{consumer.checkpoint}/journals/{table.name}"
        self._files = HadoopFileSystem(spark, self._folder)

    def add(self, df: DataFrame) -> None:
        self._table.conform(df).write.parquet(
            self._folder, mode="append", partitionBy="day"
        )

    def has_day(self) -> Column:
        """Return a predicate matching rows whose `day` partition exists at the time of this call."""
        days = [
            name.removeprefix("day=")
            for name in self._files.names(self._folder)
            if name.startswith("day=")
        ]
        return F.expr(f"day IN ({', '.join(days)})") if days else F.lit(False)

    def on_days(self, days: DataFrame) -> DataFrame:
        """Read the existing partitions for `days`, a single-column DataFrame of day numbers."""
        partition_paths = (
            f"{self._folder}/day={day}" for (day,) in days.distinct().collect()
        )
        existing_paths = list(filter(self._files.exists, partition_paths))
        reader = self._spark.read.schema(ddl(self._table.columns))
        return (
            reader.option("basePath", self._folder).parquet(*existing_paths)
            if existing_paths
            else reader.parquet()
        )
