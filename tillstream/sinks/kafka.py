"""Kafka sink. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import PAYLOAD_FIELDS, Table
from tillstream.sources.kafka import CONNECTOR


@dataclass(frozen=True)
class KafkaSink:
    """A sink that publishes each table to the topic of the same name, unless overridden in `names`.

    Delivery is at-least-once. Columns other than key and value, such as the original message's
    partition and offset, are sent as headers so that consumers can deduplicate.
    """

    servers: str
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in table.columns
            if name not in PAYLOAD_FIELDS
        ]
        records_df = table.conform(df).select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.names.get(table.name, table.name),
            **self.options,
        }
        records_df.write.format(CONNECTOR).options(**options).mode("append").save()
