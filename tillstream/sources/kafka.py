"""Kafka source. Requires Spark's Kafka connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import from_epoch_micros
from tillstream.sources.consumer import Consumer

CONNECTOR = "kafka"
SALES_TOPIC = "financial_transactions"


@dataclass(frozen=True)
class KafkaSource:
    """A source for one Kafka topic, with the same schema as a recorded topic.

    `options` are passed through to the connector, e.g. credentials, `minPartitions` to split a hot
    partition across tasks, or `maxOffsetsPerTrigger` to limit the batch size of jobs without a watermark.
    """

    spark: SparkSession
    servers: str
    topic: str = SALES_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return _to_messages(
            self.spark.read.format(CONNECTOR).options(**self._options()).load()
        )

    def stream(self, consumer: Consumer) -> DataFrame:
        options = self._options(
            startingOffsets=consumer.start, groupIdPrefix=consumer.name
        )
        if consumer.takes_whole_backlog:
            options = {
                name: value
                for name, value in options.items()
                if name.lower() != "maxoffsetspertrigger"
            }
        return _to_messages(
            self.spark.readStream.format(CONNECTOR).options(**options).load()
        )

    def _options(self, **consumer_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **consumer_options,
            **self.options,
        }


def _to_messages(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        from_epoch_micros(F.unix_micros("timestamp")).alias("arrived_at"),
        F.col("partition").cast("bigint").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )
