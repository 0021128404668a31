"""Drop-in source wrappers that decode or validate messages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.decode import filter_valid, decode, fail_on_reject
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE, MESSAGES


def decoded(source: Source) -> Source:
    """Decode valid messages into typed sales, so that jobs written for the archive can run on the live topic."""
    return _TransformedSource(
        source, lambda df: ARCHIVE.conform(filter_valid(decode(df)))
    )


def strict(source: Source) -> Source:
    """Pass messages through, failing the job on a malformed one instead of quarantining it.

    Messages are parsed a second time. No rows from a failed batch are written.
    """
    return _TransformedSource(
        source, lambda df: MESSAGES.conform(fail_on_reject(decode(df, fields=())))
    )


@dataclass(frozen=True)
class _TransformedSource:
    source: Source
    step: Callable[[DataFrame], DataFrame]

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def read(self) -> DataFrame:
        return self.step(self.source.read())

    def stream(self, consumer: Consumer) -> DataFrame:
        return self.step(self.source.stream(consumer))
