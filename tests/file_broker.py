"""A file-backed data source that mimics the options and columns of Spark's Kafka connector.

The bootstrap server address is treated as a directory path. Each topic is a file holding a single partition.
"""

import fcntl
import json
import pickle
from dataclasses import dataclass
from datetime import UTC
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.builders import NOON


def read_topic_records(folder: Path, topic: str) -> list[dict]:
    path = folder / topic
    return pickle.loads(path.read_bytes()) if path.exists() else []


class FileBroker(DataSource):
    def schema(self) -> str:
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _BatchReader(*self._address("subscribe"))

    def streamReader(self, schema):
        reader = _StreamReader(*self._address("subscribe"))
        (reader.folder / f"{self.options['groupIdPrefix']}.json").write_text(
            json.dumps(dict(self.options))
        )
        return reader

    def writer(self, schema, overwrite):
        return _Writer(*self._address("topic"))

    def _address(self, topic_option: str) -> tuple[Path, str]:
        return Path(self.options["kafka.bootstrap.servers"]), self.options[topic_option]


@dataclass
class _TopicReaderBase:
    folder: Path
    topic: str

    def read(self, partition):
        records = list(enumerate(read_topic_records(self.folder, self.topic)))
        for offset, record in records[partition.value]:
            key, value = (
                record[field] and record[field].encode() for field in ("key", "value")
            )
            yield key, value, 0, offset, NOON.replace(tzinfo=UTC)


class _BatchReader(_TopicReaderBase, DataSourceReader):
    def partitions(self):
        return [InputPartition(slice(None))]


class _StreamReader(_TopicReaderBase, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"offset": 0}

    def latestOffset(self) -> dict:
        return {"offset": len(read_topic_records(self.folder, self.topic))}

    def partitions(self, start, end):
        return [InputPartition(slice(start["offset"], end["offset"]))]


class _Writer(_TopicReaderBase, DataSourceWriter):
    def write(self, rows):
        records = [row.asDict(recursive=True) for row in rows]
        with open(self.folder / "lock", "w") as lock_file:
            fcntl.flock(lock_file, fcntl.LOCK_EX)
            serialized = pickle.dumps(
                read_topic_records(self.folder, self.topic) + records
            )
            (self.folder / self.topic).write_bytes(serialized)
        return WriterCommitMessage()
