"""Console sink that prints untruncated rows, one per line, for monitoring a running job."""

from pyspark.sql import DataFrame

from tillstream.operators.encode import json_object
from tillstream.schemas import Table

PRINTED_LINES = Table("printed_lines", {"line": "string"}, file_format="text")


def to_json_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a `line` column as JSON, which escapes newlines and distinguishes nulls from strings."""
    return df.select(json_object(dict(df.dtypes)).alias("line"))


class ConsoleSink:
    """Prints every row of a single-column table, fetching one partition at a time to the driver."""

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        for (line,) in table.conform(df).toLocalIterator():
            print(line)


def print_rows(df: DataFrame) -> None:
    ConsoleSink().write(PRINTED_LINES, to_json_lines(df))
