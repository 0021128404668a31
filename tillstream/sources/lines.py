"""JSON Lines dumps of a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"


def message_lines(messages_df: DataFrame) -> DataFrame:
    """Return each non-null message value as one `line`, replacing line breaks with spaces.

    Readers strip a byte-order mark (BOM) at the start of a file, which could make a malformed message
    valid if it came first. Prefixing the BOM with a space keeps the message malformed on any line.
    """
    single_line = F.replace(
        F.replace("msg_value", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    prefix = F.when(F.col("msg_value").startswith(_BYTE_ORDER_MARK), " ").otherwise("")
    return messages_df.filter("msg_value IS NOT NULL").select(
        F.concat(prefix, single_line).alias("line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of the text files as a `msg_value`.

    Spark's JSON reader would expand an array into several sales and skip blank lines, so lines are
    read as text and go through the same decoding as topic messages.
    """
    return spark.read.text(path).toDF("msg_value")
