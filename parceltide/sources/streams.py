"""Streaming sources and the Kafka sink.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath. File sources need no extra packages.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parceltide.domain import TOPICS
from parceltide.functions.expressions import quoted
from parceltide.operators.events import stack_tables
from parceltide.schemas import TABLE_SCHEMAS

KAFKA_SCHEME = "kafka://"

# A Kafka message id packs the topic, the partition and the offset into 63 bits.
_OFFSET_BITS = 44
_PARTITION_BITS = 16

_BATCH_BYTES_PER_CORE = 256 * 2**20
_TYPICAL_MESSAGE_BYTES = 1024


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size limit in bytes. A larger backlog is split across batches."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    If set, ``max_bytes`` limits the micro-batch size, and files are processed in the order they were written.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream table ``name`` via :func:`read_file_stream`, with its declared schema and a bounded batch size."""
    return read_file_stream(
        spark, path, TABLE_SCHEMAS[name], max_bytes or default_batch_bytes(spark)
    )


def read_stored_table_stream(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Stream a table directly from ``data_dir``, for jobs that do not depend on row order."""
    # A glob pattern allows the path to be either a single file or a directory.
    return read_table_stream(spark, f"{data_dir}/{{{name}.parquet}}", name)


def read_log_stream(
    spark: SparkSession, source_dir: str, columns_by_topic: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Stream the selected columns of each topic from ``<source_dir>/<topic>`` and union them into one log."""
    return stack_tables(
        {
            topic: read_table_stream(spark, f"{source_dir}/{topic}", topic).selectExpr(
                *columns
            )
            for topic, columns in columns_by_topic.items()
        }
    )


def read_message_stream(
    spark: SparkSession, source: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream raw messages from a directory or ``kafka://host:port`` in bounded batches, starting at the earliest."""
    max_bytes = max_bytes or default_batch_bytes(spark)
    if not source.startswith(KAFKA_SCHEME):
        return read_table_stream(spark, source, "topic_messages", max_bytes)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", source.removeprefix(KAFKA_SCHEME))
        .option("subscribe", ",".join(TOPICS))
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", max(1, max_bytes // _TYPICAL_MESSAGE_BYTES))
    )
    return from_kafka_records(reader.load())


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    topic_index_sql = f"array_position(array({', '.join(map(quoted, TOPICS))}), topic)"
    return records_df.selectExpr(
        f"shiftleft(shiftleft({topic_index_sql}, {_PARTITION_BITS}) + `partition`, {_OFFSET_BITS}) + `offset` AS message_id",
        "topic",
        "`partition` AS partition_no",
        "`timestamp` AS appended_at",
        "string(key) AS message_key",
        "string(value) AS payload",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records with UTF-8 encoded keys and values."""
    return messages_df.selectExpr(
        "topic", "binary(message_key) AS key", "binary(payload) AS value"
    )


def send_to_kafka(messages_df: DataFrame, broker: str) -> None:
    """Publish each message to its topic on ``kafka://host:port``."""
    servers = broker.removeprefix(KAFKA_SCHEME)
    to_kafka_records(messages_df).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()
