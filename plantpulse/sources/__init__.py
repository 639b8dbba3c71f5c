"""Sources: the readings topic (Kafka, or a file copy with the broker record
schema) and the project's stored tables."""

from plantpulse.sources.tables import read_table, read_table_stream
from plantpulse.sources.topic import read_topic, read_topic_stream, records_as_text

__all__ = ["read_table", "read_table_stream", "read_topic", "read_topic_stream", "records_as_text"]
