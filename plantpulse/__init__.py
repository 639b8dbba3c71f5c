"""plantpulse: machine-sensor analytics on Spark.

Reads JSON sensor readings from a broker topic (or a file copy of it with the
broker record schema), validates and normalises them, lands raw readings, and
aggregates them over event-time windows, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
