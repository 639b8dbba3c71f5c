"""Structured Streaming jobs: the topic read as a stream, parsed in the JVM,
with a 5-second event-time watermark, into raw, quarantine and aggregate
sinks. Progress lives in each query's checkpoint; file sinks commit each
micro-batch exactly once, so a stop and restart loses and repeats nothing."""
