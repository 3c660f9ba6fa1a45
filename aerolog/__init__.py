"""aerolog: environmental sensor telemetry on Spark.

Sensors publish one JSON reading at a time to a topic. aerolog validates and
decodes those messages, stores each reading as six text cells in an
append-only wide-column table keyed by sensor, and serves current values,
history and analytics from the topic and the table, in batch and as
Structured Streaming jobs.
"""

__version__ = "0.1.0"
