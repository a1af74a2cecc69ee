"""roadpulse: road-traffic analytics as Spark DataFrame, Structured Streaming
and MLlib jobs.

- `roadpulse.functions`: column expressions (rounding, parsing, folding, scores)
- `roadpulse.sources`: readers and writers for landed tables, files and streams
- `roadpulse.operators`: DataFrame -> DataFrame operators, shared by batch and stream
- `roadpulse.streaming`: Structured Streaming jobs with checkpoints
- `roadpulse.plans`: ready queries over a folder of tables
"""

__version__ = "0.1.0"
