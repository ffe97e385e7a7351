"""tidemark: analytical SQL patterns, funnel reporting, repeat-purchase features,
statistics and model pipelines written as Spark DataFrame jobs."""

__version__ = "0.1.0"
