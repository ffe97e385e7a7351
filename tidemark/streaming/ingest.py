"""Incremental ingest of order-log files.

New Parquet files dropped into a folder are read as a stream with the
declared order-log schema. Every batch appends the lines that the written
table does not hold yet, so repeated and re-sent lines count once and late
lines are kept, however old. Progress lives in the checkpoint folder, so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.tables import SCHEMAS

LINE = ["user_id", "order_completed_at", "cart"]


def order_log_stream(spark: SparkSession, in_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["basket_log"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(in_dir))


def append_new(lines: DataFrame, out_dir: str) -> None:
    """Append the distinct lines that the table in ``out_dir`` does not hold yet, however late they are."""
    fresh = lines.select(*LINE).distinct()
    held = lines.sparkSession.read.schema(SCHEMAS["basket_log"]).parquet(out_dir).withColumnsRenamed({c: f"_{c}" for c in LINE})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE]
    fresh.join(held, same, "left_anti").write.mode("append").parquet(out_dir)


def start_ingest(spark: SparkSession, in_dir: str, out_dir: str, checkpoint_dir: str,
                 once: bool = False) -> StreamingQuery:
    """Start the ingest; with ``once`` it processes what is there and stops.

    A batch that is repeated after a failure adds nothing twice.
    """
    spark.createDataFrame([], SCHEMAS["basket_log"]).write.mode("append").parquet(out_dir)
    writer = order_log_stream(spark, in_dir).writeStream.option("checkpointLocation", checkpoint_dir) \
        .foreachBatch(lambda lines, _: append_new(lines, out_dir))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()
