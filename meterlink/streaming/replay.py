"""Run streaming jobs on available data, or replay a stored table for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from meterlink.folders import Folder
from meterlink.runtime import new_scratch_path, scratch_scope

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def with_state_partitions(spark: SparkSession, count: int) -> SparkSession:
    """Return a session with the same config whose new streams use ``count`` state partitions.

    The count is fixed once a stream first starts. By default, Spark uses the session's shuffle
    partitions and writes files for each one in every micro-batch, however small the state is.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", count)
    return session


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def replay(rows: DataFrame, job: StreamingJob, deliveries: int = 3) -> None:
    """Hash-partition rows into deliveries, moving each to an input directory and running the job.

    The job stops between deliveries and resumes from its checkpoint. Each delivery has one file
    per input partition, so its micro-batch has the same parallelism as a scan of the table.
    """
    spark = rows.sparkSession
    with scratch_scope(spark):
        work_dir = Folder(spark, new_scratch_path(spark, "replay"))
        input_dir = Folder(spark, f"{work_dir.uri}/inbox")
        input_dir.create()
        partitioned = rows.withColumn("delivery", pmod(xxhash64("*"), lit(deliveries)))
        partitioned.write.partitionBy("delivery").parquet(f"{work_dir.uri}/pending")

        stream = spark.readStream.schema(rows.schema).parquet(
            input_dir.uri, recursiveFileLookup=True
        )
        for delivery_id in range(deliveries):
            if work_dir.exists(f"pending/delivery={delivery_id}"):
                work_dir.move(f"pending/delivery={delivery_id}", f"inbox/{delivery_id}")
            catch_up(job(stream), f"{work_dir.uri}/checkpoint")
