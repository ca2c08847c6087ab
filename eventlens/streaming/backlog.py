"""Replay a complete log as a multi-batch backlog, for jobs sensitive to batch boundaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.files import Location
from eventlens.job import create_scratch_store
from eventlens.session import configured, new_scratch_path, get_state_partition_configs
from eventlens.streaming.live import LiveJob

# Backlog batches run back to back, without no-data micro-batches to let the watermark catch up.
_SKIP_NO_DATA_BATCH_CONFIGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def replay_backlog(
    job: LiveJob, spark: SparkSession, data_dir: str, n_batches: int
) -> DataFrame:
    """Stream the job's input log in ``n_batches`` equal ``seq`` ranges and return its result.

    Empty ranges produce no batch.
    """
    if n_batches < 1:
        raise ValueError("a backlog needs at least one batch")
    (log,) = job.inputs
    df = log.load(spark, data_dir)
    store = create_scratch_store(job, spark)
    staging_dir = Location(spark, new_scratch_path(spark, "backlog"))
    try:
        batched_df = df.withColumn("batch", _assign_batch_number(df, n_batches))
        batched_df.write.parquet(staging_dir.path, partitionBy="batch")
        streams = [log.stream(spark, (staging_dir / "arrived-*").path)]
        with configured(
            spark, _SKIP_NO_DATA_BATCH_CONFIGS | get_state_partition_configs(spark)
        ):
            for batch_no in range(n_batches):
                if (batch_dir := staging_dir / f"batch={batch_no}").exists():
                    batch_dir.rename(staging_dir / f"arrived-{batch_no}")
                    job.catch_up(store, streams)
            job.catch_up(store, streams, final=True)
    finally:
        staging_dir.remove()
    return job.result(store)


def _assign_batch_number(df: DataFrame, n_batches: int) -> Column:
    min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is None:
        return F.lit(0)
    width = (max_seq - min_seq) // n_batches + 1
    boundaries = range(min_seq + width, max_seq + 1, width)
    return sum(
        ((F.col("seq") >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
