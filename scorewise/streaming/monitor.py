"""Monitor scoring runs as a stream: per model and UTC day, the number of scores, of defaults and
the mean probability, with late rows counted in the day of their score time.

No watermark drops late rows: every row counts however late it arrives. The aggregate state is
one row per (model, day), so it stays small; repeated rows are removed by a deduplication on
(id, model, scored_at) whose state lives in the checkpoint. Each micro-batch publishes the
complete, small result table into its own ``batch=<id>`` folder and readers take the latest, so a
restart from the checkpoint counts no row twice and never overwrites an earlier run's output (a
replayed batch id rewrites only its own folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_dirs, path_exists, path_key, work_dir
from ..sources.tables import SCORE_DDL, table_pattern

OUTPUT_DDL = "model string, day date, n_scores bigint, n_bad bigint, mean_prob double"
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def daily_monitor(scores: DataFrame) -> DataFrame:
    """(model, day, n_scores, n_bad, mean_prob) over distinct non-null scores; works in batch and
    streaming alike."""
    rows = scores.where(F.col("prob").isNotNull()).dropDuplicates(["id", "model", "scored_at"])
    return (rows.groupBy("model", utc_day(F.col("scored_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_scores"), F.count_if(F.col("label") == 1).alias("n_bad"),
                 F.avg("prob").alias("mean_prob")))


def start_monitor(spark: SparkSession, source: str, output: str, checkpoint: str,
                  max_files_per_trigger: int = 1000):
    """Start the monitor over the score files and folders that the path pattern ``source`` matches and process everything available."""
    stream = (spark.readStream.schema(SCORE_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    query = (daily_monitor(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def run_score_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "streams", "monitor", path_key(base_dir))
    start_monitor(spark, table_pattern(base_dir, "account_scores"), f"{root}/output", f"{root}/checkpoint")
    return read_monitor(spark, f"{root}/output")


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """The latest monitor table that was published in full."""
    batches = [d for d in list_dirs(spark, output) if d.startswith("batch=") and path_exists(spark, f"{output}/{d}/_SUCCESS")]
    if not batches:
        return spark.createDataFrame([], OUTPUT_DDL)
    return spark.read.schema(OUTPUT_DDL).parquet(f"{output}/{max(batches)}")
