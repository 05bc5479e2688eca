"""Score accounts as they arrive, with a scorecard and WOE bins fixed before the stream starts.

The fitted state (bins and coefficients, a few dozen numbers) is compiled into one projection, so
each micro-batch is scored without a join. A repeated account is emitted once: the deduplication
state lives in the checkpoint together with the source offsets, and the file sink commits each
batch exactly once, so a stopped query restarted from its checkpoint neither loses nor repeats an
account. For very large id sets, run the session with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import features as FT
from ..operators import scorecard as SC
from ..operators import woe as W
from ..session import path_key, work_dir
from ..sources.tables import distinct_accounts, read_accounts, read_coefficients, table_pattern
from ..sources.versions import latest_version, next_version

OUTPUT_DDL = "id bigint, score double, approved boolean"


def scoring_stream(stream: DataFrame, model: dict, woe: W.WoeModel, cutoff: float = C.APPROVAL_CUTOFF) -> DataFrame:
    """(id, score, approved) per distinct arriving account."""
    feats = FT.derive_features(stream.dropDuplicates(["id"]))
    z = SC.log_odds_expr(model, woe)
    score = SC.credit_score_expr(z)
    return feats.select("id", score.alias("score")).withColumn("approved", SC.approval(F.col("score"), cutoff))


def start_scoring(spark: SparkSession, source: str, model: dict, woe: W.WoeModel,
                  output: str, checkpoint: str, max_files_per_trigger: int = 1000):
    """Start the stream over the account files and folders that the path pattern ``source`` matches and process
    everything available, appending to the Parquet table ``output``."""
    from ..config import ACCOUNT_DDL

    stream = (spark.readStream.schema(ACCOUNT_DDL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (scoring_stream(stream, model, woe).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    query.awaitTermination()
    return query


def fixed_bins(spark: SparkSession, base_dir: str, table: str) -> W.WoeModel:
    """The bins that the stream was first started with; fitted on the accounts at hand and saved when there are none."""
    if latest_version(spark, table) is None:
        feats = FT.derive_features(distinct_accounts(read_accounts(spark, base_dir))).persist()
        _, woe, _ = W.fit_woe(feats)
        feats.unpersist()
        woe.coalesce(1).write.parquet(next_version(spark, table))
    return W.WoeModel.from_table(spark.read.parquet(latest_version(spark, table)))


def run_stream_scoring(spark: SparkSession, base_dir: str, model_name: str = "woe_lr_2026a") -> DataFrame:
    """Stream card_accounts through the scorecard of ``model_name``, with WOE bins that stay the same when the stream is started
    again; returns the output table. An unknown model is an error."""
    models = SC.load_models(read_coefficients(spark, base_dir).where(F.col("model") == model_name))
    if model_name not in models:
        raise ValueError(f"no coefficients are saved for the model {model_name!r}")
    root = work_dir(spark, "streams", "scoring", path_key(base_dir), model_name)
    woe = fixed_bins(spark, base_dir, f"{root}/woe_bins")
    start_scoring(spark, table_pattern(base_dir, "card_accounts"), models[model_name], woe, f"{root}/output", f"{root}/checkpoint")
    return spark.read.schema(OUTPUT_DDL).parquet(f"{root}/output")
