"""Structured Streaming jobs: moving averages, crossover signals and payload ingest.

Each builder takes a streaming DataFrame and returns the streaming result; ``run_available``
drives a query over everything available (``availableNow``) with its progress and state kept in
a checkpoint folder, so stopping and restarting between micro-batches resumes exactly where it
left off: no bar is lost or emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkbars.sources import payloads as payload_source
from sparkbars.sources.tables import read_stage_or_empty
from sparkbars.streaming.bar_state import STATE_SCHEMA, moving_average_updates, signal_updates

MOVING_AVERAGE_OUTPUT = "ticker string, datum long, close float, ma float"
SIGNAL_OUTPUT = "ticker string, days int, multiplier float, datum long, action string"
PAYLOAD_BAR_SCHEMA = (
    "payload_id bigint, ticker string, datum bigint, high float, low float, open float, close float, "
    "volume bigint, adjclose float, formatted_date string"
)
QUARANTINE_SCHEMA = "payload_id bigint, reason string"


def _arrivals(bars: DataFrame) -> DataFrame:
    """What the state functions read of each bar; a bar without a time has no place in a series."""
    return bars.where("datum IS NOT NULL").select("ticker", "datum", "close", "ingested_at")


def stream_moving_average(bars: DataFrame, days: int = 30) -> DataFrame:
    """Moving average of close per ticker, updated as bars arrive (one row per accepted bar)."""
    if days <= 0:
        raise ValueError("days must be positive")
    return (
        _arrivals(bars)
        .groupBy("ticker")
        .applyInPandasWithState(moving_average_updates(days), MOVING_AVERAGE_OUTPUT, STATE_SCHEMA,
                                "append", "NoTimeout")
    )


def stream_crossover_signals(bars: DataFrame, parameters: list[tuple[int, float]]) -> DataFrame:
    """Buy and sell signals of every (days, multiplier) strategy per ticker as bars arrive."""
    if not parameters:
        raise ValueError("no strategy parameters")
    return (
        _arrivals(bars)
        .groupBy("ticker")
        .applyInPandasWithState(signal_updates(parameters), SIGNAL_OUTPUT, STATE_SCHEMA, "append", "NoTimeout")
    )


def run_available(stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Process everything available into a Parquet folder (exactly once, via the checkpoint)."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def ingest_payload_batch(batch: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Load one micro-batch of saved responses into the bar store.

    Rejected payloads (invalid, or not daily) are quarantined. Of the accepted bars, each
    (ticker, datum) is added only if the store lacks it; within the batch the earliest payload by
    (fetched_at, payload_id) wins. Both appends anti-join against what is already stored, so a
    micro-batch replayed after a failure adds nothing twice.
    """
    spark = batch.sparkSession
    reason = payload_source.rejection_reason(F.col("body"))
    # Parsing is most of the work and bodies are long: a few files would keep only a few tasks busy.
    spread = batch.select("payload_id", "fetched_at", "freq", "body").repartition("payload_id")
    checked = spread.withColumn("_reason", reason).persist()
    try:
        rejected = checked.where(F.col("_reason").isNotNull() | (F.col("freq") != "daily")).select(
            "payload_id",
            F.coalesce(F.col("_reason"), F.lit("freq is not daily")).alias("reason"),
        )
        known_bad = read_stage_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).select("payload_id")
        rejected.join(known_bad, "payload_id", "left_anti").write.mode("append").parquet(quarantine_path)

        accepted = checked.where(F.col("_reason").isNull() & (F.col("freq") == "daily"))
        earliest = payload_source.earliest_bars(accepted)
        stored = read_stage_or_empty(spark, store_path, PAYLOAD_BAR_SCHEMA).select("ticker", "datum")
        fresh = earliest.join(stored, ["ticker", "datum"], "left_anti") \
            .select(*payload_source.PAYLOAD_BAR_COLUMNS)
        fresh.write.mode("append").parquet(store_path)
    finally:
        checked.unpersist()


def run_payload_ingest(payload_stream: DataFrame, store_path: str, quarantine_path: str,
                       checkpoint_path: str) -> StreamingQuery:
    query = (
        payload_stream.writeStream
        .foreachBatch(lambda df, _batch_id: ingest_payload_batch(df, store_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_payload_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_stage_or_empty(spark, store_path, PAYLOAD_BAR_SCHEMA)


def check_payload_store(store: DataFrame, payloads: DataFrame, differences_path: str) -> DataFrame:
    """The bars that the store must hold after all ``payloads`` have arrived.

    They come from the payloads alone. Where the store departs from them, a row with the bar and the
    kind of difference is written to ``differences_path``. The bars are kept, so the payloads are parsed once.
    """
    expected = payload_source.earliest_bars(payload_source.accepted_payloads(payloads)).checkpoint()
    payload_source.store_differences(store, expected).write.mode("errorifexists").parquet(differences_path)
    return expected
