"""Prices judged when a sale arrives, against the sales known by then.

The statistics gathered so far are a small table, stored with each micro-batch.
A micro-batch reads those of the one before it and replaces its own outputs, so
a job started again after a stop loses, repeats and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resaleflow.operators.running_stats import arrival_totals, judge_arrivals, merged_totals
from resaleflow.plans import preset as P
from resaleflow.plans import tables
from resaleflow.plans.default_order import DefaultRun
from resaleflow.session import run_folder
from resaleflow.sources import extracts as X
from resaleflow.sources import stage_io as io
from resaleflow.streaming.jobs import BATCH, _finish

ARRIVAL = [X.SOURCE_POSITION, X.SOURCE_TABLE, X.MONTH]
VERDICT_COLUMNS = [X.SOURCE_TABLE, *P.CLEANED_COLUMNS, "earlier_rows", "price_mean", "price_std", "is_anomalous"]


def run_price_watch(spark: SparkSession, sales: str, out: str, checkpoint: str) -> str:
    """Judge the sales that were added to the folder ``sales`` since the last
    run and append the verdicts to the table returned.

    All sales added between two runs form one micro-batch; within it, each
    extract and month is an arrival of its own, in the manifest's order.
    """
    verdicts, known = f"{out}/verdicts", f"{out}/known"

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            totals = arrival_totals(batch, P.ANOMALY_KEYS, ARRIVAL, P.PRICE)
            earlier = io.latest_batch(session, known, BATCH, batch_id)
            before = session.read.parquet(earlier) if earlier else merged_totals(totals).limit(0)
            judged = judge_arrivals(batch, totals, before, P.ANOMALY_KEYS, ARRIVAL, P.PRICE, P.Z_LIMIT, P.PRICE_FLOOR)
            judged.select(*VERDICT_COLUMNS).write.mode("overwrite").parquet(f"{verdicts}/{BATCH}={batch_id}")
            after = merged_totals(totals.drop("arrival").unionByName(before))
            after.write.mode("overwrite").parquet(f"{known}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    stream = spark.readStream.schema(spark.read.parquet(sales).schema).parquet(sales)
    _finish(stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return verdicts


def streaming_price_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """A verdict on each sale that passes the row rules, as the extracts arrive
    one after another."""
    out = run_folder(spark, "price-watch")
    tags = (X.SOURCE_TABLE, X.SOURCE_POSITION)
    for source in sorted(tables.sources(spark, table_dir), key=lambda s: (s.position, s.name)):
        combined = tables.conform(X.combine_sources(spark, [source], P.PERIOD, tag=True), tags)
        sales = DefaultRun(combined, carry=list(tags)).leased.select(*P.CLEANED_COLUMNS, *tags)
        sales.write.mode("append").parquet(f"{out}/sales")
        verdicts = run_price_watch(spark, f"{out}/sales", out, f"{out}/checkpoint")
    return spark.read.parquet(verdicts).select(*VERDICT_COLUMNS)
