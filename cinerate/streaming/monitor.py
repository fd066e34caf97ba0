"""Scoring held-out ratings as they arrive against a model fitted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerate.functions.ratings import DEFAULT_ALPHA, is_valid_rating
from cinerate.operators import model as MD
from cinerate.operators.predict import METHODS, PREDICTION_COLUMNS, score
from cinerate.plans.inputs import train_rows
from cinerate.sources.tables import RATING_COLUMNS
from cinerate.sources.versioned import read_appended, read_current, write_version
from cinerate.streaming.runner import folders, run_available, source_stream


def store_model(model: MD.RatingModel, path: str) -> None:
    """Write the fitted tables under ``path`` (users, items, totals) as version 0 of each.

    The stored tables cut the lineage: micro-batches join against parquet
    instead of re-running the fit for every batch.
    """
    write_version(model.users, f"{path}/users", version=0)
    write_version(model.items, f"{path}/items", version=0)
    write_version(model.totals, f"{path}/totals", version=0)


def load_model(spark: SparkSession, path: str) -> MD.RatingModel | None:
    parts = [read_current(spark, f"{path}/{name}") for name in ("users", "items", "totals")]
    if any(p is None for p in parts):
        return None
    return MD.RatingModel(users=parts[0], items=parts[1], totals=parts[2])


def stream_heldout_mae_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None,
                               alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Running test_rows and mae per method over held-out ratings arriving as a stream.

    The five predictors are fitted once on the valid training ratings and
    stored. Arriving rows are de-duplicated across batches in the state
    store; each micro-batch is then scored as an ordinary batch plan (so
    adaptive execution sizes its joins and splits a hot title), and its
    error sums are appended as the batch's version. The running figures are
    the sums over all versions. A row whose user has no training rating
    fails the job.
    """
    f = folders(spark, "stream-heldout-mae", work_dir)
    model_path = f.output("model")
    if load_model(spark, model_path) is None:
        store_model(MD.fit(train_rows(spark, data_dir)), model_path)
    arriving = (source_stream(spark, data_dir, "heldout_ratings", source, max_files_per_trigger)
                .where(is_valid_rating("rating") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
                .dropDuplicates(RATING_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        model = load_model(spark, model_path)
        batch = batch.persist()  # read several times below, and each time would run the de-duplication again
        scored = score(model, batch, alpha=alpha, unknown_user="fail")
        sums = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            *[F.sum(F.abs(F.col(PREDICTION_COLUMNS[m]) - F.col("rating"))).alias(f"err_{i}")
              for i, m in enumerate(METHODS)])
        write_version(sums, f.output("errors"), version=batch_id)
        batch.unpersist()

    run_available(arriving.writeStream.foreachBatch(write), f.checkpoint)
    log = read_appended(spark, f.output("errors"))
    if log is None:  # nothing has arrived yet
        log = spark.createDataFrame([], ", ".join(["test_rows bigint", *(f"err_{i} double" for i in range(len(METHODS)))]))
    totals = log.agg(F.sum("test_rows").alias("test_rows"),
                     *[F.sum(f"err_{i}").alias(f"err_{i}") for i in range(len(METHODS))])
    return totals.select(F.explode(F.array(*[F.struct(
        F.lit(m).alias("method"), F.coalesce(F.col("test_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.try_divide(F.col(f"err_{i}"), F.col("test_rows")).alias("mae")) for i, m in enumerate(METHODS)])
    ).alias("r")).select("r.*")
