"""Continuous jobs over uploaded files: rating lines and catalogue (profile) lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerate.functions.ratings import RATING_MAX, RATING_MIN
from cinerate.operators import ingest as I
from cinerate.operators import model as MD
from cinerate.operators import profiles as PR
from cinerate.operators import recommend as RC
from cinerate.operators.joins import lookup_join
from cinerate.operators.predict import baseline_prediction
from cinerate.plans.inputs import train_rows
from cinerate.sources.versioned import read_appended, read_current, read_keyed, write_version
from cinerate.streaming.feeds import upsert_batch
from cinerate.streaming.runner import folders, run_available, source_stream


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows of newly uploaded rating lines; malformed lines go, raw, to a quarantine table.

    Each micro-batch writes both outputs as the version named by its batch
    id, so every (file_name, line_no) lands exactly once in one of the two,
    however often the job is stopped and restarted.
    """
    f = folders(spark, "stream-ingest-rating-lines", work_dir)
    lines = source_stream(spark, data_dir, "rating_lines", source, max_files_per_trigger)
    parsed = I.parsed_rating_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_version(I.typed_rows(batch), f.output("typed"), version=batch_id)
        write_version(I.quarantined_rows(batch), f.output("quarantine"), version=batch_id)
        batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(write), f.checkpoint)
    typed = read_appended(spark, f.output("typed"))
    return typed.select(*I.TYPED_COLUMNS) if typed is not None else spark.createDataFrame(
        [], "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double")


def write_item_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the item deviations and rating totals once and store them as parquet.

    The stored table cuts the lineage: every micro-batch joins against it
    instead of refitting the model from the ratings.
    """
    model = MD.fit(train_rows(spark, data_dir))
    totals = model.totals.select(F.coalesce(F.col("rating_sum"), F.lit(0.0)).alias("rating_sum"),
                                 F.col("ratings"))
    items = model.items.select("item_id", "item_deviation")
    write_version(items.crossJoin(F.broadcast(totals)), path, version=0)


def stream_profile_recommendations(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                   source: str | None = None, max_files_per_trigger: int | None = None,
                                   k: int = RC.DEFAULT_K) -> DataFrame:
    """Top-k titles per profile, re-evaluated whenever more of the profile's lines arrive.

    The streaming state keeps, per profile, the set of its lines received so
    far (one uploaded catalogue; copies of a line collapse). Each batch
    emits the full line sets of the profiles it touched; they are parsed,
    checked and scored against an item model stored once, and every touched
    profile gets either its new list or, when it is (now) rejected, a
    tombstone row and a rejection reason. The current table keeps the newest
    version per profile and drops tombstones.
    """
    f = folders(spark, "stream-profile-recommendations", work_dir)
    model_path = f.output("model")
    _ensure_model(spark, data_dir, model_path)
    lines_stream = source_stream(spark, data_dir, "profile_lines", source, max_files_per_trigger)
    profiles = lines_stream.groupBy("profile_id").agg(
        F.collect_set(F.struct("line_no", "line")).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("profile_id", F.explode("lines").alias("l")).select(
            "profile_id", F.col("l.line_no").alias("line_no"), F.col("l.line").alias("line"))
        parsed = PR.parse_profile_lines(lines).persist()
        report = PR.profile_report(parsed)
        accepted = PR.accepted_profile_lines(parsed, report)
        ranked = RC.top_k_per_profile(_scores(spark, accepted, model_path), k)
        tombstones = report.where(~F.col("accepted")).select(
            "profile_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("item_id"),
            F.lit(None).cast("string").alias("title"), F.lit(None).cast("double").alias("prediction"))
        upsert_batch(ranked.unionByName(tombstones), batch_id, f.output("recommendations"), ["profile_id"])
        upsert_batch(report.select("profile_id", "accepted", "reason"), batch_id, f.output("status"),
                     ["profile_id"])
        parsed.unpersist()

    run_available(profiles.writeStream.outputMode("update").foreachBatch(write), f.checkpoint)
    return current_profile_lists(spark, f.output("recommendations"))


def _ensure_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    # Version 0 is written once; a restarted job finds it committed and reuses it.
    if read_current(spark, model_path) is None:
        write_item_model(spark, data_dir, model_path)


def _scores(spark: SparkSession, accepted: DataFrame, model_path: str) -> DataFrame:
    """Baseline scores of accepted profiles' unrated lines from the stored item model."""
    model = read_current(spark, model_path)
    items = model.select("item_id", "item_deviation").where(F.col("item_id").isNotNull())
    totals = model.select("rating_sum", "ratings").limit(1)
    candidates = accepted.where(F.col("rating").isNull()).select("profile_id", "item_id", "title")
    profiles = accepted.where(F.col("rating").isNotNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("_pn"), F.sum("rating").alias("_ps")).crossJoin(F.broadcast(totals)).select(
        "profile_id", (F.col("_ps") / F.col("_pn")).alias("_m"),
        ((F.col("rating_sum") + F.col("_ps")) / (F.col("ratings") + F.col("_pn"))).alias("_g"))
    return lookup_join(candidates.join(profiles, "profile_id"), items, "item_id").select(
        "profile_id", "item_id", "title",
        baseline_prediction(F.col("_m"), F.col("item_deviation"), F.col("_g"), RATING_MIN, RATING_MAX).alias("prediction"))


def current_profile_lists(spark: SparkSession, path: str) -> DataFrame:
    """Newest list per profile, without tombstones."""
    current = read_keyed(spark, path, ["profile_id"])
    if current is None:
        return spark.createDataFrame([], T.StructType([
            T.StructField("profile_id", T.LongType()), T.StructField("rank", T.IntegerType()),
            T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
            T.StructField("prediction", T.DoubleType())]))
    return current.where(F.col("rank").isNotNull()).select(
        "profile_id", "rank", "item_id", "title", "prediction")
