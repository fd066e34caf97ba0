"""Recommendations for uploaded profiles, one profile or all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinerate.operators import profiles as PR
from cinerate.operators import recommend as RC
from cinerate.plans.inputs import train_rows
from cinerate.session import fresh_folder
from cinerate.sources.reports import publish
from cinerate.sources.tables import read_table
from cinerate.sources.versioned import latest_per_key, read_all_versions, write_version


def _profile(spark: SparkSession, data_dir: str, profile_id: int) -> DataFrame:
    lines = read_table(spark, data_dir, "profile_lines").where(F.col("profile_id") == F.lit(profile_id))
    return PR.parse_profile_lines(lines)


# Profiles that are parsed at a time in search of an accepted one.
PROFILES_TRIED = 16


def _first_report(spark: SparkSession, data_dir: str) -> Row:
    """The acceptance report of the accepted profile with the smallest id. Profiles are tried in order, a few at a time."""
    lines, tried, last = read_table(spark, data_dir, "profile_lines"), PROFILES_TRIED, None
    while True:
        ids = lines.select("profile_id") if last is None else lines.select("profile_id").where(F.col("profile_id") > last)
        last_tried = ids.distinct().orderBy("profile_id").limit(tried).agg(F.max("profile_id")).first()[0]
        if last_tried is None:
            raise ValueError("no accepted profile")
        own = lines.where(F.col("profile_id") <= last_tried)
        report = PR.profile_report(PR.parse_profile_lines(own if last is None else own.where(F.col("profile_id") > last)))
        found = report.where("accepted").orderBy("profile_id").first()
        if found:
            return found
        last, tried = last_tried, tried * 8


def first_accepted_profile(spark: SparkSession, data_dir: str) -> int:
    """Smallest profile_id whose catalogue is accepted (one scalar to the Spark driver)."""
    return int(_first_report(spark, data_dir)["profile_id"])


# Lines of a catalogue that are broadcast instead of shuffled.
SMALL_CATALOGUE = 100_000


class ProfileRejected(ValueError):
    """A catalogue that cannot be used: a malformed line, a title listed twice or no rated title."""


def accepted_lines(spark: SparkSession, data_dir: str, profile_id: int | None) -> DataFrame:
    """The parsed lines of a profile; raises ``ProfileRejected`` unless its acceptance report is good.

    Without ``profile_id`` these are the lines of the smallest accepted profile.
    """
    row = _first_report(spark, data_dir) if profile_id is None else None
    parsed = _profile(spark, data_dir, row["profile_id"] if row else profile_id)
    row = row or PR.profile_report(parsed).first()
    if row is None:
        raise ProfileRejected("profile has no lines")
    if not row["accepted"]:
        raise ProfileRejected(f"profile {row['profile_id']} rejected: {row['reason']}")
    lines = PR.well_formed_lines(parsed)
    # A catalogue of this many lines, as just counted, is small enough to be sent to every task.
    return F.broadcast(lines) if row["lines"] <= SMALL_CATALOGUE else lines


def recommend_for_profile(spark: SparkSession, data_dir: str, profile_id: int | None = None, k: int = RC.DEFAULT_K,
                          report_path: str | None = None, write: bool = True) -> DataFrame:
    """rank, item_id, title, prediction: the k best unrated titles of one profile.

    Fails when the profile has a malformed line, lists a title twice or rates
    nothing. Without ``profile_id`` the smallest accepted profile is used.
    The ranked list is written as JSON (a new version; a fresh folder by default).
    """
    lines = accepted_lines(spark, data_dir, profile_id)
    scores = RC.candidate_scores(lines, train_rows(spark, data_dir), restrict_items=True)
    ranked = RC.top_k(scores, k)
    if write:
        return publish(ranked, report_path or fresh_folder(spark, "profile-recommendations"))
    return ranked


def score_profile_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """profile_id, item_id, title, prediction for every unrated title of every accepted profile."""
    parsed = PR.parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    lines = PR.accepted_profile_lines(parsed, PR.profile_report(parsed))
    return RC.candidate_scores(lines, train_rows(spark, data_dir))


def recommend_all_profiles(spark: SparkSession, data_dir: str, k: int = RC.DEFAULT_K,
                           output_path: str | None = None, rejected_path: str | None = None,
                           write: bool = True) -> DataFrame:
    """profile_id, rank, item_id, title, prediction for every accepted profile.

    The lists are written as a new version of a keyed log at
    ``output_path``, so the current table holds, per profile, its newest list
    (earlier lists of the same profiles are replaced, other profiles keep
    theirs); rejected profiles are written with their reason to
    ``rejected_path``. Fresh folders are used when no path is given; the
    current table is returned.
    """
    parsed = PR.parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    report = PR.profile_report(parsed)
    if write:  # three outputs need it
        folder = fresh_folder(spark, "profile-reports")
        report.write.parquet(folder)
        report = spark.read.schema(report.schema).parquet(folder)
    lines = PR.accepted_profile_lines(parsed, report)
    ranked = RC.top_k_per_profile(RC.candidate_scores(lines, train_rows(spark, data_dir)), k)
    if not write:
        return ranked
    rejected_path = rejected_path or fresh_folder(spark, "rejected-profiles")
    output_path = output_path or fresh_folder(spark, "profile-recommendations")
    write_version(report.where(~F.col("accepted")).select("profile_id", "reason"), rejected_path)
    # A row without a rank for every profile read replaces its earlier list even if it gets none now.
    seen = report.select("profile_id", *(F.lit(None).cast(kind).alias(c) for c, kind in ranked.dtypes if c != "profile_id"))
    write_version(ranked.unionByName(seen), output_path)
    return current_recommendations(spark, output_path)


def current_recommendations(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest list of every profile in a recommendations log."""
    log = read_all_versions(spark, output_path)
    return latest_per_key(log, ["profile_id"]).where(F.col("rank").isNotNull())


def append_profile_ratings(spark: SparkSession, data_dir: str, profile_id: int | None = None) -> DataFrame:
    """user_id, item_id, rating: valid ratings plus one profile's rated lines as a new user.

    Fails when the profile has a malformed line. Without ``profile_id`` the
    smallest accepted profile is used.
    """
    if profile_id is None:
        profile_id = first_accepted_profile(spark, data_dir)
    parsed = _profile(spark, data_dir, profile_id)
    guarded = parsed.where(F.assert_true(F.col("well_formed"), F.lit("malformed catalogue line")).isNull())
    return RC.append_new_user(train_rows(spark, data_dir), PR.well_formed_lines(guarded))


def profile_lines_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: lines, rated, unrated, malformed, repeated_items, accepted."""
    report = PR.profile_report(PR.parse_profile_lines(read_table(spark, data_dir, "profile_lines")))
    return report.select("profile_id", "lines", "rated", "unrated", "malformed", "repeated_items", "accepted")


def recommendation_coverage(spark: SparkSession, data_dir: str, k: int = RC.DEFAULT_K) -> DataFrame:
    """Per title recommended to at least one profile: how often and how high.

    item_id, title, profiles (accepted profiles with the title in their
    top k), share (of all accepted profiles) and best_rank. A few titles
    with a large share mean the lists follow popularity more than taste.
    """
    ranked = recommend_all_profiles(spark, data_dir, k=k, write=False)
    accepted = ranked.agg(F.count_distinct("profile_id").alias("_profiles"))
    per_item = ranked.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("profiles"), F.min("rank").alias("best_rank"), F.min("title").alias("title"))
    return per_item.crossJoin(F.broadcast(accepted)).select(
        "item_id", "title", "profiles", (F.col("profiles") / F.col("_profiles")).alias("share"), "best_rank")
