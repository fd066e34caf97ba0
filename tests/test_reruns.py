"""Reruns over grown or changed input, and unusual uploads. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from cinerate.functions.lines import parse_profile_lines
from cinerate.operators.ingest import MalformedInput
from cinerate.plans import ingestion, recommendation, steps
from cinerate.sources.tables import SCHEMAS
from cinerate.sources.versioned import read_all_versions, write_version
from cinerate.streaming import feeds, incremental, monitor


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def _rating(user, item, rating, received):
    return user, item, float(rating), received, received


def test_refresh_counts_rows_that_arrive_later_in_the_year_and_on_the_same_day(spark, scratch):
    store = os.path.join(scratch, "store")
    run = lambda: incremental.incremental_statistics_refresh(spark, scratch, store_path=store).first()["global_mean"]
    _write(spark, scratch, "ratings", [_rating(1, 1, 2, dt.datetime(2024, 5, 1, 8)), _rating(2, 1, 4, dt.datetime(2025, 3, 1, 8))])
    assert run() == 3.0
    _write(spark, scratch, "ratings", [_rating(3, 1, 5, dt.datetime(2025, 3, 1, 20))])
    assert run() == pytest.approx(11 / 3)
    _write(spark, scratch, "ratings", [_rating(4, 1, 1, dt.datetime(2025, 11, 9, 8))])
    assert run() == 3.0


@pytest.mark.parametrize("title, parsed", [("x" * 100_000, "x" * 100_000), ('"' + "a,b" * 30_000 + '"', "a,b" * 30_000)])
def test_long_titles_are_parsed(spark, title, parsed):
    row = parse_profile_lines(spark.createDataFrame([(f"7,{title},4",)], "line string")).first()
    assert row["well_formed"] and row["title"] == parsed and row["rating"] == 4.0


def test_a_long_quote_that_never_ends_takes_the_rest_of_the_line(spark):
    row = parse_profile_lines(spark.createDataFrame([('7,"' + "x," * 50_000,)], "line string")).first()
    assert row["title"].startswith('"x,x,') and row["rating"] is None


def test_versions_a_year_apart_are_read_as_fast_as_neighbours(spark, scratch):
    for version in (1_700_000_000_000, 1_731_536_000_000):
        write_version(spark.range(2), scratch, version=version)
    begin = time.time()
    assert read_all_versions(spark, scratch).count() == 4
    assert time.time() - begin < 20


def _catalogue(profile, *lines):
    return [(profile, i, line) for i, line in enumerate(lines, 1)]


def test_a_profile_that_becomes_bad_loses_its_list(spark, scratch):
    lists = os.path.join(scratch, "lists")
    _write(spark, scratch, "ratings", [_rating(1, 1, 2, dt.datetime(2024, 5, 1)), _rating(1, 2, 4, dt.datetime(2024, 5, 1))])
    _write(spark, scratch, "profile_lines", _catalogue(5, "1,One,4", "2,Two"))
    assert recommendation.recommend_all_profiles(spark, scratch, output_path=lists).count() == 1
    _write(spark, scratch, "profile_lines", [(5, 3, "broken")])
    assert recommendation.recommend_all_profiles(spark, scratch, output_path=lists).count() == 0
    for job in (steps.personal_ratings, steps.candidate_items, steps.top_k):
        with pytest.raises(recommendation.ProfileRejected):
            job(spark, scratch, profile_id=5)


def test_strict_load_writes_all_lines_or_none(spark, scratch):
    table = os.path.join(scratch, "typed")
    _write(spark, scratch, "rating_lines", [("a.tsv", 1, "1\t2\t3"), ("a.tsv", 2, "1\t3\t4.5")])
    loaded = ingestion.load_rating_lines_strict(spark, scratch, table)
    assert sorted((r["item_id"], r["rating"]) for r in loaded.collect()) == [(2, 3.0), (3, 4.5)]
    _write(spark, scratch, "rating_lines", [("b.tsv", 1, "no rating")])
    with pytest.raises(MalformedInput):
        ingestion.load_rating_lines_strict(spark, scratch, table)
    assert ingestion.ingest_rating_lines(spark, scratch, table).count() == 0


def test_streams_without_input_return_empty_tables(spark, scratch):
    source = os.path.join(scratch, "inbox")
    os.makedirs(source)
    _write(spark, scratch, "ratings", [_rating(1, 1, 2, dt.datetime(2024, 5, 1))])
    for job in (feeds.stream_user_means_upsert, feeds.stream_latest_rating_upsert, feeds.stream_daily_rating_counts):
        assert job(spark, scratch, source=source).count() == 0
    assert monitor.stream_heldout_mae_monitor(spark, scratch, source=source).agg(F.sum("test_rows")).first()[0] == 0
