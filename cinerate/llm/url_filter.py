"""Judging URLs by rules and, where no rule fits, by how they are spelled.

A rule names a host and the beginning of a path, and whether to block or allow. It fits its host and all subdomains,
if the URL's path starts with the rule's; of several, the longest wins.

The other URLs are judged by two character models, one of the accepted and one of the rejected URLs among those that
rules decide. A model gives the probability of each character after the up to ``ORDER`` characters before it; longer
contexts count as far as they have been seen, and shorter ones fill in the rest. The difference of the two
log-likelihoods for each character is compared with a threshold, which is calibrated on URLs kept out of the models.

Counts are exact and cover all URLs. They stay a Spark table, with a row for each distinct run of ``ORDER`` + 1 characters
of the pages' URLs. Tasks receive only the values of the most common runs, at most ``COMMON``; the others are joined.

Defined results: a null URL, or one without ``://``, has an empty host and path and fits no rule; null and empty URLs
have a difference of 0. If rules give only one verdict, or none, the threshold is 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerate.llm.parts import look_up
from cinerate.llm.words import text_bytes
from cinerate.session import fresh_folder

ORDER = 5
#: A run is common if it makes up at least one in so many of all runs.
COMMON = 1 << 18
#: Values are summed as whole multiples of 1 / SCALE, so that their order doesn't matter.
SCALE = 1 << 32
#: A context counts as much as this many characters of the next shorter one.
PRIOR = 2.0
#: One in so many ruled URLs calibrates the threshold instead of the models.
HELD_OUT = 5
BINS = 2000
WIDEST = 10.0


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        own = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        fits = F.when(own, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _runs(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the URLs a number that stands for it and the ``ORDER`` bytes before it; the URLs' sizes.

    The number is the context's times 256 plus the byte. A context's digits, 1 to 257, begin with the nearest byte, so
    that dropping the last digit gives the next shorter context.
    """
    data, offsets = text_bytes(urls)
    sizes = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    context = np.zeros(len(data), np.int64)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.int64)
        before[back:] = data[:-back]
        before[place < back] = 256  # the beginning of the URL
        context = context * 257 + before + 1
    return context * 256 + data, sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs, in all URLs and in the rejected (kind 1) and accepted (kind 2) ones to learn from."""
    for batch in batches:
        runs, sizes = _runs(batch["url"])
        distinct, number = np.unique(runs, return_inverse=True)
        kinds = np.repeat(batch["kind"].to_numpy(), sizes)
        counts = np.bincount(number * 3 + kinds, minlength=3 * len(distinct)).reshape(-1, 3).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, counts.sum(1), counts[:, 1], counts[:, 2])],
                                         ["run", "n", "rejected", "accepted"])


def _values(counts: DataFrame) -> DataFrame:
    """``run``, ``n`` and ``value``: the byte's log-likelihood under the accepted model less that under the rejected one.

    Likelihoods are found for the shortest contexts first; each is the starting point of at most 257 longer ones.
    """
    contexts = ["shiftright(run, 8)"]
    for _ in range(ORDER):
        contexts.append(f"({contexts[-1]} - 1) div 257")
    kinds, found = ("rejected", "accepted"), None
    for context in reversed(contexts):
        level = (counts.groupBy(F.expr(context).alias("context"), F.expr("run & 255").alias("byte"))
                 .agg(*(F.sum(c).alias(c) for c in ("n", *kinds))))
        seen = {kind: F.sum(kind).over(Window.partitionBy("context")) for kind in kinds}
        level = level.select("*", F.expr("(context - 1) div 257").alias("shorter"), *(seen[k].alias(f"seen_{k}") for k in kinds))
        if found is None:
            level = level.select("*", *(F.lit(1 / 256).alias(f"before_{k}") for k in kinds))
        else:
            level = level.join(found.select(F.col("context").alias("shorter"), "byte", *(F.col(f"p_{k}").alias(f"before_{k}") for k in kinds)),
                               ["shorter", "byte"])
        found = level.select("context", "byte", "n", *(
            ((F.col(k) + PRIOR * F.col(f"before_{k}")) / (F.col(f"seen_{k}") + PRIOR)).alias(f"p_{k}") for k in kinds))
    value = F.round((F.log("p_accepted") - F.log("p_rejected")) * SCALE).cast("long")
    return found.select((F.col("context") * 256 + F.col("byte")).alias("run"), "n", value.alias("value"))


def _stored(table: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def _threshold(scores: DataFrame) -> float:
    """The difference that best separates held-out accepted from rejected URLs, both kinds counting alike."""
    binned = F.floor((F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), "score")) + WIDEST) * (BINS / 2 / WIDEST)).cast("int")
    rows = scores.groupBy(binned.alias("bin"), "accepted").count().collect()
    counts = np.zeros((2, BINS + 1))
    for row in rows:
        counts[int(row["accepted"]), row["bin"]] += row["count"]
    if not counts.sum(1).all():
        return 0.0
    rejected, accepted = np.cumsum(counts / counts.sum(1, keepdims=True), 1)
    gain = rejected - accepted
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 + 1) * 2 * WIDEST / BINS - WIDEST


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score``, the difference.

    Columns of these names that ``pages`` already has are replaced.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score")]
    url = F.col(f"`{url_col}`")
    host, path = host_and_path(url)
    fits = fitting_rule(host, path, rules)
    held_out = F.pmod(F.xxhash64(url), F.lit(HELD_OUT)) == 0
    kind = F.when(held_out | fits.isNull(), 0).when(fits["verdict"] == "allow", 2).otherwise(1)
    counts = pages.select(url.alias("url"), kind.alias("kind")).mapInArrow(_count, "run long, n long, rejected long, accepted long")
    counts = _stored(counts.groupBy("run").agg(*(F.sum(c).alias(c) for c in ("n", "rejected", "accepted"))), "url_runs")
    values = _stored(_values(counts), "url_values")
    total = values.agg(F.sum("n")).first()[0] or 0
    common = values.where(F.col("n") * COMMON >= total).orderBy("run").select("run", "value").toArrow()
    shipped = pages.sparkSession.sparkContext.broadcast((common["run"].to_numpy(), common["value"].to_numpy()))

    @F.arrow_udf("struct<size: long, common: long, others: array<long>>")
    def add_common(urls: pa.Array) -> pa.Array:
        known, value = shipped.value
        runs, sizes = _runs(urls)
        at, there = look_up(runs, known)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        sums = np.zeros(len(runs) + 1, np.int64)
        sums[1:][there] = value[at[there]]
        sums = np.cumsum(sums)[ends]
        others = np.concatenate([[0], np.cumsum(~there)])[ends]
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(np.diff(sums)), pa.ListArray.from_arrays(
            pa.array(others, pa.int32()), pa.array(runs[~there]))], ["size", "common", "others"])

    page = F.struct(*(F.col(f"`{c}`") for c in names), host.alias("host"), path.alias("path"))
    judged = _stored(pages.select(F.monotonically_increasing_id().alias("row"), page.alias("page"), fits.alias("fits"),
                                  held_out.alias("held_out"), add_common(url).alias("sum")), "judged_urls")

    def scored(rows: DataFrame) -> DataFrame:
        others = (rows.select("row", F.explode("sum.others").alias("run")).join(values, "run")
                  .groupBy("row").agg(F.sum("value").alias("others")))
        score = (F.col("sum.common") + F.coalesce("others", F.lit(0))) / SCALE / F.greatest("sum.size", F.lit(1))
        return rows.join(others, "row", "left").withColumn("score", score)

    ruled = scored(judged.where("held_out and fits is not null"))
    threshold = _threshold(ruled.withColumn("accepted", F.col("fits.verdict") == "allow"))
    spelled = F.when(F.col("score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    return scored(judged).select("page.*", F.col("fits.rule").alias("rule"),
                                 F.coalesce("fits.verdict", spelled).alias("verdict"), "score")
