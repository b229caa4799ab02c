"""URL filter: domain rules first, a character language model for the rest.

URLs that an allow or block rule decides are the training text of two
variable-order Markov models over characters, one of accepted and one of
rejected URLs, smoothed by Witten-Bell interpolation down to a uniform model.
Every other URL is judged by its length-normalised log-likelihood difference
between the two. The threshold is calibrated on a fifth of the rule-decided
URLs that the models did not see.

Everything runs as DataFrame expressions. The text is read into n-grams of the
longest order once; all lower orders are sums over that table of distinct
n-grams, which is orders of magnitude smaller than the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Stands before the first character, so that the start of a URL is context too.
START = "\u0002"
UNIFORM = 1.0 / 256
# N-grams (about 100 bytes each) that may be sent to every executor.
MAX_BROADCAST_GRAMS = 500_000


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host and the start of a path, such as ``example.org/en/``."""

    prefix: str
    verdict: str

    @property
    def host(self) -> str:
        return self.prefix.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.prefix.partition("/")[2]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (prefix, verdict) of the longest rule that fits the host or a parent domain; else null."""
    found = F.lit(None).cast("struct<prefix:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(df: DataFrame, order: int) -> DataFrame:
    """One row per character of ``url``: the character with the ``order`` characters before it."""
    padded = F.concat(F.lit(START * order), F.col("url"))
    return df.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("url")), lambda i: F.substring(padded, i, order + 1))))


def gram_log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """(gram, log_ratio) from (gram, allow, block) counts of n-grams of ``order + 1`` characters.

    P_k(c | k characters) = (n(context c) + T(context) P_{k-1}(c)) / (n(context) + T(context)),
    where T is the number of different characters seen after the context.
    """
    lower = None
    for k in range(order + 1):
        level = (counts.groupBy(F.expr(f"right(gram, {k + 1})").alias("gram"))
                 .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))
        if lower is None:
            level = level.withColumns({"p_allow": F.lit(UNIFORM), "p_block": F.lit(UNIFORM)})
        else:
            level = (level.withColumn("suffix", F.expr(f"right(gram, {k})"))
                     .join(lower, "suffix").drop("suffix"))
        context = Window.partitionBy(F.expr(f"left(gram, {k})"))
        for side in ("allow", "block"):
            seen = F.sum(side).over(context)
            kinds = F.sum((F.col(side) > 0).cast("long")).over(context)
            smoothed = (F.col(side) + kinds * F.col(f"p_{side}")) / (seen + kinds)
            level = level.withColumn(f"q_{side}", F.when(seen > 0, smoothed).otherwise(F.col(f"p_{side}")))
        lower = level.select(F.col("gram").alias("suffix"), F.col("q_allow").alias("p_allow"),
                             F.col("q_block").alias("p_block"))
    return lower.select(F.col("suffix").alias("gram"),
                        (F.log("p_allow") - F.log("p_block")).alias("log_ratio"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score cut with the best mean of both classes' accuracy over (score, verdict) rows.

    Scores are counted in steps of 0.01 between -10 and 10, so at most 2,001 rows are collected.
    Without rows of both verdicts the cut is 0.
    """
    step = F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)) * 100).cast("int")
    steps = sorted(scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block")).collect())
    allow, block = sum(r["allow"] for r in steps), sum(r["block"] for r in steps)
    if not allow or not block:
        return 0.0
    best, cut, kept, cleared = 0.0, 0.0, allow, 0
    for r in steps:  # cut below this step: kept allows are at or above it, cleared blocks below it
        if (quality := kept / allow + cleared / block) > best:
            best, cut = quality, (r["step"] - 0.5) / 100
        kept, cleared = kept - r["allow"], cleared + r["block"]
    return cut


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               order: int = 4) -> DataFrame:
    """One row per page: id, url, host, path, rule, verdict and score.

    ``rule`` is the deciding rule's prefix or null; ``verdict`` is ``allow`` or ``block``; ``score`` is
    the mean log-likelihood difference per character (positive: more like accepted URLs). A null or
    empty URL fits no rule and scores 0. Repeated rows and ids are kept; other columns are left out.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"),
                          url_path(url).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    texts = (judged.filter(F.length("url") > 0).groupBy("url", "found").count()
             .withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(5)) == 0))
    texts = materialize(texts)
    teaches = ~F.col("held_out")
    counts = materialize(_grams(texts, order).groupBy("gram").agg(
        *[F.coalesce(F.sum(F.when(teaches & (F.col("found.verdict") == v), F.col("count"))), F.lit(0)).alias(v)
          for v in ("allow", "block")]))
    ratios = materialize(gram_log_ratios(counts, order))
    ratios = broadcast_if_small(ratios, ratios.count(), MAX_BROADCAST_GRAMS)
    scores = materialize(_grams(texts, order).join(ratios, "gram").groupBy("url", "found", "held_out")
                         .agg(F.avg("log_ratio").alias("score")))
    cut = calibrated_threshold(scores.filter("held_out AND found IS NOT NULL")
                               .select("score", "found.verdict"))
    score = F.coalesce("score", F.lit(0.0))
    by_model = F.when(score >= cut, "allow").otherwise("block")
    return (judged.join(scores.select("url", "score"), "url", "left")
            .select(id_col, "url", "host", "path", F.col("found.prefix").alias("rule"),
                    F.coalesce("found.verdict", by_model).alias("verdict"), score.alias("score")))
