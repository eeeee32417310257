"""Allowing and blocking pages by rules on the host and the beginning of the path.

A rule fits its host and all subdomains, for urls whose path starts with the rule's path. Hosts
are written backwards (``org.example#/en/``), so that everything under a rule is one interval
of keys. Urls and rules are sorted together by that key. A url takes the rules that are nested
around the last rule before it and leaves those that it isn't in; the innermost that remains
fits it. One url has such a key for each of its parent domains that has rules, and the longest
of the rules found wins.

All of it is DataFrame code. The sort is cut into ranges, so neither a host with most of the
urls nor one with most of the rules ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalam.operators.evaluate import evaluate_once
from qalam.operators.ordering import slice_in_order

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """The host with A-Z in lower case, port included; empty for null and for a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What stands between the host and the first ``?`` or ``#``; empty where there is no host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(domain: str, path: str) -> Column:
    # a host never holds '#', so keys of different domains don't begin with each other
    return F.concat(F.array_join(F.reverse(F.split(domain, r"\.")), "."), F.lit("#"), F.col(path))


def nested_rules(rules: DataFrame) -> DataFrame:
    """(domain, key, stack): every rule with all rules of its host that it lies in, itself last."""
    length = F.char_length("path")
    lengths = rules.groupBy("domain").agg(F.collect_set(length).alias("lengths"))
    around = (rules.join(lengths, "domain")
              .select("domain", F.col("path").alias("inner"), F.explode("lengths").alias("length"))
              .where(F.col("length") <= F.char_length("inner"))
              .withColumn("path", F.substr("inner", F.lit(1), F.col("length"))))
    level = F.struct(length.alias("length"), _key("domain", "path").alias("key"),
                     F.concat("domain", "path").alias("rule"), "verdict")
    return (around.join(rules, ["domain", "path"])
            .groupBy("domain", "inner").agg(F.array_sort(F.collect_list(level)).alias("stack"))
            .select("domain", _key("domain", "inner").alias("key"), "stack"))


def _innermost(asked: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, found): the innermost rule around each key of ``asked``, where there is one."""
    missing = F.lit(None).cast("string")
    events = asked.select("key", "host", "path", F.lit(None).cast(rules.schema["stack"].dataType).alias("stack")).unionByName(
        rules.select("key", missing.alias("host"), missing.alias("path"), "stack"))
    # a null host marks a rule; nulls sort first, so a rule comes before the urls equal to it
    swept = slice_in_order(events, [], [F.col("key").asc(), F.col("host").asc()])
    in_slice = Window.partitionBy("_slice").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # over one row a slice
    entered = (swept.groupBy("_slice").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("_seq"))).alias("last"))
               .select("_slice", F.last("last", ignorenulls=True).over(earlier).alias("entered")))
    stack = F.coalesce(F.last("stack", ignorenulls=True).over(in_slice), F.col("entered"))
    still_in = F.filter("active", lambda level: F.startswith(F.col("key"), level["key"]))
    return (swept.join(entered, "_slice").withColumn("active", stack).where("host is not null")
            .select("host", "path", F.try_element_at(still_in, F.lit(-1)).alias("found")).where("found is not null"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict): one row per page, with the longest rule that fits its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. ``rule`` is the host and path of the rule
    as one text; of two rules of equal length, the one with the longer host wins. A page
    without a rule gets verdict ``default`` and no rule.

    A null url, or one without ``://``, has an empty host and path. Repeated pages stay. In
    rules, a null path fits every path, rules without a host or verdict are ignored, and of
    equal rules with different verdicts the last in alphabetical order counts, so ``block``
    beats ``allow``. Other columns of ``pages`` are left out.
    """
    rules = (rules.where("host is not null and verdict is not null")
             .groupBy(F.translate("host", _UPPER, _LOWER).alias("domain"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max("verdict").alias("verdict")))
    parsed = evaluate_once(pages, ["page_id"], host=url_host("url"), path=url_path("url"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."))
    asked = (parsed.select("host", "path").distinct()
             .select("host", "path", F.explode(parents).alias("domain"))
             .join(rules.select("domain").distinct(), "domain", "left_semi")
             .select("host", "path", _key("domain", "path").alias("key")))
    longest = F.struct(F.char_length("found.rule"), -F.col("found.length"))
    decided = (_innermost(asked, nested_rules(rules)).groupBy("host", "path")
               .agg(F.max_by("found", longest).alias("found")))
    return parsed.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
