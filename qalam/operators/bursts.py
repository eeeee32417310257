"""Periods in which a word was used far more than usual.

Every day is either calm, with the word's usual share ``p`` of captions, or a burst with 2p. The
cheapest explanation of all days holds, where beginning a burst costs ln(days). A burst day saves
``r * ln(2) - (d - r) * c`` for r of d captions, with ``c = ln((1 - p) / (1 - 2p))``. Days without
the word only cost, so the search steps from one day with the word to the next and charges for
the captions in between; a word needs as many steps as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RUN = "struct<first_day: date, last_day: date, captions: bigint, weight: double>"


def _choose_runs(days: Column, c: Column, start: Column) -> Column:
    """The runs of burst days of the cheapest explanation, in order.

    Two explanations are carried along: the best one that is calm now, and the best one whose
    last run ends with the day just seen. ``days`` are (day, held, all, before), with ``before``
    the captions of all earlier days.
    """
    none = F.lit(None)
    begin = F.struct(F.lit(0.0).alias("calm"), F.array().cast(f"array<{_RUN}>").alias("calm_runs"),
                     none.cast("double").alias("burst"), F.array().cast(f"array<{_RUN}>").alias("earlier_runs"),
                     none.cast(_RUN).alias("run"), F.lit(0).cast("long").alias("seen"))

    def step(state: Column, day: Column) -> Column:
        saved = day["held"] * (F.log(F.lit(2.0)) + c) - day["all"] * c
        between = (day["before"] - state["seen"]) * c
        longer, fresh = state["burst"] - between + saved, state["calm"] + saved - start
        goes_on = F.coalesce(longer > fresh, F.lit(False))
        burst = F.when(goes_on, longer).otherwise(fresh)
        run = F.struct(
            F.when(goes_on, state["run"]["first_day"]).otherwise(day["day"]).alias("first_day"), day["day"].alias("last_day"),
            (day["held"] + F.when(goes_on, state["run"]["captions"]).otherwise(0)).alias("captions"),
            (saved + F.when(goes_on, state["run"]["weight"] - between).otherwise(0.0)).alias("weight"))
        earlier = F.when(goes_on, state["earlier_runs"]).otherwise(state["calm_runs"])
        pays = burst > state["calm"]
        return F.struct(F.when(pays, burst).otherwise(state["calm"]).alias("calm"),
                        F.when(pays, F.array_append(earlier, run)).otherwise(state["calm_runs"]).alias("calm_runs"),
                        burst.alias("burst"), earlier.alias("earlier_runs"), run.alias("run"),
                        (day["before"] + day["all"]).alias("seen"))

    return F.aggregate(days, begin, step, lambda state: state["calm_runs"])


def keyword_bursts(captions: DataFrame) -> DataFrame:
    """(lang, word, first_day, last_day, captions, weight) for captions given as (lang, day, words).

    ``words`` are the distinct words of a caption, at least one. ``weight`` tells how much better
    a burst explains those days; it exceeds ln(days). Words in half of all captions never burst.
    """
    per_day = captions.groupBy("lang", "day").agg(F.count(F.lit(1)).alias("all"))
    # the calendar has a row per language and day
    in_order = Window.partitionBy("lang").orderBy("day")
    whole = Window.partitionBy("lang")
    calendar = per_day.select("lang", "day", "all", (F.sum("all").over(in_order) - F.col("all")).alias("before"),
                              F.sum("all").over(whole).alias("total"), F.count(F.lit(1)).over(whole).alias("days"))
    held = (captions.select("lang", "day", F.explode("words").alias("word")).groupBy("lang", "word", "day")
            .agg(F.count(F.lit(1)).alias("held")).join(F.broadcast(calendar), ["lang", "day"]))
    words = held.groupBy("lang", "word").agg(
        F.array_sort(F.collect_list(F.struct("day", "held", "all", "before"))).alias("used"),
        (F.sum("held") / F.first("total")).alias("p"), F.log(F.first("days")).alias("start")).where("p < 0.5")
    runs = _choose_runs(F.col("used"), F.log((1 - F.col("p")) / (1 - 2 * F.col("p"))), F.col("start"))
    return words.select("lang", "word", F.inline(runs))
