"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents in which some measure is too high. How high is
settled for each stratum (such as a language) on labelled documents, for all
rules together: starting from mild cutoffs, one rule at a time becomes stricter
for as long as an exact binomial test shows that the rules reject at most a
given share of good documents. The order of the steps depends on bad documents
only and the first failure ends it, so the steps need no correction for their
number. The test level is divided by the strata and the orders tried, and all
promises hold together with the stated confidence. Where there are too few
labels even for that, the rules stay off. Everything is a DataFrame expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.llm.words import split_words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Cutoffs to choose from: FIRST_CUTOFF * CUTOFF_STEP ** level, for levels 1 to LEVELS.
FIRST_CUTOFF, CUTOFF_STEP, LEVELS = 0.01, 1.4, 28
# At most this share of good documents may be rejected by all rules of a stratum.
FALSE_REJECTIONS = 0.02
ERROR_RATE = 0.05
# Orders in which rules become stricter: those with equal numbers by turns, the others one after
# another. Word length comes last, as it says least in scripts that put no blanks between words.
ORDERS = ({"symbols_per_word": 0, "repeated_words": 0, "repeated_lines": 0, "word_length": 1},
          {"symbols_per_word": 0, "repeated_words": 1, "repeated_lines": 2, "word_length": 3})


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = F.transform(F.array(placed), lambda s: F.filter(s, lambda x, k: (
            (k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))[0]
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return F.transform(F.array(starts), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(width)), F.lit(width))),
            F.lit(0), lambda total, n: total + n))[0]

    def count(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.size(hashes) - (width - 1)), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, width)]))
        return F.transform(F.array(windows), lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))[0]

    # transform() over a one-element array evaluates its content once for all uses.
    return F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), lambda h: F.when(
        F.size(h) > width, count(h)).otherwise(0))[0].cast("bigint")


def measure(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``id, stratum`` and the counts the rules use, over whole texts (NULL: no words).

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines`` with a word; ``n_dup_lines``, those equal to an earlier one;
    ``n_repeat_words`` (see :func:`repeated_window_words`).
    """
    text = F.col("text")
    bare = text
    for symbol in SYMBOLS:
        bare = F.replace(bare, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    cut = rows.select("id", "stratum", (F.octet_length(text) - F.octet_length(bare)).cast("bigint").alias("n_symbols"),
                      F.char_length(text).alias("chars"), lines.alias("lines"), split_words(text).alias("pieces"))
    parts = cut.withColumn("words", F.filter("pieces", lambda w: w != ""))
    return parts.select(
        "id", "stratum", F.size("words").cast("bigint").alias("n_words"),
        # One character of white space stands between two pieces.
        (F.col("chars") - F.size("pieces") + 1).cast("bigint").alias("word_chars"), "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def rule_measures() -> dict[str, Column]:
    """What each rule holds against a document, higher being worse."""
    return {"symbols_per_word": F.col("n_symbols") / F.col("n_words"),
            "repeated_words": F.col("n_repeat_words") / F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines") / F.col("n_lines"),
            "word_length": F.col("word_chars") / F.col("n_words")}


def _level(value: Column) -> Column:
    """The highest cutoff that ``value`` reaches; 0 if it reaches none."""
    steps = F.floor(F.ln(value / FIRST_CUTOFF) / math.log(CUTOFF_STEP)).cast("int")
    return F.when(value > FIRST_CUTOFF, F.least(steps, F.lit(LEVELS))).otherwise(0)


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` trials of probability ``p``; k < n."""
    def step(state: Column, i: Column) -> Column:
        following = state["log"] + F.ln((n - i) / (i + 1)) + math.log(p / (1 - p))
        return F.struct(following.alias("log"), (state["sum"] + F.exp(state["log"])).alias("sum"))

    start = F.struct((n * math.log1p(-p)).alias("log"), F.lit(0.0).alias("sum"))
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), k), start, step, lambda s: s["sum"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                   error_rate: float = ERROR_RATE) -> DataFrame:
    """``stratum, cutoffs``: for each rule in use, the level from which it rejects.

    ``labels`` holds ``id, good`` (NULL or repeated labels count as no or equal
    votes). Documents that fail the base rules are left out of the test. Steps
    that reject no further bad document are passed over. Of the orders, a
    stratum takes the one that rejects most bad documents.
    """
    def steps(order: dict[str, int]) -> Column:
        """For each rule, the step from which it rejects the document."""
        return F.create_map(*[x for name, value in rule_measures().items() for x in (
            F.lit(name), F.when(_level(value) > 0, F.struct(
                F.lit(order[name]).alias("turn"), (LEVELS - _level(value)).alias("strictness"),
                F.lit(name).alias("rule"))))])

    graded = (measured.where(~base_failed()).join(labels.where("good IS NOT NULL").distinct(), "id")
              .select("stratum", "good", F.posexplode(F.array(*map(steps, ORDERS))).alias("order", "steps")))
    # One row for each stratum and order, with at most LEVELS steps for each rule.
    useful = graded.where(~F.col("good")).groupBy(F.col("stratum").alias("_stratum"), F.col("order").alias("_order")).agg(
        F.collect_set(F.array_min(F.map_values("steps"))).alias("useful"))
    rejected_at = F.array_min(F.filter("useful", lambda step: F.col("steps")[step["rule"]] <= step))
    counts = (graded.join(F.broadcast(useful), F.col("stratum").eqNullSafe(F.col("_stratum"))
                          & (F.col("order") == F.col("_order")))
              .select("stratum", "order", "good", rejected_at.alias("step")).groupBy("stratum", "order", "step")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    every = Window.partitionBy("stratum", "order")
    so_far = every.orderBy(F.col("step").asc_nulls_last())
    tried = counts.select("stratum", "order", "step", F.sum("good").over(every).alias("n"),
                          F.sum("good").over(so_far).alias("k"), F.sum("bad").over(so_far).alias("caught"))
    strata = measured.select("stratum").distinct().count()
    allowed = error_rate / (max(1, strata) * len(ORDERS))
    holds = F.when(F.col("k") < F.col("n") * false_rejections, binomial_at_most(
        F.col("k"), F.col("n"), false_rejections) <= allowed).otherwise(False)
    passed = (tried.where("step IS NOT NULL").withColumn("passed", F.bool_and(holds).over(so_far)).where("passed")
              .groupBy("stratum", "order", "step.rule")
              .agg((LEVELS - F.max("step.strictness")).alias("level"), F.max("caught").alias("caught")))
    sets = passed.groupBy("stratum", "order").agg(
        F.max("caught").alias("caught"), F.map_from_entries(F.collect_list(F.struct("rule", "level"))).alias("cutoffs"))
    return sets.groupBy("stratum").agg(F.max_by("cutoffs", F.struct("caught", -F.col("order"))).alias("cutoffs"))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    rejected = F.lit(False)
    for name, value in rule_measures().items():
        rejected = rejected | F.coalesce(_level(value) >= F.col("cutoffs")[name], F.lit(False))
    limits = cutoffs.withColumnRenamed("stratum", "_stratum")
    return (measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_stratum", "cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """Measures and verdict of every document; ``labels`` has ``id`` and boolean ``good``."""
    measured = measure(docs, id_col, text_col, stratum_col).checkpoint()
    return judge(measured, choose_cutoffs(measured, labels))
