"""Text fingerprints by consistent weighted sampling.

A text is a set of phrases, all runs of three words in it, each weighted by how
often it occurs there. Every sample draws, for each phrase, two gamma and one uniform variable
that depend on the phrase and the sample number only, and keeps the phrase (at a
quantised weight) whose draw is smallest. Two texts agree in a sample with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.

Everything is a DataFrame expression. The value of the winning draw stands
for the phrase and weight that won, since different ones do not draw alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.words import split_words

SAMPLES = 64
HEX_DIGITS = 6
# Samples drawn in one row; few enough for Java to compile the loop that draws them.
BLOCK = 8
# Longer runs without white space count as one word for each character, since many
# scripts put no blanks between words.
LONGEST_WORD = 16
# The smallest of n draws is above HOPELESS / n with a probability of exp(-HOPELESS).
HOPELESS = 16


def phrase_hashes(pieces: Column) -> Column:
    """A hash for every three words in a row, given a text cut at white space.

    Fewer than three words make one phrase, and none make none.
    """
    is_long = lambda w: F.char_length(w) > LONGEST_WORD
    words = F.when(F.exists(pieces, is_long), F.flatten(F.transform(
        pieces, lambda w: F.when(is_long(w), F.split(w, "")).otherwise(F.array(w))))).otherwise(pieces)
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))
    # transform() over a one-element array evaluates its content once for all uses.
    return F.transform(F.array(hashes), lambda h: F.transform(
        F.slice(h, 1, F.when(F.size(h) > 0, F.greatest(F.size(h) - 2, F.lit(1))).otherwise(0)),
        lambda first, i: F.xxhash64(first, F.get(h, i + 1), F.get(h, i + 2))))[0]


def phrase_weights(hashes: Column) -> Column:
    """``phrase, weight`` for every distinct hash, or NULL for none. Equal hashes are neighbours once sorted."""
    return F.transform(F.array(F.sort_array(hashes)), lambda h: F.transform(
        F.array(F.filter(F.when(F.size(h) > 0, F.sequence(F.lit(1), F.size(h))),
                         lambda end: ~F.get(h, end).eqNullSafe(F.get(h, end - 1)))),
        lambda ends: F.transform(ends, lambda end, i: F.struct(
            F.get(h, end - 1).alias("phrase"),
            (end - F.coalesce(F.get(ends, i - 1), F.lit(0))).alias("weight"))))[0])[0]


def _uniform(bits: str, shift: int, width: int) -> str:
    """SQL for a number inside (0, 1) from ``width`` bits of a hash."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}L) + 0.5D) * {2.0 ** -width!r}D"


def draw(x: str, u: str, least: str, bits: str) -> Column:
    """A phrase's draw, given columns with random numbers of the phrase and the sample.

    With r and c from Gamma(2, 1) and b uniform, the weight is quantised to
    exp(r (t - b)) for the largest whole t that keeps it below the weight, and
    the draw is c / (exp(r (t - b)) exp(r)).

    For two uniform numbers u and v, r = -ln(u v) has that distribution and
    b = ln(v) / ln(u v) is uniform and independent of it. The draw then equals
    c u exp(-r t), and t is 0 for a phrase that occurs once.

    Logarithms take most of the time, so c = -ln(x) is worked out only where the
    draw can win. It is at least (1 - x) u, given as ``least``, and the smallest of n draws
    exceeds the column ``hopeless``, ``HOPELESS`` / n, once in nine million samples; beyond that,
    the sum of both takes the draw's place.
    """
    v = f"({_uniform(f'xxhash64({bits})', 0, 32)})"
    r = f"(-ln({u} * {v}))"
    return F.expr(f"CASE WHEN log_weight > 0D THEN -ln({x}) * {u} * exp(-{r} * floor((log_weight - ln({v})) / {r})) "
                  f"WHEN {least} < hopeless THEN -ln({x}) * {u} ELSE hopeless + {least} END")


def fingerprint_texts(texts: DataFrame, id_cols: list[str], text_col: str,
                      samples: int = SAMPLES) -> DataFrame:
    """``id_cols`` and ``fingerprint``: ``samples`` groups of hexadecimal digits.

    Equal texts get equal fingerprints. A text without phrases (NULL, empty or
    blank) has an all-zero one. Rows with equal ids get one fingerprint
    of all their texts, so ids should be unique. Phrases keep their case and marks. Input that
    is already partitioned by one of the ids is not shuffled.
    """
    ids = [F.col(c).alias(f"id{i}") for i, c in enumerate(id_cols)]
    names = [f"id{i}" for i in range(len(id_cols))]
    pieces = texts.select(*ids, split_words(F.coalesce(F.col(text_col), F.lit(""))).alias("pieces"))
    weighted = pieces.select(*names, phrase_weights(phrase_hashes(F.col("pieces"))).alias("terms"))
    count = F.greatest(F.size("terms"), F.lit(0))
    terms = (weighted.select(*names, count.alias("phrases"), F.explode_outer("terms").alias("term"))
             .select(*names, "phrases", (F.lit(float(HOPELESS)) / F.greatest("phrases", F.lit(1))).alias("hopeless"),
                     F.coalesce(F.ln("term.weight"), F.lit(0.0)).alias("log_weight"), "term.phrase",
                     F.explode(F.sequence(F.lit(0), F.lit((samples - 1) // BLOCK))).alias("block")))
    kept = [*names, "block", "phrases", "hopeless", "log_weight"]
    # One step for each, so that every number is computed once and Java compiles each step.
    every = range(BLOCK)
    hashed = terms.select(*kept, *[F.xxhash64("phrase", F.col("block") * BLOCK + i).alias(f"h{i}") for i in every])
    uniform = hashed.select(*kept, *[f"h{i}" for i in every], *[
        F.expr(sql).alias(f"{name}{i}") for i in every for name, sql in (
            ("x", f"({_uniform(f'h{i}', 0, 21)}) * ({_uniform(f'h{i}', 21, 21)})"), ("u", _uniform(f"h{i}", 42, 22)))])
    bounded = uniform.select("*", *[F.expr(f"(1D - x{i}) * u{i}").alias(f"l{i}") for i in every])
    drawn = bounded.groupBy(*names, "block").agg(F.max("phrases").alias("phrases"), *[
        F.min(draw(f"x{i}", f"u{i}", f"l{i}", f"h{i}")).alias(f"s{i}") for i in every])
    digits = [F.expr(f"if(phrases = 0, '{'0' * HEX_DIGITS}', "
                     f"right(lpad(hex(xxhash64(s{i})), 16, '0'), {HEX_DIGITS}))") for i in every]
    blocks = drawn.select(*names, F.struct("block", F.concat(*digits).alias("digits")).alias("part"))
    joined = blocks.groupBy(*names).agg(F.array_join(F.sort_array(F.collect_list("part"))["digits"], "").alias("joined"))
    return joined.select(*[F.col(n).alias(c) for n, c in zip(names, id_cols, strict=True)],
                         F.substring("joined", 1, samples * HEX_DIGITS).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree; estimates generalised Jaccard."""
    groups = [F.array(*[F.substring(f, i * HEX_DIGITS + 1, HEX_DIGITS) for i in range(samples)]) for f in (a, b)]
    agree = F.filter(F.arrays_zip(groups[0].alias("a"), groups[1].alias("b")), lambda x: x["a"] == x["b"])
    return F.size(agree) / F.lit(float(samples))
