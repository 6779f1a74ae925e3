"""Quality rules whose cut-offs keep the share of good documents they reject below a stated risk.

Fixed base rules come first. Further rules each compare one signal with a
cut-off. Labelled documents are the holdout: for each stratum and rule the
cut-offs are tried from the most lenient on, and the last one is taken for
which the exact binomial bound still shows that at most the allowed share of
good documents lies beyond it. The error budget is divided among all strata
and rules (Bonferroni); trying cut-offs in a fixed order and stopping at the
first failure needs no further correction.

A stratum is a language. Languages with too few good labels for any proof are
judged together as one stratum, so that the rules take effect there too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.columns import WORD_GAP, count_of, let, words_of
from ledgerframe.plans.storage import checkpoint

# Each signal of the further rules, higher for worse documents, as a share of 1.
SIGNALS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
}
# Cut-offs tried for each signal run from 1 down to 0 in so many steps.
STEPS = 100
LANGUAGES = ("de", "en", "es", "fr")
POOLED = "other"
TESTS = (len(LANGUAGES) + 1) * len(SIGNALS)
SYMBOLS = "#*$%&|<>"


def _repeat_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))

    def covered(by_hash: Column) -> Column:
        places = F.filter(
            F.sequence(F.lit(0), F.size(by_hash) - 1),
            lambda k: (F.get(by_hash, k - 1)["h"] == by_hash[k]["h"]) | (F.get(by_hash, k + 1)["h"] == by_hash[k]["h"]),
        )
        starts = F.array_sort(F.transform(places, lambda k: by_hash[k]["i"]))
        return let(
            starts,
            lambda s: F.when(F.size(s) == 0, 0).otherwise(
                3 + F.aggregate(F.zip_with(F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0))), F.slice(s, 2, F.size(s)), lambda a, b: F.least(b - a, F.lit(3))), F.lit(0), lambda x, y: x + y)
            ),
        )

    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(windows), covered))


def text_signals(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): the counts that the rules use. A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    with_words = let(
        words_of(text),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), _repeat_words(words).cast("long").alias("n_repeat_words")),
    )
    with_lines = let(
        F.filter(F.split(text, "\n"), lambda line: F.translate(line, WORD_GAP, "") != ""),
        lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines")),
    )
    return docs.select(
        "doc_id",
        F.when(F.col("lang").isin(*LANGUAGES), F.col("lang")).otherwise(POOLED).alias("stratum"),
        F.length(F.translate(text, WORD_GAP, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_of(text, "!").cast("long").alias("n_exclamations"),
        with_words.alias("w"),
        with_lines.alias("l"),
    ).select("*", "w.*", "l.*").drop("w", "l")


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series around n + 9, exact to about 1e-12."""
    x = n + 9
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    above = F.lit(1.0)
    for k in range(1, 9):
        above = above * (n + k)
    return series - F.log(above)


def binomial_tail(rejected: Column, n: Column, risk: float) -> Column:
    """P(X <= rejected) for X binomial with ``n`` trials of probability ``risk``: small if the true share is surely below ``risk``.

    Terms are summed downwards from the largest; those too small to change the
    sum in double precision are left out, which bounds the work for large ``n``.
    """
    k = rejected.cast("double")
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(risk)) + (n - k) * F.log1p(F.lit(-risk))
    terms = F.least(rejected, (60 + 40 * F.sqrt(n * risk)).cast("long"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] * (k - i + 1) / (n - k + i) * ((1 - risk) / risk)
        return let(term, lambda t: F.struct(t.alias("term"), (state["sum"] + t).alias("sum")))

    total = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(1).cast("long"), terms)).otherwise(F.array().cast("array<long>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        add,
        lambda s: s["sum"],
    )
    return F.when(k >= n * risk, 1.0).otherwise(F.exp(top) * total)


def least_labels(risk: float, error: float) -> int:
    """How many good documents prove a cut-off that rejects none of them: 1,196 for the usual risk and error."""
    return math.ceil(math.log(error / TESTS) / math.log1p(-risk / len(SIGNALS)))


def pool_small_strata(signals: DataFrame, good: DataFrame, least: int) -> DataFrame:
    """``signals`` with every stratum that has fewer than ``least`` rows in ``good`` made part of the pooled one."""
    large = [r.stratum for r in good.groupBy("stratum").count().where(F.col("count") >= least).collect()]  # at most one row for each language
    return signals.withColumn("stratum", F.when(F.col("stratum").isin(large), F.col("stratum")).otherwise(POOLED))


def certified_cutoffs(labelled: DataFrame, risk: float, error: float) -> DataFrame:
    """Per stratum and signal the strictest cut-off that surely rejects at most its share of ``risk`` of good documents.

    ``labelled`` holds the good documents' signals. A stratum with too few of
    them for any proof gets no row, and nothing is rejected there.
    """
    own_risk = risk / len(SIGNALS)
    # A document at step s is beyond every cut-off below s / STEPS.
    steps = F.explode(F.array(*(F.struct(F.lit(name).alias("signal"), F.least(F.ceil(F.expr(rule) * STEPS), F.lit(STEPS)).alias("step")) for name, rule in SIGNALS.items())))
    counts = labelled.select("stratum", steps.alias("x")).groupBy("stratum", "x.signal", "x.step").agg(F.count("*").alias("n"))
    held = counts.groupBy("stratum", "signal").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("at"))
    tried = held.select("stratum", "signal", "n", "at", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("cut"))
    beyond = F.aggregate(F.sequence(F.col("cut") + 1, F.lit(STEPS)), F.lit(0).cast("long"), lambda x, s: x + F.coalesce(F.element_at("at", s.cast("long")), F.lit(0)))
    passed = tried.withColumn("passes", binomial_tail(beyond, F.col("n").cast("double"), own_risk) <= error / TESTS)
    stricter = Window.partitionBy("stratum", "signal").orderBy(F.desc("cut"))
    passed = passed.withColumn("passes", F.min("passes").over(stricter)).where("passes")
    return passed.groupBy("stratum", "signal").agg((F.min("cut") / STEPS).alias("cutoff"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): its counts, whether a base rule fails, and whether it is kept.

    ``labels`` (doc_id, quality) marks good documents with 1. With probability
    ``1 - error``, the further rules reject at most the share ``risk`` of good
    documents in every stratum at once. Strata are languages with at least
    ``least_labels`` good documents, and all others together; if those have fewer
    too, only the base rules decide there. Null or empty texts fail the base
    rules. Other columns are ignored.
    """
    signals = checkpoint(text_signals(docs))
    good = labels.where("quality = 1").select("doc_id").distinct()
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labelled = checkpoint(signals.where(~base_failed).join(good, "doc_id", "left_semi"))
    signals, labelled = (pool_small_strata(rows, labelled, least_labels(risk, error)) for rows in (signals, labelled))
    cutoffs = certified_cutoffs(labelled, risk, error)
    by_stratum = cutoffs.groupBy("stratum").pivot("signal", list(SIGNALS)).agg(F.first("cutoff"))
    beyond = F.lit(False)
    for name, rule in SIGNALS.items():
        beyond = beyond | F.coalesce(F.expr(rule) > F.col(name), F.lit(False))
    # One row for each stratum, of which there are few by definition.
    judged = signals.join(F.broadcast(by_stratum), "stratum", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~beyond).alias("kept"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return apply_quality_rules(docs, labels)
