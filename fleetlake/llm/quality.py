"""Quality rules whose thresholds come with a guarantee, in Spark functions alone.

Each rule compares a rate of a text, such as symbols per character, with a cutoff. Labelled
texts decide the cutoffs separately for every language: for each candidate, an exact binomial
bound tells how likely so few wrongly rejected good texts would be if the true share were at the
allowed limit. Only cutoffs that pass after correction for all candidates of all languages may be used, and
of these the one that best separates bad texts from good ones is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.columns import WORD, matches, whole_text
from fleetlake.session import materialize

FALSE_REJECTIONS = 0.04  # largest share of good texts that all rules together may reject
DOUBT = 0.05  # chance that any of the guarantees fails
STEPS = 50  # cutoffs tried per rule, evenly spread over rates from 0 to 1
WINDOW = 3  # words


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts of every row: n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words and n_capitals. A null text is empty."""
    text = F.col("whole")
    rows = docs.select("doc_id", "lang", whole_text().alias("whole"))
    rows = rows.select("doc_id", "lang", matches(text, WORD).alias("words"), F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
                       F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).alias("word_chars"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
                       (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).alias("n_capitals"))
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("n_words", F.size("words")).withColumn("windows", F.slice(windows, F.lit(1), F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0))))
    # Equal windows stand side by side once sorted; most texts have none and are not sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twin = lambda x, i: (x["h"] == F.get("sorted", i - 1)["h"]) | (x["h"] == F.get("sorted", i + 1)["h"])
    rows = rows.withColumn("starts", F.array_sort(F.transform(F.filter("sorted", lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x["i"])))
    # Each repeated window covers its words up to the next repeated window.
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    long = lambda name, value: value.cast("long").alias(name)
    return rows.select("doc_id", "lang", *(long(n, F.col(n)) for n in ("n_words", "word_chars", "n_symbols", "n_capitals")), long("n_lines", F.size("lines")),
                       long("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines"))), long("n_repeat_words", F.coalesce(covered, F.lit(0))))


def rates() -> dict[str, Column]:
    """The rate each rule looks at, from 0 (clean) to 1."""
    share = lambda part, whole: F.least(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)), F.lit(1.0))
    return {"symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"),
            "repeated lines": share("n_dup_lines", "n_lines"), "repeated words": share("n_repeat_words", "n_words")}


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series ten numbers up, where it is exact to ten digits."""
    m = n + 10.0
    up = reduce(lambda a, b: a * b, (n + float(k) for k in range(1, 11)))
    return m * F.log(m) - m + 0.5 * F.log(m * 6.283185307179586) + 1 / (12 * m) - 1 / (360 * m * m * m) - F.log(up)


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X binomial (n, p), summed over all terms up to k that matter: those far
    from the mean n * p on either side do not."""
    reach = F.ceil(12 * F.sqrt(n * p)) + 50
    first = F.greatest(F.lit(0), F.least(k, F.floor(n * p)) - reach).cast("long")
    last = F.least(k, F.ceil(n * p) + reach).cast("long")
    term = lambda i: F.exp(log_factorial(n) - log_factorial(i) - log_factorial(n - i) + i * F.log(p) + (n - i) * F.log(1 - p))
    return F.least(F.aggregate(F.sequence(first, last), F.lit(0.0), lambda total, i: total + term(i.cast("double"))), F.lit(1.0))


def cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, doubt: float = DOUBT) -> DataFrame:
    """Per language and rule the chosen cutoff: lang, rule, cutoff, good, rejected_good, rejected_bad.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels are left out. A language with
    too few good texts for the guarantee gets no cutoff, so its texts are all kept.
    """
    rules = rates()
    steps = F.array(*(F.struct(F.lit(name).alias("rule"), F.ceil(rate * STEPS).alias("step")) for name, rate in rules.items()))
    labelled = measured.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
    counts = (labelled.select(F.coalesce("lang", F.lit("")).alias("lang"), "quality", F.explode(steps).alias("r")).select("lang", "quality", "r.*")
              .groupBy("lang", "rule", "step").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")))
    rule = Window.partitionBy("lang", "rule")
    above = rule.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    tried = counts.select("lang", "rule", (F.col("step") / STEPS).alias("cutoff"), F.sum("good").over(rule).alias("good"),
                          F.coalesce(F.sum("good").over(above), F.lit(0)).alias("rejected_good"), F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("rejected_bad"))
    # The guarantee needs a number of tests that does not depend on which cutoffs the labelled texts reach.
    tests = measured.agg((F.count_distinct(F.coalesce("lang", F.lit(""))) * (STEPS + 1) * len(rules)).alias("tests"))  # one row
    chance = binomial_tail(F.col("rejected_good").cast("double"), F.col("good").cast("double"), F.lit(false_rejections / len(rules)))
    safe = tried.join(F.broadcast(tests)).where(chance <= doubt / F.col("tests")).where("rejected_bad > rejected_good")
    best = Window.partitionBy("lang", "rule").orderBy(F.desc(F.col("rejected_bad") - F.col("rejected_good")), F.desc("cutoff"))
    return safe.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank", "tests")


def judge(docs: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, doubt: float = DOUBT) -> DataFrame:
    """The counts of every row of ``docs`` with base_failed (under 50 words, or more than half of
    them in repeated windows), failed_rules and kept. Without labels only the base rule decides."""
    measured = materialize(measure(docs), "quality-counts")
    chosen = cutoffs(measured, labels, false_rejections, doubt).groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cut"))
    chosen = materialize(chosen.withColumnRenamed("lang", "stratum"), "quality-cutoffs")
    failed = F.array_compact(F.array(*(F.when(rate > F.element_at("cut", F.lit(name)), F.lit(name)) for name, rate in rates().items())))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.join(chosen, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left").withColumn("base_failed", base)
    judged = judged.withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cut", "stratum")
