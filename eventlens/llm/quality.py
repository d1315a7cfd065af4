"""Text quality: counts per document and a decision list learned from labelled documents.

The counts come from built-in array and string functions. The list is grown by sequential
covering: each rule is a conjunction of thresholds that singles out low-quality documents, and the
next rule is learned on what the earlier ones leave. Spark sums labelled documents per threshold,
and the finished list is one CASE expression.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import written

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words")


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its ``COUNTS`` (all long); a null text counts as empty. Input columns of
    the same names are replaced.

    ``n_repeat_words`` are the words inside three-word windows that occur twice or more in the
    text. ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    made = {*COUNTS, "__words", "__lines", "__windows", "__keys", "__at"}
    others = [F.col(f"`{c}`") for c in documents.columns if c != text and c.lower() not in made]
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(SPACES))
    split = documents.select(
        *others, F.regexp_count(whole, F.lit(SYMBOLS)).alias("n_symbols"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN)).alias("__words"),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("__lines"))
    # Window hashes are sorted with the word's position behind them, so repeats are neighbours.
    hashed = split.select("*", F.slice(
        F.transform("__words", lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2))),
        F.lit(1), F.greatest(F.size("__words") - 2, F.lit(0))).alias("__windows"))
    keyed = hashed.select("*", F.sort_array(F.transform(
        "__windows", lambda h, i: F.struct(h.alias("hash"), i.cast("long").alias("at")))).alias("__keys"))
    repeated = keyed.select("*", F.sort_array(F.transform(
        F.filter("__keys", lambda k, i: F.coalesce(k["hash"] == F.get("__keys", i + 1)["hash"], F.lit(False))
                 | F.coalesce(k["hash"] == F.get("__keys", i - 1)["hash"], F.lit(False))),
        lambda k: k["at"])).alias("__at"))
    covered = F.aggregate(
        F.transform("__at", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("__at", i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return repeated.select(
        *others, F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.size("__lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("__words")).cast("long").alias("n_distinct_words"))


class Condition(NamedTuple):
    feature: str
    at_most: bool
    threshold: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'<=' if self.at_most else '>'} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    return F.expr(" and ".join(c.sql() for c in rule) or "true")


def _grow(examples: DataFrame, cuts: dict[str, list[float]], longest: int) -> Rule:
    """Add the condition with the best information gain until only low-quality rows remain."""
    rule: Rule = ()
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.expr(sql).cast("double").alias("value"),
                                F.array(*map(F.lit, cuts[name])).cast("array<double>").alias("cuts"))
                       for name, sql in FEATURES.items()])
    while len(rule) < longest:
        rows = (examples.where(_matches(rule)).select("low", F.explode(values).alias("v"))
                .groupBy("v.feature", F.size(F.filter("v.cuts", lambda c: F.col("v.value") > c)).alias("bin"))
                .agg(F.sum(F.col("low").cast("long")).alias("low"), F.count("*").alias("n")).collect())
        low, n = (sum(r[k] for r in rows if r["feature"] == "n_words") for k in ("low", "n"))
        if low == 0 or low == n:
            return rule if low else ()
        best = (1e-9, None)
        for name, points in cuts.items():
            bins = {r["bin"]: (r["low"], r["n"]) for r in rows if r["feature"] == name}
            below_low = below = 0
            for k, point in enumerate(points):
                below_low, below = below_low + bins.get(k, (0, 0))[0], below + bins.get(k, (0, 0))[1]
                for at_most, hit, size in ((True, below_low, below), (False, low - below_low, n - below)):
                    if hit and size < n:
                        gain = hit * (math.log2(hit / size) - math.log2(low / n))
                        best = max(best, (gain, Condition(name, at_most, point)), key=lambda b: b[0])
        if best[1] is None:
            return rule
        rule += (best[1],)
    return rule


def _prune(examples: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """Drop last conditions that do not pay on rows the rule was not grown on."""
    sums = [F.sum(F.when(_matches(rule[:k]), F.when(F.col("low"), value).otherwise(other)).otherwise(0))
            for k in range(1, len(rule) + 1) for value, other in ((1, 0), (0, 1))]
    found = [int(x or 0) for x in examples.agg(*sums).first()]
    scored = [((low - high) / (low + high) if low + high else -1.0, -k, low / (low + high) if low + high else 0.0)
              for k, (low, high) in enumerate(zip(found[::2], found[1::2]), 1)]
    worth, length, precision = max(scored)
    return rule[:-length], precision


def learn_decision_list(labelled: DataFrame, most_rules: int = 8, longest: int = 3, precision: float = 0.8,
                        thresholds: int = 24) -> list[Rule]:
    """Learn rules for low quality from rows with counts and a boolean column ``low``.

    Two thirds of the rows grow the rules and one third prunes them; a rule stays if at least
    ``precision`` of what it matches there is low quality. Without examples of both kinds the list
    is empty, so every document passes.
    """
    labelled = labelled.where("low is not null").withColumn("grows", F.xxhash64(*labelled.columns) % 3 != 0)
    steps = [k / thresholds for k in range(thresholds + 1)]
    quantiles = labelled.agg(*[F.percentile_approx(F.expr(sql), F.lit(steps).cast("array<double>"), 1000).alias(name)
                               for name, sql in FEATURES.items()]).first()
    if quantiles["n_words"] is None:
        return []
    cuts = {}
    for name in FEATURES:  # halfway between neighbouring quantiles, so rules keep a margin
        points = sorted(set(quantiles[name]))
        cuts[name] = [(low + high) / 2 for low, high in zip(points, points[1:])]
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = _grow(labelled.where("grows"), cuts, longest)
        if not rule:
            break
        rule, reached = _prune(labelled.where("not grows"), rule)
        if reached < precision:
            break
        rules.append(rule)
        labelled = labelled.where(~_matches(rule))
    return rules


def first_match(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that matches, or null: the list as one CASE expression."""
    chain = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chain = F.when(_matches(rule), number).otherwise(chain)
    return chain


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base check and learned verdict of every document.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 low); rows with nulls teach nothing, and
    of repeated labels the lowest counts. ``base_failed`` marks texts under 50 words or mostly made
    of repeated windows. ``low_rule`` is the learned rule that rejects a document, if any. Repeated
    documents are judged each.
    """
    counts = written(text_counts(documents.select("doc_id", "text")), "quality-counts")
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("low"))
    examples = written(counts.join(known, "doc_id").drop("doc_id"), "quality-examples")
    return (counts.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("low_rule", first_match(learn_decision_list(examples)))
            .withColumn("kept", ~F.col("base_failed") & F.col("low_rule").isNull()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, with the counts behind the verdict."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
