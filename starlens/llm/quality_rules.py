"""Quality rules: a decision list learned from labelled documents.

Sequential covering: a rule is grown condition by condition on two thirds of
the labelled documents, pruned on the other third, and kept if it is precise
there; the documents it covers are then set aside and the next rule is grown.
All counts come from Spark aggregates over histogram bins, so the labelled table
may have any size.  The finished list is one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import WORD, bound, stored, words

SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words"]


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words stand in a ``width``-word window that occurs twice or more in ``tokens``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = bound(
            placed,
            lambda all_: F.filter(
                all_, lambda x, i: (F.get(all_, i - 1)["h"] == x["h"]) | (F.get(all_, i + 1)["h"] == x["h"])
            ),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(0).alias("total"), F.lit(-width).alias("last")),
            lambda seen, at: F.struct(
                (seen["total"] + F.least(F.lit(width), at - seen["last"])).alias("total"), at.alias("last")
            ),
            lambda seen: seen["total"],
        )

    def windows(all_: Column) -> Column:
        starts = F.slice(all_, F.lit(1), F.greatest(F.size(all_) - (width - 1), F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(all_, i + k) for k in range(1, width)]))

    return bound(
        bound(tokens, windows),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0),
    )


def measured(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id, the counts that the rules are made of (all long) and ``more``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    kept = [F.col("doc_id"), *more]
    split = docs.select(
        F.struct(*kept).alias("kept"),
        text.alias("text"),
        words(text).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counts = {
        "n_words": F.size("tokens"),
        "word_chars": F.char_length(F.array_join("tokens", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("tokens")),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_distinct_words": F.size(F.array_distinct("tokens")),
    }
    return split.select("kept.*", *[counts[c].cast("long").alias(c) for c in COUNTS])


def base_failed() -> Column:
    """True for texts too short or too repetitive for any rule to save."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


# What a condition can test, by name.
FEATURES = {
    "words": "double(n_words)",
    "letters_per_word": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_lines": "double(n_dup_lines)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
}


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` or, if not ``above``, ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self, value: Column) -> Column:
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column(F.col(c.feature)) for c in rule], F.lit(True))


def _bin(value: Column, thresholds: list[float]) -> Column:
    """How many of ``thresholds`` are at most ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value))


def _counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """(bad, good) documents of ``rows`` under every condition, from one histogram."""
    bins = [F.struct(F.lit(f).alias("feature"), _bin(F.col(f), ts).alias("bin")) for f, ts in thresholds.items()]
    histogram = (
        rows.select("bad", F.explode(F.array(*bins)).alias("x"))
        .groupBy("x.feature", "x.bin")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        .collect()  # a row for each feature and bin at most
    )
    return {
        Condition(f, above, t): tuple(
            sum(r[k] for r in histogram if r["feature"] == f and (r["bin"] > i) == above) for k in ("bad", "good")
        )
        for f, ts in thresholds.items()
        for i, t in enumerate(ts)
        for above in (True, False)
    }


def _grown(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only bad documents are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        counts = _counts(rows.where(_holds(rule)), thresholds)
        one = next(iter(counts))
        bad, good = (a + b for a, b in zip(counts[one], counts[_other(one)], strict=True))
        if not bad or not good:
            break

        def gain(condition: Condition) -> float:
            b, g = counts[condition]
            return b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0

        best = max(counts, key=gain)
        if gain(best) <= 0:
            break
        rule += (best,)
    return rule


def _other(condition: Condition) -> Condition:
    return Condition(condition.feature, not condition.above, condition.threshold)


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The prefix of ``rule`` that parts bad from good best on ``rows``, and what it covers there."""
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    row = rows.agg(
        *[F.count_if(_holds(p) & F.col("bad")).alias(f"bad{i}") for i, p in enumerate(prefixes)],
        *[F.count_if(_holds(p) & ~F.col("bad")).alias(f"good{i}") for i, p in enumerate(prefixes)],
    ).first()
    scored = [(p, row[f"bad{i}"], row[f"good{i}"]) for i, p in enumerate(prefixes)]
    return max(scored, key=lambda x: ((x[1] - x[2]) / max(1, x[1] + x[2]), x[1]))


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_covered: int = 3,
    bins: int = 40,
) -> list[Rule]:
    """Rules that reject documents, in order of discovery.

    ``labelled`` has :func:`measured` columns, ``doc_id`` and the boolean
    ``bad``; rows with a null label are ignored.  A rule must cover
    ``min_covered`` bad documents of the pruning third, with at least
    ``min_precision`` of all it covers there being bad.  No labelled or no bad
    documents give no rules.
    """
    third = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    rows = stored(
        labelled.where("bad is not null and n_words > 0").select(
            "bad", third.alias("prune"), *[F.expr(v).alias(k) for k, v in FEATURES.items()]
        ),
        "labelled",
    )
    cuts = rows.approxQuantile(list(FEATURES), [i / bins for i in range(1, bins)], 0.2 / bins)
    thresholds = {f: sorted(set(ts)) for f, ts in zip(FEATURES, cuts, strict=True) if len(set(ts)) > 0}
    rules: list[Rule] = []
    while thresholds and len(rules) < max_rules:
        rule = _grown(rows.where("not prune"), thresholds, max_conditions)
        if not rule:
            break
        rule, bad, good = _pruned(rows.where("prune"), rule)
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        rows = rows.where(~_holds(rule))
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, or null: the decision list as one expression."""
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        holds = reduce(lambda a, b: a & b, [c.column(F.expr(FEATURES[c.feature])) for c in rule])
        out = out.when(holds, F.lit(" and ".join(map(str, rule))))
    return out


def _rejected_by(counts: DataFrame, labels: DataFrame, learning: dict[str, float]) -> Column:
    """The learned rule that rejects a row of ``counts``, null for kept and base-failed ones."""
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = counts.where(~base_failed()).join(marks, "doc_id").withColumn("bad", F.col("quality") == 0)
    return F.when(~base_failed(), rejecting_rule(learn_rules(labelled, **learning)))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, **learning: float) -> DataFrame:
    """Measure every document, learn the rules from ``labels`` and give each document's verdict.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (0 or 1); other columns are ignored.  Documents without a
    label take no part in learning.  Ids that repeat are measured row by row.

    Returns doc_id, the counts of :func:`measured`, base_failed, kept, and
    rejected_by (the rule's text, null for kept and base-failed documents).
    """
    counts = stored(measured(docs), "measured")
    rejected = _rejected_by(counts, labels, learning)
    return counts.select(
        "*", base_failed().alias("base_failed"), (~base_failed() & rejected.isNull()).alias("kept"), rejected.alias("rejected_by")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, **learning: float) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_quality_rules` keeps, with all their columns.

    The counts are stored beside the rows, so every row is judged where it is read
    and no text is shuffled.
    """
    counts = stored(measured(docs, F.struct(*[docs[c] for c in docs.columns]).alias("document")), "measured")
    rejected = _rejected_by(counts.drop("document"), labels, learning)
    return counts.where(~base_failed() & rejected.isNull()).select("document.*")
