"""Document quality by weak supervision.

Each rule votes that a document is good or bad, or abstains.  Expectation
maximisation estimates, from the votes alone, how often each rule is right
about good and about bad documents; every document then gets the posterior
probability of being good.  No single rule has to pass.

Everything is built from DataFrame functions.  The estimation runs over the
table of distinct vote patterns, which has three to the number of rules rows at
most, however many documents there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogline.llm.common import stored

WHITE = " \t\n\x0b\x0c\r"
ROUNDS = 15


def measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of docs (doc_id, text); a null
    text has none of anything.

    n_repeat_words: words in three-word windows found twice or more in the
    text.  n_dup_lines: lines with a word that equal an earlier line."""
    count = lambda chars: (F.length("odd") - F.length(F.translate("odd", chars, ""))).cast("long")
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # One pass leaves the few characters that are counted one by one.
    text = text.withColumn("odd", F.regexp_replace("text", r"[^#*$%&|<>!?A-Z]+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    bare = F.btrim(F.col("text"), F.lit(WHITE))
    split = text.select(
        "doc_id",
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        count("!?").alias("n_shouts"),
        lines.alias("lines"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+")).alias("words"),
    )
    windows = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = split.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals", "n_shouts",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn("ordered", F.when(repeats, placed)).drop("windows")
    same = lambda x, i: F.coalesce(F.get("ordered", i)["hash"] == x["hash"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))))
    return ordered.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long")).drop("ordered")


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(value: Column, good: float, bad: float) -> Column:
    """Good up to one bound, bad from the other, and no vote between them."""
    return F.when(value <= good, 1).when(value >= bad, 0)


def usual_rules() -> dict[str, Column]:
    """Each rule's vote: 1 for good, 0 for bad, null for none."""
    symbols, capitals, shouts = _share("n_symbols", "n_words"), _share("n_capitals", "word_chars"), _share("n_shouts", "n_words")
    odd_chars = F.col("n_symbols") + F.col("n_shouts") + F.col("n_capitals")
    return {
        "symbols": F.when(symbols >= 0.1, 0),
        "capitals": F.when(capitals >= 0.25, 0),
        "shouts": F.when(shouts >= 0.15, 0),
        "repeated_lines": F.when(F.col("n_lines") >= 4, _vote(_share("n_dup_lines", "n_lines"), 0.0, 0.3)),
        "repeated_words": F.when(_share("n_repeat_words", "n_words") >= 0.3, 0),
        "word_length": F.when(~_share("word_chars", "n_words").between(2.5, 12.0), 0),
        # Prose has few odd characters of any kind, by words and by characters.
        "prose": _vote(symbols + shouts + capitals, 0.12, 0.3),
        "clean": _vote(odd_chars / F.greatest(F.col("word_chars"), F.lit(1)), 0.05, 0.1),
    }


@dataclass
class Estimate:
    """share: of good documents.  votes[rule]: how often the rule says good,
    says bad and abstains, first for good documents, then for bad ones."""

    share: float
    votes: dict[str, tuple[tuple[float, float, float], tuple[float, float, float]]]

    def posterior(self) -> Column:
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for rule, (of_good, of_bad) in self.votes.items():
            good, bad, none = (math.log(g / b) for g, b in zip(of_good, of_bad))
            odds += F.when(F.col(rule) == 1, good).when(F.col(rule) == 0, bad).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, rules: list[str], rounds: int = ROUNDS) -> Estimate:
    """Expectation maximisation over a table with a column of votes for each rule."""
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "votes")
    found = Estimate(0.8, {rule: ((0.5, 0.02, 0.48), (0.1, 0.4, 0.5)) for rule in rules})
    outcomes = {"good": lambda v: v == 1, "bad": lambda v: v == 0, "none": lambda v: v.isNull()}
    for _ in range(rounds):
        weighed = patterns.withColumn("of_good", found.posterior() * F.col("n")).withColumn("of_bad", F.col("n") - F.col("of_good"))
        sums = [F.sum(side).alias(side) for side in ("of_good", "of_bad")]
        sums += [
            F.sum(F.when(test(F.col(rule)), F.col(side))).alias(f"{rule} {side} {outcome}")
            for rule in rules for side in ("of_good", "of_bad") for outcome, test in outcomes.items()
        ]
        s = {k: v or 0.0 for k, v in weighed.agg(*sums).first().asDict().items()}
        # One made-up vote of each kind keeps rare votes away from certainty.
        rates = lambda rule, side: tuple((s[f"{rule} {side} {outcome}"] + 1) / (s[side] + 3) for outcome in outcomes)
        found = Estimate(
            min(0.99, max(0.01, (s["of_good"] + 1) / (s["of_good"] + s["of_bad"] + 2))),
            {rule: _sensible(rates(rule, "of_good"), rates(rule, "of_bad")) for rule in rules},
        )
    return found


def _sensible(of_good: tuple, of_bad: tuple) -> tuple:
    """A rule that is wrong more often than right says nothing."""
    if of_good[0] < of_bad[0] and of_good[1] > of_bad[1]:
        return of_good, of_good
    return of_good, of_bad


def judge(docs: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """The measures of docs (doc_id, text), each rule's vote, and ``p_good``."""
    rules = rules or usual_rules()
    voted = stored(measures(docs).withColumns({rule: vote.cast("int") for rule, vote in rules.items()}), "measures")
    return voted.withColumn("p_good", estimate(voted, list(rules)).posterior())
