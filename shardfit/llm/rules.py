"""Quality rules learned as a decision list.

``learn`` finds an ordered list of rules such as ``symbols_per_word > 0.41 and
n_words > 12``, each of which rejects a document, by sequential covering: a
rule grows by the threshold that gains most information about the rejected
class on two thirds of the examples, then loses last conditions as long as
that does not hurt its value on the other third; the examples it covers go,
and the next rule is grown.  A rule stays only if at least ``precision`` of
the held-back examples that it covers are bad.  ``rejected_by`` turns the list
into one ordered Spark conditional.

Learning takes at most ``max_examples`` labelled rows (those with the smallest
hash of their id) to the driver; applying the rules is a plain column
expression over any number of rows.  Null or empty texts have zero counts.
With no example, or none that is bad, the list is empty and rejects nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfit.llm.tables import saved


def ratios() -> dict[str, Column]:
    """Readable statistics that rules may test, from a text's counts."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "distinct_word_share": per("n_distinct", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "capital_share": per("n_upper", "n_letters"),
        "digit_share": per("n_digits", "n_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "stops_per_word": per("n_stops", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "echo_share": per("n_echo_words", "n_words"),
    }


def fails_base_limits() -> Column:
    """Under 20 words, or more than 30 % of them in repeated eight-word windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.name] > self.threshold if self.above else values[self.name] <= self.threshold

    def column(self) -> Column:
        value = ratios()[self.name]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>' if self.above else '<='} {self.threshold:g}"


Rule = list[Condition]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray, now: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the largest information gain among the rows ``now``."""
    p0, n0 = bad[now].sum(), (~bad[now]).sum()
    before, best = np.log2(p0 / (p0 + n0)), (1e-9, None)
    for name, column in values.items():
        x, y = column[now], bad[now]
        cuts = np.unique([float(f"{v:.3g}") for v in np.quantile(x, np.linspace(0.01, 0.99, 99))])
        order = np.argsort(x)
        rows, bads = np.searchsorted(x[order], cuts, side="right"), np.concatenate(([0], np.cumsum(y[order])))
        for above in (True, False):
            covered = len(x) - rows if above else rows
            p = p0 - bads[rows] if above else bads[rows]
            gain = p * (np.log2(np.maximum(p, 1e-12) / np.maximum(covered, 1)) - before)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                # halfway to the next larger value, to leave room on both sides
                below, beyond = x[x <= cuts[k]], x[x > cuts[k]]
                middle = (below.max() + beyond.min()) / 2 if len(below) and len(beyond) else cuts[k]
                best = (float(gain[k]), Condition(name, above, float(f"{middle:.4g}")))
    return best


def learn(
    examples: DataFrame,
    label: str = "label",
    key: str = "doc_id",
    max_examples: int = 50_000,
    max_rules: int = 12,
    max_conditions: int = 4,
    precision: float = 0.9,
) -> list[Rule]:
    """Learn an ordered list of rejecting rules; label 0 marks bad documents."""
    names = list(ratios())
    examples = saved(
        examples.select(F.xxhash64(key).alias("_order"), F.col(label).cast("int").alias("_label"), *[c.alias(n) for n, c in ratios().items()]),
        "rule-examples",
    )
    # hashes spread evenly, so those below this value belong to little more than max_examples rows;
    # without it every task would send that many rows to the driver
    share = (max_examples + 8 * max_examples**0.5) / max(1, examples.count())
    if share < 1:
        examples = examples.where(F.col("_order") < int(share * 2**64) - 2**63)
    rows = examples.orderBy("_order", *names).limit(max_examples).toPandas()
    values = {n: rows[n].to_numpy(float) for n in names}
    bad, held = rows["_label"].to_numpy() == 0, np.arange(len(rows)) % 3 == 2
    left, out = np.ones(len(rows), bool), []
    while len(out) < max_rules:
        rule: Rule = []
        now = left & ~held
        while len(rule) < max_conditions and bad[now].any() and not bad[now].all():
            _, condition = _best_condition(values, bad, now)
            if condition is None:
                break
            rule.append(condition)
            now &= condition.holds(values)

        def worth(r: Rule) -> float:
            seen = _covers(r, values, len(rows)) & left & held
            return (bad[seen].sum() - (~bad[seen]).sum()) / max(1, seen.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = _covers(rule, values, len(rows)) & left
        tested = covered & held
        if not rule or tested.sum() < 3 or bad[tested].mean() < precision:
            break
        out.append(rule)
        left &= ~covered
    return out


def rejected_by(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that rejects the row, else null."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        out = F.when(test, F.lit(k)).otherwise(out)
    return out
