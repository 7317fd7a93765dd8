"""Quality rules as a ledger: every rule is evaluated once, its verdict kept as one bit.

``rule_ledger`` stores for each text the measurements and a bitmask of the
rules it fails.  A policy is a named, versioned set of rules; applying one, or
asking what a rule contributes to it, only looks at the stored bits and never
at the texts again.

Null and blank texts have no words and fail ``few_words``.  Rows are judged one
by one, so repeated rows and null ids need no care, and an empty table gives an
empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from papergraph.llm.exprs import let, split_words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; true means that the text fails."""

    name: str
    fails: str


#: The position of a rule is its bit.  Append new rules; never reorder them.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_passages", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 40 * n_words"),
    Rule("duplicate_lines", "n_lines >= 4 AND 100 * n_dup_lines > 40 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text is kept if it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [r.name for r in RULES]
        return sum(1 << names.index(r) for r in self.rules)


BASE_POLICY = Policy("base", 1, ("few_words", "repeated_passages"))
WEB_POLICY = Policy("web", 1, tuple(r.name for r in RULES))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first one included.

    The window hashes are sorted with their positions, so equal ones adjoin;
    the cost stays near-linear in the number of words.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1), p + 3) - p))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda x, k: F.coalesce(x["h"] == F.get(ordered, k + 1)["h"], F.lit(False)) | (
            (k > 0) & F.coalesce(x["h"] == F.get(ordered, F.greatest(k - 1, F.lit(0)))["h"], F.lit(False))))
        return let(F.sort_array(F.transform(twins, lambda x: x["i"])), covered)

    def counted(found: Column) -> Column:
        hashes = F.transform(found, lambda x: x["h"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(found), 0).otherwise(
            let(F.sort_array(found), repeated))

    return let(windows, counted)


def measurements(text: Column) -> Column:
    """All measurements of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        _repeat_words(words).cast("long").alias("n_repeat_words"),
                        F.size(F.array_distinct(words)).cast("long").alias("n_distinct"))

    def all_of(w: Column, line: Column) -> Column:
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            F.size(line).cast("long").alias("n_lines"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(text, r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
            w["n_distinct"].alias("n_distinct"))

    return let(let(split_words(text), of_words), lambda w: let(lines, lambda line: all_of(w, line)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters", "n_distinct")


def _failures() -> Column:
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per text: its id, the ``extra`` columns, all measurements and ``failures``.

    Bit ``i`` of ``failures`` is set if the text fails ``RULES[i]``.
    """
    measured = docs.select(F.col(id_column), *extra, measurements(F.col(text_column)).alias("m"))
    return measured.select(id_column, *extra, "m.*").withColumn("failures", _failures())


def passes(policy: Policy, failures: Column | None = None) -> Column:
    """True where the stored failure bits hold none of the policy's rules."""
    failures = F.col("failures") if failures is None else failures
    return failures.bitwiseAND(F.lit(policy.mask)) == 0


def keep_good(docs: DataFrame, policy: Policy = WEB_POLICY, text_column: str = "text") -> DataFrame:
    """The rows whose text passes the policy, with their columns unchanged."""
    judged = F.struct(measurements(F.col(text_column)).alias("m"))
    names = docs.columns
    flat = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), judged.alias("j"))
    ledger = flat.select("row", "j.m.*").withColumn("failures", _failures())
    return ledger.where(passes(policy)).select("row.*")


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: texts it fails, and texts that only it fails.

    ``only`` is what would come back if the rule were dropped.  The bits are
    summed where the rows lie, so one row per rule is all that is left.
    """
    mine = F.col("failures").bitwiseAND(F.lit(policy.mask))
    names = [r.name for r in RULES]
    counts = ledger.agg(*[
        F.struct(F.lit(name).alias("rule"),
                 F.coalesce(F.sum(F.shiftright(mine, names.index(name)).bitwiseAND(F.lit(1))), F.lit(0)).alias("fails"),
                 F.coalesce(F.sum((mine == (1 << names.index(name))).cast("long")), F.lit(0)).alias("only")
                 ).alias(name) for name in policy.rules])
    return counts.select(F.explode(F.array(*policy.rules)).alias("r")).select("r.*")
