"""Quality rules whose outcomes are kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements
and one bit per failed rule; a policy is a named set of rules, so that trying
another policy or asking what a rule contributes is bit arithmetic on the
ledger, without reading the texts again. Everything runs as built-in Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import computed_once

#: Rule name and the condition on the measurements under which a document fails
#: it. The position in the list is the rule's bit; new rules go to the end.
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "5 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    ("capitals", "100 * n_capitals > 40 * word_chars"),
]

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": [name for name, _ in RULES],
}

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


def policy_mask(policy: str) -> int:
    bits = {name: 1 << place for place, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``record`` (all columns of ``docs``) with the measurements of each text.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur at least twice in the text,
    ``n_dup_lines`` the lines with a word that equal an earlier line. A null
    text has no words and no lines with a word.
    """
    body = F.coalesce(F.col(f"record.{text}"), F.lit(""))
    split = (
        docs.select(F.struct("*").alias("record"))
        .withColumn("body", body)
        .select(
            "record",
            F.array_remove(F.split("body", r"\s+"), "").alias("words"),
            F.filter(F.split("body", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
            F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    )
    counted = split.select(
        "record", "words", "n_symbols", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # Sorting by hash puts equal windows side by side; their places say where they stand.
    windows = counted.withColumn("windows", F.expr("""
        sort_array(if(n_words >= 3,
            transform(sequence(0L, n_words - 3), i -> named_struct('hash', xxhash64(
                words[cast(i as int)], words[cast(i as int) + 1], words[cast(i as int) + 2]), 'place', i)),
            cast(array() as array<struct<hash: bigint, place: bigint>>)))""")).drop("words")
    repeated = windows.withColumn("places", F.expr("""
        sort_array(transform(
            filter(windows, (w, k) ->
                (k > 0 and windows[k - 1].hash = w.hash) or
                (k < size(windows) - 1 and windows[k + 1].hash = w.hash)),
            w -> w.place))"""))
    covered = F.expr("""
        aggregate(places, named_struct('n', 0L, 'last', -3L),
                  (a, p) -> named_struct('n', a.n + least(3L, p - a.last), 'last', p), a -> a.n)""")
    return computed_once(repeated, n_repeat_words=covered).select("record", *MEASUREMENTS)


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``record``, the measurements, and ``failures`` with one bit per failed rule.

    Any columns of ``docs``, whatever their names, stay inside ``record``;
    repeated rows give repeated ledger rows.
    """
    bits = [F.when(F.expr(condition), 1 << place).otherwise(0) for place, (_, condition) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, text).withColumn("failures", failures.cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: whether no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents failing it, and failing nothing else of the policy.

    The second count is what the policy would keep without the rule.
    """
    mask = policy_mask(policy)
    rules = [(name, 1 << place) for place, (name, _) in enumerate(RULES) if mask >> place & 1]
    within = F.col("failures").bitwiseAND(F.lit(mask))
    totals = ledger.agg(*[
        F.struct(F.lit(name).alias("rule"),
                 F.count_if(within.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
                 F.count_if(within == bit).alias("n_only_this")).alias(name)
        for name, bit in rules])
    return totals.select(F.inline(F.array(*[name for name, _ in rules])))


def accepted(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    return apply_policy(rule_ledger(docs), policy).where("kept").select("record.*")
