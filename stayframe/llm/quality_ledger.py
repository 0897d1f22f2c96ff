"""Quality rules as a ledger of bitmasks.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
for each failed rule. A policy is a mask of the rules that reject, so policies can be
versioned, compared and changed without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.expressions import BLANKS, blank_separated_words, count_of, let, without

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rule name to the condition under which a document fails it. Bit k belongs to the k-th rule.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "stuttering": "10 * n_stutters > 2 * n_words",
    "shouting": "10 * n_capitals > 3 * word_chars",
    "unbroken_text": "word_chars > 40 * n_words",
}
#: Versions of the policy: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << k for k, rule in enumerate(RULES) if rule in rules)


def _repeated_words(hashes: Column) -> Column:
    """Number of words in windows that occur at least twice, overlaps counted once."""
    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))

        def places(entries: Column) -> Column:
            same = lambda i, j: F.get(entries, i)["key"] == F.get(entries, j)["key"]
            repeated = F.filter(entries, lambda entry, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
            return F.array_sort(F.transform(repeated, lambda entry: entry["at"]))

        # Each window adds the words up to the next one.
        return let(let(placed, places), lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda total, x: total + x))

    distinct = lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))
    return F.when(F.size(hashes) <= WINDOW, 0).otherwise(let(windows, distinct)).cast("long")


def _measures(text: Column) -> Column:
    packed = without(text, BLANKS)
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, BLANKS) != "")
    hashes = F.transform(blank_separated_words(text), lambda word: F.xxhash64(word))
    return F.struct(
        let(hashes, lambda h: F.struct(F.size(h).cast("long").alias("n_words"), _repeated_words(h).alias("n_repeat_words"), F.size(F.filter(h, lambda x, i: F.coalesce(F.get(h, i - 1) == x, F.lit(False)))).cast("long").alias("n_stutters"))).alias("words"),
        let(packed, lambda p: F.struct(F.length(p).cast("long").alias("word_chars"), (F.length(p) - F.length(without(p, SYMBOLS))).cast("long").alias("n_symbols"), F.length(F.regexp_replace(p, "[^A-ZÀ-ÖØ-Þ]+", "")).cast("long").alias("n_capitals"))).alias("chars"),
        let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
    )


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id_column, measurements, failed), one per row of docs.

    Bit k of failed is set if the document fails the k-th rule. Null and empty texts have
    no words and fail few_words only. Other columns of docs are ignored.
    """
    measured = docs.select(F.col(id_column), _measures(F.coalesce(F.col(text_column), F.lit(""))).alias("m")).select(id_column, "m.words.*", "m.chars.*", "m.lines.*")
    bits = [F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)) for k, condition in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """Rows (rule, n_failed, n_only): documents that fail each rule of a policy, and those that only this rule rejects.

    n_only is what the policy would keep in addition without the rule.
    """
    rejecting = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    combinations = entries.groupBy(rejecting.alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).alias("bit")) for rule in POLICIES[policy]))).alias("r")
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0))
    bits, bit = F.col("bits"), F.col("r.bit")
    return combinations.select("bits", "count", rules).groupBy("r.rule").agg(total(bits.bitwiseAND(bit) != 0).alias("n_failed"), total(bits == bit).alias("n_only"))
