"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule, so that a policy (a named set of rules)
is applied, changed or compared later by bitwise arithmetic alone, without
reading the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def rules() -> list[tuple[str, Column]]:
    """Rule names with their failure conditions; a rule's place is its bit and never changes."""
    n = F.col("n_words")
    return [
        ("too_few_words", n < 20),
        ("repeated_passages", 100 * F.col("n_repeat_words") > 30 * n),
        ("symbol_heavy", 100 * F.col("n_symbols") > 5 * F.col("word_chars")),
        ("repeated_lines", 100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        ("shouting", 2 * F.col("n_exclaims") > n),
        ("stuttering", 5 * F.col("n_stutters") > n),
        ("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n)),
    ]


#: Named policies: the rules that a document must pass.
POLICIES = {
    "base-1": ["too_few_words", "repeated_passages"],
    "web-1": [
        "too_few_words",
        "repeated_passages",
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "stuttering",
        "word_length",
    ],
}


def policy_mask(policy: str) -> int:
    """The failure bits that the named policy forbids."""
    return sum(1 << i for i, (name, _) in enumerate(rules()) if name in POLICIES[policy])


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` with the measurements of every text."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaims", "n_stutters"]
    kept = [c for c in docs.columns if c != text_col and c not in names and not c.startswith("_q_")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        *kept,
        text.alias("_q_text"),
        F.array_remove(F.split(text, SPACE), "").alias("_q_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_q_lines"),
    )
    hashed = split.select(
        *kept,
        F.size("_q_words").cast("long").alias("n_words"),
        F.length(F.array_join("_q_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_q_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_q_text", F.lit("!+")).cast("long").alias("n_exclaims"),
        F.size("_q_lines").cast("long").alias("n_lines"),
        (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_q_words", lambda w: F.xxhash64(w)).alias("_q_hashes"),
    )
    windows = hashed.withColumn(
        "_q_windows",
        F.expr(
            f"if(n_words < {WINDOW}, cast(array() as array<bigint>), "
            f"transform(sequence(1, cast(n_words as int) - {WINDOW - 1}), i -> xxhash64(slice(_q_hashes, i, {WINDOW}))))"
        ),
    )
    # Few texts repeat a window; only theirs are sorted.
    tagged = windows.withColumn(
        "_q_tagged",
        F.expr(
            "if(size(array_distinct(_q_windows)) = size(_q_windows), cast(array() as array<struct<h:bigint,i:int>>), "
            "sort_array(transform(_q_windows, (h, i) -> named_struct('h', h, 'i', i))))"
        ),
    ).withColumn(
        "_q_starts",
        F.expr(
            "sort_array(transform(filter(_q_tagged, (x, j) -> "
            "coalesce(get(_q_tagged, j - 1).h = x.h, false) or coalesce(get(_q_tagged, j + 1).h = x.h, false)), x -> x.i))"
        ),
    )
    return tagged.select(
        *kept,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.expr(
            f"aggregate(transform(_q_starts, (s, j) -> cast(least({WINDOW}, coalesce(get(_q_starts, j + 1) - s, {WINDOW})) as bigint)), "
            "0L, (a, x) -> a + x)"
        ).alias("n_repeat_words"),
        "n_lines",
        "n_exclaims",
        F.expr("size(filter(_q_hashes, (h, j) -> j > 0 and h = get(_q_hashes, j - 1)))").cast("long").alias("n_stutters"),
    )


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the measurements and ``failures``, one bit per failed rule.

    A null text counts as an empty one, which fails ``too_few_words``.
    Repeated rows stay repeated. Columns of ``docs`` named like a measurement
    are replaced by it.
    """
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, failed) in enumerate(rules())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return measured(docs.drop("failures"), text_col).withColumn("failures", total)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(kept_ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``n_only`` is how many more documents the policy would keep without the
    rule. One row per rule of the policy, also over an empty ledger.
    """
    mask = policy_mask(policy)
    failed = F.col("failures").bitwiseAND(F.lit(mask).cast("long"))
    asked = [(i, name) for i, (name, _) in enumerate(rules()) if mask >> i & 1]
    sums = kept_ledger.agg(
        *[F.count_if(failed.bitwiseAND(F.lit(1 << i).cast("long")) != 0).alias(f"failed_{i}") for i, _ in asked],
        *[F.count_if(failed == (1 << i)).alias(f"only_{i}") for i, _ in asked],
    )
    rows = [
        F.struct(F.lit(name).alias("rule"), F.col(f"failed_{i}").alias("n_failed"), F.col(f"only_{i}").alias("n_only"))
        for i, name in asked
    ]
    return sums.select(F.inline(F.array(*rows)))
