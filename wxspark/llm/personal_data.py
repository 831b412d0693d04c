"""Personal data in texts: fixed formats, and identifiers found by bootstrapped context patterns.

E-mail addresses, IP addresses, card numbers and phone numbers have formats of
their own. Other identifiers (keys, passwords, account numbers) are found
from how known ones are written: seed values induce lexical patterns, namely
the word that introduces a value ("token =") and the make-up of the value
itself. Patterns are scored by the values that they meet, values by the
patterns that meet them, in turn; occurrences of patterns that end with a high
score are identifiers too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxspark.llm.spans import match_spans
from wxspark.llm.tables import checkpoint

#: Kinds with a fixed format: name, test that a text may hold one, pattern, test of a match ``x.hit``.
#: Possessive quantifiers and the checks before a match keep long runs linear; they change no match.
FORMATS = [
    (
        "email",
        "contains({t}, '@')",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    (
        "ip",
        "{t} rlike r'[0-9]\\.[0-9]'",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"not exists(split(x.hit, r'\.'), p -> cast(p as double) > 255)",
    ),
    (
        "card",
        "{t} rlike r'[0-9][ -]?[0-9][ -]?[0-9]'",
        r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
        """length(translate(x.hit, ' -', '')) between 16 and 19 and aggregate(
            transform(sequence(1, 19), i -> coalesce(try_cast(substring(translate(x.hit, ' -', ''), -i, if(i > length(translate(x.hit, ' -', '')), 0, 1)) as int), 0)
                * if(i % 2 = 0, 2, 1)),
            0, (a, d) -> a + d - if(d > 9, 9, 0)) % 10 = 0""",
    ),
    (
        "phone",
        "contains({t}, '+')",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(regexp_replace(x.hit, '[^0-9]', '')) between 8 and 15",
    ),
]

#: Seeds: values after words that introduce nothing but secrets, also as the end of a longer name, and values that
#: nobody writes by hand: well-known access keys and long digests. Other words, like "token", are learnt from these.
SEED_CUE = r"(?i:[a-z0-9_]*(?:password|passwd|pwd|passphrase|secret|(?:api|access|secret|private|auth)[_-]?key)[0-9]*)"
SEED_FORM = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,})$"

#: What stands between an introducing word and its value, quotes included.
SIGN = r"[\x22\x27]? ?[=:] ?[\x22\x27]?"
#: The same before a value that may be a plain word: after a colon it is quoted, as "Password: required" is no secret.
PLAIN_SIGN = r"(?:[\x22\x27]? ?= ?[\x22\x27]?|[\x22\x27]? ?: ?(?:[\x22\x27]|(?=[^\s\x22\x27]*[0-9])))"

#: Any value of four characters or more after a word for secrets, up to white space or a quote and without closing
#: punctuation; a value with a digit after another word; or a run of letters and digits by itself.
CANDIDATE = (
    rf"(?<![A-Za-z0-9_])(?:{SEED_CUE}{PLAIN_SIGN}[^\s\x22\x27]{{3,}}[^\s\x22\x27.,;:)\]}}]"
    rf"|[A-Za-z_]{{2,32}}+{SIGN}(?=[A-Za-z0-9_+/.-]*[0-9])[A-Za-z0-9_+/.-]{{6,}}+"
    r"|(?=[A-Za-z]*+[0-9]++[A-Za-z]++[0-9])[A-Za-z0-9]{16,}+)"
)
CUE = rf"^([A-Za-z0-9_-]+){SIGN}"

ROUNDS = 3
TRUSTED = 0.8
UNKNOWN = 0.25

SPAN = "struct<kind:string,s:int,e:int>"


def _format_spans(text: str) -> str:
    parts = [
        f"""if({gate.format(t=text)}, transform(filter({match_spans(text, f"r'{pattern}'")}, x -> {test}),
            x -> named_struct('kind', '{kind}', 's', x.s, 'e', x.e)), cast(array() as array<{SPAN}>))"""
        for kind, gate, pattern, test in FORMATS
    ]
    return f"concat({', '.join(parts)})"


def _occurrences(texts: DataFrame) -> DataFrame:
    """One row for each candidate value: ``key`` columns, place, value hash, its patterns and whether it is a seed."""
    found = texts.where("_p_text rlike r'[0-9=:]'").select("_p_id", "_p_hash", F.explode(F.expr(match_spans("_p_text", f"r'{CANDIDATE}'"))).alias("x"))
    value = found.select(
        "_p_id",
        "_p_hash",
        F.expr("x.e").alias("e"),
        F.lower(F.regexp_extract("x.hit", CUE, 1)).alias("cue"),
        F.regexp_replace("x.hit", CUE, "").alias("value"),
    )
    make_up = F.expr("""
        case when value rlike '^[0-9a-f]{12,}$' then 'hex'
             else concat(if(value rlike '[a-z]', 'a', ''), if(value rlike '[A-Z]', 'A', ''), if(value rlike '[^A-Za-z0-9]', '.', ''), length(value)) end
    """)
    return value.select(
        "_p_id",
        "_p_hash",
        (F.col("e") - F.length("value")).alias("s"),
        "e",
        F.xxhash64("value").alias("value"),
        F.array_compact(
            F.array(F.when(F.col("cue") != "", F.concat(F.lit("cue "), "cue")), F.when((F.length("value") >= 12) & F.col("value").rlike("[0-9]"), F.concat(F.lit("form "), make_up)))
        ).alias("patterns"),
        (F.col("cue").rlike(f"^{SEED_CUE}$") | F.col("value").rlike(SEED_FORM)).alias("seed"),
    )


def score_patterns(occurrences: DataFrame) -> DataFrame:
    """Patterns with their ``score`` (0 to 1) from the graph of values and patterns.

    A seed value scores 1, any other as its best pattern. A pattern scores the
    share of known values among those that it meets: an unknown value counts
    ``UNKNOWN`` against it, and one more is added, so that a pattern needs
    several known values before it is trusted.
    """
    known = F.sum("score") / (F.sum(F.greatest("score", F.lit(UNKNOWN))) + 1)
    edges = checkpoint(
        occurrences.select("value", "seed", F.explode("patterns").alias("pattern")).groupBy("value", "pattern").agg(F.max("seed").alias("seed")),
        "pattern-graph",
    )
    values = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS - 1):
        patterns = values.groupBy("pattern").agg(known.alias("p"))
        best = edges.join(patterns, "pattern").groupBy("value").agg(F.when(F.max("seed"), 1.0).otherwise(F.max("p")).alias("score"))
        values = edges.join(best, "value")
    return values.groupBy("pattern").agg(known.alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: what was found, as ``array<struct<kind,s,e>>`` in code points, ends exclusive.

    Spans stand by kind, fixed formats first in the order of ``FORMATS``, then
    ``secret`` for known secrets and what the context patterns found, unless a
    fixed format covers it; within a kind by start.
    A null text holds nothing; repeated rows stay repeated; a column ``spans``
    of ``docs`` is replaced.
    """
    kept = [c for c in docs.columns if c != "spans"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("_p_id"), F.xxhash64(text).alias("_p_hash"), text.alias("_p_text"))
    occurrences = checkpoint(_occurrences(keyed), "pattern-occurrences")
    trusted = score_patterns(occurrences).where(F.col("score") >= TRUSTED).select("pattern")
    place = ["_p_id", "_p_hash", "s", "e"]
    learned = (
        occurrences.select(*place, F.explode("patterns").alias("pattern"))
        .join(trusted, "pattern")
        .select(*place)
        .union(occurrences.where("seed").select(*place))
        .groupBy("_p_id", "_p_hash")
        .agg(F.sort_array(F.collect_set(F.struct(F.lit("secret").alias("kind"), "s", "e"))).alias("_p_new"))
        .select(F.col("_p_id").alias("_n_id"), F.col("_p_hash").alias("_n_hash"), "_p_new")
    )
    fixed = docs.select(*kept, F.xxhash64(text).alias("_p_hash"), F.expr(_format_spans(f"coalesce({text_col}, '')")).alias("_p_fixed"))
    both = fixed.join(learned, fixed[id_col].eqNullSafe(F.col("_n_id")) & (F.col("_p_hash") == F.col("_n_hash")), "left")
    spans = "concat(_p_fixed, filter(coalesce(_p_new, array()), x -> not exists(_p_fixed, y -> y.s <= x.s and x.e <= y.e)))"
    return both.select(*[fixed[c] for c in kept], F.expr(spans).alias("spans"))


def redact(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``found`` (texts with ``spans``) with every span replaced by its kind in square brackets, without ``spans``.

    Where spans overlap, the one that starts first stands for both.
    """
    sql = f"""
        if(size(spans) = 0, {text_col}, aggregate(
            array_sort(transform(spans, x -> named_struct('s', x.s, 'e', x.e, 'kind', x.kind))),
            named_struct('at', 0, 'parts', cast(array() as array<string>)),
            (acc, x) -> if(x.s < acc.at, named_struct('at', greatest(acc.at, x.e), 'parts', acc.parts), named_struct(
                'at', x.e,
                'parts', concat(acc.parts, array(substring({text_col}, acc.at + 1, x.s - acc.at), concat('[', upper(x.kind), ']'))))),
            acc -> concat(array_join(acc.parts, ''), substring({text_col}, acc.at + 1))))
    """
    return found.withColumn(text_col, F.expr(sql)).drop("spans")
