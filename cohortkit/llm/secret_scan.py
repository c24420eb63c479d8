"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams that every match must
contain.  An inverted index lists the documents holding each of these trigrams; its
postings are intersected per document, and only documents that satisfy a rule's query are
searched with its expression.  Rules without mandatory trigrams search every document.
"""

from __future__ import annotations

import re._parser as regex_tree
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import free_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, the group that holds the secret itself and the
    characters that group must have for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPAN = "array<struct<start:int,kind:int,end:int>>"
MOST_STRINGS = 64


def _strings(nodes) -> tuple[set[str] | None, list[set[str]]]:
    """Of a parsed expression: all strings it can match if they are few, else None; and
    sets of strings of which every match contains at least one each."""
    now, needed, exact = {""}, [], True
    for op, value in nodes:
        name, options, inside = str(op), None, []
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
            options = {chr(c).lower() for _, c in value}
        elif name == "SUBPATTERN":
            options, inside = _strings(value[-1])
        elif name == "BRANCH":
            branches = [_strings(branch)[0] for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif name == "MAX_REPEAT":
            low, high, body = value
            options, inside = _strings(body)
            if high == 1 and options is not None:
                options = options | {""} if low == 0 else options
            else:
                options, inside = None, inside + [options] * (options is not None) if low else []
        if options is not None and len(now) * len(options) <= MOST_STRINGS:
            now = {a + b for a, b in product(now, options)}
        else:
            needed += [now, *inside]
            now, exact = {""}, False
    return (now, []) if exact else (None, [*needed, now])


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams that a text must hold, in lower case, to match ``pattern``: all parts of
    the list, in a part any alternative, in an alternative every trigram.  Empty when the
    expression has no mandatory trigrams."""
    exact, needed = _strings(regex_tree.parse(pattern))
    query = []
    for strings in needed if exact is None else [exact]:
        shortest = sorted(s for s in strings if not any(t != s and t in s for t in strings))
        if all(len(s) >= 3 for s in shortest):
            query.append([sorted({s[k : k + 3] for k in range(len(s) - 2)}) for s in shortest])
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index restricted to ``trigrams``: a row ``trigram, doc_id`` for each
    document whose lower-cased text holds the trigram."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    held = F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams))
    return lowered.select("doc_id", F.explode(F.array_compact(held)).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Intersect the postings: ``doc_id`` and ``kinds``, the rules whose query it meets."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    def meets(query):
        parts = [[F.forall(F.array(*map(F.lit, every)), lambda t: F.array_contains("held", t)) for every in any_of]
                 for any_of in query]
        return F.forall(F.array(*(F.exists(F.array(*part), lambda x: x) for part in parts)), lambda x: x)
    kinds = F.array_compact(F.array(*(F.when(meets(q), F.lit(kind)) for kind, q in queries.items())))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """The matches, the group holding the secret in each, and the texts between them."""
    pattern = F.lit(rule.pattern)
    return (F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
            F.split(text, rule.pattern, -1))


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """The counting matches of a rule, leftmost first and without overlaps."""
    found, secret, between = _matches(text, rule)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    def step(state, row):
        begin = state["at"] + F.length(row["between"])
        end = begin + F.length(row["found"])
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(SPAN)
        return F.struct(end.alias("at"), F.when(F.length(row["secret"]) >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    rows = F.arrays_zip(found.alias("found"), secret.alias("secret"), F.slice(between, 1, F.size(found)).alias("between"))
    return F.aggregate(rows, start, step, lambda state: state["spans"])


def _with_kinds(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, str, dict[str, Column]]:
    """``docs`` with a column of kinds, its name, and for each rule the condition to search a row."""
    own_id, own_kinds = free_name(docs, "_id"), free_name(docs, "_kinds")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    search = {r.kind: F.lit(True) for r in rules}
    if not queries:
        return docs.withColumn(own_kinds, F.array().cast("array<string>")), own_kinds, search
    trigrams = sorted({t for q in queries.values() for part in q for every in part for t in every})
    found = candidates(trigram_postings(docs, trigrams), queries).select(F.col("doc_id").alias(own_id), F.col("kinds").alias(own_kinds))
    search |= {kind: F.coalesce(F.array_contains(own_kinds, kind), F.lit(False)) for kind in queries}
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(own_id)), "left").drop(own_id), own_kinds, search


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end) by start, then kind.

    Positions count code points, the end is exclusive, ``kind`` is the rule's place in
    ``rules``.  Every row stays, repeated ones too; a NULL or empty text has no secrets.
    A column named ``secrets`` is replaced.
    """
    held, kinds, search = _with_kinds(docs, rules)
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPAN)
    spans = [F.when(search[r.kind] & F.regexp_like(text, F.lit(r.pattern)), _spans(text, r, k)).otherwise(none)
             for k, r in enumerate(rules)]
    return held.withColumn("secrets", F.array_sort(F.flatten(F.array(*spans)))).drop(kinds)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``, rule after rule.

    Names in front of a secret (``password=``) stay, as do all rows, texts without
    secrets, NULL texts and the other columns.
    """
    held, kinds, search = _with_kinds(docs, rules)
    for rule in rules:
        found, secret, between = _matches(F.col("text"), rule)
        hidden = F.zip_with(found, secret, lambda m, s: F.when(
            F.length(s) >= rule.least, F.concat(F.left(m, F.length(m) - F.length(s)), F.lit(mark))).otherwise(m))
        clean = F.array_join(F.zip_with(between, hidden, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")
        held = held.withColumn("text", F.when(search[rule.kind] & F.regexp_like("text", F.lit(rule.pattern)), clean)
                               .otherwise(F.col("text")))
    return held.drop(kinds)
