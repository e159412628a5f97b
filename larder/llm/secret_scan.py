"""Secret scans over a trigram inverted index.

Each rule's pattern is turned into a Boolean trigram query: a choice between sets of trigrams,
one of which any matching text must hold in full. Postings (trigram, text) are gathered for the
trigrams that the rules ask for, the postings of a set are intersected, and only the texts left
are searched with the pattern itself. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARSER = re._parser
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def _strings(parsed) -> set[str]:
    """The texts that a parsed pattern can match, in lower case, with GAP for any unknown part."""
    sequences = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "SUBPATTERN":
            options = _strings(value[-1])
        elif name == "BRANCH":
            options = set().union(*map(_strings, value[1]))
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            options = {""} | _strings(value[2])
        elif name == "MAX_REPEAT" and value[0]:
            options = {s + GAP for s in _strings(value[2])}
        else:
            options = {GAP}
        sequences = {a + b for a, b in product(sequences, options)}
        if len(sequences) > 256:
            sequences = {GAP}
    return sequences


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams in lower case; a matching text holds all of at least one set.

    Empty if the pattern has a way to match without any certain trigram."""
    sets = {
        frozenset(part[i : i + 3] for part in text.split(GAP) for i in range(len(part) - 2))
        for text in _strings(PARSER.parse(pattern))
    }
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, kinds): for each text that passes a rule's trigram query, the kinds of these rules.

    `texts` has the columns id and text. Only the trigrams in the rules' queries are posted."""
    clauses = [(n, rule.kind, sorted(s)) for rule in rules for n, s in enumerate(trigram_query(rule.pattern))]
    wanted = sorted({t for _, _, s in clauses for t in s})
    lower = texts.select("id", F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in wanted]), lambda t: t.isNotNull())
    postings = lower.select("id", F.explode(held).alias("trigram"))
    asked = {t: [f"{kind} {n}" for n, kind, s in clauses if t in s] for t in wanted}
    clause = F.create_map(*[c for t, names in asked.items() for c in (F.lit(t), F.array(*map(F.lit, names)))])
    sizes = F.create_map(*[c for n, kind, s in clauses for c in (F.lit(f"{kind} {n}"), F.lit(len(s)))])
    met = (
        postings.distinct()
        .select("id", F.explode(clause[F.col("trigram")]).alias("clause"))
        .groupBy("id", "clause").agg(F.count("*").alias("n"))
        .filter(F.col("n") == sizes[F.col("clause")])
    )
    return met.groupBy("id").agg(F.collect_set(F.split_part("clause", F.lit(" "), F.lit(1))).alias("kinds"))


def _good(rule: Rule, match: Column) -> Column:
    part = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return F.char_length(part) >= rule.least


def _spans(rule: Rule, text: Column, block: int = 256) -> Column:
    """The rule's matches in a text as an array of (start, kind order, kind, end).

    A match starts where the texts between matches and the matches before it end. These sums are
    taken per block of matches and then over blocks, so texts with very many matches stay cheap."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)
    parts = F.zip_with(between, matches, lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("length"), _good(rule, m).alias("good")))
    parts = F.slice(parts, F.lit(1), F.size(matches))
    span = "struct<start:int,length:int,good:boolean>"

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        return F.struct((start + part["length"]).alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), part["length"].alias("length"), part["good"].alias("good")))).alias("spans"))

    empty = F.array().cast(f"array<{span}>")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / block).cast("int")),
        lambda b: F.aggregate(F.slice(parts, b * block + 1, F.lit(block)), F.struct(F.lit(0).alias("at"), empty.alias("spans")), place),
    )
    joined = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("spans")),
        lambda state, b: F.struct(
            (state["at"] + b["at"]).alias("at"),
            F.concat(state["spans"], F.array(F.transform(b["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), s["length"].alias("length"), s["good"].alias("good"))))).alias("spans"),
        ),
        lambda state: F.flatten(state["spans"]),
    )
    return F.when(F.size(matches) > 0, F.filter(joined, lambda s: s["good"])).otherwise(empty)


def _listed(order: int, rule: Rule) -> Column:
    """The rule's spans in a text, if its trigram query lets the text through."""
    spans = F.transform(
        _spans(rule, F.col("text")),
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), (s["start"] + s["length"]).alias("end")),
    )
    if not trigram_query(rule.pattern):
        return spans
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    return F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none)


def _searched(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """`rows` (id, text and more) with the kinds of the rules that have to search each text."""
    found = candidates(rows, tuple(r for r in rules if trigram_query(r.pattern)))
    found = found.select(F.col("id").alias("found_id"), "kinds")
    return rows.join(found, rows["id"].eqNullSafe(found["found_id"]), "left")


def scan(texts: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, spans): all secrets of every text, as an array of (start, kind, end) by start, then
    by the order of the rules. Positions count characters; end is exclusive.

    A null text is empty and has no secrets. Rows with equal or null keys are each searched in
    full. An empty table gives an empty result, and other columns are ignored."""
    rows = _searched(texts.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")), rules)
    spans = [_listed(order, rule) for order, rule in enumerate(rules)]
    return rows.select(F.col("id").alias(key), F.array_sort(F.concat(*spans)).alias("spans"))


def redact(texts: DataFrame, key: str, text: str, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of `texts` with every secret in their text replaced by `mask`.

    Rules apply in their order, so a secret inside another is masked once. All rows and columns
    stay, and texts without secrets, null ones included, stay as they are."""
    rows = _searched(texts.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(text).alias("text")), rules)
    for rule in rules:
        due = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        rows = rows.withColumn("text", F.when(due, _masked(rule, mask)).otherwise(F.col("text")))
    return rows.select(F.col("row").withField(text, F.col("text")).alias("row")).select("row.*")


def _masked(rule: Rule, mask: str) -> Column:
    matches = F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), lambda m: F.when(_good(rule, m), F.lit(mask)).otherwise(m))
    return F.array_join(F.zip_with(F.split("text", rule.pattern, -1), matches, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
