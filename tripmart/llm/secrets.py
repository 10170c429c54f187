"""Find credentials in texts with a trigram index over what the rules must contain.

For every rule's pattern, a Boolean query is derived: clauses that must all hold, each a
choice of trigrams that occur together in any match. The index maps those trigrams to the
documents holding them (in lower case). Intersecting postings gives the candidates of a rule,
and only they are searched with its pattern. A rule without a mandatory trigram, such as
a run of hexadecimal digits, is searched in every document. All work is done by built-in
expressions.
"""

from __future__ import annotations

import re._constants as codes
import re._parser as parser
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, set_apart, table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Rules whose spans every document reports a count and a digest of.
BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
]
#: Formats that services publish for their keys.
SERVICE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]
RULES = BASE_RULES + SERVICE_RULES
_MOST_STRINGS = 64
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"
#: Characters of the pieces that a text is cut into while it is masked.
CUT = 1000

Clause = frozenset[frozenset[str]]


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that every match of ``pattern`` satisfies, in lower case.

    A clause holds if all trigrams of one of its choices occur. No clause means that the
    pattern has no mandatory trigram.
    """
    clauses: list[Clause] = []

    def close(strings: set[str]) -> None:
        choices = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if all(choices):  # a choice that contains another adds nothing
            clauses.append(frozenset(c for c in choices if not any(o < c for o in choices)))

    def exact(item) -> set[str] | None:
        """All strings that an element can match, if they are few."""
        op, value = item
        if op is codes.LITERAL:
            return {chr(value).lower()}
        if op is codes.IN and all(o is codes.LITERAL for o, _ in value):
            return {chr(v).lower() for _, v in value}
        if op is codes.SUBPATTERN:
            return together(value[3])
        if op is codes.BRANCH:
            parts = [together(p) for p in value[1]]
            return None if None in parts else set().union(*parts)
        if op in (codes.MAX_REPEAT, codes.MIN_REPEAT) and value[1] <= 5:
            part = together(value[2])
            if part is not None:
                return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(part, repeat=n)}
        return None

    def together(items) -> set[str] | None:
        strings = {""}
        for item in items:
            found = exact(item)
            if found is None or len(strings) * len(found) > _MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in found}
        return strings

    strings = {""}
    for item in parser.parse(pattern):
        found = exact(item)
        if found is None or len(strings) * len(found) > _MOST_STRINGS:
            close(strings)
            strings = found if found is not None and len(found) <= _MOST_STRINGS else {""}
        else:
            strings = {a + b for a in strings for b in found}
    close(strings)
    return clauses


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows ``(doc_id, rules)``: the rules whose trigram queries a document satisfies."""
    wanted = [
        (rule.kind, number, choice, trigram, len(choices), len(clauses))
        for rule in rules
        if (clauses := trigram_query(rule.pattern))
        for number, clause in enumerate(clauses)
        for choice, choices in enumerate(sorted(map(sorted, clause)))
        for trigram in choices
    ]
    text = F.lower("text")
    trigrams = sorted({w[3] for w in wanted})
    postings = documents.select(
        "doc_id", F.explode(F.array_compact(F.array(*(F.when(text.contains(t), F.lit(t)) for t in trigrams)))).alias("trigram")
    )
    names = ["kind", "clause", "choice", "trigram", "trigrams", "clauses"]
    uses = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(w, names, strict=True))) for w in wanted))
    query = documents.sparkSession.range(1).select(F.inline(uses))
    choices = (
        postings.distinct()
        .join(query, "trigram")
        .groupBy("doc_id", "kind", "clauses", "clause", "choice", "trigrams")
        .count()
        .where("count = trigrams")
    )
    return (
        choices.groupBy("doc_id", "kind", "clauses")
        .agg(F.count_distinct("clause").alias("held"))
        .where("held = clauses")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("rules"))
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _listed(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Array of type ``kind`` of all that ``step(at, item)`` lists, which also moves ``at`` on from 0.

    Adding to an array copies it. So blocks of about the square root of all items are listed
    apart, and then joined.
    """

    def blocks(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        starts = F.sequence(F.lit(1), F.size(items), size)
        return F.when(F.size(items) > 0, F.transform(starts, lambda at: F.slice(items, at, size))).otherwise(F.array())

    def state(at: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), found.alias("found"))

    def add(done: Column, item: Column) -> Column:
        at, more = step(done["at"], item)
        return state(at, F.concat(done["found"], more))

    def add_block(done: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            state(done["at"], F.array().cast(kind)),
            add,
            lambda own: state(own["at"], F.concat(done["found"], F.array(own["found"]))),
        )

    start = state(F.lit(0), F.array().cast(f"array<{kind}>"))
    return F.aggregate(_with(items, blocks), start, add_block, lambda done: F.flatten(done["found"]))


def _spans(rule: Rule, order: int) -> Column:
    """Array of ``(start, order, end, kind)`` of a rule's matches, in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast(SPANS)

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return end, F.when(F.length(part["value"]) >= rule.least, F.array(span)).otherwise(none)

    wanted = F.col("text").rlike(rule.pattern)
    if trigram_query(rule.pattern):
        wanted = F.array_contains("rules", rule.kind) & wanted
    return F.when(wanted, _listed(parts, SPANS, step)).otherwise(none)


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Spans of ``documents(doc_id, text)`` that look like credentials.

    Keeps all rows and columns and adds ``spans``, an array of ``(start, order, end, kind)``
    by start and then the order of ``rules``; ``end`` is exclusive and both count code
    points. Matches of one rule are leftmost and don't overlap; those of different rules may.
    A null or empty text has no spans, repeated rows stay, and an empty table gives no rows. A
    column named ``spans`` is replaced.
    """
    indexed, columns = set_apart(documents.drop("spans"), "doc_id", "text")
    found = Scratch(documents.sparkSession, "secrets").save(
        candidates(documents.select("doc_id", "text"), rules).withColumnRenamed("doc_id", "found_id"), "candidates"
    )
    spans = F.array_sort(F.concat(*(_spans(rule, i) for i, rule in enumerate(rules))))
    return (
        indexed.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(*columns, spans.alias("spans"))
    )


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every found secret replaced by ``<kind>``, and ``n_chars`` anew.

    Overlapping spans are replaced as one, under the first one's kind. Columns and rows stay.
    """

    def hide(cuts: Column) -> Column:
        """The text without its spans; ``cuts`` are its pieces of ``CUT`` characters."""

        def between(start: Column, end: Column) -> Column:
            # Counting characters from the start of a long text for every span would take too long.
            first = F.floor(start / CUT).cast("int")
            around = F.array_join(F.slice(cuts, first + 1, F.floor(end / CUT).cast("int") - first + 1), "")
            return F.substring(around, start - first * CUT + 1, end - start)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            hidden = F.array(between(at, span["start"]), F.concat(F.lit("<"), span["kind"], F.lit(">")))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, hidden).otherwise(F.array().cast("array<string>"))

        end = F.array_max(F.transform("spans", lambda s: s["end"]))
        return F.concat(F.array_join(_listed(F.col("spans"), "array<string>", step), ""), between(end, F.length("text")))

    cuts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CUT}}}"), F.lit(0))
    texts, columns = set_apart(documents, "doc_id", "text", "n_chars")
    found = find_secrets(texts).withColumn("text", F.when(F.size("spans") > 0, _with(cuts, hide)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(columns)


def span_report(found: DataFrame, base: list[str]) -> DataFrame:
    """One row per document: counts of the ``base`` kinds, a digest of their spans and all spans."""

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts, F.sha2(text(of(*base)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with counts per kind and a digest."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return span_report(find_secrets(documents), [rule.kind for rule in BASE_RULES])
