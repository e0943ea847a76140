"""Personal data in whole texts: fixed patterns, and identifiers found by their context.

Everything here is built from Spark's own string functions. Base entities (e-mail
addresses, IP addresses, payment cards, phone numbers) follow fixed patterns. They then act
as seeds: the words before them form lexical patterns, and patterns and the identifiers
that follow them form a graph. Scores pass from seeds to patterns and back to
identifiers for a few rounds, and what follows a pattern of high confidence is reported as
personal data too, although it matches no base pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.workspace import Workspace, join_bounded

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where the previous one ended (\G) or after a character that cannot belong
# to it, and repeats never give characters back; the matches are the same as those of the
# plain patterns, but a long run of fitting characters is read once instead of once per start.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a pattern to have a valid match; cheaper to test than the pattern.
_HINTS = {
    "email": "@[A-Za-z0-9-]",
    "ip": r"[0-9]\.[0-9]+\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){11}",
    "phone": r"\+[0-9]",
}
# Identifiers that context can reveal: a token with at least four digits in a row.
_TOKEN = "[A-Za-z0-9_-]"
_CANDIDATE = rf"(?<!{_TOKEN}){_TOKEN}*[0-9]{{4}}{_TOKEN}*+"
_NO_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of at most 20 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for i in range(20):  # from the left, so the digits at even places count double
        digit = F.substring(padded, i + 1, 1).cast("int")
        total = total + (digit if i % 2 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    length = F.length(_digits(value))
    if kind == "card":
        return F.when(length.between(12, 19), luhn_valid(_digits(value))).otherwise(F.lit(False))
    return length.between(9, 15) if kind == "phone" else F.lit(True)


def _located(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, context) of all matches; context is the two words before.

    Splitting a text at the matches gives what lies between them; adding up the lengths of
    both gives the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    steps = F.zip_with(between, found, lambda b, v: F.struct(b.alias("b"), v.alias("v")))

    def walk(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["b"])
        end = start + F.length(step["v"])
        context = F.regexp_extract(F.lower(F.right(step["b"], F.lit(80))), r"(?:[^\s]+\s+)?[^\s]+\s*$", 0)
        span = F.struct(start.alias("start"), end.alias("end"), step["v"].alias("value"), F.trim(context).alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("spans"))
    return F.aggregate(steps, start, walk, lambda state: state["spans"])


def _base_entities(text: Column, kind: str) -> Column:
    return F.filter(_located(text, PATTERNS[kind]), lambda match: _valid(kind, match["value"]))


def find_spans(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, row, email, ip, card, phone, other), without the text.

    Each column after ``row``, a number unique to the row, is an array of (start, end,
    value, context). Offsets count code points from 0, ``end`` is exclusive. Matches of one
    kind are leftmost and do not overlap; those that fail the kind's check are dropped.
    ``other`` has the identifiers that overlap no base entity.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    none = F.array().cast(_NO_SPANS)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), *[
        F.when(text.rlike(_HINTS[kind]), _base_entities(text, kind)).otherwise(none).alias(kind) for kind in KINDS],
        F.when(text.rlike("[0-9]{4}"), _located(text, _CANDIDATE)).otherwise(none).alias("candidates"))
    base = F.concat(*[F.col(kind) for kind in KINDS])
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return found.withColumn("base", base).withColumn("other", free).drop("base", "candidates")


def confident_patterns(edges: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.6) -> DataFrame:
    """(context) of the patterns that mostly introduce personal data.

    ``edges`` is a written table (context, value, seed) of distinct patterns and the values
    after them. Seeds score 1. In every round a pattern scores the mean of its values, with
    one worthless value added so that rare patterns need more support, and every other value
    scores the mean of its patterns. Accepted patterns have ``min_seeds`` distinct seeds.
    """
    values = edges.select("context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(0.0).alias("score"))
    for turn in range(rounds):
        patterns = values.groupBy("context").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("pattern_score"), F.count_if("seed").alias("seeds"))
        if turn < rounds - 1:
            means = (edges.where("not seed").join(patterns, "context").groupBy("value")
                     .agg(F.avg("pattern_score").alias("mean")))
            values = (edges.join(means, "value", "left")
                      .select("context", "value", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("mean")).alias("score")))
    return patterns.where((F.col("seeds") >= min_seeds) & (F.col("pattern_score") >= min_score)).select("context")


def _listed(spans: Column) -> Column:
    """Spans (start, rank, kind, end) as kind:start:end, in order and joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, min_seeds: int = 5, min_score: float = 0.6) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans, found) for every row of ``docs``.

    ``base_spans`` lists the base entities as kind:start:end, by start; ``spans`` adds those
    found by context, of kind ``id``, whose values are in ``found``. Null and empty texts
    have no spans. Repeated rows are reported one by one, a null doc_id is kept. An empty
    table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    spans = work.save(find_spans(docs), "spans")
    seeds = spans.select(F.explode(F.concat(*[F.col(k) for k in KINDS])).alias("s"), F.lit(True).alias("seed"))
    others = spans.select("row", F.explode("other").alias("s"))
    seen = seeds.unionByName(others.select("s", F.lit(False).alias("seed")))
    edges = work.save(seen.select("s.context", "s.value", "seed").where("context <> ''")
                      .groupBy("context", "value").agg(F.bool_or("seed").alias("seed")), "edges")
    patterns = work.save(confident_patterns(edges, min_seeds=min_seeds, min_score=min_score), "patterns")
    revealed = others.select("row", "s.*")
    revealed = (join_bounded(revealed, patterns, "context", "left_semi").groupBy("row")
                .agg(F.collect_list(F.struct("start", "end", "value")).alias("revealed")))
    revealed = work.save(revealed, "revealed")

    def ranked(column: Column, kind: str, rank: int) -> Column:
        return F.transform(column, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                      F.lit(kind).alias("kind"), s["end"].alias("end")))

    base = F.concat(*[ranked(F.col(kind), kind, i) for i, kind in enumerate(KINDS)])
    more = F.coalesce("revealed", F.array().cast("array<struct<start:int,end:int,value:string>>"))
    return join_bounded(spans, revealed, "row", "left", F.size("revealed")).select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS], _listed(base).alias("base_spans"),
        _listed(F.concat(base, ranked(more, "id", len(KINDS)))).alias("spans"), more["value"].alias("found"))
