"""Finding credentials in text with regular expressions behind a trigram index.

Each rule's expression gives a Boolean query of trigrams that any match must hold.
The index lists, for each trigram that some query names, the documents that hold it.
Joined with the queries, the postings of a document show which rules it may match;
only those expressions run on it.  Rules without a mandatory trigram scan all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdmark.llm.text import whole_text
from holdmark.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose given group has fewer than least characters do not count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGN = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=8,
)
ACCESS = Rule("access", "AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", "[0-9a-f]{32,}")
#: From the BEGIN line to the END line, or if that is missing, to the last line of base64; lines may end in an escaped \\n.
PRIVATE_KEY = Rule(
    "private_key",
    "-----BEGIN [A-Z ]*KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*KEY-----"
    r"|(?:\s*+(?:\\[rn])*+(?:Proc-Type|DEK-Info):(?:(?!\\[rn])[^\r\n])*+)*+"
    r"(?:(?:[\t ]*+(?:[\r\n]|\\[rn]))++[\t >#]*+[A-Za-z0-9+/=]++(?=[\t ]*+(?:[\r\n\\\"']|$))|[\t ]++[A-Za-z0-9+/=]{40,}+)*+)",
)
HUB_TOKEN = Rule("hub_token", "gh[pousr]_[A-Za-z0-9]{36,}")
WEB_TOKEN = Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")

#: Kinds in this order where spans start together.
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY, HUB_TOKEN, WEB_TOKEN)

SPANS = "array<struct<start:int,rule:int,end:int>>"


def _row(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text"))


def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The postings: one row for each of the trigrams and each row of docs that holds it, in any case."""
    lower = docs.select(_row(id_col, text_col).alias("row"), F.lower(whole_text(text_col)).alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("row", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of docs with the numbers of the rules whose trigram query they satisfy; rules without a query are left out."""
    queries = {i: trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    wanted = [
        (trigram, i, part, len(needed))
        for i, query in queries.items()
        for part, needed in enumerate(query or [])
        for trigram in sorted(needed)
    ]
    terms = docs.sparkSession.sql(
        "SELECT * FROM VALUES "
        + ", ".join(f"('{t}', {i}, {part}, {n})" for t, i, part, n in wanted)
        + " AS terms(trigram, rule, part, needed)"
    )
    return (
        trigram_index(docs, sorted({t[0] for t in wanted}), id_col, text_col)
        .join(F.broadcast(terms), "trigram")
        .groupBy("row", "rule", "part", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .where(F.col("held") == F.col("needed"))
        .groupBy("row")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _spans(number: int, rule: Rule) -> Column:
    """Start and end, in code points, of a rule's matches, which the column m<number> holds.

    The text between matches comes from splitting at the same expression.
    """
    found = F.col(f"m{number}")
    step = F.arrays_zip(
        F.transform(F.split("body", rule.pattern), F.length).alias("gap"),
        F.transform(found, lambda m: F.length(m["all"])).alias("size"),
        F.transform(found, lambda m: F.length(m["part"])).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"))
        keep = F.coalesce(x["part"], F.lit(0)) >= rule.least
        return F.struct(end.alias("at"), F.when(keep, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(step, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of docs and secret_spans: the matches of all rules, ordered by start and then by rule.

    A span has start and end (code points, end exclusive) and rule, the position in
    rules.  Matches of one rule do not overlap; those of different rules may.  NULL
    text is read as empty, and rows without a secret have an empty array.
    """
    maybe = candidates(docs, rules, id_col, text_col).select(
        F.col("row.id").alias("id"), F.col("row.text").alias("hash"), "rules"
    )
    rows = docs.select(F.struct("*").alias("doc"), _row(id_col, text_col).alias("row"))
    joined = rows.join(
        maybe, F.col("row.id").eqNullSafe(F.col("id")) & (F.col("row.text") == F.col("hash")), "left"
    ).select("doc", F.coalesce(F.col("doc")[text_col], F.lit("")).alias("body"), "rules")

    def found(number: int, rule: Rule) -> Column:
        all_ = F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(0))
        part = F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else all_
        pairs = F.arrays_zip(all_.alias("all"), part.alias("part"))
        if trigram_query(rule.pattern) is None:
            return pairs
        return F.when(F.array_contains("rules", F.lit(number)), pairs)

    matched = joined.select("doc", "body", *[found(i, rule).alias(f"m{i}") for i, rule in enumerate(rules)])
    spans = F.array_sort(F.concat(*[_spans(i, rule) for i, rule in enumerate(rules)]))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "secret_spans"]
    return matched.select(*kept, spans.alias("secret_spans"))


def redact(text: Column, spans: Column, marker: str = "[SECRET]") -> Column:
    """The text with every stretch that spans cover replaced by the marker; spans are sorted by start."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(seen: Column, span: Column) -> Column:
        new = span["start"] >= seen["at"]
        before = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(new, F.concat(seen["parts"], F.array(before, F.lit(marker)))).otherwise(seen["parts"]).alias("parts"),
        )

    def finish(seen: Column) -> Column:
        return F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
