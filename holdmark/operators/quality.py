"""Data-quality checks around the report's silent drops and preconditions.

The report joins holdings to holders and quotes with inner joins and treats
both sides as if their keys were unique.  These operators make the
consequences visible: which holdings are left out and why, which holder ids
and quote days repeat (each repeat multiplies holdings), and which kind
texts the valuation does not know (they count in the base total only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdmark.functions.parsing import parse_iso_date, parse_number
from holdmark.operators.aggregation import regroup_by_holder, sum_by
from holdmark.operators.quantiles import exact_quantiles
from holdmark.operators.skew import split_hot_join
from holdmark.schemas import AMOUNT, KNOWN_KINDS, RATE_KINDS

NO_OWNER = "no_owner"
NO_DATE = "no_date"
NO_QUOTE = "no_quote"


def dropped_holdings(
    holders: DataFrame, holdings: DataFrame, quotes: DataFrame, split_hot_owners: bool = True
) -> DataFrame:
    """Holdings that yield no valued row, each with the first reason it drops.

    ``holdings`` is as delivered (text value and date, kept in the output);
    ``quotes`` is typed.  Reasons, in order: ``no_owner`` (NULL or unknown
    owner id), ``no_date`` (valuation date NULL or malformed), ``no_quote``
    (no quote row on that day).  Every holding lands either here or among
    the valued holdings.  Both lookups are against de-duplicated key sets,
    so they never multiply a holding; the owner lookup splits hot owners
    and keeps holdings without an owner id out of the shuffle.
    """
    owner_ids = holders.select(F.col("Id").alias("_owner_id")).distinct()
    quote_days = (
        quotes.select(F.col("Date").alias("_quote_day")).where(F.col("_quote_day").isNotNull()).distinct()
    )
    typed = holdings.withColumn("_day", parse_iso_date("Date_Market_Value"))
    if split_hot_owners:
        owned = split_hot_join(typed, owner_ids, "Client_Id", "_owner_id", "left")
    else:
        owned = typed.join(owner_ids, typed["Client_Id"] == owner_ids["_owner_id"], "left")
    looked_up = owned.join(quote_days, F.col("_day") == quote_days["_quote_day"], "left")
    reason = (
        F.when(F.col("_owner_id").isNull(), F.lit(NO_OWNER))
        .when(F.col("_day").isNull(), F.lit(NO_DATE))
        .when(F.col("_quote_day").isNull(), F.lit(NO_QUOTE))
    )
    return looked_up.select(
        "Id", "Client_Id", "Asset", "Market_Value", "Date_Market_Value", reason.alias("Reason")
    ).where(F.col("Reason").isNotNull())


def duplicate_holder_ids(holders: DataFrame) -> DataFrame:
    """Holder ids on more than one row, with their row count and distinct (Name, Surname) count.

    Names compare as exact text and NULL counts as a value.
    """
    return (
        holders.groupBy("Id")
        .agg(
            F.count(F.lit(1)).alias("Row_Count"),
            F.count_distinct(F.struct("Name", "Surname")).alias("Variant_Count"),
        )
        .where(F.col("Row_Count") > 1)
    )


def duplicate_quote_dates(quotes: DataFrame) -> DataFrame:
    """Quote days on more than one row, with their row count and distinct non-null price count.

    ``quotes`` is typed; rows whose date is NULL or malformed are left out.
    """
    return (
        quotes.where(F.col("Date").isNotNull())
        .groupBy("Date")
        .agg(
            F.count(F.lit(1)).alias("Row_Count"),
            F.count_distinct("Stock_Price").alias("Price_Count"),
        )
        .where(F.col("Row_Count") > 1)
    )


def unknown_kinds(holdings: DataFrame) -> DataFrame:
    """Every kind text other than the four exact known kinds, NULL included, with its row count."""
    known = F.col("Asset").isin(*KNOWN_KINDS)
    return (
        holdings.where(F.coalesce(~known, F.lit(True)))
        .groupBy("Asset")
        .agg(F.count(F.lit(1)).alias("Row_Count"))
    )


#: The fields that typing reads from text, by delivered table, each with its parser.
TYPED_FIELDS = {
    "holdings": {"Market_Value": parse_number, "Date_Market_Value": parse_iso_date},
    "stock_quotes": {"Date": parse_iso_date, "Interest_Rate": parse_number},
}


def unreadable_fields(holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every text that typing turns into NULL although something is written there, with its row count.

    Both tables are as delivered.  NULL, empty text and spaces alone are not
    listed.  Texts compare exactly, so each spelling of a mistake has its own
    row.  Each table is scanned once for all its fields.
    """

    def of_table(source: str, raw: DataFrame) -> DataFrame:
        bad = [
            F.when(
                (F.trim(name) != "") & parse(name).isNull(),
                F.struct(F.lit(name).alias("Field"), F.col(name).alias("Text")),
            )
            for name, parse in TYPED_FIELDS[source].items()
        ]
        found = raw.select(F.explode(F.array_compact(F.array(*bad))).alias("bad")).select("bad.*")
        counts = found.groupBy("Field", "Text").agg(F.count(F.lit(1)).alias("Row_Count"))
        return counts.select(F.lit(source).alias("Source"), "Field", "Text", "Row_Count")

    return of_table("holdings", holdings).unionByName(of_table("stock_quotes", quotes))


SUMMARY_COUNTS = ("Valued_Holdings", "Unknown_Kind_Holdings", "No_Date_Holdings", "No_Quote_Holdings")


def holder_summary(holders: DataFrame, holdings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per holder row, how much of its report total rests on data problems.

    ``holdings`` and ``quotes`` are typed.  For every holder row whose owner
    id has holdings: ``Valued_Holdings`` counts the valued rows behind its
    report row (a holding counts once per quote row of its day, as in the
    report), ``Unknown_Kind_Holdings`` those of them whose kind is not one of
    the four, ``No_Date_Holdings`` the holdings without a valid valuation
    date and ``No_Quote_Holdings`` those whose day has no quote.  Counts are
    summed per owner id before they meet the holder rows, like the report.
    """
    quotes_per_day = (
        quotes.where(F.col("Date").isNotNull())
        .groupBy(F.col("Date").alias("_quote_day"))
        .agg(F.count(F.lit(1)).alias("_quotes"))
    )
    owned = holdings.where(F.col("Client_Id").isNotNull())
    looked_up = owned.join(quotes_per_day, owned["Date_Market_Value"] == quotes_per_day["_quote_day"], "left")
    quotes_that_day = F.coalesce(F.col("_quotes"), F.lit(0))
    known = F.coalesce(F.col("Asset").isin(*KNOWN_KINDS), F.lit(False))
    flags = looked_up.select(
        "Client_Id",
        quotes_that_day.alias("Valued_Holdings"),
        F.when(~known, quotes_that_day).otherwise(F.lit(0)).alias("Unknown_Kind_Holdings"),
        F.when(F.col("Date_Market_Value").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("No_Date_Holdings"),
        F.when(F.col("Date_Market_Value").isNotNull() & (quotes_that_day == 0), F.lit(1))
        .otherwise(F.lit(0))
        .alias("No_Quote_Holdings"),
    )
    per_owner = sum_by(flags, ["Client_Id"], SUMMARY_COUNTS)
    return regroup_by_holder(per_owner, holders, SUMMARY_COUNTS)


def implausible_values(holdings: DataFrame) -> DataFrame:
    """Recorded values far from others of their kind, with the limits of what is usual.

    ``holdings`` has values as doubles.  Usual values lie within three times the distance of
    the quartiles beyond them.  Only savings, cars and property have values of record.
    """
    recorded = holdings.where(F.col("Asset").isin(*RATE_KINDS) & F.col("Market_Value").isNotNull())
    quartiles = exact_quantiles(recorded, "Asset", "Market_Value", (1, 3))
    q1, q3 = (F.max(F.when(F.col("Quarter") == q, F.col("Quantile"))) for q in (1, 3))
    low, high = F.col("q1"), F.col("q3")
    limits = {}
    for name, edge, step in (("Lowest_Usual", low, low - high), ("Highest_Usual", high, high - low)):
        # In decimals where they fit, so that a value equal to a limit is equal as a double too.
        exact = [c.try_cast(AMOUNT) for c in (low, high)]
        exact_edge, exact_step = (exact[0], exact[0] - exact[1]) if name == "Lowest_Usual" else (exact[1], exact[1] - exact[0])
        limits[name] = F.coalesce((exact_edge + 3 * exact_step).cast("double"), edge + 3 * step)
    usual = quartiles.groupBy("Asset").agg(q1.alias("q1"), q3.alias("q3")).select("Asset", *[c.alias(n) for n, c in limits.items()])
    # One row for each kind, so it is always small.
    checked = recorded.join(F.broadcast(usual), "Asset")
    return checked.where((F.col("Market_Value") < F.col("Lowest_Usual")) | (F.col("Market_Value") > F.col("Highest_Usual"))).select(
        "Id", "Client_Id", "Asset", "Date_Market_Value", "Market_Value", *limits
    )
