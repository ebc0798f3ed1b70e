"""People who may be registered twice: full names that are equal or one typing slip apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_registrations(holders: DataFrame) -> DataFrame:
    """Pairs of full names that are near each other, and full names of their own, under different ids.

    Case and surrounding spaces don't matter; rows without both names are left out.  Names
    are near if one part is equal and the other differs by one character added, left out or
    replaced, or by two neighbours swapped.  Two such parts become equal when each loses one
    character at most, so pairs are looked for among full names that share such a remainder
    and the other part.  However common a name is, it is compared once.
    """
    name, surname = (F.lower(F.trim(c)) for c in ("Name", "Surname"))
    registered = holders.select(name.alias("name"), surname.alias("surname"), "Id").where("name != '' AND surname != ''").distinct()
    people = registered.groupBy("name", "surname").agg(F.count("Id").alias("holders"), F.min("Id").alias("first_id")).where("holders > 0")

    full = F.struct("name", "surname", "holders", "first_id")
    keys = F.array_union(_remainders("name", "surname", 0), _remainders("surname", "name", 1))
    keyed = people.select(full.alias("person"), F.explode(keys).alias("key"))
    other = keyed.select(F.col("person").alias("other"), "key")
    pairs = keyed.join(other, "key").where(F.col("person") < F.col("other")).select("person", "other").distinct()
    same_name, same_surname = (F.col(f"person.{c}") == F.col(f"other.{c}") for c in ("name", "surname"))
    near = same_name & _one_slip("surname") | same_surname & _one_slip("name")
    one_holder = (F.col("person.holders") == 1) & (F.col("other.holders") == 1) & (F.col("person.first_id") == F.col("other.first_id"))
    twice = people.where("holders > 1").select(full.alias("person"), full.alias("other"))
    return pairs.where(near & ~one_holder).unionByName(twice).select(
        F.col("person.name").alias("Name"),
        F.col("person.surname").alias("Surname"),
        F.col("other.name").alias("Other_Name"),
        F.col("other.surname").alias("Other_Surname"),
        F.col("person.holders").alias("Holders"),
        F.col("other.holders").alias("Other_Holders"),
    )


def _without(text: Column, at: Column, length: int = 1) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + length, F.length(text)))


def _remainders(part: str, equal: str, which: int) -> Column:
    """Hashes of the other part with this one, as it is and without each of its characters."""
    text, positions = F.col(part), F.sequence(F.lit(1), F.length(part))
    shortened = F.transform(positions, lambda at: _without(text, at))
    return F.array_distinct(F.transform(F.array_append(shortened, text), lambda left: F.xxhash64(F.lit(which), F.col(equal), left)))


def _one_slip(part: str) -> Column:
    a, b = F.col(f"person.{part}"), F.col(f"other.{part}")

    def swapped(at: Column) -> Column:
        return a == F.concat(F.substring(b, F.lit(1), at - 1), F.substring(b, at + 1, F.lit(1)), F.substring(b, at, F.lit(1)), F.substring(b, at + 2, F.length(b)))

    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | swap
