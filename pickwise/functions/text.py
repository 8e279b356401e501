"""Text expressions: word splitting and readable rating lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokenize(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per word, splitting at every single space.

    Lines made only of spaces give no words; trailing spaces are dropped from
    the rest; leading and repeated spaces give empty words; an empty line gives
    one empty word. Case, accents, tabs and carriage returns are kept.
    """
    kept = lines.where(~F.col(value).rlike(r"\A +\z"))
    words = F.split(F.regexp_replace(F.col(value), r" +\z", ""), " ", -1)
    return kept.select("*", F.explode(words).alias("word")).drop(value)


def count_words(words: DataFrame, by=("batch_id",)) -> DataFrame:
    """Occurrences of each word (case-sensitive), per ``by`` group."""
    return words.groupBy(*by, "word").count()


def shortest_decimal(value: Column) -> Column:
    """A FLOAT as the shortest decimal that reads back as the same FLOAT.

    It has a fraction, and exponent form at 1e7 and above or below 1e-3 (``1.1E10``). The JVM's own
    conversion adds needless digits to some floats before Java 19.
    """
    exact = value.cast("double")
    tries = [F.format_string(f"%.{digits}e", exact) for digits in range(1, 9)]
    short = F.coalesce(*(F.when(text.try_cast("float") == value, text) for text in tries))
    plain = (F.abs(exact) >= 1e-3) & (F.abs(exact) < 1e7)
    usual = value.cast("string")
    # Between two equally near decimals, which are common only here, the usual conversion takes the even one.
    plain_text = short.try_cast("double").cast("string")
    plain_text = F.when(F.length(plain_text) < F.length(usual), plain_text).otherwise(usual)
    text = F.when(plain, plain_text).otherwise(F.regexp_replace(short, r"e\+?(-?)0*(\d+)$", "E$1$2"))
    return F.when(value != 0, F.coalesce(text, usual)).otherwise(usual)


def describe_rating(item: Column, user: Column, preference: Column) -> Column:
    """``item: <item> user: <user> rating: <preference>`` with correct labels; see :func:`shortest_decimal`."""
    return F.concat(
        F.lit("item: "), item.cast("string"),
        F.lit(" user: "), user.cast("string"),
        F.lit(" rating: "), shortest_decimal(preference.cast("float")),
    )
