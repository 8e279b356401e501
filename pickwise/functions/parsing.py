"""Validation and typing of colon-delimited ``user:item:preference`` lines.

Everything here is a column expression, so parsing stays inside whole-stage
code generation and works the same on a batch table and on a stream.
Patterns are anchored with ``\\A`` and ``\\z``: Java's ``$`` would also match
before a final line terminator such as a stray carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field grammars: user is unsigned ASCII digits, item may carry a leading '-',
# preference is a decimal literal with optional sign, fraction and exponent.
USER_PATTERN = r"\A[0-9]+\z"
ITEM_PATTERN = r"\A-?[0-9]+\z"
PREFERENCE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1

# Reject reasons, in the order the checks run.
REASONS = ("fields", "user", "item", "preference", "range")


def in_range(value: Column, low: int, high: int) -> Column:
    return value.isNotNull() & (value >= F.lit(low)) & (value <= F.lit(high))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        expr = F.when(~ok, F.lit(reason)).otherwise(expr)
    return expr


def _once(df: DataFrame, *sql_columns: str) -> DataFrame:
    """Add columns (``"<sql expression> AS <name>"``) so each is evaluated once per row.

    The new columns come out of a one-element ``inline`` generator. A filter
    on them cannot be pushed below it, so Catalyst does not substitute the
    expressions back into every later reference (which would re-run the
    split and the regular expressions once per reference, inside branches
    that common-subexpression elimination does not reach). Expressions are
    given as SQL text so that building the plan takes one call per step.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(sql_columns)})))")


def _integer_sql(field: str) -> str:
    """SQL for the exact value of a validated integer literal, or null beyond 19 digits."""
    stripped = f"regexp_replace({field}, r'\\A(-?)0+(?=[0-9])', '$1')"
    return (
        f"CASE WHEN length({field}) <= 18 THEN CAST(try_cast({field} AS BIGINT) AS DECIMAL(20,0)) "
        f"WHEN length(replace({stripped}, '-', '')) <= 19 THEN try_cast({stripped} AS DECIMAL(20,0)) END"
    )


def _typed_fields(df: DataFrame, fields_sql: str, pref_type: str) -> DataFrame:
    """Split once, then type and check the first three fields once."""
    df = _once(df, f"{fields_sql} AS _f")
    us, its, ps = "get(_f, 0)", "get(_f, 1)", "get(_f, 2)"
    return _once(
        df,
        "size(_f) AS _n",
        f"{_integer_sql(us)} AS _uv",
        f"{_integer_sql(its)} AS _iv",
        f"try_cast({ps} AS {pref_type.upper()}) AS _pv",
        f"coalesce({us} RLIKE r'{USER_PATTERN}', false) AS _u_ok",
        f"coalesce({its} RLIKE r'{ITEM_PATTERN}', false) AS _i_ok",
        f"coalesce({ps} RLIKE r'{PREFERENCE_PATTERN}', false) AS _p_ok",
    )


def _reason_sql(low: int, high: int) -> str:
    def ranged(c: str) -> str:
        return f"({c} IS NOT NULL AND {c} >= {low} AND {c} <= {high})"

    return (
        "CASE WHEN NOT (_n >= 3) THEN 'fields' "
        "WHEN NOT _u_ok THEN 'user' "
        "WHEN NOT _i_ok THEN 'item' "
        "WHEN NOT (_p_ok AND _pv IS NOT NULL AND NOT isnan(_pv) AND abs(_pv) != double('inf')) THEN 'preference' "
        f"WHEN NOT ({ranged('_uv')} AND {ranged('_iv')}) THEN 'range' END"
    )


# ---------------------------------------------------------------- observation files


def classify_observation_lines(lines: DataFrame) -> DataFrame:
    """Classify raw observation-file lines.

    Input columns ``line_id, file_name, line_no, value``. Line 1 of each file is
    its header and is skipped whatever it holds; one trailing carriage return is
    removed and lines then empty are skipped. Every remaining line gets either a
    typed ``user INT, item INT, preference DOUBLE`` or a ``reason``.
    """
    body = "regexp_replace(value, r'\\r\\z', '')"
    kept = lines.where(f"(line_no IS NULL OR line_no != 1) AND {body} != ''")
    typed = _typed_fields(kept, f"split({body}, ':', -1)", "double")
    typed = typed.selectExpr("*", f"{_reason_sql(INT32_MIN, INT32_MAX)} AS reason")
    ok = F.col("reason").isNull()
    return typed.select(
        "line_id",
        "file_name",
        "line_no",
        "value",
        "reason",
        F.when(ok, F.col("_uv").cast("int")).alias("user"),
        F.when(ok, F.col("_iv").cast("int")).alias("item"),
        F.when(ok, F.col("_pv")).alias("preference"),
    )


def valid_observations(classified: DataFrame) -> DataFrame:
    """``line_id, user, item, preference`` for each valid line; repeated pairs kept."""
    return classified.where(F.col("reason").isNull()).select("line_id", "user", "item", "preference")


def observation_rejects(classified: DataFrame) -> DataFrame:
    """Quarantined lines with the first check they failed."""
    return classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "value", "reason"
    )


# ---------------------------------------------------------------- rating stream


def classify_rating_lines(records: DataFrame) -> DataFrame:
    """Classify streamed rating lines; works on batch and streaming DataFrames.

    Adds ``reason`` (null when usable) and typed ``user, item`` (BIGINT while
    parsing, narrowed later) and ``preference FLOAT``. A record is parsed when
    it has three non-trailing-empty fields that match their grammars and a
    finite FLOAT preference; ``range`` marks ids outside the 32-bit columns of
    the keyed tables.
    """
    typed = _typed_fields(records, "split(regexp_replace(value, r':+\\z', ''), ':', -1)", "float")
    typed = typed.selectExpr("*", f"{_reason_sql(INT32_MIN, INT32_MAX)} AS reason")
    return typed.select(
        *records.columns,
        "reason",
        F.when(in_range(F.col("_uv"), INT64_MIN, INT64_MAX), F.col("_uv").cast("bigint")).alias("user"),
        F.when(in_range(F.col("_iv"), INT64_MIN, INT64_MAX), F.col("_iv").cast("bigint")).alias("item"),
        F.col("_pv").alias("preference"),
    )


def parsed_ratings(classified: DataFrame) -> DataFrame:
    """Well-formed records with 64-bit ids (ids beyond 32 bits still kept)."""
    ok = F.col("reason").isNull() | (
        (F.col("reason") == "range") & F.col("user").isNotNull() & F.col("item").isNotNull()
    )
    return classified.where(ok).drop("reason")


def narrow_ids(ratings: DataFrame) -> DataFrame:
    """Fit 64-bit ids into INT columns, dropping records that overflow."""
    ok = in_range(F.col("user"), INT32_MIN, INT32_MAX) & in_range(F.col("item"), INT32_MIN, INT32_MAX)
    return ratings.where(ok).withColumn("user", F.col("user").cast("int")).withColumn(
        "item", F.col("item").cast("int")
    )


def stream_ratings(records: DataFrame) -> DataFrame:
    """Usable ratings (``user INT, item INT, preference FLOAT``) plus the input's other columns."""
    classified = classify_rating_lines(records)
    return classified.where(F.col("reason").isNull()).drop("reason").withColumn(
        "user", F.col("user").cast("int")
    ).withColumn("item", F.col("item").cast("int"))


def rating_rejects(records: DataFrame) -> DataFrame:
    """Every record that yields no usable rating, with the reason."""
    return classify_rating_lines(records).where(F.col("reason").isNotNull()).drop(
        "user", "item", "preference"
    )
