"""Keyed dimensions: members plus an unknown row, with a hashed key.

Also the seed lookup with a default, used to resolve state codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.keys import surrogate_key


def with_unknown_member(members: DataFrame, unknown: dict[str, object]) -> DataFrame:
    """Append one constant row, typed like the members, by column name."""
    spark = members.sparkSession
    row = spark.range(1).select(
        *[F.lit(unknown[f.name]).cast(f.dataType).alias(f.name) for f in members.schema.fields]
    )
    return members.unionByName(row)


def keyed_dimension(
    members: DataFrame,
    key_name: str,
    key_parts: Sequence[Column | str],
    unknown: dict[str, object] | None = None,
) -> DataFrame:
    """Members (plus the unknown row) with a hashed key as the first column."""
    rows = with_unknown_member(members, unknown) if unknown is not None else members
    return rows.select(surrogate_key(*key_parts).alias(key_name), *members.columns)


def lookup_with_default(
    df: DataFrame,
    codes: DataFrame,
    on: str,
    code: str = "stateCode",
    name: str = "stateName",
    default: str = "NA",
    trim_codes: bool = False,
) -> DataFrame:
    """Add ``code`` and ``name`` from the seed row whose code equals ``on``.

    Equality is exact (case and white space matter) unless ``trim_codes``
    trims the seed codes first; unmatched and NULL values get ``default``
    for both.
    """
    seed_code = F.regexp_replace(F.col(code), r"^\s+|\s+$", "") if trim_codes else F.col(code)
    seed = codes.select(seed_code.alias("_code"), F.col(name).alias("_name"))
    joined = df.join(seed, df[on] == F.col("_code"), "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("_code"), F.lit(default)).alias(code),
        F.coalesce(F.col("_name"), F.lit(default)).alias(name),
    )
