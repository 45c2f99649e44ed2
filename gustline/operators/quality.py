"""Validation, quarantine and data-quality counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.rules import Expectation, Rule, all_hold, first_broken

REASON = "quarantine_reason"


def tag_violations(df: DataFrame, rules: tuple[Rule, ...] | list[Rule],
                   out: str = REASON) -> DataFrame:
    """Add the name of the first rule each row breaks (NULL when none).

    Tagging once and filtering twice gives the valid and quarantined halves
    from one shared frame, so they partition the input exactly.
    """
    return df.withColumn(out, first_broken(rules))


def valid_rows(tagged: DataFrame, reason: str = REASON) -> DataFrame:
    return tagged.filter(F.col(reason).isNull()).drop(reason)


def quarantined_rows(tagged: DataFrame, reason: str = REASON) -> DataFrame:
    return tagged.filter(F.col(reason).isNotNull())


def split(df: DataFrame, rules: tuple[Rule, ...] | list[Rule],
          reason: str = REASON) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows (with their reason); no row is lost."""
    tagged = tag_violations(df, rules, reason)
    return valid_rows(tagged, reason), quarantined_rows(tagged, reason)


def expect_or_drop(df: DataFrame, expectations: tuple[Expectation, ...] | list[Expectation]) -> DataFrame:
    """Keep rows for which every expectation holds; unknown fails."""
    return df.filter(all_hold(expectations))


def expectation_metrics(df: DataFrame,
                        expectations: tuple[Expectation, ...] | list[Expectation],
                        group_by: tuple[str, ...] = ()) -> DataFrame:
    """Passed and failed row counts of each expectation.

    One aggregate computes every count (partial aggregation before the
    shuffle), then ``stack`` turns the counts into one row per expectation,
    so all expectations appear even when a count is 0.  With ``group_by``
    the counts are per group and a ``total`` column gives the group's rows.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("__total")]
    for i, e in enumerate(expectations):
        aggs.append(F.count_if(e.column()).alias(f"__passed_{i}"))
    counts = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    stack_args = ", ".join(
        f"'{e.name}', `__passed_{i}`" for i, e in enumerate(expectations)
    )
    long = counts.select(
        *[F.col(g) for g in group_by],
        F.col("__total"),
        F.expr(f"stack({len(expectations)}, {stack_args}) AS (expectation, passed)"),
    )
    return long.select(
        *[F.col(g) for g in group_by],
        F.col("expectation"),
        F.col("passed").cast("bigint").alias("passed"),
        (F.col("__total") - F.col("passed")).cast("bigint").alias("failed"),
        F.col("__total").cast("bigint").alias("total"),
    )


def status_counts(
    inputs: dict[str, DataFrame],
    keys: tuple[str, ...],
) -> DataFrame:
    """Row counts of several inputs side by side, per key.

    Each input is reduced to its keys and a tag, the inputs are unioned and
    one aggregate counts each tag.  This replaces a chain of full outer
    joins: NULL keys form one group (as ``GROUP BY`` does, unlike a join),
    counts are 0 rather than NULL when a key is absent from an input, and
    there is a single shuffle of pre-aggregated rows.
    """
    tag = "__status"
    parts = [
        df.select(*[F.col(k) for k in keys], F.lit(name).alias(tag))
        for name, df in inputs.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(
        *[F.count_if(F.col(tag) == F.lit(name)).cast("bigint").alias(name) for name in inputs]
    )
