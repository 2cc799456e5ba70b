"""Declared data checks on the staged view, the fact table and the marts.

Each model is scanned once: all of its not-null and accepted-value counts
are computed in a single aggregation, then unpivoted into one row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import CATEGORIES

PRICE_CATEGORIES = ("budget", "mid", "premium", "unknown")

# Declared not-null columns per model, in declaration order.
NOT_NULL = (
    ("stage_listings", ("listing_id", "title", "category", "scrape_date", "listing_url")),
    ("fct_listings", ("listing_id", "title", "category", "scrape_date", "price_category")),
    ("price_by_location", ("category", "location", "listing_count")),
    ("category_volume", ("category", "scrape_date", "listing_count")),
    ("cars_by_make", ("make", "listing_count", "rank")),
)

# Declared accepted-value sets: (model, column, values).
ACCEPTED = (
    ("stage_listings", "category", CATEGORIES),
    ("fct_listings", "category", CATEGORIES),
    ("fct_listings", "price_category", PRICE_CATEGORIES),
)

UNIQUE = (("cars_by_make", "rank"),)


class DataCheckError(RuntimeError):
    """Raised when a declared data check fails."""


def _model_counts(model: str, df: DataFrame) -> DataFrame:
    """One row per check on this model: (model, column_name, check, violations)."""
    exprs, labels = [], []
    for m, columns in NOT_NULL:
        if m == model:
            for c in columns:
                labels.append((c, "not_null"))
                exprs.append(F.count_if(F.col(c).isNull()).alias(f"c{len(exprs)}"))
    for m, c, values in ACCEPTED:
        if m == model:
            labels.append((c, "accepted_values"))
            exprs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values))).alias(f"c{len(exprs)}"))
    counts = df.agg(*exprs)
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check"), F.col(f"c{i}").alias("violations"))
            for i, (c, check) in enumerate(labels)
        ])
    )
    return counts.select(stack.alias("r")).select(
        F.lit(model).alias("model"), "r.column_name", "r.check", F.col("r.violations").cast("long").alias("violations")
    )


def check_unique(df: DataFrame, columns=("rank",)) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their counts."""
    cols = list(columns)
    present = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & F.col(c).isNotNull()
    keyed = df.where(present)
    return (
        keyed.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def quality_checks(models: dict[str, DataFrame]) -> DataFrame:
    """All declared checks: (model, column_name, check, violations, passed)."""
    parts = [_model_counts(name, models[name]) for name, _ in NOT_NULL]
    for model, column in UNIQUE:
        dup = check_unique(models[model], (column,))
        parts.append(
            dup.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.lit("unique").alias("check"), "violations",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    return quality_checks(models).where(F.col("check") == "not_null").select("model", "column_name", "violations")


def check_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    return (
        quality_checks(models).where(F.col("check") == "accepted_values").select("model", "column_name", "violations")
    )


def assert_checks_pass(report_rows) -> None:
    """Raise DataCheckError when any collected check row failed."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check']} ({r['violations']})" for r in failed)
        raise DataCheckError(f"{len(failed)} data check(s) failed: {names}")
