"""Bronze to silver cleaning, and the data-quality side outputs of cleaning.

Cleaning is the same for every table: whole-row dedupe of the raw text
(before any cast, so rows that only become equal after casting both stay),
drop rows missing a required column, then convert the numeric columns with the
lenient casts. The landing time ``ingested_at`` is not part of a row's identity.

At scale the dedupe is one hash aggregate with a map-side partial step, so a
row copied a million times collapses before the shuffle; the required-column
filter is pushed below it into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.casts import lenient_cast
from marketlake.functions.common import count_rows
from marketlake.specs import TableSpec


def distinct_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows over the source columns (NULLs equal), text untouched."""
    return raw.select(*spec.column_names).distinct()


def has_required(spec: TableSpec) -> Column:
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def cast_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    if not spec.casts:
        return df
    return df.withColumns({c: lenient_cast(F.col(c), t) for c, t in spec.casts.items()})


def kept_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows that have every required column, before casting."""
    return distinct_rows(raw, spec).where(has_required(spec))


def clean(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed silver table for one raw export."""
    return cast_columns(kept_rows(raw, spec), spec).select(*spec.column_names)


REJECTED_SCHEMA = "table_name string, missing_columns array<string>, record string"


def rejected_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct raw rows dropped for a missing required column.

    ``missing_columns`` lists the NULL required columns in schema order and
    ``record`` is the raw row as JSON with NULL fields kept.
    """
    cols = spec.column_names
    if not spec.required:
        return raw.sparkSession.createDataFrame([], REJECTED_SCHEMA)
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols if c in spec.required]),
        lambda x: x.isNotNull(),
    )
    return (
        distinct_rows(raw, spec)
        .where(~has_required(spec))
        .select(
            F.lit(spec.name).alias("table_name"),
            missing.alias("missing_columns"),
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"),
        )
    )


def cast_failures(raw: DataFrame, spec: TableSpec) -> DataFrame | None:
    """Per numeric column and raw text: kept rows whose non-NULL text does not
    convert; None for a table without numeric columns."""
    if not spec.casts:
        return None
    kept = kept_rows(raw, spec)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 lenient_cast(F.col(c), t).isNull().alias("failed"))
        for c, t in spec.casts.items()
    ])
    return (
        kept.select(F.inline(pairs))
        .where(F.col("raw_value").isNotNull() & F.col("failed"))
        .groupBy("column_name", "raw_value")
        .agg(count_rows().alias("occurrences"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "raw_value", "occurrences")
    )
