"""Set-based integrity checks that return the offending values or counts.

A relational database enforces keys, references and checks on each write;
Parquet tables enforce none of them. These operators check a whole table at
once. Each is one scan (plus one shuffle for keys and references), with
counts combined map-side so that a value repeated across a third of the
rows still reduces to one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "NULL"


def as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def key_text(columns: Sequence[str]) -> Column:
    """Key value as text: parts joined by ``|``, NULL as the word NULL."""
    return F.concat_ws("|", *[as_text(c) for c in columns])


def any_null(columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# -- not null ---------------------------------------------------------------

def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for each column, one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
        ).alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"), "r.column_name", F.col("r.null_rows").cast("bigint").alias("null_rows")
    )


# -- capacity ------------------------------------------------------------------

def capacity(df: DataFrame, table: str, rules: dict[str, tuple[str, int]]) -> DataFrame:
    """Values too wide for their declared type, one scan.

    ``rules`` maps a column to ``("digits", p)`` for ``NUMBER(p)`` (absolute
    value at most 10^p - 1) or ``("bytes", n)`` for text of at most ``n``
    UTF-8 bytes. NULL always fits."""
    aggs = []
    for c, (kind, limit) in rules.items():
        if kind == "digits":
            width = F.length(F.abs(F.col(c)).cast("string"))
            too_wide = F.abs(F.col(c)) > (10**limit - 1)
        else:
            width = F.octet_length(F.col(c))
            too_wide = width > limit
        aggs += [F.count_if(too_wide).alias(f"{c}__n"), F.max(width).alias(f"{c}__w")]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__n").cast("bigint").alias("too_wide"),
                        F.col(f"{c}__w").cast("int").alias("max_width"),
                    )
                    for c in rules
                ]
            )
        ).alias("r")
    )
    return stacked.select(F.lit(table).alias("table_name"), "r.*")


# -- keys ------------------------------------------------------------------------

def repeated_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Primary-key violations: key values held by more than one stored row,
    or with a NULL part. ``distinct_rows`` counts how many of those rows
    differ in some column (exact copies count once).

    Rows are counted per key first, shuffling only the key columns (with a
    map-side combine). Whole rows are looked at only for the violating keys,
    which a null-safe semi join picks out, so the full-row shuffle covers the
    repeated keys rather than the table."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = per_key.where((F.col("row_count") > 1) | any_null(key))
    marked = bad.select(*[F.col(c).alias(f"_k_{c}") for c in key])
    same_key = None
    for c in key:
        cond = df[c].eqNullSafe(marked[f"_k_{c}"])
        same_key = cond if same_key is None else same_key & cond
    violating = df.join(marked, same_key, "left_semi")
    per_row = violating.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct_rows = per_row.groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_rows"))
    counted = bad.join(distinct_rows, [bad[c].eqNullSafe(distinct_rows[c]) for c in key]).select(
        *[bad[c] for c in key], "row_count", "distinct_rows"
    )
    return counted.select(
        F.lit(table).alias("table_name"),
        key_text(key).alias("key_value"),
        F.col("row_count").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
    )


def failing_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``(failing_rows, failing_keys)`` for a key: every row of a repeated or
    partly NULL key value counts."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where((F.col("n") > 1) | any_null(key))
    return bad.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failing_rows"),
        F.count(F.lit(1)).cast("bigint").alias("failing_keys"),
    )


def repeated_values(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Unique-constraint violations; NULL values (or composites with a NULL
    part) never violate. Text compares exactly as stored."""
    present = df.where(~any_null(columns))
    per_value = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
    return per_value.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("column_name"),
        key_text(columns).alias("value"),
        F.col("row_count").cast("bigint"),
    )


# -- references -------------------------------------------------------------------

def orphans(child: DataFrame, column: str, parent_keys: DataFrame, reference: str) -> DataFrame:
    """Child values with no parent row; NULL child values pass.

    The child side is counted per value before the anti join, so the join
    shuffles one row per distinct value. ``parent_keys`` is a one-column
    DataFrame of parent key values."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent_keys.toDF("_parent")
    missing = values.join(parents, values[column] == parents["_parent"], "left_anti")
    return missing.select(
        F.lit(reference).alias("reference"),
        F.col(column).cast("bigint").alias("value"),
        F.col("row_count").cast("bigint"),
    )


def composite_orphans(child: DataFrame, columns: Sequence[str], parent: DataFrame) -> DataFrame:
    """Combinations of ``columns`` that no single parent row has, with the number of
    child rows (``row_count``). A combination with a NULL passes; parts found only in
    different parent rows don't count as a match. The child side is counted per
    combination before the anti join."""
    values = child.where(~any_null(columns)).groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    return values.join(parent.select(*columns), list(columns), "left_anti")


def self_reference_orphans(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows whose parent is not an id of the same table (NULL passes)."""
    ids = df.select(F.col(id_col).alias("_id"))
    rows = df.where(F.col(parent_col).isNotNull())
    return rows.join(ids, rows[parent_col] == ids["_id"], "left_anti").select(id_col, parent_col)


# -- value rules ---------------------------------------------------------------

def outside_domain(df: DataFrame, table: str, column: str, allowed: Sequence) -> DataFrame:
    """Values outside an allowed list, counted per value; NULL passes."""
    c = F.col(column)
    bad = df.where(c.isNotNull() & ~c.isin(*allowed))
    return bad.groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", F.col("row_count").cast("bigint")
    )


def out_of_range(df: DataFrame, rule: str, column: str, ok: Column) -> DataFrame:
    """One row: how many non-NULL values break ``ok``, and their extremes."""
    c = F.col(column)
    failing = c.isNotNull() & ~ok
    return df.agg(
        F.lit(rule).alias("rule"),
        F.count_if(failing).cast("bigint").alias("failing_rows"),
        F.min(F.when(failing, c)).cast("bigint").alias("min_value"),
        F.max(F.when(failing, c)).cast("bigint").alias("max_value"),
    )


# -- tagging rows with failed rules --------------------------------------------

def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is not true, in the listed order.

    Each rule is ``(name, ok)``; an ``ok`` that evaluates to NULL fails."""
    names = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def membership_flag(df: DataFrame, column: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: the (non-NULL) value of ``column`` is a parent key.

    Parent keys are made distinct first, so the left join keeps every input
    row exactly once."""
    keys = parent_keys.toDF("_key").where(F.col("_key").isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, df[column] == keys["_key"], "left").drop("_key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
