"""Row-level changes as DataFrame-to-DataFrame functions.

These give plain Parquet tables the effects of ``MERGE``, ``UPDATE`` and
``DELETE``. Merge conditions are conjunctions of key equalities: a NULL key
never matches, and each side is detected with a marker column rather than
by testing a key for NULL. Several source rows matching one target row make
the result fail when it is computed, so a staged write of it never
publishes anything.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Assignment = Column | str | Callable[[Callable[[str], Column], Callable[[str], Column]], Column]

_T, _S, _N = "_tgt_present", "_src_present", "_src_rows"


def _aligned(source: DataFrame, target: DataFrame) -> DataFrame:
    missing = [c for c in target.columns if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    types = dict(target.dtypes)
    return source.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on the keys, with presence markers and the source count per key."""
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N))
    src = source.join(counts, list(keys), "left").withColumn(_S, F.lit(True))
    tgt = target.withColumn(_T, F.lit(True))
    cond = [tgt[k] == src[k] for k in keys]
    joined = tgt.alias("t").join(src.alias("s"), cond, "full_outer")
    ambiguous = F.col(f"t.{_T}") & F.col(f"s.{_S}") & (F.col(f"s.{_N}") > 1)
    message = "merge failed: several source rows match one target row on " + ", ".join(keys)
    return joined.filter(F.when(ambiguous, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def _resolve(value: Assignment) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.expr(value)
    return value(lambda c: F.col(f"t.{c}"), lambda c: F.col(f"s.{c}"))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows replaced whole by the source row, NULLs included;
    unmatched source rows all inserted (repeats too); other target rows kept.

    Target rows leave through an anti join against the source's distinct
    keys, so when the batch is small adaptive execution broadcasts those
    keys and the target is never shuffled. Keys repeated in the source are
    checked against the target with a semi join and fail the result.
    """
    source = _aligned(source, target)
    keys = list(keys)
    source_keys = source.select(*keys).distinct()
    kept = target.join(source_keys, keys, "left_anti")
    repeated = source.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N)).filter(F.col(_N) > 1).select(*keys)
    ambiguous = target.select(*keys).join(repeated, keys, "left_semi").distinct().withColumn(_T, F.lit(True))
    message = "merge failed: several source rows match one target row on " + ", ".join(keys)
    checked = (source.join(ambiguous, keys, "left")
               .filter(F.when(F.col(_T), F.raise_error(F.lit(message))).otherwise(F.lit(True)))
               .select(*target.columns))
    return kept.unionByName(checked)


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Mapping[str, Assignment], insert: Mapping[str, Assignment]) -> DataFrame:
    """Column-wise merge.

    On a match, each column in ``update`` takes its expression and the rest
    keep their value. An unmatched source row is inserted with the columns
    in ``insert``; columns left out are NULL. Expressions are Columns over
    ``t.<col>`` (target) and ``s.<col>`` (source), SQL text over the same
    aliases, or ``lambda t, s: ...`` taking column getters.
    """
    src_cols = set(source.columns)
    types = dict(target.dtypes)
    j = _joined(target, source, keys)
    matched = F.col(f"t.{_T}").isNotNull() & F.col(f"s.{_S}").isNotNull()
    source_only = F.col(f"t.{_T}").isNull()
    out = []
    for c in target.columns:
        keep = F.col(f"t.{c}")
        upd = _resolve(update[c]) if c in update else keep
        if c in insert:
            ins = _resolve(insert[c])
        elif c in keys and c in src_cols:
            ins = F.col(f"s.{c}")
        else:
            ins = F.lit(None)
        out.append(F.when(matched, upd.cast(types[c])).when(source_only, ins.cast(types[c]))
                   .otherwise(keep).alias(c))
    return j.select(*out)


def restore_missing_rows(current: DataFrame, older: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge from an older state: its rows whose key is now absent come back."""
    older = _aligned(older, current)
    present = current.select(*keys)
    return current.unionByName(older.join(present, list(keys), "left_anti"))


def row_changes(older: DataFrame, newer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``change`` and the rows by which two states of a table with unique keys differ.

    'inserted' and 'deleted' rows are in one state only; a changed row comes twice, as it was 'before' and is
    'after'. NULL equals NULL, in keys too, and text counts exactly. The older state without its deleted and
    before rows, with the inserted and after rows added, is the newer one.
    """
    row = F.struct(*older.columns)
    states = older.select(*keys, row.alias("old")).unionByName(newer.select(*keys, row.alias("new")), allowMissingColumns=True)
    both = states.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(~F.col("old").eqNullSafe(F.col("new")))
    old, new = F.col("old"), F.col("new")
    change = lambda name, values: F.struct(F.lit(name).alias("change"), values.alias("row"))
    found = (F.when(old.isNull(), F.array(change("inserted", new))).when(new.isNull(), F.array(change("deleted", old)))
             .otherwise(F.array(change("before", old), change("after", new))))
    return both.select(F.explode(found).alias("c")).select("c.change", "c.row.*")


def update_where(df: DataFrame, assignments: Mapping[str, Column | str], predicate: Column | str) -> DataFrame:
    """Assign expressions where the predicate is TRUE; FALSE or NULL rows keep every value.

    All assignments see the row's old values, as in SQL ``UPDATE``.
    """
    cond = F.coalesce(F.expr(predicate) if isinstance(predicate, str) else predicate, F.lit(False))
    types = dict(df.dtypes)
    changes = {}
    for c, value in assignments.items():
        expr = F.expr(value) if isinstance(value, str) else value
        changes[c] = F.when(cond, expr.cast(types[c])).otherwise(F.col(c))
    return df.withColumns(changes)


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows where the predicate is TRUE; rows where it is NULL stay."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(cond, F.lit(False)))
