"""Batch changes to a keyed table: insert, update and delete by ``idx``.

Each operator takes the current snapshot ``(idx, text)`` and a table of changes
``(change_id, op, idx, text, changed_at)`` and returns the next snapshot; the
old snapshot is never modified.  Changes take effect in ascending
``change_id`` order (client clocks in ``changed_at`` are ignored), rows that
are identical in every column count once, and ``op`` is read trimmed and
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.numbering import number_rows

OPS = ("insert", "update", "delete")
_BEFORE_ALL = -(2**63)


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows with ``op`` trimmed and lower-cased; unknown ops dropped."""
    return (
        changes.dropDuplicates()
        .withColumn("op", F.lower(F.trim(F.col("op"))))
        .where(F.col("op").isin(*OPS))
    )


def next_id_base(table: DataFrame, key: str = "idx") -> Column:
    """Largest key of the snapshot, or 0, as a scalar subquery."""
    return table.select(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def inserted_texts(changes: DataFrame) -> DataFrame:
    return normalize_changes(changes).where(F.col("op") == "insert").select("change_id", "text")


def number_inserts(table: DataFrame, inserts: DataFrame) -> DataFrame:
    """Give each new text the largest id of the table + its rank by change_id."""
    ranked = number_rows(inserts.select("change_id", "text"), "change_id")
    return ranked.select((next_id_base(table) + F.col("_rank")).cast("long").alias("idx"), "change_id", "text")


def numbered_inserts(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The batch's inserts with their new ids."""
    return number_inserts(table, inserted_texts(changes))


def insert_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Append the batch's inserts, each with the next free id."""
    new = numbered_inserts(table, changes)
    return table.select("idx", "text").unionByName(new.select("idx", "text"))


def update_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Set text from the latest update per id; updates of unknown ids do nothing."""
    updates = normalize_changes(changes).where((F.col("op") == "update") & F.col("idx").isNotNull())
    latest = updates.groupBy("idx").agg(
        F.max_by("text", "change_id").alias("_text"), F.lit(True).alias("_hit")
    )
    joined = table.select("idx", "text").join(latest, "idx", "left")
    return joined.select(
        "idx", F.when(F.col("_hit"), F.col("_text")).otherwise(F.col("text")).alias("text")
    )


def delete_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove ids named by deletes; unknown ids change nothing."""
    deletes = (
        normalize_changes(changes)
        .where((F.col("op") == "delete") & F.col("idx").isNotNull())
        .select("idx")
    )
    return table.select("idx", "text").join(deletes, "idx", "left_anti")


def changes_per_id(changes: DataFrame) -> DataFrame:
    """The last update and the last delete of every id, one row per id.

    This is all that updates and deletes can do to a row, as ids are never reused.  The
    aggregate is partial before its shuffle, so an id named by very many changes stays small.
    """
    named = normalize_changes(changes).where(F.col("op").isin("update", "delete") & F.col("idx").isNotNull())
    updated = F.when(F.col("op") == "update", F.col("change_id"))
    return named.groupBy("idx").agg(
        F.max(updated).alias("updated_at"),
        F.max_by("text", updated).alias("text"),
        F.max(F.when(F.col("op") == "delete", F.col("change_id"))).alias("deleted_at"),
    )


def merge_per_id(parts: DataFrame) -> DataFrame:
    """Combine rows of :func:`changes_per_id` from several batches; order and repeats don't matter."""
    return parts.groupBy("idx").agg(
        F.max("updated_at").alias("updated_at"),
        F.max_by("text", "updated_at").alias("text"),
        F.max("deleted_at").alias("deleted_at"),
    )


def with_creation(table: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new rows with the change that created each; old rows precede all changes."""
    old = table.select("idx", F.lit(_BEFORE_ALL).cast("long").alias("_created"), "text")
    return old.unionByName(new.select("idx", F.col("change_id").cast("long").alias("_created"), "text"))


def next_snapshot(table: DataFrame, new: DataFrame, per_id: DataFrame) -> DataFrame:
    """The table after numbered inserts ``new`` and the last changes per id.

    A row goes if a delete follows its creation; else it has the text of the last update after
    its creation, or its first text.
    """
    last = per_id.select("idx", "updated_at", F.col("text").alias("_new"), "deleted_at")
    joined = with_creation(table, new).join(last, "idx", "left")
    kept = joined.where(~F.coalesce(F.col("deleted_at") > F.col("_created"), F.lit(False)))
    text = F.when(F.col("updated_at") > F.col("_created"), F.col("_new")).otherwise(F.col("text"))
    return kept.select("idx", text.alias("text"))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes one by one in change_id order."""
    return next_snapshot(table, numbered_inserts(table, changes), changes_per_id(changes))


def change_receipts(table: DataFrame, changes: DataFrame) -> DataFrame:
    """What became of every change: ``applied``, ``no_target`` or ``unknown_op``.

    An insert shows the id it received.  An update or delete found its row if the row was
    created before it and no delete lies between.
    """
    every = changes.dropDuplicates().withColumn("op", F.lower(F.trim("op")))
    new = numbered_inserts(table, changes)
    inserts = new.select("change_id", F.lit("insert").alias("op"), "idx", F.lit("applied").alias("outcome"))
    others = every.where(~F.coalesce(F.col("op") == "insert", F.lit(False)))
    is_named = F.coalesce(F.col("op").isin("update", "delete"), F.lit(False)) & F.col("idx").isNotNull()
    unnamed = others.where(~is_named).select(
        "change_id", "op", "idx",
        F.when(F.col("op").isin("update", "delete"), F.lit("no_target")).otherwise(F.lit("unknown_op")).alias("outcome"),
    )
    rows = with_creation(table, new).select("idx", "_created")
    named = others.where(is_named).select("change_id", "op", "idx").join(rows, "idx", "left")
    later = F.col("change_id") > F.col("_created")
    gone = named.where(later & (F.col("op") == "delete")).groupBy("idx").agg(F.min("change_id").alias("_gone"))
    found = later & (F.col("_gone").isNull() | (F.col("change_id") <= F.col("_gone")))
    outcome = F.when(found, F.lit("applied")).otherwise(F.lit("no_target")).alias("outcome")
    return inserts.unionByName(unnamed).unionByName(
        named.join(gone, "idx", "left").select("change_id", "op", "idx", outcome)
    )


def touched_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows named by at least one change, with how many change rows name each."""
    counts = changes.where(F.col("idx").isNotNull()).groupBy("idx").agg(
        F.count(F.lit(1)).alias("changes")
    )
    return table.select("idx", "text").join(counts, "idx", "inner")


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What differs between two snapshots ``idx, text``: rows added, removed or edited, with both texts.

    Texts are compared as stored; null equals null and differs from an empty text.
    """
    before = old.select("idx", F.struct("text").alias("_old"))
    after = new.select("idx", F.struct("text").alias("_new"))
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("edited")
    both = before.join(after, "idx", "full").where(~F.col("_old").eqNullSafe(F.col("_new")))
    return both.select("idx", kind.alias("change"), F.col("_old.text").alias("old_text"), F.col("_new.text").alias("new_text"))


def apply_snapshot_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new snapshot from the old one and ``snapshot_changes`` between them."""
    kept = old.select("idx", "text").join(changes.select("idx"), "idx", "left_anti")
    return kept.unionByName(changes.where(F.col("change") != "removed").select("idx", F.col("new_text").alias("text")))


def revisions(saves: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """One row per sitting: saves of a memo that follow each other within ``pause``, with the last text.

    Saves are ordered by time, then id; rows equal in all columns count once.
    """
    sitting = F.session_window("saved_at", pause)
    last = F.struct("saved_at", "save_id")
    found = saves.dropDuplicates().groupBy("idx", sitting).agg(
        F.min("saved_at").alias("started_at"),
        F.max("saved_at").alias("ended_at"),
        F.count("*").alias("saves"),
        F.max_by("text", last).alias("text"),
    )
    number = F.row_number().over(Window.partitionBy("idx").orderBy("started_at"))
    return found.select("idx", number.alias("revision_no"), "started_at", "ended_at", "saves", "text")
