"""The memo job: apply a batch of changes to the memo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import changes as ch
from demandlab.session import new_run_path
from demandlab.sources import tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_table(spark, root, "posts"), tables.read_table(spark, root, "post_changes")


def memo_insert_rows(spark: SparkSession, root: str) -> DataFrame:
    posts, changes = _inputs(spark, root)
    return ch.insert_rows(posts, changes)


def memo_update_rows(spark: SparkSession, root: str) -> DataFrame:
    posts, changes = _inputs(spark, root)
    return ch.update_rows(posts, changes)


def memo_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    posts, changes = _inputs(spark, root)
    return ch.delete_rows(posts, changes)


def memo_touched_posts(spark: SparkSession, root: str) -> DataFrame:
    posts, changes = _inputs(spark, root)
    return ch.touched_rows(posts, changes)


def memo_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Next snapshot after the whole batch, written to a new location.

    The previous snapshot is only read, so it stays readable while and after
    the new one is written.
    """
    posts, changes = _inputs(spark, root)
    path = new_run_path(spark, "memo_snapshots")
    ch.apply_changes(posts, changes).write.parquet(path)
    return spark.read.parquet(path)


def memo_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Memos that the batch of changes added, removed or edited, by comparing both snapshots."""
    return ch.snapshot_changes(tables.read_table(spark, root, "posts"), memo_apply_changes(spark, root))


def memo_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every memo: one revision per sitting at the editor."""
    return ch.revisions(tables.read_table(spark, root, "memo_saves"))


def memo_change_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each change took effect, and the id each new memo received."""
    return ch.change_receipts(*_inputs(spark, root))


# Reference SQL (DuckDB dialect, tables as views under their names); used by the tests.
_CHANGES_SQL = """
SELECT DISTINCT change_id, lower(trim(op)) AS op, idx, text, changed_at FROM post_changes
"""

MEMO_DELETE_ROWS_SQL = f"""
SELECT p.idx, p.text FROM posts p
ANTI JOIN (SELECT idx FROM ({_CHANGES_SQL}) WHERE op = 'delete' AND idx IS NOT NULL) d USING (idx)
"""

MEMO_UPDATE_ROWS_SQL = f"""
WITH u AS (
  SELECT idx, text, row_number() OVER (PARTITION BY idx ORDER BY change_id DESC) AS rn
  FROM ({_CHANGES_SQL}) WHERE op = 'update' AND idx IS NOT NULL
)
SELECT p.idx, CASE WHEN u.idx IS NOT NULL THEN u.text ELSE p.text END AS text
FROM posts p LEFT JOIN (SELECT * FROM u WHERE rn = 1) u USING (idx)
"""

MEMO_INSERT_ROWS_SQL = f"""
SELECT idx, text FROM posts
UNION ALL
SELECT (SELECT coalesce(max(idx), 0) FROM posts) + row_number() OVER (ORDER BY change_id) AS idx, text
FROM ({_CHANGES_SQL}) WHERE op = 'insert'
"""

MEMO_TOUCHED_POSTS_SQL = """
SELECT p.idx, p.text, c.changes
FROM posts p JOIN (SELECT idx, count(*) AS changes FROM post_changes
                   WHERE idx IS NOT NULL GROUP BY idx) c USING (idx)
"""

MEMO_REVISIONS_SQL = """
WITH saves AS (
  SELECT DISTINCT * FROM memo_saves
), marked AS (
  SELECT *, CASE WHEN saved_at <= lag(saved_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM saves WINDOW w AS (PARTITION BY idx ORDER BY saved_at, save_id)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY idx ORDER BY saved_at, save_id) AS INTEGER) AS revision_no FROM marked
)
SELECT idx, revision_no, min(saved_at) AS started_at, max(saved_at) AS ended_at, count(*) AS saves,
       list(text ORDER BY saved_at DESC, save_id DESC)[1] AS text
FROM numbered GROUP BY idx, revision_no
"""
