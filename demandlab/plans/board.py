"""The forum job: posts of fetched board list pages, exported as MS949 CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import pages as pg
from demandlab.session import table_path, write_table
from demandlab.sources.files import write_csv
from demandlab.sources import tables

SEARCH_KEYWORD = "후기"  # "review": the keyword the forum search was run with
SELECTORS = ["a.article", "a.article@href", "td.p-nick", "td.td_date", "div.ad"]
#: Links of a board page by their place under the element with this id.
LIST_ID = "main-area"
LIST_PATHS = {
    "posts": "table/tbody/tr/td/div/a",
    "third_row": "table[1]/tbody[1]/tr[3]/td[1]/div[1]/a[1]",
    "other_links": "table/tbody/tr/td/a",
}


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "board_pages")


def all_posts(spark: SparkSession, root: str) -> DataFrame:
    return pg.board_posts(_pages(spark, root))


def write_posts_csv(posts: DataFrame, path: str) -> None:
    """Title, writer and date as MS949 CSV with a header and no index column.

    Characters MS949 cannot encode are written as ``?`` by the encoder.
    """
    write_csv(posts.select("title", "writer", "date"), path, encoding="MS949")


def board_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every post of every page (pinned notices included), also exported as CSV.

    Pages are parsed once: the posts are written as a table, and the CSV
    export reads that table.
    """
    posts = write_table(
        all_posts(spark, root).select("page_id", "post_no", "title", "writer", "date"),
        spark,
        "board_posts",
    )
    write_posts_csv(posts, table_path(spark, "board_posts_csv"))
    return posts


def board_posts_keyword(spark: SparkSession, root: str, keyword: str = SEARCH_KEYWORD) -> DataFrame:
    """Posts whose cleaned title contains ``keyword`` (exact code points)."""
    posts = all_posts(spark, root).select("page_id", "post_no", "title", "writer", "date")
    return posts.where(F.instr(F.col("title"), keyword) > 0)


def board_selected_elements(spark: SparkSession, root: str) -> DataFrame:
    return pg.select_elements(_pages(spark, root), "page_id", SELECTORS)


def board_path_elements(spark: SparkSession, root: str) -> DataFrame:
    """Text and link of the elements that stand at given places of each page's list."""
    return pg.path_elements(_pages(spark, root), "page_id", LIST_ID, LIST_PATHS)


def _latest_posts(spark: SparkSession, root: str) -> DataFrame:
    pages = pg.latest_fetch(_pages(spark, root))
    posts = pg.board_posts(pages).where(~F.col("notice"))
    meta = pages.select("page_id", "board", "fetched_at")
    return pg.distinct_posts(posts.join(meta, "page_id").where(F.col("href").isNotNull()))


def board_latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts across re-fetched pages, from the latest fetch of each URL."""
    return _latest_posts(spark, root).select("href", "board", "title", "writer", "date")


def writer_activity(spark: SparkSession, root: str) -> DataFrame:
    return pg.writer_activity(_latest_posts(spark, root))
