"""Extraction over tables of fetched pages.

The input is a DataFrame of already fetched pages (an id column and an HTML
column).  Each Spark task parses its own pages with the per-page helper in
:mod:`demandlab.functions.html` inside ``mapInPandas`` (Arrow batches, one
parse per page); everything after that - pairing, joining, picking the first
match, de-duplication - is relational and runs as ordinary Spark operators.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.functions.batches import in_slices
from demandlab.functions.html import PageIndex, clean_text, follow_path, select_values, table_cells
from demandlab.functions.html import board_lists as board_lists_of


def _cells_schema(id_name: str, id_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(id_name, id_type),
            T.StructField("table_no", T.IntegerType()),
            T.StructField("tbody_no", T.IntegerType()),
            T.StructField("row_no", T.IntegerType()),
            T.StructField("col_no", T.IntegerType()),
            T.StructField("text", T.StringType()),
        ]
    )


def html_cells(pages: DataFrame, id_col: str, html_col: str = "html") -> DataFrame:
    """One row per td/th: table, tbody (null outside any tbody), row, column and text."""
    src = pages.select(id_col, html_col)
    id_type = src.schema[id_col].dataType

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            out = []
            for key, html in zip(batch[id_col], batch[html_col]):
                for t, b, r, c, text in table_cells(PageIndex(html)):
                    out.append((key, t, b, r, c, text))
            frame = pd.DataFrame(
                out, columns=[id_col, "table_no", "tbody_no", "row_no", "col_no", "text"]
            )
            yield frame.astype({"tbody_no": "Int32", "table_no": "int32", "row_no": "int32", "col_no": "int32"})

    return src.mapInPandas(cells, _cells_schema(id_col, id_type))


def path_elements(pages: DataFrame, id_col: str, start_id: str, paths: dict[str, str], html_col: str = "html") -> DataFrame:
    """Elements reached by named child paths from the element with id ``start_id``, with text and link.

    A path such as ``table/tr[3]/td`` goes to children only; ``[n]`` keeps the n-th child of that
    tag.  ``position`` is the 0-based order of the element among those of its path on the page.
    """
    src = pages.select(id_col, html_col)
    schema = T.StructType([src.schema[id_col]]).add("path", "string").add("position", "integer").add("text", "string").add("href", "string")

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            out = []
            for key, html in zip(batch[id_col], batch[html_col]):
                page = PageIndex(html)
                for name, path in paths.items():
                    for at, i in enumerate(follow_path(page, start_id, path)):
                        out.append((key, name, at, clean_text(page.text(i)), page.elements[i].attrs.get("href")))
            yield pd.DataFrame(out, columns=schema.names)

    return src.mapInPandas(pick, schema)


def select_elements(
    pages: DataFrame, id_col: str, selectors: Sequence[str], html_col: str = "html"
) -> DataFrame:
    """Values of elements chosen by ``tag.class`` (text) or ``tag.class@attr`` selectors.

    One row per page, selector and match; ``position`` is the 0-based order of
    the match among that selector's matches on the page.
    """
    src = pages.select(id_col, html_col)
    id_type = src.schema[id_col].dataType
    selectors = list(selectors)
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("selector", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("value", T.StringType()),
        ]
    )

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            out = []
            for key, html in zip(batch[id_col], batch[html_col]):
                page = PageIndex(html)
                for sel in selectors:
                    for pos, value in enumerate(select_values(page, sel)):
                        out.append((key, sel, pos, value))
            frame = pd.DataFrame(out, columns=[id_col, "selector", "position", "value"])
            yield frame.astype({"position": "int32"})

    return src.mapInPandas(pick, schema)


BOARD_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("titles", T.ArrayType(T.StringType())),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
        T.StructField("notices", T.ArrayType(T.BooleanType())),
        T.StructField("writers", T.ArrayType(T.StringType())),
        T.StructField("dates", T.ArrayType(T.StringType())),
    ]
)


def board_lists(pages: DataFrame) -> DataFrame:
    """Per page: the parallel lists of titles, links, pinned flags, writers and dates."""
    src = pages.select("page_id", "html")

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            out = []
            for key, html in zip(batch["page_id"], batch["html"]):
                found = board_lists_of(PageIndex(html))
                out.append((key, found["titles"], found["hrefs"], found["notices"],
                            found["writers"], found["dates"]))
            yield pd.DataFrame(out, columns=[f.name for f in BOARD_LISTS_SCHEMA.fields])

    return src.mapInPandas(lists, BOARD_LISTS_SCHEMA)


def zip_fields(df: DataFrame, key: str, arrays: dict[str, str], driver: str) -> DataFrame:
    """Pair parallel array columns by position: one row per element of ``driver``.

    ``arrays`` maps an output name to an array column; shorter arrays pad with
    null (``arrays_zip``), and ``post_no`` counts from 1.
    """
    zipped = F.arrays_zip(*[F.col(c).alias(name) for name, c in arrays.items()])
    return (
        df.select(key, F.size(F.col(arrays[driver])).alias("_n"), F.posexplode(zipped).alias("_pos", "_z"))
        .where(F.col("_pos") < F.col("_n"))
        .select(key, (F.col("_pos") + 1).cast("int").alias("post_no"),
                *[F.col(f"_z.{name}").alias(name) for name in arrays])
    )


def board_posts(pages: DataFrame) -> DataFrame:
    """Title, writer, date, link and pinned flag of every post on every board page.

    Each page is parsed once into parallel lists; the lists are paired by
    position in Spark, one row per title.
    """
    return zip_fields(
        board_lists(pages),
        "page_id",
        {"title": "titles", "writer": "writers", "date": "dates", "href": "hrefs", "notice": "notices"},
        driver="title",
    )


def latest_fetch(pages: DataFrame, key: str = "url") -> DataFrame:
    """The latest fetch of every ``key`` (by fetched_at, then the larger page_id)."""
    rank = F.struct("fetched_at", "page_id")
    latest = pages.groupBy(key).agg(F.max_by("page_id", rank).alias("page_id"))
    return pages.join(latest.select("page_id"), "page_id", "left_semi")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post link: the copy from the latest fetch, then the earlier position."""
    rank = F.struct("fetched_at", "page_id", (-F.col("post_no")).alias("neg_post_no"))
    keep = ["board", "title", "writer", "date", "fetched_at"]
    picked = posts.groupBy("href").agg(F.max_by(F.struct(*keep), rank).alias("_p"))
    return picked.select("href", *[F.col(f"_p.{c}").alias(c) for c in keep])


def writer_activity(posts: DataFrame) -> DataFrame:
    """Posts per board and writer with first and last posting day.

    A date written as a time of day means the (UTC) day the page was fetched.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("fetched_at")) / 86400).cast("int"))
    day = F.when(F.col("date").rlike(r"^\d{1,2}:\d{2}$"), utc_day).otherwise(
        F.try_to_date(F.col("date"), "yyyy.MM.dd")
    )
    rows = posts.where(F.col("writer").isNotNull()).select(
        "board", F.trim(F.col("writer")).alias("writer"), day.alias("day")
    )
    return rows.groupBy("board", "writer").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def line_items(
    cells: DataFrame, labels: Sequence[str], id_col: str = "rcp_no", body: int = 1, amount_cols: dict[str, int] | None = None
) -> DataFrame:
    """Amounts next to each label in the ``body``-th tbody (0-based) of every page.

    Takes the first row (by row number) whose first cell equals the label and
    parses the cell of each column in ``amount_cols`` (by default the second cell, as
    ``amount``): commas and spaces removed, digits only, else null.
    """
    amount_cols = amount_cols or {"amount": 1}
    texts = {name: f"{name}_text" for name in amount_cols}
    rows = (
        cells.where((F.col("tbody_no") == body) & F.col("col_no").isin(0, *amount_cols.values()))
        .groupBy(id_col, "row_no")
        .agg(
            F.max(F.when(F.col("col_no") == 0, F.col("text"))).alias("label"),
            *[F.max(F.when(F.col("col_no") == at, F.col("text"))).alias(texts[name]) for name, at in amount_cols.items()],
        )
        .where(F.col("label").isin(*labels))
    )
    first = rows.groupBy(id_col, "label").agg(*[F.min_by(x, "row_no").alias(x) for x in texts.values()])
    for name, text in texts.items():
        digits = F.regexp_replace(F.col(text), "[, ]", "")
        first = first.withColumn(name, F.when(digits.rlike("^[0-9]+$"), digits.try_cast("long")))
    return first


def header_table(cells: DataFrame, id_col: str, columns: dict[str, str], table_no: int = 0) -> DataFrame:
    """Rows of one table with its first row as header, projected to named columns.

    The header is the table's first row (head rows before body rows).
    ``columns`` maps a header text to an output column name; cells are matched
    to the header by column position with a join, then pivoted per row.
    """
    t = cells.where(F.col("table_no") == table_no).withColumn(
        "_row", F.struct(F.coalesce(F.col("tbody_no"), F.lit(-1)).alias("b"), F.col("row_no").alias("r"))
    )
    first = t.groupBy(id_col).agg(F.min("_row").alias("_h"))
    t = t.join(first, id_col)
    header = t.where(F.col("_row") == F.col("_h")).select(id_col, "col_no", F.col("text").alias("_name"))
    body = t.where(F.col("_row") != F.col("_h"))
    named = body.join(header.where(F.col("_name").isin(*columns)), [id_col, "col_no"])
    wide = named.groupBy(id_col, "_row").pivot("_name", list(columns)).agg(F.first("text"))
    return wide.select(id_col, *[F.col(h).alias(c) for h, c in columns.items()])


def attachment_links(pages: DataFrame, id_col: str, selector: str, nth: int = 0) -> DataFrame:
    """The ``nth`` (0-based) link matched by ``selector`` on every page, as written."""
    sel = selector if "@" in selector else f"{selector}@href"
    links = select_elements(pages, id_col, [sel])
    return links.where(F.col("position") == nth).select(id_col, F.col("value").alias("link"))

