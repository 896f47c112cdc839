"""The filings job: company list -> annual reports -> yearly line items -> trends.

Starts from landed data: the company table, the raw XML answers of the filing
search service and the fetched report pages.  Every company is processed at
once; nothing is looked up one company at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlab.functions.text import call_argument, listing_query, pad_code, query_param, trim_unicode
from demandlab.operators import pages as pg
from demandlab.session import materialize, write_table
from demandlab.sources import tables

FILING_FIELDS = ["crp_cls", "crp_nm", "crp_cd", "rpt_nm", "rcp_no", "flr_nm", "rcp_dt", "rmk"]
FILING_SCHEMA = "err_code string, list array<struct<{}>>".format(
    ", ".join(f"{f}: string" for f in FILING_FIELDS)
)
# Report-name prefix of an annual report ("business report").
ANNUAL_REPORT_PREFIX = "사업보고서"
SINCE = "20120101"
# Financial statement labels read from the reports: revenue, cost of sales, gross
# profit, operating profit, net income, total assets, total liabilities, total equity.
LINE_ITEM_LABELS = ["매출액", "매출원가", "매출총이익", "영업이익", "당기순이익", "자산총계", "부채총계", "자본총계"]


def clean_companies(companies: DataFrame) -> DataFrame:
    """Six-digit zero-padded codes and names trimmed of all surrounding white space."""
    return companies.select(
        pad_code(F.col("code")).alias("code"),
        trim_unicode(F.col("name")).alias("name"),
        "market",
        "industry",
        "listed_on",
    )


def company_codes_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_companies(tables.read_table(spark, root, "companies"))


def company_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Code per distinct name: the smallest code when a name is shared."""
    return company_codes_clean(spark, root).groupBy("name").agg(
        F.min("code").alias("code"), F.count(F.lit(1)).alias("matches")
    )


def parse_filings(responses: DataFrame) -> DataFrame:
    """One row per distinct receipt number from the search service's XML answers.

    Parsed on the JVM with ``from_xml``.  Copies of a filing (page borders,
    repeated responses) collapse; the copy of the latest response wins, then
    the highest page.
    """
    parsed = responses.select(
        "requested_at",
        "page_no",
        F.from_xml(
            F.col("body"), FILING_SCHEMA, {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
        ).alias("x"),
    ).where(F.col("x.err_code") == "000")
    filings = parsed.select("requested_at", "page_no", F.explode("x.list").alias("f")).where(
        F.col("f.rcp_no").isNotNull()
    )
    rank = F.struct("requested_at", "page_no")
    picked = filings.groupBy(F.col("f.rcp_no").alias("rcp_no")).agg(F.max_by("f", rank).alias("f"))
    return picked.select(*[F.col(f"f.{c}").alias(c) for c in FILING_FIELDS])


def filing_index(spark: SparkSession, root: str) -> DataFrame:
    return parse_filings(tables.read_table(spark, root, "filing_responses"))


def annual_reports(
    companies: DataFrame, filings: DataFrame, reports: DataFrame, since: str = SINCE
) -> DataFrame:
    """Annual-report filings of listed companies since ``since`` that have a report body."""
    annual = filings.where(
        F.col("rpt_nm").startswith(ANNUAL_REPORT_PREFIX) & (F.col("rcp_dt") >= F.lit(since))
    )
    joined = annual.join(
        companies.select(F.col("code").alias("crp_cd"), "code", "name"), "crp_cd"
    ).join(reports.select("rcp_no", "viewer_url"), "rcp_no")
    return joined.select("code", "name", "rcp_no", "rpt_nm", "rcp_dt", "viewer_url")


def annual_report_index(spark: SparkSession, root: str) -> DataFrame:
    return annual_reports(
        company_codes_clean(spark, root),
        filing_index(spark, root),
        tables.read_table(spark, root, "reports"),
    )


def report_viewer_params(spark: SparkSession, root: str) -> DataFrame:
    """Receipt and document numbers from each report's viewer link."""
    reports = tables.read_table(spark, root, "reports")
    return reports.select(
        "rcp_no",
        query_param(F.col("viewer_url"), "rcpNo").alias("url_rcp_no"),
        query_param(F.col("viewer_url"), "dcmNo").alias("dcm_no"),
    )


def report_table_cells(spark: SparkSession, root: str) -> DataFrame:
    return pg.html_cells(tables.read_table(spark, root, "reports"), "rcp_no")


def report_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Each label's amount from the second table body of every report."""
    return pg.line_items(report_table_cells(spark, root), LINE_ITEM_LABELS)


def metric_history(spark: SparkSession, root: str) -> DataFrame:
    """(company, label, receipt year, amount) from annual reports; written as a table."""
    reports = materialize(annual_report_index(spark, root), "annual-reports")
    # Only annual reports are parsed; parsing costs far more than the join.
    bodies = tables.read_table(spark, root, "reports").join(reports.select("rcp_no"), "rcp_no", "left_semi")
    items = pg.line_items(pg.html_cells(bodies, "rcp_no"), LINE_ITEM_LABELS)
    history = reports.join(items, "rcp_no").select(
        "code",
        "name",
        "rcp_no",
        "label",
        F.substring("rcp_no", 1, 4).try_cast("int").alias("year"),
        "amount",
    )
    return write_table(history, spark, "metric_history")


def restatements(reports: DataFrame, items: DataFrame) -> DataFrame:
    """Amounts beside the figure that the company's report of the next year gives for the same year.

    ``reports`` has ``code`` and ``rcp_no``; ``items`` has each report's ``current`` and ``prior``
    amount per label.  The latest report of a company and year counts.  Every report tells the
    amount of its own year and of the year before, so one grouping pairs them without a join.
    """
    year = F.substring("rcp_no", 1, 4).try_cast("int")
    latest = reports.groupBy("code", year.alias("year")).agg(F.max("rcp_no").alias("rcp_no"))
    sides = latest.join(items, "rcp_no").withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))

    def of(back: int, name: str) -> Column:
        return F.max(F.when(F.col("back") == back, F.col(name)))

    paired = sides.groupBy("code", "label", (F.col("year") - F.col("back")).alias("year")).agg(
        of(0, "rcp_no").alias("rcp_no"),
        of(1, "rcp_no").alias("next_rcp_no"),
        of(0, "current").alias("reported"),
        of(1, "prior").alias("restated"),
    )
    change = _ratio(F.col("restated") - F.col("reported"), F.abs("reported"))
    return paired.where("reported IS NOT NULL AND restated IS NOT NULL").withColumn("change", change)


def line_item_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Every reported amount against the next annual report's figure for that year, to reveal restatements."""
    reports = materialize(annual_report_index(spark, root), "annual-reports")
    bodies = tables.read_table(spark, root, "reports").join(reports.select("rcp_no"), "rcp_no", "left_semi")
    items = pg.line_items(pg.html_cells(bodies, "rcp_no"), LINE_ITEM_LABELS, amount_cols={"current": 1, "prior": 2})
    return restatements(reports, items)


def yearly_mean(history: DataFrame) -> DataFrame:
    return history.groupBy("code", "label", "year").agg(
        F.avg("amount").alias("mean_amount"), F.count(F.lit(1)).alias("reports")
    )


def metric_yearly_mean(spark: SparkSession, root: str) -> DataFrame:
    return yearly_mean(metric_history(spark, root))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def financial_ratios(means: DataFrame) -> DataFrame:
    """Revenue, its growth on the calendar year before, margins and debt ratio per company and year."""

    def amount(label: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col("mean_amount")))

    yearly = means.groupBy("code", "year").agg(
        amount("매출액").alias("revenue"),
        amount("영업이익").alias("_operating"),
        amount("당기순이익").alias("_net"),
        amount("부채총계").alias("_debt"),
        amount("자본총계").alias("_equity"),
    )
    by_year = Window.partitionBy("code").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("revenue").over(by_year))
    return yearly.withColumn("_before", before).select(
        "code",
        "year",
        "revenue",
        (_ratio(F.col("revenue"), F.col("_before")) - 1).alias("revenue_growth"),
        _ratio(F.col("_operating"), F.col("revenue")).alias("operating_margin"),
        _ratio(F.col("_net"), F.col("revenue")).alias("net_margin"),
        _ratio(F.col("_debt"), F.col("_equity")).alias("debt_ratio"),
    )


def company_financial_ratios(spark: SparkSession, root: str) -> DataFrame:
    return financial_ratios(metric_yearly_mean(spark, root))


def document_links(pages: DataFrame, viewer: str) -> DataFrame:
    """Address of each report's body, from the download link that starts its page's tools.

    ``pages`` has ``rcp_no`` and ``html``; ``viewer`` is the address of the report viewer.  The
    document number is null when the first link is no download or its arguments aren't digits.
    """
    click = pg.attachment_links(pages, "rcp_no", "a.tool@onclick")
    number = F.when(
        call_argument(F.col("link"), "openPdfDownload", 0).rlike(r"^[0-9]+\z"),
        call_argument(F.col("link"), "openPdfDownload", 1),
    )
    found = click.select("rcp_no", F.when(number.rlike(r"^[0-9]+\z"), number).alias("dcm_no"))
    address = F.concat(F.lit(f"{viewer}?rcpNo="), "rcp_no", F.lit("&dcmNo="), "dcm_no", F.lit("&eleId=11"))
    return pages.select("rcp_no").join(found, "rcp_no", "left").withColumn("document_url", address)


def linear_trend(history: DataFrame) -> DataFrame:
    """Least-squares line of amount on year per company and label (two years or more)."""
    pts = history.where(F.col("amount").isNotNull()).select(
        "code", "label", F.col("year").cast("double").alias("x"), F.col("amount").cast("double").alias("y")
    )
    return (
        pts.groupBy("code", "label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("x").alias("_years"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r2"),
        )
        .where(F.col("_years") >= 2)
        .drop("_years")
    )


def metric_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return linear_trend(metric_history(spark, root))


def company_list(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Company name and padded code rows from a downloaded company-list page.

    The page's first table has a header row; the columns named 회사명 (company
    name) and 종목코드 (stock code) are kept.
    """
    cells = pg.html_cells(pages, id_col)
    rows = pg.header_table(cells, id_col, {"회사명": "name", "종목코드": "code"})
    return rows.select("name", pad_code(F.col("code")).alias("code"))


def market_listing_queries(companies: DataFrame) -> DataFrame:
    """Listing-service query per market name of the company table, listed-only and all."""
    markets = companies.select("market").distinct()
    flags = F.explode(F.array(F.lit(False), F.lit(True))).alias("delisted")
    return markets.select("market", flags).select(
        "market", "delisted", listing_query(F.col("market"), F.col("delisted")).alias("query")
    )


def market_listing_query(spark: SparkSession, root: str) -> DataFrame:
    return market_listing_queries(tables.read_table(spark, root, "companies"))


# Reference SQL (DuckDB dialect, tables as views under their names); used by the tests.
COMPANY_CODES_CLEAN_SQL = r"""
SELECT CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
       regexp_replace(name, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g') AS name,
       market, industry, listed_on
FROM companies
"""

COMPANY_BY_NAME_SQL = f"""
SELECT name, min(code) AS code, count(*) AS matches
FROM ({COMPANY_CODES_CLEAN_SQL}) GROUP BY name
"""
