"""Extract tables of links, topics and job listings from crawled pages.

Each page is parsed once, keeping only the required values. Following a link is then a join on its URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.reuse import with_computed
from backhaul.functions.text import trim_white_space
from backhaul.functions.urls import resolve, strip_fragment
from backhaul.operators import ordered
from backhaul.operators.graphs import find_shortest_paths
from backhaul.operators.joins import get_latest_per_key, skew_safe_join
from backhaul.operators.page_records import (
    RecordSpec,
    Selector,
    ValueSpec,
    extract_records,
)
from backhaul.scratch import checkpoint

# Extraction specs for the forum and job sites.
TOPIC_LINKS = RecordSpec(
    Selector(css_class="topic_title", inside=Selector(element_id="topic_list")),
    {"title": ValueSpec(attribute="title"), "href": ValueSpec(attribute="href")},
)
TOPIC_TITLES = RecordSpec(Selector(css_class="topic_full_title"), {"text": ValueSpec()})
FIRST_COMMENT = RecordSpec(
    Selector(css_class="reply_content", first=True), {"text": ValueSpec()}
)
LAST_PAGE_NUMBER = RecordSpec(
    Selector("a", inside=Selector(css_class="options-pages"), from_end=2, first=True),
    {"text": ValueSpec()},
)
JOB_CARDS = RecordSpec(
    Selector(
        css_class="job-card-wrapper",
        inside=Selector(css_class="job-list-box", first=True),
    ),
    {
        "name": ValueSpec(Selector(css_class="job-name")),
        "area": ValueSpec(Selector(css_class="job-area")),
        "salary": ValueSpec(Selector(css_class="salary")),
        "href": ValueSpec(Selector("a"), attribute="href"),
        "company": ValueSpec(Selector(css_class="company-name")),
    },
)
ANCHORS = RecordSpec(Selector("a"), {"href": ValueSpec(attribute="href")})
PAGE_PARAMETER = "&page="
HOME_PAGE_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+/\z"


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL."""
    successful = fetches.where("status = 200 AND html IS NOT NULL").select(
        "fetch_id", "url", "html"
    )
    return get_latest_per_key(successful, ["url"], "fetch_id")


def _explode_records(
    pages: DataFrame, records: Column, *passthrough_columns: Column | str
) -> DataFrame:
    """Explode an array into one row per `record`, with its 1-based `position`."""
    exploded = pages.select(
        *passthrough_columns, F.posexplode(records).alias("position", "record")
    )
    return exploded.withColumn("position", F.col("position") + 1)


def topic_links(pages: DataFrame) -> DataFrame:
    """Extract the links from every forum listing, each with its absolute `topic_url`."""
    links = _explode_records(
        extract_records(pages, ["url"], links=TOPIC_LINKS),
        F.col("links"),
        F.col("url").alias("page_url"),
    )
    topic_url = resolve(F.col("page_url"), F.col("record.href"))
    return links.select(
        "page_url",
        "position",
        "record.title",
        "record.href",
        topic_url.alias("topic_url"),
    )


def extract_topic_details(pages: DataFrame) -> DataFrame:
    """Return forum listing links with the target page's title and first comment, or nulls if that page is missing."""
    extracted = extract_records(
        pages, ["url"], links=TOPIC_LINKS, titles=TOPIC_TITLES, comments=FIRST_COMMENT
    )
    parsed = checkpoint(
        extracted.select(
            "url",
            F.array_compact("links.href").alias("hrefs"),
            trim_white_space(F.array_join("titles.text", "")).alias("title"),
            trim_white_space(F.array_join("comments.text", "")).alias("comment1"),
        )
    )
    links = _explode_records(parsed, F.col("hrefs"), F.col("url").alias("page_url"))
    links = links.withColumn("href", resolve(F.col("page_url"), F.col("record"))).drop(
        "record"
    )
    joined = skew_safe_join(
        links.withColumn("url", strip_fragment(F.col("href"))),
        parsed.drop("hrefs"),
        "url",
        "left",
    )
    return joined.select("page_url", "position", "href", "title", "comment1")


def extract_job_listings(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nested job records from each search's result pages, and the ranges of missing result pages."""
    extracted = extract_records(
        pages, ["url"], last_page=LAST_PAGE_NUMBER, cards=JOB_CARDS
    )
    last_page_text = trim_white_space(F.get("last_page.text", 0))
    total_pages = F.regexp_extract(last_page_text, r"\A[+-]?[0-9]+", 0).try_cast("int")
    parsed = checkpoint(
        extracted.select("url", total_pages.alias("total_pages"), "cards")
    )

    url = F.col("url")
    searches = parsed.where(~url.contains(PAGE_PARAMETER) & (F.col("total_pages") > 0))
    searches = searches.select(url.alias("search_url"), "total_pages")
    search_url = F.substring_index(url, PAGE_PARAMETER, 1)
    page_no = F.substring_index(url, PAGE_PARAMETER, -1).try_cast("int")
    paginated = parsed.where(
        url == F.concat(search_url, F.lit(PAGE_PARAMETER), page_no.cast("string"))
    )
    paginated = paginated.select(
        search_url.alias("search_url"), page_no.alias("page_no"), "cards"
    )
    results = skew_safe_join(paginated, searches, "search_url").where(
        "page_no BETWEEN 1 AND total_pages"
    )

    page_url = F.concat(
        "search_url", F.lit(PAGE_PARAMETER), F.col("page_no").cast("string")
    )
    records = _explode_records(
        results, F.col("cards"), "search_url", "page_no", "total_pages"
    ).select(
        "search_url",
        "page_no",
        "position",
        "total_pages",
        F.struct("record.name", "record.area", "record.salary").alias("job"),
        resolve(page_url, F.col("record.href")).alias("link"),
        F.struct(F.col("record.company").alias("name")).alias("company"),
    )
    return records, _find_page_gaps(
        searches.withColumn("page_no", F.lit(0)).unionByName(results.drop("cards"))
    )


def _find_page_gaps(pages: DataFrame) -> DataFrame:
    """Return the ranges of missing page numbers. Each gap is one row, even if a search reports a billion pages."""
    running_functions = {"next_no": ordered.next_value(F.col("page_no"))}
    gaps = ordered.with_running_values(
        checkpoint(pages), ["search_url"], ["page_no"], running_functions
    ).selectExpr(
        "search_url",
        "page_no + 1L AS first_missing",
        "coalesce(next_no - 1L, total_pages) AS last_missing",
    )
    return gaps.where("first_missing <= last_missing")


def compute_click_depths(pages: DataFrame) -> DataFrame:
    """Compute each page's minimum click depth from a home page and the number of other pages linking to it."""
    extracted = extract_records(pages, ["url", "fetch_id"], anchors=ANCHORS)
    parsed = checkpoint(
        extracted.selectExpr(
            "fetch_id AS node", "url", "array_distinct(anchors.href) AS hrefs"
        )
    )
    links = parsed.select(
        "node", F.col("url").alias("base"), F.explode("hrefs").alias("href")
    )
    links = with_computed(
        links, "url", strip_fragment(resolve(F.col("base"), F.col("href")))
    )
    edges = skew_safe_join(
        links, parsed.selectExpr("url", "node AS target"), "url"
    ).where("node != target")
    edges = checkpoint(edges.select("node", "target").distinct())

    depths = find_shortest_paths(
        edges, parsed.where(F.col("url").rlike(HOME_PAGE_PATTERN)).select("node")
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("linked_from")
    )
    page_metrics = (
        parsed.select("node", "url")
        .join(depths, "node", "left")
        .join(in_degrees, "node", "left")
    )
    return page_metrics.selectExpr(
        "url", "depth", "coalesce(linked_from, 0) AS linked_from"
    )
