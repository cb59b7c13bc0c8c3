"""Extract records from crawled pages. Malformed pages are parsed on a best-effort basis and never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.urls import strip_fragment
from backhaul.operators import scraping
from backhaul.operators.page_records import may_contain_names
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import publish, publish_all
from backhaul.sources.tables import read_table, repartition_if_small


def _read_latest_pages(
    spark: SparkSession, data_dir: str, *target_names: str
) -> DataFrame:
    """Read the latest pages, blanking HTML that cannot contain any of `target_names` to cut shuffle and parse costs."""
    fetches = read_table(spark, data_dir, "crawled_pages")
    html = F.col("html")
    if target_names:
        fetches = fetches.where(html.isNotNull()).withColumn(
            "html", F.when(may_contain_names(html, target_names), html).otherwise("")
        )
    return scraping.get_latest_pages(repartition_if_small(fetches, "url"))


@job
def scrape_topic_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the topic links from the crawled forum listings.

    Returns one row per link in each URL's latest successful fetch, in page order, with its title, href and absolute
    URL.
    """
    links = scraping.topic_links(_read_latest_pages(spark, data_dir, "topic_list"))
    return publish(links, f"{resolve_output_folder(spark, out_dir)}/topic_links")


@job
def scrape_topic_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the title and first comment of each listed forum topic.

    Returns one row per link. Both fields are empty if missing from the topic page and null if the page was not
    crawled. Uncrawled pages are listed in `missing_pages`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    topics = publish(
        scraping.extract_topic_details(_read_latest_pages(spark, data_dir)),
        f"{out_dir}/topics",
    )
    missing_pages = topics.where("title IS NULL AND href IS NOT NULL").select(
        strip_fragment(F.col("href")).alias("url")
    )
    publish(missing_pages.distinct(), f"{out_dir}/missing_pages")
    return topics


@job
def scrape_job_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the job listings from all result pages of the crawled searches.

    Each search's page count comes from its pagination controls. Returns one row per job card, with null for missing
    fields. Ranges of uncrawled pages are listed in `missing_pages`.
    """
    listings, missing_pages = scraping.extract_job_listings(
        _read_latest_pages(spark, data_dir, "options-pages", "job-list-box")
    )
    published = publish_all(
        {"jobs": listings, "missing_pages": missing_pages},
        resolve_output_folder(spark, out_dir),
    )
    return published["jobs"].selectExpr(
        "search_url",
        "page_no",
        "position",
        "total_pages",
        "job.name AS job_name",
        "job.area AS job_area",
        "job.salary",
        "link",
        "company.name AS company_name",
    )


@job
def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawled page's click depth and the number of pages that link to it.

    `depth` is the minimum number of clicks from any site's home page, or null if the page is unreachable.
    """
    return scraping.compute_click_depths(_read_latest_pages(spark, data_dir))
