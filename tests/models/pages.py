"""Reference implementations of the scraping jobs, using ElementTree and XPath."""

import re
from collections import Counter
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.models.files import shortest_distances
from tests.support import read_distinct_sorted_rows


class _HtmlTreeParser(HTMLParser):
    """Minimal HTML parser for pages that omit end tags only on `p`, `li` and the void elements `meta`, `br` and `img`."""

    def __init__(self, html: str):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "li") and self.open[-1].tag == tag:
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("meta", "br", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def _load_pages(data_dir) -> dict[str, Element]:
    responses = (
        row
        for row in read_distinct_sorted_rows(data_dir, "crawled_pages")
        if row["status"] == 200 and row["html"] is not None
    )
    return {
        url: _HtmlTreeParser(html).open[0]
        for url, html in {row["url"]: row["html"] for row in responses}.items()
    }


def _find_by_class(root: Element, name: str, path: str = ".//*") -> list[Element]:
    return [
        element
        for element in dict.fromkeys(root.findall(path))
        if name in element.get("class", "").split()
    ]


def _text(elements: list[Element]) -> str:
    return "".join(text for element in elements for text in element.itertext())


def _find_topic_links(page: Element) -> list[Element]:
    return _find_by_class(page, "topic_title", ".//*[@id='topic_list']//*")


def scrape_topic_links(data_dir):
    for url, page in _load_pages(data_dir).items():
        for position, link in enumerate(_find_topic_links(page), 1):
            href = link.get("href")
            yield url, position, link.get("title"), href, (
                None if href is None else urljoin(url, href)
            )


def scrape_topic_details(data_dir):
    pages = _load_pages(data_dir)
    for url, page in pages.items():
        hrefs = (
            urljoin(url, link.get("href"))
            for link in _find_topic_links(page)
            if "href" in link.attrib
        )
        for position, href in enumerate(hrefs, 1):
            if (topic := pages.get(urldefrag(href).url)) is None:
                yield url, position, href, None, None
            else:
                title = _find_by_class(topic, "topic_full_title")
                comment = _find_by_class(topic, "reply_content")[:1]
                yield url, position, href, _text(title).strip(), _text(comment).strip()


def _total_pages(page: Element) -> int:
    for pager in _find_by_class(page, "options-pages"):
        children = [child for child in pager if child.tag != "text"]
        if len(children) > 1 and children[-2].tag == "a":
            return int(re.match(r"[0-9]*", _text(children[-2:-1]).strip())[0] or 0)
    return 0


def scrape_job_listings(data_dir):
    pages = _load_pages(data_dir)
    for search_url, page_count in (
        (url, _total_pages(page)) for url, page in pages.items() if "&page=" not in url
    ):
        for page_no in range(1, page_count + 1):
            url = f"{search_url}&page={page_no}"
            containers = (
                _find_by_class(pages[url], "job-list-box")[:1] if url in pages else []
            )
            for position, card in enumerate(
                (
                    card
                    for container in containers
                    for card in _find_by_class(container, "job-card-wrapper")
                ),
                1,
            ):
                first_matches = (
                    _find_by_class(card, name)[:1]
                    for name in ("job-name", "job-area", "salary", "company-name")
                )
                *job_fields, company = (
                    _text(match) if match else None for match in first_matches
                )
                href = next(
                    (anchor.get("href") for anchor in card.findall(".//a")), None
                )
                yield search_url, page_no, position, page_count, *job_fields, (
                    None if href is None else urljoin(url, href)
                ), company


def crawl_depth(data_dir):
    pages = _load_pages(data_dir)
    links = {
        url: {
            urldefrag(urljoin(url, anchor.get("href"))).url
            for anchor in page.findall(".//a[@href]")
        }
        - {url}
        for url, page in pages.items()
    }
    depths = shortest_distances(
        links, {url for url in pages if re.fullmatch(r"\w+://[^/?#]+/", url)}
    )
    in_degrees = Counter(target for targets in links.values() for target in targets)
    return [(url, depths.get(url), in_degrees[url]) for url in pages]


MODELS = (scrape_topic_links, scrape_topic_details, scrape_job_listings, crawl_depth)
