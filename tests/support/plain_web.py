"""Pure-Python reference implementation of the crawl results, using the standard library's HTML parser."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

from tallyhouse.plans.web.site import EXAMPLE_WIKI


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    text: str = ""
    inside: list["Element"] = field(default_factory=list)


class Page(HTMLParser):
    """Collects all elements of an HTML page. An end tag closes only the innermost open element with that tag."""

    def __init__(self, html: str | None):
        super().__init__()
        self.elements: list[Element] = []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self.feed(html or "")
        self.close()

    def _enclosing(self) -> list[Element]:
        return [element for tag in ("div", "h1", "a") for element in self._open[tag]]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        for ancestor in self._enclosing():
            ancestor.inside.append(element)
        self.elements.append(element)
        self._open[tag].append(element)

    def handle_endtag(self, tag):
        if self._open[tag]:
            self._open[tag].pop()

    def handle_data(self, data):
        if not (self._open["script"] or self._open["style"]):
            for element in self._enclosing():
                element.text += data

    def find(self, tag: str, element_id: str) -> Element:
        matches = (
            e
            for e in self.elements
            if e.tag == tag and e.attributes.get("id") == element_id
        )
        return next(matches, Element(tag, {}))

    @property
    def hrefs(self) -> list[str]:
        return [
            e.attributes["href"]
            for e in self.elements
            if e.tag == "a" and "href" in e.attributes
        ]

    @property
    def headline(self) -> str:
        return self.find("h1", "firstHeading").text.strip()

    @property
    def categories(self) -> list[str]:
        return [
            e.text.strip()
            for e in self.find("div", "mw-normal-catlinks").inside
            if e.tag == "a"
        ][1:]

    @property
    def internal_links(self) -> int:
        return sum(href.startswith("/wiki/") for href in self.hrefs)

    @property
    def words(self) -> int:
        return len(re.findall(r"\w+", self.find("div", "mw-content-text").text))


parse = cache(Page)


def successes(fetches: list[dict]) -> list[dict]:
    """Return the successful fetches, oldest first."""
    successful = [
        fetch
        for fetch in fetches
        if fetch["status_code"] is not None and fetch["status_code"] < 400
    ]
    return sorted(successful, key=recency)


def recency(fetch: dict) -> tuple:
    return fetch["fetched_at"], fetch["fetch_id"]


def get_latest_fetches(fetches: list[dict]) -> dict[str, dict]:
    return {fetch["url"]: fetch for fetch in successes(fetches)}


def parse_latest_pages(fetches: list[dict]) -> dict[str, Page]:
    return {
        url: parse(fetch["html_content"])
        for url, fetch in get_latest_fetches(fetches).items()
    }


def absolute_links(fetch: dict) -> list[str]:
    hrefs = parse(fetch["html_content"]).hrefs
    resolved = [
        urljoin(fetch["url"], href) if href.startswith("/") else href for href in hrefs
    ]
    return [link for link in resolved if link.startswith("http")]


def extract_site_links(fetch: dict) -> list[str]:
    return [
        re.split("[?#]", link)[0]
        for link in absolute_links(fetch)
        if link.startswith(EXAMPLE_WIKI.prefix)
    ]


def enumerate_links(fetches: list[dict], extract_links) -> list[tuple]:
    return [
        (fetch["fetch_id"], fetch["url"], position, link)
        for fetch in successes(fetches)
        for position, link in enumerate(extract_links(fetch))
    ]


def edges(fetches: list[dict]) -> Counter:
    return Counter(
        (fetch["url"], link)
        for fetch in successes(fetches)
        for link in extract_site_links(fetch)
    )


def crawl(fetches: list[dict]) -> list[tuple]:
    depths = {EXAMPLE_WIKI.start_url: 0}
    graph = edges(fetches)
    queue = list(depths)
    for url in queue:
        for link in (dst for src, dst in graph if src == url and dst not in depths):
            depths[link] = depths[url] + 1
            queue.append(link)
    outcomes = {fetch["url"]: "failed" for fetch in fetches} | dict.fromkeys(
        get_latest_fetches(fetches), "fetched"
    )
    return [(url, depth, outcomes.get(url, "missing")) for url, depth in depths.items()]


def reference_page_rank(
    nodes: set, links: set[tuple], iterations: int = 20
) -> list[tuple]:
    links = {(src, dst) for src, dst in links if src != dst and {src, dst} <= nodes}
    out_degree = Counter(src for src, _ in links)
    in_degree = Counter(dst for _, dst in links)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contribs = Counter()
        for src, dst in links:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contribs[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def verdict(fetch: dict) -> str:
    page = parse(fetch["html_content"])
    violations = {
        "bad_status": fetch["status_code"] != 200,
        "empty": not (fetch["html_content"] or "").strip(),
        "missing_tags": not {"title", "body"}
        <= {element.tag for element in page.elements},
        "too_short": page.words < 50,
    }
    return next(
        (name for name, is_violated in violations.items() if is_violated), "valid"
    )


def reference_first_page_rows(fetches: list[dict]) -> list[tuple]:
    first_fetch_by_url = {fetch["url"]: fetch for fetch in reversed(successes(fetches))}
    pages = [
        (fetch, parse(fetch["html_content"])) for fetch in first_fetch_by_url.values()
    ]
    return [
        (
            f["url"],
            f["fetch_id"],
            p.headline,
            len(p.categories),
            p.internal_links,
            p.words,
        )
        for f, p in pages
    ]
