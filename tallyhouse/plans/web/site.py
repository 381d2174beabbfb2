"""URL and page layout configuration for a crawled site."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    """A wiki's article URL ``prefix`` and the seed URL for crawling it."""

    prefix: str
    start_url: str


@dataclass(frozen=True)
class PageLayout:
    """The path prefix of internal links and the HTML element IDs of an article's sections."""

    article_path: str = "/wiki/"
    headline_id: str = "firstHeading"
    content_id: str = "mw-content-text"
    categories_id: str = "mw-normal-catlinks"


WIKI_LAYOUT = PageLayout()
EXAMPLE_WIKI = Site(
    "https://en.wiki.example/wiki/", "https://en.wiki.example/wiki/Start_Page"
)
