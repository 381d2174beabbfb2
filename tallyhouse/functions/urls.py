"""URL resolution, domain matching and file naming. URLs are compared exactly, without escaping or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.nested import bind_once

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_AUTHORITY = "//[^/?#]*"
_URL_PARTS = rf"(?s)\A((?:{_SCHEME})?(?:{_AUTHORITY})?)([^?#]*)(.*)"


def resolve_root_relative_url(href: Column, base_url: Column) -> Column:
    """Resolve an ``href`` starting with ``/`` or ``//`` against ``base_url`` per RFC 3986; return others unchanged."""
    base_prefix = F.when(
        href.startswith("//"), F.regexp_extract(base_url, rf"\A{_SCHEME}", 0)
    ).otherwise(F.regexp_extract(base_url, rf"\A(?:{_SCHEME})?(?:{_AUTHORITY})?", 0))
    absolute_url = F.concat(base_prefix, href)
    return (
        F.when(~href.startswith("/"), href)
        .when(href.contains("/."), bind_once(absolute_url, _remove_dot_segments))
        .otherwise(absolute_url)
    )


def _remove_dot_segments(url: Column) -> Column:
    origin, path, query_and_fragment = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    return F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), query_and_fragment
    )


def host(url: Column) -> Column:
    """Extract the host from a URL, without user info or port. Unlike ``parse_url``, this accepts URLs with spaces."""
    return F.regexp_extract(
        url, rf"\A(?:{_SCHEME})?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )


def in_domain(url: Column, domain: str) -> Column:
    """Check whether the host is ``domain`` or one of its subdomains, matching whole domain labels only."""
    return F.concat(F.lit("."), host(url)).endswith(f".{domain}")


def without_query(url: Column) -> Column:
    """Strip the query string and fragment from ``url``."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def archive_name(url: Column) -> Column:
    """Build a flat file name for the page at ``url``. URLs that differ only in ``/``, ``:`` and ``_`` collide."""
    schemeless_url = F.replace(F.replace(url, F.lit("https://")), F.lit("http://"))
    return F.concat(F.translate(schemeless_url, "/:", "__"), F.lit(".html"))
