"""Reference DuckDB SQL for the crawl queries that do not parse HTML."""

SUCCESSFUL_FETCH_LOG = (
    "SELECT url, 'fetched' AS status FROM page_fetches WHERE status_code < 400"
)

PAGE_ARCHIVE = """
SELECT file_name, url, fetch_id, coalesce(strlen(html_content), 0) AS size_bytes,
       count(*) OVER same_name AS write_count, count(DISTINCT url) OVER same_name AS url_count
FROM (SELECT *, translate(replace(replace(url, 'https://', ''), 'http://', ''), '/:', '__') || '.html' AS file_name
      FROM page_fetches WHERE status_code < 400)
WINDOW same_name AS (PARTITION BY file_name)
QUALIFY row_number() OVER (same_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
