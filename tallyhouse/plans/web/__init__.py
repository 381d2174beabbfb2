"""Wiki crawling: link extraction, the link graph, the page archive, and page and category metadata.

Most jobs start from *fetches*, a table with one row per HTTP attempt.
"""
