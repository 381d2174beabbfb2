"""DuckDB reference SQL for the backlog queries."""

from tallyhouse.functions.dates import MONTH_NAMES

_ORDERS_AND_MONTHS = rf"""
WITH trimmed AS (
    SELECT customer_name, model_series, trim(COLUMNS('order_|delivery_'), ' ') FROM plane_orders
), parsed AS (
    SELECT customer_name, model_series, list_position({list(MONTH_NAMES)}, lower(order_month)) AS month_no,
           try_cast(regexp_extract(COLUMNS('_year'), '^\d\d\d\d$') AS INT),
           coalesce(try_cast(regexp_extract(order_total, '^[+-]?\d+(\.\d+)?$') AS DOUBLE), 0) AS units
    FROM trimmed
), usable AS (
    SELECT *, make_date(order_year, month_no, 1) AS placed, make_date(delivery_year, 12, 1) AS delivered
    FROM parsed
    WHERE order_year BETWEEN 1678 AND 2261 AND delivery_year BETWEEN 1678 AND 2261 AND month_no IS NOT NULL
), months AS (
    SELECT last_day(unnest(range(min(placed), max(delivered), INTERVAL 1 MONTH))) AS month_end FROM usable
), backlog AS (
    SELECT month_end, coalesce(sum(units), 0) AS units
    FROM months LEFT JOIN usable ON placed <= month_end AND month_end < delivered GROUP BY month_end
)
"""

MONTHLY_BACKLOG = f"""{_ORDERS_AND_MONTHS}
SELECT strftime(month_end, '%Y-%m') AS year_month, units AS units_in_production FROM backlog
"""

_MONTH_COLUMNS = ", ".join(
    f"sum(units) FILTER (month(month_end) = {number}) AS units_{name}"
    for number, name in enumerate(MONTH_NAMES, 1)
)

BACKLOG_YEAR_MONTH_PIVOT = f"""{_ORDERS_AND_MONTHS}
SELECT year(month_end)::INT AS backlog_year, {_MONTH_COLUMNS} FROM backlog GROUP BY backlog_year
"""

BACKLOG_MONTH_YEAR_PIVOT = f"""
PIVOT ({_ORDERS_AND_MONTHS} SELECT month(month_end)::INT AS backlog_month, year(month_end) AS y, units FROM backlog)
ON y USING sum(units) ORDER BY backlog_month
"""

OPEN_ORDERS_BY_MODEL = f"""{_ORDERS_AND_MONTHS}
SELECT month_end, model_series, count(*) AS open_orders, count(DISTINCT customer_name) AS customers,
       sum(units) AS units
FROM months JOIN usable ON month_end BETWEEN placed AND delivered GROUP BY month_end, model_series
"""
