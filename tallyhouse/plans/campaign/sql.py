"""DuckDB reference SQL for the campaign queries."""

from itertools import combinations, product

from tallyhouse.plans.campaign.deposits import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS

_DEPOSIT_LABEL = "CASE deposit WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END"


def _column_profile_sql(column: str, kind: str) -> str:
    numeric_expr = f"{column}::DOUBLE" if kind == "numeric" else "NULL::DOUBLE"
    return f"""
SELECT '{column}' AS column_name, '{kind}' AS kind, count({column}) AS value_count,
       count(*) - count({column}) AS missing_count, count(DISTINCT {column}) AS distinct_count,
       avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS std_value, min({numeric_expr}) AS min_value,
       max({numeric_expr}) AS max_value
FROM bank_contacts
"""


BANK_COLUMN_PROFILE = "UNION ALL".join(
    [
        _column_profile_sql(column, "numeric")
        for column in ("contact_id", *NUMERIC_COLUMNS)
    ]
    + [
        _column_profile_sql(column, "text")
        for column in ("account_no", *CATEGORICAL_COLUMNS, "deposit")
    ]
)

BANK_NUMERIC_SUMMARY = "UNION ALL".join(f"""
SELECT '{column}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, max(v) AS max_value, quantile_cont(v, 0.25) AS p25, median(v) AS p50,
       quantile_cont(v, 0.75) AS p75
FROM (SELECT {column}::DOUBLE AS v FROM bank_contacts)
""" for column in NUMERIC_COLUMNS)

BANK_CATEGORY_SHARES = "UNION ALL".join(f"""
SELECT '{column}' AS column_name, {column} AS category, count(*) AS contacts,
       count(*) / (SELECT count(*) FROM bank_contacts) AS proportion
FROM bank_contacts GROUP BY {column}
""" for column in (*CATEGORICAL_COLUMNS, "deposit"))

BANK_CORRELATION_MATRIX = "UNION ALL".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS pair_count,
       if(isnan(corr({a}, {b})), NULL, corr({a}, {b})) AS correlation
FROM bank_contacts
""" for a, b in product(NUMERIC_COLUMNS, repeat=2))


def _bin_index_sql(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"""CASE WHEN {column} = {low} THEN 0 WHEN {column} = {high} THEN 29
                    ELSE 30 * ({column}::HUGEINT - {low}) // (({high})::HUGEINT - {low}) END::INT"""


BANK_PAIR_GRID = "UNION ALL".join(f"""
SELECT '{x}' AS x_column, '{y}' AS y_column, x_bin, y_bin, count(*) AS contacts
FROM (SELECT {_bin_index_sql(x)} AS x_bin, {_bin_index_sql(y)} AS y_bin FROM bank_contacts)
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY x_bin, y_bin
""" for x, y in combinations(("balance", "age", "duration"), 2))

BALANCE_HISTOGRAM = f"""
WITH span AS (
    SELECT count(balance) AS n, min(balance) = max(balance) AS flat, min(balance)::DOUBLE - flat::INT / 2 AS low,
           (max(balance)::HUGEINT - min(balance) + flat::INT) / 30 AS width
    FROM bank_contacts HAVING n > 0
), binned AS (
    SELECT CASE WHEN (SELECT flat FROM span) THEN 15 ELSE {_bin_index_sql("balance")} END AS bin
    FROM bank_contacts WHERE balance IS NOT NULL
), bins AS (
    SELECT *, (SELECT count(*) FROM binned WHERE bin = bin_no) AS contacts
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM span)
)
SELECT bin_no, low + bin_no * width AS lower_edge, low + (bin_no + 1) * width AS upper_edge, contacts,
       contacts / n / width AS density
FROM bins
"""

BALANCE_DENSITY = """
WITH span AS (
    SELECT min(balance)::DOUBLE AS low, max(balance)::DOUBLE AS high,
           stddev_samp(balance) * pow(count(balance), -0.2) AS h
    FROM bank_contacts HAVING low < high
), points AS (
    SELECT point_no, h, low + point_no * ((high - low) / 199) AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM span)
), curve AS (
    SELECT point_no, x,
           (SELECT avg(exp(-pow((x - balance) / h, 2) / 2)) FROM bank_contacts) / (h * sqrt(2 * pi())) AS y
    FROM points
)
SELECT point_no, x AS balance, CASE WHEN y < 1e-30 THEN 0 ELSE y END AS density FROM curve
"""

BALANCE_BOX_STATS = """
WITH members AS (
    SELECT education, balance FROM bank_contacts WHERE education IS NOT NULL
    UNION ALL SELECT NULL, balance FROM bank_contacts
), boxed AS (
    SELECT *, quantile_cont(balance, 0.25) OVER same AS p25, quantile_cont(balance, 0.5) OVER same AS p50,
           quantile_cont(balance, 0.75) OVER same AS p75,
           balance BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM members WHERE balance IS NOT NULL WINDOW same AS (PARTITION BY education)
)
SELECT education, count(*) AS contacts, p25, p50, p75, least(min(balance) FILTER (inside), p25) AS whisker_low,
       greatest(max(balance) FILTER (inside), p75) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM boxed GROUP BY education, p25, p50, p75
"""

BALANCE_EXTREMES = """
SELECT contact_id, age, job, balance, mean_balance,
       count(*) FILTER (balance > 2 * mean_balance) OVER () AS above_count,
       above_count / count(*) OVER () AS above_proportion
FROM (SELECT *, avg(balance) OVER () AS mean_balance FROM bank_contacts)
QUALIFY balance IS NOT NULL ORDER BY balance DESC, contact_id LIMIT 1
"""

BALANCE_ORDER_STATISTICS = """
WITH sorted AS (
    SELECT row_number() OVER (ORDER BY balance) - 1 AS k, balance FROM bank_contacts WHERE balance IS NOT NULL
)
SELECT * FROM sorted WHERE k IN (SELECT step * (SELECT max(k) FROM sorted) // 10 FROM range(11) steps(step))
"""

JOB_MEAN_BALANCE = """
SELECT job, avg(balance) AS avg_balance FROM bank_contacts WHERE balance > 2200 GROUP BY job
ORDER BY avg_balance DESC
"""

ACCOUNT_CHECKSUM_AUDIT = """
WITH checked AS (
    SELECT job, CASE WHEN regexp_full_match(account_no, '[0-9]+') THEN list_sum(list_transform(
               string_split(reverse(account_no), '')::INT[],
               lambda d, place: CASE WHEN place % 2 = 1 THEN d WHEN d > 4 THEN 2 * d - 9 ELSE 2 * d END
           )) % 10 END AS remainder
    FROM bank_contacts
)
SELECT job, count(*) FILTER (remainder = 0) AS valid_count, count(*) FILTER (remainder > 0) AS invalid_count,
       count(*) FILTER (remainder IS NULL) AS malformed_count
FROM checked GROUP BY job
"""

CONSECUTIVE_LONG_CALLS = """
WITH long_calls AS (
    SELECT contact_id, duration, lag(contact_id) OVER (ORDER BY contact_id) + 1 IS DISTINCT FROM contact_id AS opens
    FROM bank_contacts WHERE duration >= 100
), runs AS (
    SELECT contact_id, duration, max(contact_id) FILTER (opens) OVER (ORDER BY contact_id) AS run_start
    FROM long_calls
)
SELECT *, count(*) OVER (PARTITION BY run_start) AS run_length FROM runs QUALIFY run_length >= 3 ORDER BY contact_id
"""

DEPOSIT_BY_EDUCATION = f"""
SELECT education, count(*) FILTER (deposit = 'yes') AS yes_count, count(*) FILTER (deposit = 'no') AS no_count,
       count(*) - yes_count - no_count AS other_count, avg({_DEPOSIT_LABEL}) AS deposit_rate
FROM bank_contacts GROUP BY education
"""

BANK_GROUP_STATISTICS = f"""
SELECT marital, education, count({_DEPOSIT_LABEL}) AS decided_count, avg({_DEPOSIT_LABEL}) AS deposit_rate,
       count(age) AS age_count, avg(age) AS age_mean, stddev_samp(age) AS age_std, min(age) AS age_min,
       quantile_cont(age, 0.25) AS age_p25, median(age) AS age_median, quantile_cont(age, 0.75) AS age_p75,
       max(age) AS age_max
FROM bank_contacts WHERE marital IS NOT NULL AND education IS NOT NULL GROUP BY marital, education
"""

AGE_SLOT_STATISTICS = f"""
SELECT age_slot, slot_no, count(contact_id) AS contacts, avg({_DEPOSIT_LABEL}) AS deposit_rate,
       avg(balance) AS balance_mean, median(balance) AS balance_median
FROM (VALUES ('0-18', 1, 0, 18), ('19-25', 2, 18, 25), ('26-35', 3, 25, 35), ('36-50', 4, 35, 50),
             ('51+', 5, 50, 100)) slots(age_slot, slot_no, low, high)
LEFT JOIN bank_contacts ON age >= low AND age < high GROUP BY age_slot, slot_no
"""

CUMULATIVE_DEPOSIT_RATE = "UNION ALL".join(f"""
SELECT DISTINCT '{column}' AS column_name, {column}::BIGINT AS threshold,
       count(*) OVER (ORDER BY {column}) AS contacts,
       count(*) FILTER (deposit = 'yes') OVER (ORDER BY {column}) AS deposits, deposits / contacts AS cumulative_rate
FROM bank_contacts WHERE deposit IN ('yes', 'no') AND {column} IS NOT NULL
""" for column in ("balance", "age"))


def _levels(feature: str) -> str:
    decile = f"10 * (rank() OVER (ORDER BY {feature}) - 1) // nullif(count({feature}) OVER (), 0)"
    level = (
        feature
        if feature in CATEGORICAL_COLUMNS
        else f"CASE WHEN {feature} IS NOT NULL THEN {decile} END::VARCHAR"
    )
    return f"SELECT '{feature}' AS feature, {level} AS level, deposit FROM decided"


DEPOSIT_PREDICTOR_RANKING = f"""
WITH decided AS (SELECT * FROM bank_contacts WHERE deposit IN ('yes', 'no')),
joint AS (
    SELECT feature, level, deposit, count(*) / (SELECT count(*) FROM decided) AS p
    FROM ({" UNION ALL ".join(map(_levels, (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)))}) GROUP BY feature, level, deposit
), terms AS (
    SELECT feature, level,
           p * log2(p / sum(p) OVER (PARTITION BY feature, level) / sum(p) OVER (PARTITION BY feature, deposit)) AS bits
    FROM joint
)
SELECT feature, count(DISTINCT [level])::INT AS level_count, sum(bits) AS information_bits,
       (row_number() OVER (ORDER BY round(sum(bits), 9) DESC, feature))::INT AS feature_rank
FROM terms GROUP BY feature
"""

TOP_BALANCES_PER_JOB = """
SELECT contact_id, job, balance, dense_rank() OVER (PARTITION BY job ORDER BY balance DESC) AS balance_rank
FROM bank_contacts WHERE balance IS NOT NULL QUALIFY balance_rank <= 3
"""

HIGHER_EDUCATION_ACCOUNTS = (
    "SELECT contact_id, account_no FROM bank_contacts WHERE education = 'higher'"
)

CUMULATIVE_DEPOSIT_GRID = """
WITH used AS MATERIALIZED (
    SELECT balance, age, deposit, row_number() OVER (ORDER BY balance) AS by_balance,
           row_number() OVER (ORDER BY age) AS by_age
    FROM bank_contacts WHERE deposit IN ('yes', 'no') AND balance IS NOT NULL AND age IS NOT NULL
), positions AS (SELECT (k * (SELECT count(*) FROM used) + 99) // 100 FROM range(1, 101) AS steps(k))
SELECT balance_threshold, age_threshold, count(deposit) AS contacts, count(*) FILTER (deposit = 'yes') AS deposits,
       deposits / nullif(contacts, 0) AS cumulative_rate
FROM (SELECT DISTINCT balance AS balance_threshold FROM used WHERE by_balance IN (FROM positions))
CROSS JOIN (SELECT DISTINCT age AS age_threshold FROM used WHERE by_age IN (FROM positions))
LEFT JOIN used ON balance <= balance_threshold AND age <= age_threshold
GROUP BY balance_threshold, age_threshold
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, median({name}::DOUBLE) OVER ()) AS {name}"
    for name in ("age", "balance", "duration", "campaign")
)
_ENCODED_COLUMNS = ", ".join(
    f"dense_rank() OVER (ORDER BY coalesce({name}, 'unknown')) - 1 AS {name}_code"
    for name in ("job", "marital", "education", "housing", "loan", "prior_outcome")
)
CAMPAIGN_FEATURE_TABLE = f"""
SELECT contact_id, {_IMPUTED_COLUMNS}, {_ENCODED_COLUMNS}, CASE deposit WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM bank_contacts
"""
