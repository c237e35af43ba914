"""Independent SQL statements of what the reports return, for DuckDB.

Each constant is one self-contained statement over the tables registered as
views under their own names (`shop_lines`, `product_list`). They are written
the plain way, with global windows and self-joins, and are checked against the
Spark reports in the tests at small scale. They are not used by the reports.
"""

from __future__ import annotations

# The clean sales table: positive quantities, first line per key, scope, derived columns.
CLEAN_SALES_CTE = """
clean AS (
  SELECT transaction_no, transaction_date, product_no, product_name, price, quantity,
         customer_no, country,
         CAST(price * quantity AS DECIMAL(23,2)) AS amount,
         strftime(transaction_date, '%Y-%m') AS year_month,
         strftime(transaction_date, '%a') AS day_of_week
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_no, product_no, quantity
      ORDER BY transaction_date ASC NULLS FIRST, price ASC NULLS FIRST,
               customer_no ASC NULLS FIRST, country ASC NULLS FIRST,
               product_name ASC NULLS FIRST) AS rn
    FROM shop_lines WHERE quantity > 0) d
  WHERE rn = 1 AND transaction_date < DATE '2019-12-01' AND country = 'United Kingdom')"""

# Deduplicated raw lines of all quantities, scopes and dates.
DEDUPLICATED_CTE = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_no, product_no, quantity
      ORDER BY transaction_date ASC NULLS FIRST, price ASC NULLS FIRST,
               customer_no ASC NULLS FIRST, country ASC NULLS FIRST,
               product_name ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS rn
    FROM shop_lines) d
  WHERE rn = 1)"""

RAW = "transaction_no, transaction_date, product_no, product_name, price, quantity, customer_no, country, loaded_at"


def _pct(num: str, den: str, factor: int = 100, suffix: str = "%") -> str:
    """Text of factor * num / den with two decimals, halves away from zero."""
    a = f"abs(CAST({num} AS HUGEINT))"
    b = f"abs(CAST({den} AS HUGEINT))"
    h = f"(({2 * factor * 100} * {a} + {b}) // (2 * {b}))"
    s = f"(sign(CAST({num} AS HUGEINT)) * sign(CAST({den} AS HUGEINT)))"
    text = f"format('{{:,.2f}}', CAST({s} * {h} AS DOUBLE) / 100.0)"
    if suffix:
        text = f"{text} || '{suffix}'"
    return f"CASE WHEN {den} IS NULL OR {num} IS NULL OR {den} = 0 THEN NULL ELSE {text} END"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


NULL_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS null_column, {RAW} FROM shop_lines WHERE {c} IS NULL"
    for c in RAW.split(", ")[:8]
)

SENTINEL_ROWS_SQL = f"SELECT {RAW} FROM shop_lines WHERE customer_no = '0'"

CANCELLED_STRICT_SQL = f"SELECT {RAW} FROM shop_lines WHERE transaction_no ILIKE '%C%' AND quantity <= 0"

CANCELLED_ANY_SQL = f"""SELECT {RAW} FROM shop_lines
WHERE coalesce(transaction_no ILIKE '%C%', false) OR coalesce(quantity <= 0, false)"""

DUPLICATE_ROWS_SQL = f"""SELECT {RAW}, CAST(flag AS INTEGER) AS duplicate_flag FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_no, product_no, quantity
    ORDER BY transaction_date ASC NULLS FIRST, price ASC NULLS FIRST, customer_no ASC NULLS FIRST,
             country ASC NULLS FIRST, product_name ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS flag
  FROM shop_lines) d
WHERE flag > 1"""

DEDUPLICATE_LINES_SQL = _with(DEDUPLICATED_CTE) + f"SELECT {RAW} FROM dedup"

DATA_QUALITY_AUDIT_SQL = """
WITH g AS (
  SELECT count(*) AS r, count(*) FILTER (WHERE quantity > 0) AS p
  FROM shop_lines GROUP BY transaction_no, product_no, quantity)
SELECT count(*) AS total_records,
  count(*) FILTER (WHERE transaction_no IS NULL) AS null_transaction_no,
  count(*) FILTER (WHERE transaction_date IS NULL) AS null_transaction_date,
  count(*) FILTER (WHERE product_no IS NULL) AS null_product_no,
  count(*) FILTER (WHERE product_name IS NULL) AS null_product_name,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE customer_no IS NULL) AS null_customer_no,
  count(*) FILTER (WHERE country IS NULL) AS null_country,
  count(*) FILTER (WHERE customer_no = '0') AS placeholder_customers,
  min(transaction_date) AS min_date, max(transaction_date) AS max_date,
  min(price) AS min_price, min(quantity) AS min_quantity,
  count(*) FILTER (WHERE transaction_no ILIKE '%C%' AND quantity <= 0) AS cancelled_strict,
  count(*) FILTER (WHERE coalesce(transaction_no ILIKE '%C%', false) OR coalesce(quantity <= 0, false)) AS cancelled_any,
  (SELECT CAST(coalesce(sum(r), 0) - count(*) AS BIGINT) FROM g) AS duplicate_surplus,
  count(*) FILTER (WHERE quantity > 0) AS positive_lines,
  (SELECT CAST(coalesce(sum(p), 0) - count(*) FILTER (WHERE p > 0) AS BIGINT) FROM g) AS duplicate_surplus_positive
FROM shop_lines"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product_no, count(*) AS line_count, count(DISTINCT transaction_no) AS transaction_count,
  min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM shop_lines
WHERE product_no IS NOT NULL AND product_no NOT IN (SELECT product_no FROM product_list)
GROUP BY product_no"""

PRODUCT_NAME_CONFLICTS_SQL = """
SELECT product_no, count(DISTINCT product_name) AS name_count,
  list_sort(list(DISTINCT product_name)) AS names, count(*) AS line_count
FROM shop_lines WHERE product_no IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_no HAVING count(DISTINCT product_name) >= 2"""

COUNTRY_NAME_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(country, '^\s+|\s+$', '', 'g'), ' +', ' ', 'g')) AS normal_form,
  count(DISTINCT country) AS variant_count, list_sort(list(DISTINCT country)) AS variants,
  count(*) AS line_count
FROM shop_lines WHERE country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2"""

LATE_ARRIVALS_SQL = """
WITH l AS (
  SELECT strftime(transaction_date, '%Y-%m') AS year_month,
    (epoch_us(loaded_at) - epoch_us(CAST(transaction_date AS TIMESTAMP))) / 3600000000.0 AS lag
  FROM shop_lines WHERE transaction_date IS NOT NULL)
SELECT year_month, count(*) AS total_lines, count(*) FILTER (WHERE lag > 48) AS late_lines,
  count(*) FILTER (WHERE lag > 48) / count(*) AS late_share, max(lag) AS max_lag_hours
FROM l GROUP BY year_month"""

SPLIT_TRANSACTIONS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT transaction_no, count(DISTINCT transaction_date) AS date_count,
  count(DISTINCT customer_no) AS customer_count, count(*) AS line_count,
  min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM clean WHERE transaction_no IS NOT NULL GROUP BY transaction_no
HAVING count(DISTINCT transaction_date) >= 2 OR count(DISTINCT customer_no) >= 2"""

AVERAGE_ORDER_VALUE_SQL = _with(CLEAN_SALES_CTE) + """
SELECT CAST(sum(amount) AS DECIMAL(33,2)) AS total_revenue,
  count(DISTINCT transaction_no) AS total_transactions,
  CASE WHEN count(DISTINCT transaction_no) = 0 THEN NULL
       ELSE CAST(sum(amount) AS DOUBLE) / count(DISTINCT transaction_no) END AS average_order_value
FROM clean"""

SALES_KPI_REPORT_SQL = _with(
    CLEAN_SALES_CTE,
    """t AS (SELECT
  CAST(sum(amount) AS DECIMAL(33,2)) AS total_revenue,
  count(DISTINCT transaction_no) AS total_transactions,
  count(DISTINCT customer_no) AS total_customers FROM clean)""",
    """r AS (SELECT count(*) AS repeat_customers FROM (
  SELECT customer_no FROM clean WHERE customer_no IS NOT NULL AND transaction_no IS NOT NULL
  GROUP BY customer_no HAVING count(DISTINCT transaction_no) > 1))""",
    """i AS (SELECT avg(date_diff('day', f, l) / (n - 1)) AS d FROM (
  SELECT customer_no, min(transaction_date) AS f, max(transaction_date) AS l, count(*) AS n
  FROM (SELECT DISTINCT customer_no, transaction_no, transaction_date FROM clean)
  GROUP BY customer_no HAVING count(*) >= 2))""",
) + f"""
SELECT total_revenue, total_transactions, total_customers,
  CASE WHEN total_transactions = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) / total_transactions END AS average_order_value,
  CASE WHEN total_customers = 0 THEN NULL ELSE total_transactions // total_customers END AS purchase_frequency,
  CASE WHEN total_customers = 0 THEN NULL ELSE total_transactions / total_customers END AS purchase_frequency_exact,
  repeat_customers,
  CASE WHEN total_customers = 0 THEN NULL ELSE repeat_customers / total_customers END AS repeat_purchase_rate,
  {_pct("repeat_customers", "total_customers")} AS repeat_purchase_rate_text,
  d AS average_days_between_purchases
FROM t, r, i"""

PURCHASE_HISTORY_SQL = _with(CLEAN_SALES_CTE) + """
SELECT customer_no, transaction_no, transaction_date, count(*) AS line_count,
  CAST(sum(amount) AS DECIMAL(33,2)) AS purchase_amount
FROM clean GROUP BY customer_no, transaction_no, transaction_date"""

REPEAT_CUSTOMERS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT customer_no, count(DISTINCT transaction_no) AS number_of_purchases
FROM clean WHERE transaction_no IS NOT NULL GROUP BY customer_no
HAVING count(DISTINCT transaction_no) >= 2"""

CUSTOMER_PURCHASE_INTERVALS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT customer_no, CAST(date_diff('day', min(transaction_date), max(transaction_date)) AS INTEGER) AS total_days_between_purchases,
  count(*) AS number_of_purchases,
  date_diff('day', min(transaction_date), max(transaction_date)) / (count(*) - 1) AS average_purchase_rate
FROM (SELECT DISTINCT customer_no, transaction_no, transaction_date FROM clean)
GROUP BY customer_no HAVING count(*) >= 2"""

TRANSACTION_TOTALS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT transaction_no, transaction_date, customer_no,
  CAST(sum(amount) AS DECIMAL(33,2)) AS transaction_amount, count(*) AS line_count
FROM clean GROUP BY transaction_no, transaction_date, customer_no"""

MONTHLY_SALES_TREND_SQL = _with(
    CLEAN_SALES_CTE,
    "m AS (SELECT year_month, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue FROM clean GROUP BY year_month)",
    "p AS (SELECT *, lag(revenue) OVER (ORDER BY year_month) AS prev FROM m)",
) + f"""
SELECT year_month, revenue,
  CASE WHEN prev = 0 THEN NULL ELSE CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS revenue_change,
  {_pct("(revenue - prev) * 100", "prev * 100")} AS revenue_change_text,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM p ORDER BY year_month"""

SALES_BY_WEEKDAY_SQL = _with(CLEAN_SALES_CTE) + """
SELECT day_of_week, count(DISTINCT transaction_no) AS number_of_transactions,
  CAST(sum(amount) AS DECIMAL(33,2)) AS revenue
FROM clean GROUP BY day_of_week
ORDER BY number_of_transactions DESC, revenue DESC NULLS LAST, day_of_week"""

SALES_BY_DAY_OF_MONTH_SQL = _with(CLEAN_SALES_CTE) + """
SELECT CAST(day(transaction_date) AS INTEGER) AS day_of_month, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue,
  count(DISTINCT transaction_no) AS number_of_transactions
FROM clean GROUP BY 1
ORDER BY revenue DESC NULLS LAST, number_of_transactions DESC, day_of_month"""

DAILY_SALES_SQL = _with(CLEAN_SALES_CTE) + """
SELECT transaction_date, strftime(transaction_date, '%a') AS day_of_week,
  CAST(sum(amount) AS DECIMAL(33,2)) AS revenue, count(DISTINCT transaction_no) AS number_of_transactions,
  count(DISTINCT customer_no) AS number_of_customers, count(*) AS number_of_lines
FROM clean GROUP BY transaction_date"""

ROLLING_30_DAY_REVENUE_SQL = _with(
    CLEAN_SALES_CTE,
    """d AS (SELECT transaction_date, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue
  FROM clean WHERE transaction_date IS NOT NULL GROUP BY transaction_date)""",
) + """
SELECT transaction_date, revenue, CAST(t AS DECIMAL(33,2)) AS trailing_revenue, CAST(t AS DOUBLE) / 30 AS trailing_daily_average
FROM (SELECT *, sum(revenue) OVER (ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS t FROM d)"""

WEEKDAY_BY_MONTH_REVENUE_SQL = _with(CLEAN_SALES_CTE) + "SELECT year_month,\n" + ",\n".join(
    f"  CAST(coalesce(sum(amount) FILTER (WHERE day_of_week = '{d}'), 0) AS DECIMAL(33,2)) AS {d.lower()}"
    for d in ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
) + ",\n  CAST(sum(amount) AS DECIMAL(33,2)) AS total\nFROM clean GROUP BY year_month"

MONTHLY_KPIS_SQL = _with(
    CLEAN_SALES_CTE,
    """f AS (SELECT strftime(min(transaction_date), '%Y-%m') AS year_month, customer_no
  FROM clean WHERE customer_no IS NOT NULL GROUP BY customer_no)""",
    "n AS (SELECT year_month, count(*) AS new_customers FROM f WHERE year_month IS NOT NULL GROUP BY year_month)",
    """m AS (SELECT year_month, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue,
  count(DISTINCT transaction_no) AS number_of_transactions,
  count(DISTINCT customer_no) AS number_of_customers FROM clean GROUP BY year_month)""",
) + """
SELECT m.year_month, revenue, number_of_transactions, number_of_customers,
  coalesce(new_customers, 0) AS new_customers,
  number_of_customers - coalesce(new_customers, 0) AS returning_customers,
  CASE WHEN number_of_transactions = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / number_of_transactions END AS average_order_value
FROM m LEFT JOIN n ON m.year_month = n.year_month"""

PRODUCT_SALES_RANKING_SQL = _with(CLEAN_SALES_CTE) + """
SELECT product_no, revenue, units, number_of_transactions, number_of_customers,
  CAST(dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT product_no, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT transaction_no) AS number_of_transactions, count(DISTINCT customer_no) AS number_of_customers
  FROM clean GROUP BY product_no)"""

TOP_PRODUCTS_PER_MONTH_SQL = _with(CLEAN_SALES_CTE) + """
SELECT year_month, product_no, revenue, CAST(r AS INTEGER) AS rank_in_month FROM (
  SELECT *, rank() OVER (PARTITION BY year_month ORDER BY revenue DESC) AS r FROM (
    SELECT year_month, product_no, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue FROM clean
    WHERE product_no IS NOT NULL AND amount IS NOT NULL GROUP BY year_month, product_no))
WHERE r <= 10"""

BASKET_SIZE_DISTRIBUTION_SQL = _with(
    CLEAN_SALES_CTE,
    """t AS (SELECT transaction_no, count(DISTINCT product_no) AS basket_size, sum(amount) AS amount
  FROM clean WHERE transaction_no IS NOT NULL GROUP BY transaction_no)""",
) + """
SELECT basket_size, count(*) AS number_of_transactions,
  count(*) / (SELECT count(*) FROM t) AS share_of_transactions,
  CAST(sum(amount) AS DECIMAL(33,2)) AS revenue
FROM t GROUP BY basket_size"""

NET_REVENUE_BY_MONTH_SQL = _with(
    DEDUPLICATED_CTE,
    """k AS (SELECT strftime(transaction_date, '%Y-%m') AS year_month, quantity, price * quantity AS v FROM dedup
  WHERE transaction_date < DATE '2019-12-01' AND country = 'United Kingdom'
    AND price IS NOT NULL AND quantity IS NOT NULL)""",
    """m AS (SELECT year_month,
  CAST(coalesce(sum(v) FILTER (WHERE quantity > 0), 0) AS DECIMAL(33,2)) AS gross_revenue,
  CAST(coalesce(-sum(v) FILTER (WHERE quantity < 0), 0) AS DECIMAL(33,2)) AS returns_value
  FROM k GROUP BY year_month)""",
) + """
SELECT year_month, gross_revenue, returns_value, CAST(gross_revenue - returns_value AS DECIMAL(33,2)) AS net_revenue,
  CASE WHEN gross_revenue = 0 THEN NULL ELSE CAST(returns_value AS DOUBLE) / CAST(gross_revenue AS DOUBLE) END AS return_share
FROM m"""

PRODUCT_RETURN_RATES_SQL = _with(DEDUPLICATED_CTE) + """
SELECT product_no,
  CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
  CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned,
  count(*) FILTER (WHERE quantity < 0) AS return_lines,
  CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) = 0 THEN NULL
    ELSE coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) / sum(quantity) FILTER (WHERE quantity > 0) END AS return_rate
FROM dedup WHERE product_no IS NOT NULL AND quantity IS NOT NULL GROUP BY product_no"""

COUNTRY_SALES_SUMMARY_SQL = _with(
    DEDUPLICATED_CTE.replace("FROM shop_lines) d", "FROM shop_lines WHERE quantity > 0) d"),
    "c AS (SELECT *, price * quantity AS amount FROM dedup WHERE transaction_date < DATE '2019-12-01')",
) + """
SELECT country, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue, count(DISTINCT transaction_no) AS number_of_transactions,
  count(DISTINCT customer_no) AS number_of_customers, count(*) AS number_of_lines,
  CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM c) AS DOUBLE) AS revenue_share
FROM c GROUP BY country"""

CATEGORY_SALES_SQL = _with(
    CLEAN_SALES_CTE,
    """j AS (SELECT c.*, CASE WHEN p.product_no IS NULL THEN 'unlisted' ELSE p.category END AS category
  FROM clean c LEFT JOIN product_list p ON c.product_no = p.product_no)""",
) + """
SELECT category, year_month, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
  count(DISTINCT customer_no) AS number_of_customers, count(DISTINCT transaction_no) AS number_of_transactions
FROM j GROUP BY category, year_month"""

UNSOLD_PRODUCTS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT * FROM product_list p
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.product_no = p.product_no)"""

PRICE_DEVIATIONS_SQL = _with(
    CLEAN_SALES_CTE,
    """j AS (SELECT c.*, p.unit_price FROM clean c JOIN product_list p ON c.product_no = p.product_no
  WHERE c.price IS NOT NULL AND p.unit_price IS NOT NULL)""",
) + """
SELECT product_no, any_value(unit_price) AS list_price, count(*) AS matched_lines,
  count(*) FILTER (WHERE price <> unit_price) AS deviating_lines,
  min(price) AS min_price, max(price) AS max_price,
  CAST(sum(unit_price * quantity) FILTER (WHERE price <> unit_price) AS DECIMAL(33,2)) AS revenue_at_list,
  CAST(sum(amount) FILTER (WHERE price <> unit_price) AS DECIMAL(33,2)) AS revenue_actual
FROM j GROUP BY product_no HAVING count(*) FILTER (WHERE price <> unit_price) > 0"""

CUSTOMER_ACTIVE_MONTHS_SQL = _with(CLEAN_SALES_CTE) + "SELECT DISTINCT customer_no, year_month FROM clean"

FIRST_PURCHASE_MONTH_SQL = _with(CLEAN_SALES_CTE) + """
SELECT customer_no, min(transaction_date) AS first_purchase_date,
  strftime(min(transaction_date), '%Y-%m') AS first_purchase_month
FROM clean GROUP BY customer_no"""

_COHORT_CTES = (
    CLEAN_SALES_CTE,
    """a AS (SELECT DISTINCT customer_no, year_month FROM clean WHERE customer_no IS NOT NULL)""",
    """f AS (SELECT customer_no, strftime(min(transaction_date), '%Y-%m') AS opening_period
  FROM clean WHERE customer_no IS NOT NULL GROUP BY customer_no)""",
    """s AS (SELECT opening_period, count(*) AS opening_customers FROM f GROUP BY opening_period)""",
)

COHORT_ACTIVITY_SQL = _with(*_COHORT_CTES) + """
SELECT f.opening_period, a.year_month AS retention_month, count(*) AS retained_customers
FROM a JOIN f ON a.customer_no = f.customer_no GROUP BY 1, 2"""

COHORT_RETENTION_SQL = _with(
    *_COHORT_CTES,
    """r AS (SELECT f.opening_period, a.year_month AS retention_month, count(*) AS retained_customers
  FROM a JOIN f ON a.customer_no = f.customer_no GROUP BY 1, 2)""",
) + f"""
SELECT r.opening_period, retention_month, opening_customers, retained_customers,
  retained_customers / opening_customers AS retention_rate,
  {_pct("retained_customers", "opening_customers")} AS retention_rate_text
FROM r LEFT JOIN s ON r.opening_period = s.opening_period"""

COHORT_REVENUE_SQL = _with(
    *_COHORT_CTES,
    """r AS (SELECT f.opening_period, c.year_month, CAST(sum(c.amount) AS DECIMAL(33,2)) AS revenue,
  count(DISTINCT c.customer_no) AS active_customers
  FROM clean c JOIN f ON c.customer_no = f.customer_no GROUP BY 1, 2)""",
) + """
SELECT r.opening_period, year_month,
  CAST((CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER))
     - (CAST(substr(r.opening_period, 1, 4) AS INTEGER) * 12 + CAST(substr(r.opening_period, 6, 2) AS INTEGER)) AS INTEGER)
     AS months_since_opening,
  opening_customers, active_customers, revenue,
  CAST(revenue AS DOUBLE) / opening_customers AS revenue_per_opening_customer
FROM r JOIN s ON r.opening_period = s.opening_period"""

CUSTOMER_CUMULATIVE_SPEND_SQL = _with(
    CLEAN_SALES_CTE,
    """m AS (SELECT customer_no, year_month, CAST(sum(amount) AS DECIMAL(33,2)) AS month_revenue
  FROM clean WHERE customer_no IS NOT NULL GROUP BY 1, 2)""",
) + """
SELECT customer_no, year_month, month_revenue,
  CAST(sum(month_revenue) OVER w AS DECIMAL(33,2)) AS cumulative_revenue,
  count(*) OVER w AS active_months_to_date
FROM m WINDOW w AS (PARTITION BY customer_no ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def segmentation_sql(source: str, as_of: str) -> str:
    """Segmentation of the lines of relation `source` against the date expression `as_of`."""
    return f"""
SELECT *,
  CASE recency_score WHEN 3 THEN '3-Active' WHEN 2 THEN '2-Hibernating' WHEN 1 THEN '1-Churned' END AS recency_label,
  CASE frequency_score WHEN 3 THEN '3-Most frequent' WHEN 2 THEN '2-Frequent' WHEN 1 THEN '1-Least frequent' END AS frequency_label,
  CASE monetary_score WHEN 3 THEN '3-Most spending' WHEN 2 THEN '2-Normal spending' WHEN 1 THEN '1-Least spending' END AS monetary_label,
  rfm_code,
  CASE
    WHEN rfm_code = '333' THEN 'Champions'
    WHEN rfm_code = '332' THEN 'Loyal Customers'
    WHEN rfm_code IN ('331', '323') THEN 'Potential Loyalists'
    WHEN rfm_code = '313' THEN 'Big Spenders'
    WHEN rfm_code = '233' THEN 'Can`t Lose Them'
    WHEN rfm_code LIKE '2_3' THEN 'At Risk'
    WHEN rfm_code LIKE '32_' THEN 'Normal'
    WHEN rfm_code LIKE '1__' THEN 'Lost'
    ELSE 'Undefined' END AS rfm_segment
FROM (
  SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_code
  FROM (
    SELECT *,
      CASE WHEN recency BETWEEN 0 AND 100 THEN 3 WHEN recency BETWEEN 101 AND 200 THEN 2
           WHEN recency BETWEEN 201 AND 370 THEN 1 ELSE 0 END AS recency_score,
      CASE WHEN frequency_percent_rank >= 0.8 THEN 3 WHEN frequency_percent_rank >= 0.5 THEN 2 ELSE 1 END AS frequency_score,
      CASE WHEN monetary_percent_rank >= 0.8 THEN 3 WHEN monetary_percent_rank >= 0.5 THEN 2 ELSE 1 END AS monetary_score
    FROM (
      SELECT *,
        percent_rank() OVER (ORDER BY frequency ASC NULLS FIRST) AS frequency_percent_rank,
        percent_rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS monetary_percent_rank
      FROM (
        SELECT customer_no, max(transaction_date) AS last_active_date,
          CAST(date_diff('day', max(transaction_date), {as_of}) AS INTEGER) AS recency,
          count(*) AS frequency, CAST(sum(v) AS DECIMAL(33,2)) AS monetary
        FROM (SELECT transaction_no, transaction_date, customer_no, sum(amount) AS v FROM {source}
              GROUP BY transaction_no, transaction_date, customer_no)
        GROUP BY customer_no))))"""


_SEGMENTS = segmentation_sql("clean", "(SELECT max(transaction_date) FROM clean)")

RFM_METRICS_SQL = _with(CLEAN_SALES_CTE) + """
SELECT customer_no, max(transaction_date) AS last_active_date,
  CAST(date_diff('day', max(transaction_date), (SELECT max(transaction_date) FROM clean)) AS INTEGER) AS recency,
  count(*) AS frequency, CAST(sum(v) AS DECIMAL(33,2)) AS monetary
FROM (SELECT transaction_no, transaction_date, customer_no, sum(amount) AS v FROM clean
      GROUP BY transaction_no, transaction_date, customer_no)
GROUP BY customer_no"""

RFM_PERCENT_RANKS_SQL = _with(CLEAN_SALES_CTE, f"seg AS ({_SEGMENTS})") + """
SELECT customer_no, last_active_date, recency, frequency, monetary, frequency_percent_rank, monetary_percent_rank
FROM seg"""

CUSTOMER_SEGMENTATION_SQL = _with(CLEAN_SALES_CTE, f"seg AS ({_SEGMENTS})") + """
SELECT customer_no, last_active_date, recency, frequency, monetary, frequency_percent_rank, monetary_percent_rank,
  recency_score, frequency_score, monetary_score, recency_label, frequency_label, monetary_label, rfm_code, rfm_segment
FROM seg"""

RFM_SEGMENT_SIZES_SQL = _with(CLEAN_SALES_CTE, f"seg AS ({_SEGMENTS})") + f"""
SELECT rfm_segment, customer_count,
  CASE WHEN total = 0 THEN NULL ELSE customer_count / total END AS proportion,
  {_pct("customer_count", "total")} AS proportion_text
FROM (SELECT rfm_segment, count(customer_no) AS customer_count, sum(count(customer_no)) OVER () AS total
      FROM seg GROUP BY rfm_segment)
ORDER BY customer_count DESC, rfm_segment"""

SEGMENT_MIGRATION_SQL = _with(
    CLEAN_SALES_CTE,
    "k AS (SELECT * FROM clean WHERE customer_no IS NOT NULL)",
    "b AS (SELECT * FROM k WHERE transaction_date < DATE '2019-06-01')",
    f"s1 AS ({segmentation_sql('b', '(SELECT max(transaction_date) FROM b)')})",
    f"s2 AS ({segmentation_sql('k', '(SELECT max(transaction_date) FROM k)')})",
) + """
SELECT coalesce(s1.rfm_segment, 'New') AS from_segment, s2.rfm_segment AS to_segment, count(*) AS customers
FROM s2 LEFT JOIN s1 ON s1.customer_no = s2.customer_no GROUP BY 1, 2"""

CUSTOMER_PROFILE_SQL = _with(
    CLEAN_SALES_CTE,
    f"seg AS ({_SEGMENTS})",
    """i AS (SELECT customer_no, date_diff('day', min(transaction_date), max(transaction_date)) / (count(*) - 1) AS average_purchase_rate
  FROM (SELECT DISTINCT customer_no, transaction_no, transaction_date FROM clean)
  GROUP BY customer_no HAVING count(*) >= 2)""",
    """a AS (SELECT customer_no, strftime(min(transaction_date), '%Y-%m') AS first_purchase_month,
  count(DISTINCT year_month) AS active_months, count(DISTINCT transaction_no) AS number_of_transactions,
  CAST(sum(quantity) AS BIGINT) AS total_units, count(DISTINCT product_no) AS distinct_products
  FROM clean WHERE customer_no IS NOT NULL GROUP BY customer_no)""",
) + """
SELECT a.customer_no, first_purchase_month, active_months, number_of_transactions, average_purchase_rate,
  last_active_date, recency, frequency, monetary, rfm_segment, total_units, distinct_products
FROM a JOIN seg ON a.customer_no = seg.customer_no LEFT JOIN i ON a.customer_no = i.customer_no"""

_BASKET_CTES = (
    CLEAN_SALES_CTE,
    """b AS (SELECT DISTINCT transaction_no, product_no FROM clean
  WHERE transaction_no IS NOT NULL AND product_no IS NOT NULL)""",
    "n AS (SELECT count(DISTINCT transaction_no) AS n FROM b)",
    "items AS (SELECT product_no AS item_id, count(*) AS item_count FROM b GROUP BY product_no)",
    """pairs AS (SELECT b1.product_no AS antecedent, b2.product_no AS consequent, count(*) AS pair_count
  FROM b b1 JOIN b b2 ON b1.transaction_no = b2.transaction_no AND b1.product_no <> b2.product_no
  GROUP BY 1, 2)""",
    """rules AS (SELECT p.antecedent, p.consequent, p.pair_count AS frequency,
    p.pair_count / i1.item_count AS confidence,
    CAST(CAST(p.pair_count AS HUGEINT) * n.n AS DOUBLE) / CAST(CAST(i1.item_count AS HUGEINT) * i2.item_count AS DOUBLE) AS lift,
    CAST(CAST(p.pair_count AS HUGEINT) * n.n - CAST(i1.item_count AS HUGEINT) * i2.item_count AS DOUBLE)
      / (CAST(n.n AS DOUBLE) * CAST(n.n AS DOUBLE)) AS leverage,
    i1.item_count AS antecedent_count, i2.item_count AS consequent_count, n.n AS total_transactions,
    CAST(p.pair_count AS HUGEINT) * n.n - CAST(i1.item_count AS HUGEINT) * i2.item_count AS excess
  FROM pairs p, n
  JOIN items i1 ON p.antecedent = i1.item_id JOIN items i2 ON p.consequent = i2.item_id
  WHERE p.pair_count * 50 >= n.n AND i1.item_count * 20 >= n.n AND i2.item_count * 20 >= n.n)""",
    """cross_sell AS (SELECT * FROM rules WHERE frequency * 2 >= antecedent_count AND excess > 0)""",
)

ITEM_SUPPORT_SQL = _with(*_BASKET_CTES) + """
SELECT item_id, item_count, item_count / n AS item_support, n AS total_transactions
FROM items, n WHERE item_count * 20 >= n"""

PAIR_SUPPORT_SQL = _with(*_BASKET_CTES) + """
SELECT antecedent, consequent, pair_count, pair_count / n AS pair_support, n AS total_transactions
FROM pairs, n WHERE pair_count * 50 >= n"""

ASSOCIATION_RULES_SQL = _with(*_BASKET_CTES) + """
SELECT antecedent, consequent, frequency, confidence, lift, leverage, antecedent_count, consequent_count,
  total_transactions FROM rules"""

CROSS_SELL_RECOMMENDATIONS_SQL = _with(*_BASKET_CTES) + f"""
SELECT antecedent, consequent, antecedent || ' ---> ' || consequent AS association_rule, frequency,
  confidence, lift, leverage, antecedent_count, consequent_count, total_transactions,
  {_pct("frequency", "antecedent_count")} AS confidence_text,
  {_pct("CAST(frequency AS HUGEINT) * total_transactions", "CAST(antecedent_count AS HUGEINT) * consequent_count", factor=1, suffix="")} AS lift_text
FROM cross_sell ORDER BY antecedent, confidence DESC, frequency DESC, consequent"""

PRODUCT_COOCCURRENCE_SQL = _with(*_BASKET_CTES) + """
SELECT antecedent AS product_a, consequent AS product_b, pair_count, i1.item_count AS count_a, i2.item_count AS count_b,
  pair_count / (i1.item_count + i2.item_count - pair_count) AS jaccard
FROM pairs JOIN items i1 ON antecedent = i1.item_id JOIN items i2 ON consequent = i2.item_id
WHERE antecedent < consequent AND pair_count >= 2"""

CUSTOMER_CROSS_SELL_CANDIDATES_SQL = _with(
    *_BASKET_CTES,
    """bought AS (SELECT DISTINCT customer_no, product_no FROM clean
  WHERE customer_no IS NOT NULL AND product_no IS NOT NULL)""",
) + """
SELECT o.customer_no, r.consequent AS product_no, max(r.confidence) AS best_confidence, max(r.lift) AS best_lift,
  count(*) AS supporting_rules
FROM bought o JOIN cross_sell r ON o.product_no = r.antecedent
WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.customer_no = o.customer_no AND x.product_no = r.consequent)
GROUP BY 1, 2"""

BUILD_CLEAN_SALES_SQL = _with(CLEAN_SALES_CTE) + "SELECT * FROM clean"

INGEST_SHOP_LINES_SQL = f"SELECT {RAW} FROM shop_lines"

QUARANTINE_INVALID_LINES_SQL = f"""
SELECT {RAW}, CASE
    WHEN transaction_no IS NULL THEN 'null_transaction_no'
    WHEN transaction_date IS NULL THEN 'null_transaction_date'
    WHEN product_no IS NULL THEN 'null_product_no'
    WHEN product_name IS NULL THEN 'null_product_name'
    WHEN price IS NULL THEN 'null_price'
    WHEN quantity IS NULL THEN 'null_quantity'
    WHEN customer_no IS NULL THEN 'null_customer_no'
    WHEN country IS NULL THEN 'null_country'
    WHEN customer_no = '0' THEN 'placeholder_customer'
    ELSE 'unknown_product'
  END AS reason
FROM shop_lines
WHERE transaction_no IS NULL OR transaction_date IS NULL OR product_no IS NULL OR product_name IS NULL
   OR price IS NULL OR quantity IS NULL OR customer_no IS NULL OR country IS NULL OR customer_no = '0'
   OR product_no NOT IN (SELECT product_no FROM product_list)"""

# Clean sales over both deliveries together.
_BOTH_DELIVERIES_CTE = CLEAN_SALES_CTE.replace(
    "FROM shop_lines WHERE quantity > 0",
    f"FROM (SELECT {RAW} FROM shop_lines UNION ALL SELECT {RAW} FROM shop_line_updates) WHERE quantity > 0",
)
INCREMENTAL_CLEAN_UPSERT_SQL = _with(_BOTH_DELIVERIES_CTE) + "SELECT * FROM clean"

_BEFORE_AND_AFTER_CTES = (CLEAN_SALES_CTE.replace("clean AS", "old AS"), _BOTH_DELIVERIES_CTE.replace("clean AS", "new AS"))

PUBLISH_CLEAN_SALES_VERSION_SQL = _with(*_BEFORE_AND_AFTER_CTES) + """
SELECT 'removed' AS change, * FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL SELECT 'added' AS change, * FROM (SELECT * FROM new EXCEPT SELECT * FROM old)"""

_MONTHLY_FIGURES = """SELECT year_month, coalesce(sum(amount), 0) AS revenue, count(DISTINCT transaction_no) AS transactions,
  count(DISTINCT customer_no) AS customers FROM"""

REFRESH_REPORTS_AFTER_DELIVERY_SQL = _with(
    *_BEFORE_AND_AFTER_CTES, f"a AS ({_MONTHLY_FIGURES} old GROUP BY ALL)", f"b AS ({_MONTHLY_FIGURES} new GROUP BY ALL)"
) + """
SELECT year_month, coalesce(a.revenue, 0) AS revenue_before, coalesce(b.revenue, 0) AS revenue_after,
  coalesce(b.revenue, 0) - coalesce(a.revenue, 0) AS revenue_change,
  coalesce(a.transactions, 0) AS transactions_before, coalesce(b.transactions, 0) AS transactions_after,
  coalesce(a.customers, 0) AS customers_before, coalesce(b.customers, 0) AS customers_after
FROM a FULL JOIN b USING (year_month)"""

STREAMING_CLEAN_SALES_SQL = BUILD_CLEAN_SALES_SQL

STREAMING_UPDATES_MERGE_SQL = INCREMENTAL_CLEAN_UPSERT_SQL

STREAMING_CANCELLATION_FEED_SQL = CANCELLED_ANY_SQL

STREAMING_CUSTOMER_RFM_SQL = RFM_METRICS_SQL

STREAMING_MONTHLY_REVENUE_SQL = _with(CLEAN_SALES_CTE) + """
SELECT year_month, CAST(sum(amount) AS DECIMAL(33,2)) AS revenue, count(DISTINCT transaction_no) AS number_of_transactions,
  count(DISTINCT customer_no) AS number_of_customers
FROM clean GROUP BY year_month"""

STREAMING_LATE_LINE_QUARANTINE_SQL = f"""
SELECT {RAW}, lag_hours FROM (
  SELECT *, (epoch_us(loaded_at) - epoch_us(CAST(transaction_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours
  FROM shop_lines)
WHERE transaction_date IS NULL OR lag_hours > 168"""

MATCH_CANCELLATIONS_TO_SALES_SQL = _with(
    DEDUPLICATED_CTE,
    "cancelled AS (SELECT *, row_number() OVER () AS id FROM dedup WHERE transaction_no ILIKE '%C%' AND quantity <= 0)",
    "sold AS (SELECT *, true AS found FROM dedup WHERE quantity > 0 AND (transaction_no NOT ILIKE '%C%' OR transaction_no IS NULL))",
    """matched AS (SELECT c.*, s.found, s.transaction_no AS sale_transaction_no, s.transaction_date AS sale_date, s.quantity AS sale_quantity,
    row_number() OVER (PARTITION BY c.id ORDER BY s.quantity = -c.quantity DESC NULLS LAST, s.transaction_date DESC NULLS LAST,
      s.quantity, s.transaction_no DESC NULLS LAST) AS place
  FROM cancelled c LEFT JOIN sold s ON s.customer_no = c.customer_no AND s.product_no = c.product_no
    AND s.transaction_date <= c.transaction_date AND s.quantity >= -c.quantity)""",
) + """
SELECT transaction_no, transaction_date, customer_no, product_no, quantity, found IS NOT NULL AS matched,
  sale_transaction_no, sale_date, sale_quantity, transaction_date - sale_date AS days_to_cancellation
FROM matched WHERE place = 1"""

FOLLOW_UP_PURCHASE_RULES_SQL = _with(
    CLEAN_SALES_CTE,
    "bought AS (SELECT DISTINCT customer_no, product_no, transaction_date AS day FROM clean WHERE customer_no IS NOT NULL AND product_no IS NOT NULL)",
    "opened AS (SELECT customer_no, product_no, min(day) AS day FROM bought GROUP BY ALL)",
    "n AS (SELECT count(DISTINCT customer_no) AS total_customers FROM bought)",
    "items AS (SELECT product_no, count(*) AS customers FROM opened GROUP BY ALL)",
    """pairs AS (SELECT a.product_no AS antecedent, b.product_no AS consequent, count(DISTINCT a.customer_no) AS frequency
  FROM opened a JOIN bought b ON a.customer_no = b.customer_no AND a.product_no <> b.product_no AND b.day > a.day GROUP BY ALL)""",
) + """
SELECT antecedent, consequent, frequency, frequency / a.customers AS confidence,
  CAST(frequency * total_customers AS DOUBLE) / (a.customers * b.customers) AS lift,
  a.customers AS antecedent_customers, b.customers AS consequent_customers, total_customers
FROM pairs, n JOIN items a ON a.product_no = antecedent JOIN items b ON b.product_no = consequent
WHERE a.customers * 20 >= total_customers AND b.customers * 20 >= total_customers AND frequency * 50 >= total_customers
  AND frequency * 2 >= a.customers AND frequency * total_customers > a.customers * b.customers"""

_ALL_COUNTRIES_CTE = CLEAN_SALES_CTE.replace(" AND country = 'United Kingdom'", "")

PRODUCT_AFFINITY_BY_COUNTRY_SQL = _with(
    _ALL_COUNTRIES_CTE,
    """b AS (SELECT DISTINCT country, transaction_no, product_no FROM clean
  WHERE country IS NOT NULL AND transaction_no IS NOT NULL AND product_no IS NOT NULL)""",
    "n AS (SELECT country, count(DISTINCT transaction_no) AS n FROM b GROUP BY ALL)",
    "items AS (SELECT country, product_no, count(*) AS c FROM b GROUP BY ALL)",
    """pairs AS (SELECT x.country, x.product_no AS antecedent, y.product_no AS consequent, count(*) AS frequency
  FROM b x JOIN b y ON x.country = y.country AND x.transaction_no = y.transaction_no AND x.product_no <> y.product_no GROUP BY ALL)""",
) + """
SELECT p.country, antecedent, consequent, frequency, frequency / i.c AS confidence,
  CAST(frequency * n AS DOUBLE) / (i.c * j.c) AS lift, CAST(frequency * n - i.c * j.c AS DOUBLE) / (n * n) AS leverage,
  i.c AS antecedent_count, j.c AS consequent_count, n AS total_transactions
FROM pairs p JOIN n ON n.country = p.country
JOIN items i ON i.country = p.country AND i.product_no = antecedent JOIN items j ON j.country = p.country AND j.product_no = consequent
WHERE frequency * 50 >= n AND i.c * 20 >= n AND j.c * 20 >= n AND frequency * 2 >= i.c AND frequency * n > i.c * j.c"""

MONTHLY_REVENUE_BRIDGE_SQL = _with(
    CLEAN_SALES_CTE,
    "spend AS (SELECT coalesce('c' || customer_no, '') AS who, year_month, sum(coalesce(amount, 0)) AS s FROM clean GROUP BY ALL)",
    "months AS (SELECT year_month, lag(year_month) OVER (ORDER BY year_month) AS previous FROM (SELECT DISTINCT year_month FROM spend))",
    """changes AS (SELECT m.year_month, coalesce(a.s, 0) AS old, coalesce(b.s, 0) AS new, a.who IS NOT NULL AS was, b.who IS NOT NULL AS is_now,
    EXISTS (SELECT 1 FROM spend e WHERE e.who = p.who AND e.year_month < m.year_month) AS known
  FROM months m CROSS JOIN (SELECT DISTINCT who FROM spend) p
  LEFT JOIN spend a ON a.who = p.who AND a.year_month = m.previous LEFT JOIN spend b ON b.who = p.who AND b.year_month = m.year_month)""",
) + """
SELECT year_month, sum(old) AS previous_revenue, coalesce(sum(new) FILTER (NOT known), 0) AS new_revenue,
  coalesce(sum(new) FILTER (known AND NOT was), 0) AS reactivated_revenue,
  coalesce(sum(new - old) FILTER (was AND is_now AND new > old), 0) AS expansion,
  coalesce(sum(new - old) FILTER (was AND is_now AND new < old), 0) AS contraction,
  coalesce(-sum(old) FILTER (was AND NOT is_now), 0) AS lost_revenue, sum(new) AS revenue
FROM changes GROUP BY year_month"""

PRODUCT_PRICE_HISTORY_SQL = _with(
    CLEAN_SALES_CTE,
    "l AS (SELECT * FROM clean WHERE product_no IS NOT NULL AND price IS NOT NULL)",
    """usual AS (SELECT product_no, year_month, price AS usual_price FROM (
    SELECT product_no, year_month, price, row_number() OVER (PARTITION BY product_no, year_month ORDER BY count(*) DESC, price DESC) AS place
    FROM l GROUP BY product_no, year_month, price) WHERE place = 1)""",
    """starts AS (SELECT *, lag(usual_price) OVER (PARTITION BY product_no ORDER BY year_month) AS previous_price FROM usual
  QUALIFY previous_price IS DISTINCT FROM usual_price)""",
    "periods AS (SELECT *, row_number() OVER (PARTITION BY product_no ORDER BY year_month) AS period_no FROM starts)",
) + """
SELECT l.product_no, period_no, usual_price, previous_price, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  count(*) AS line_count, count(*) FILTER (WHERE price < usual_price) AS discounted_lines,
  coalesce(sum((usual_price - price) * quantity) FILTER (WHERE price < usual_price), 0) AS discount_value
FROM l ASOF JOIN periods p ON l.product_no = p.product_no AND l.year_month >= p.year_month
GROUP BY l.product_no, period_no, usual_price, previous_price"""

_ALL_LINES = f"(SELECT {RAW} FROM shop_lines UNION ALL SELECT {RAW} FROM shop_line_updates)"

# The known lines are cleaned anew for each report date.
REVENUE_RESTATEMENTS_SQL = f"""
WITH dates AS (SELECT CAST(unnest(generate_series(
    (SELECT date_trunc('month', min(transaction_date)) FROM {_ALL_LINES}),
    (SELECT date_trunc('month', max(loaded_at)::TIMESTAMP) + INTERVAL 1 MONTH FROM {_ALL_LINES}), INTERVAL 1 MONTH)) AS DATE) AS reported_on),
first_lines AS (SELECT * FROM dates d JOIN {_ALL_LINES} l ON l.loaded_at::TIMESTAMP < d.reported_on AND quantity > 0
  QUALIFY row_number() OVER (PARTITION BY reported_on, transaction_no, product_no, quantity
    ORDER BY transaction_date NULLS FIRST, price NULLS FIRST, customer_no NULLS FIRST, country NULLS FIRST, product_name NULLS FIRST) = 1),
figures AS (SELECT strftime(transaction_date, '%Y-%m') AS year_month, reported_on, coalesce(sum(price * quantity), 0) AS revenue
  FROM first_lines WHERE transaction_date < DATE '2019-12-01' AND country = 'United Kingdom'
    AND date_trunc('month', transaction_date) < reported_on GROUP BY ALL)
SELECT f.year_month, f.reported_on, f.revenue, f.revenue - lag(f.revenue) OVER (PARTITION BY f.year_month ORDER BY f.reported_on) AS revenue_change,
  CAST(f.revenue AS DOUBLE) / nullif(CAST(e.revenue AS DOUBLE), 0) AS completeness
FROM figures f LEFT JOIN figures e ON e.year_month = f.year_month AND e.reported_on = (SELECT max(reported_on) FROM dates)"""

REPAIR_MISSING_VALUES_SQL = """
WITH found AS (SELECT l.*,
    (SELECT min(o.transaction_date) FROM shop_lines o WHERE o.transaction_no = l.transaction_no HAVING count(DISTINCT o.transaction_date) = 1) AS d,
    (SELECT min(o.customer_no) FROM shop_lines o WHERE o.transaction_no = l.transaction_no HAVING count(DISTINCT o.customer_no) = 1) AS c,
    (SELECT min(o.country) FROM shop_lines o WHERE o.transaction_no = l.transaction_no HAVING count(DISTINCT o.country) = 1) AS k,
    (SELECT min(p.product_no) FROM product_list p WHERE p.product_name = l.product_name HAVING count(*) = 1) AS p,
    coalesce((SELECT min(p.product_name) FROM product_list p WHERE p.product_no = l.product_no),
      (SELECT min(o.product_name) FROM shop_lines o WHERE o.product_no = l.product_no HAVING count(DISTINCT o.product_name) = 1)) AS n
  FROM shop_lines l)
SELECT transaction_no, coalesce(transaction_date, d) AS transaction_date, coalesce(product_no, p) AS product_no,
  coalesce(product_name, n) AS product_name, price, quantity, coalesce(customer_no, c) AS customer_no, coalesce(country, k) AS country, loaded_at,
  list_filter([CASE WHEN transaction_date IS NULL AND d IS NOT NULL THEN 'transaction_date' END,
    CASE WHEN product_no IS NULL AND p IS NOT NULL THEN 'product_no' END, CASE WHEN product_name IS NULL AND n IS NOT NULL THEN 'product_name' END,
    CASE WHEN customer_no IS NULL AND c IS NOT NULL THEN 'customer_no' END, CASE WHEN country IS NULL AND k IS NOT NULL THEN 'country' END],
    lambda x: x IS NOT NULL) AS repaired_columns
FROM found"""

RETURNS_BY_CUSTOMER_SQL = _with(
    DEDUPLICATED_CTE,
    """l AS (SELECT customer_no, price * abs(quantity::BIGINT) AS v, quantity <= 0 OR coalesce(transaction_no ILIKE '%C%', false) AS back
  FROM dedup WHERE customer_no IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL)""",
    """c AS (SELECT customer_no, count(*) FILTER (WHERE NOT back) AS purchase_lines, count(*) FILTER (WHERE back) AS return_lines,
    coalesce(sum(v) FILTER (WHERE NOT back), 0) AS purchased_value, coalesce(sum(v) FILTER (WHERE back), 0) AS returned_value
  FROM l GROUP BY customer_no)""",
) + """
SELECT customer_no, purchase_lines, return_lines, return_lines / (purchase_lines + return_lines) AS return_line_share,
  purchased_value, returned_value, CAST(returned_value AS DOUBLE) / nullif(CAST(purchased_value AS DOUBLE), 0) AS return_value_share,
  returned_value > purchased_value AS returns_outweigh
FROM c"""

COHORT_RETENTION_WEEKLY_SQL = _with(
    CLEAN_SALES_CTE,
    "w AS (SELECT DISTINCT customer_no, CAST(date_trunc('week', transaction_date) AS DATE) AS week FROM clean WHERE customer_no IS NOT NULL)",
    "f AS (SELECT customer_no, min(week) AS opening_week FROM w GROUP BY customer_no)",
    "s AS (SELECT opening_week, count(*) AS opening_customers FROM f GROUP BY opening_week)",
    "r AS (SELECT opening_week, week AS retention_week, count(*) AS retained_customers FROM w JOIN f USING (customer_no) GROUP BY ALL)",
) + f"""
SELECT opening_week, retention_week, opening_customers, retained_customers, retained_customers / opening_customers AS retention_rate,
  {_pct("retained_customers", "opening_customers")} AS retention_rate_text
FROM r JOIN s USING (opening_week)"""

_QUINTILE = "CASE WHEN {0} >= 0.8 THEN 5 WHEN {0} >= 0.6 THEN 4 WHEN {0} >= 0.4 THEN 3 WHEN {0} >= 0.2 THEN 2 ELSE 1 END"

RFM_QUINTILE_SCORES_SQL = _with(
    CLEAN_SALES_CTE,
    f"seg AS ({_SEGMENTS})",
    "ranked AS (SELECT *, percent_rank() OVER (ORDER BY recency DESC) AS recency_percent_rank FROM seg)",
    f"""q AS (SELECT *, {_QUINTILE.format("recency_percent_rank")} AS recency_quintile,
    {_QUINTILE.format("frequency_percent_rank")} AS frequency_quintile, {_QUINTILE.format("monetary_percent_rank")} AS monetary_quintile,
    concat(recency_quintile, frequency_quintile, monetary_quintile) AS quintile_code FROM ranked)""",
) + """
SELECT customer_no, recency_quintile, frequency_quintile, monetary_quintile, quintile_code,
  count(customer_no) OVER (PARTITION BY quintile_code) AS quintile_code_customers, recency_score, frequency_score, monetary_score,
  rfm_code, count(customer_no) OVER (PARTITION BY rfm_code) AS rfm_code_customers,
  rfm_segment, count(customer_no) OVER (PARTITION BY rfm_segment) AS rfm_segment_customers
FROM q"""
