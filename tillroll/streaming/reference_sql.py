"""DuckDB statements of what the streaming jobs hold once everything has streamed.

They restate each job's definition over the landed `invoice_lines` view as a
batch query, independently of the streaming code.
"""

from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S

_COUNTED = """
, counted AS (SELECT * FROM sales
              WHERE invoice_ts IS NOT NULL AND received_at <= invoice_ts + INTERVAL 2 DAY)
"""

STREAM_APPEND_LINES_SQL = _S + "SELECT * FROM sales"

STREAM_HOURLY_REVENUE_SQL = _S + _COUNTED + """
SELECT date_trunc('hour', invoice_ts) AS window_start,
       date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices
FROM counted GROUP BY 1, 2
"""

STREAM_DAILY_COUNTRY_REVENUE_SQL = _S + _COUNTED + """
SELECT country, date_trunc('day', invoice_ts) AS window_start,
       date_trunc('day', invoice_ts) + INTERVAL 1 DAY AS window_end,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(DISTINCT customer_id) AS customers
FROM counted GROUP BY 1, 2, 3
"""

STREAM_SLIDING_REVENUE_SQL = _S + _COUNTED + """
, starts AS (SELECT line_amount,
                    unnest(generate_series(time_bucket(INTERVAL 6 HOUR, invoice_ts) - INTERVAL 18 HOUR,
                                           time_bucket(INTERVAL 6 HOUR, invoice_ts), INTERVAL 6 HOUR)) AS ws
             FROM counted)
SELECT ws AS window_start, ws + INTERVAL 24 HOUR AS window_end,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM starts GROUP BY 1, 2
"""

STREAM_CUSTOMER_SESSIONS_SQL = _S + _COUNTED + """
, ordered AS (SELECT *, CASE WHEN lag(invoice_ts) OVER w IS NULL
                              OR invoice_ts > lag(invoice_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
              FROM counted WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY invoice_ts
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
             FROM ordered)
SELECT customer_id, min(invoice_ts) AS session_start, max(invoice_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
FROM numbered GROUP BY customer_id, session_no
"""

STREAM_DEDUP_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       source_file, CAST(min(received_at) AS TIMESTAMP) AS received_at
FROM invoice_lines GROUP BY ALL
"""

STREAM_LATE_LINES_SQL = _S + """
SELECT invoice_no, stock_code, description, quantity_text AS quantity, invoice_date,
       unit_price_text AS unit_price, customer_id, country, source_file, received_at, invoice_ts,
       (epoch_us(received_at) - epoch_us(invoice_ts)) / 3600000000.0 AS lateness_hours
FROM parsed WHERE invoice_ts IS NOT NULL AND received_at > invoice_ts + INTERVAL 2 DAY
"""
