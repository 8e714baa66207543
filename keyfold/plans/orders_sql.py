"""Reference SQL (DuckDB) for the order jobs, over a view named ``order_feed``."""

from __future__ import annotations

from keyfold.plans.duckdb_fragments import running_sum, total, fields, java_text, number

# One row per record with its parsed fields, reason and large-order tax.
_ORDERS = f"""
records AS (SELECT DISTINCT seq, value FROM order_feed),
split AS (SELECT seq, value, {fields('value')} AS p FROM records),
parsed AS (SELECT seq, value, len(p) AS nf, p[1] AS customer, {number('p[2]')} AS amount FROM split),
classified AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN nf < 2 THEN 'too_few_fields'
                 WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM parsed),
large AS (
  SELECT seq, customer, amount, amount + 0.1::DOUBLE * amount AS taxed
  FROM classified WHERE reason IS NULL AND amount > 100),
taxed AS (SELECT *, customer || '-' || {java_text('taxed')} AS label FROM large)
"""


def _totals(key: str) -> str:
    return f"""
WITH {_ORDERS},
summed AS (SELECT {key}, count(*) AS n, {total('taxed')} AS total FROM taxed GROUP BY {key})
SELECT {key}, n, total, {java_text('total')} AS total_text FROM summed
"""


def _history(key: str) -> str:
    return f"""
WITH {_ORDERS},
running AS (
  SELECT seq, {key},
         count(*) OVER (PARTITION BY {key} ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n,
         {running_sum('taxed', key)} AS total
  FROM taxed)
SELECT seq, {key}, n, total, {java_text('total')} AS total_text FROM running
"""


ORDER_LINES_PARSED_SQL = f"""
WITH {_ORDERS}
SELECT seq, customer, amount FROM classified WHERE reason IS NULL
"""

ORDER_REJECTS_SQL = f"""
WITH {_ORDERS}
SELECT seq, value, reason FROM classified WHERE reason IS NOT NULL
"""

ORDERS_LARGE_SQL = f"""
WITH {_ORDERS}
SELECT seq, customer, amount FROM large
"""

ORDERS_TAXED_SQL = f"""
WITH {_ORDERS}
SELECT seq, customer, amount, taxed, label FROM taxed
"""

ORDER_TOTALS_BY_LABEL_SQL = _totals("label")

ORDER_TOTALS_BY_CUSTOMER_SQL = _totals("customer")

ORDER_HISTORY_BY_LABEL_SQL = _history("label")

ORDER_HISTORY_BY_CUSTOMER_SQL = _history("customer")

ORDER_STAGE_COUNTS_SQL = f"""
WITH {_ORDERS},
labelled AS (
  SELECT c.seq, c.reason IS NULL AS well_formed, c.amount, c.customer, t.label
  FROM classified c LEFT JOIN taxed t ON c.seq = t.seq)
SELECT count(*) AS records,
       count(*) FILTER (WHERE well_formed) AS well_formed,
       count(*) FILTER (WHERE well_formed AND amount > 100) AS large,
       count(*) FILTER (WHERE NOT well_formed) AS rejected,
       count(DISTINCT CASE WHEN well_formed AND amount > 100 THEN customer END) AS customers,
       count(DISTINCT label) AS labels
FROM labelled
"""

ORDER_TAX_SCENARIOS_SQL = f"""
WITH {_ORDERS},
scenarios AS (
  SELECT min_amount::DOUBLE AS min_amount, tax_rate::DOUBLE AS tax_rate
  FROM (SELECT unnest([50, 100, 200]) AS min_amount), (SELECT unnest([0.05, 0.1, 0.2]) AS tax_rate))
SELECT min_amount, tax_rate, count(seq) AS orders, count(DISTINCT customer) AS customers,
       coalesce(sum(tax_rate * amount), 0) AS tax,
       coalesce(sum(amount + tax_rate * amount), 0) AS total
FROM scenarios
LEFT JOIN (SELECT * FROM classified WHERE reason IS NULL) ON amount > min_amount
GROUP BY min_amount, tax_rate
"""

ORDER_TOTALS_RECONCILED_SQL = f"""
WITH {_ORDERS},
numbered AS (
  SELECT seq, row_number() OVER (PARTITION BY ts, key, value ORDER BY seq) > 1 AS retry
  FROM (SELECT DISTINCT seq, ts, key, value FROM order_feed))
SELECT customer, count(*) FILTER (WHERE NOT retry) AS n,
       sum(taxed) FILTER (WHERE NOT retry) AS total,
       count(*) FILTER (WHERE retry) AS retries,
       coalesce(sum(taxed) FILTER (WHERE retry), 0) AS retried_total
FROM taxed JOIN numbered USING (seq) GROUP BY customer
"""
