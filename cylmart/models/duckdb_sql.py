"""DuckDB reference SQL for the feature queries, used to compute expected results in tests."""

from cylmart.exports.duckdb_sql import AUGUST_ORDER_LINES
from cylmart.warehouse.duckdb_sql import SALES

PRICE_FEATURES = f"""
SELECT orderid, serialno, price, producttype, productcategory, CAST(customerid AS varchar) AS customerid
FROM ({AUGUST_ORDER_LINES})
WHERE customerstatus = 'Active' AND price IS NOT NULL
"""

INDICATOR_NUMBERS = f"""
WITH features AS ({PRICE_FEATURES}), indicators AS (
    SELECT *, row_number() OVER (ORDER BY feature, level) - 1 AS number
    FROM (
        SELECT 1 AS feature, producttype AS level FROM features
        UNION SELECT 2, productcategory FROM features
        UNION SELECT 3, customerid FROM features
    )
    WHERE level IS NOT NULL
)
SELECT orderid, serialno, price,
       (SELECT number FROM indicators WHERE feature = 1 AND level = producttype) AS typeindex,
       (SELECT number FROM indicators WHERE feature = 2 AND level = productcategory) AS categoryindex,
       (SELECT number FROM indicators WHERE feature = 3 AND level = customerid) AS customerindex,
       (SELECT count(*) FROM indicators) AS width
FROM features
"""

DEMAND_AND_BASELINE = f"""
WITH sales AS (
    SELECT struct_pack(branchid, productid) AS series, CAST(strptime(dateid, '%Y%m%d') AS date) AS day,
           quantity AS sold, if(DATE '2024-08-01' - day BETWEEN 1 AND 56, quantity, 0) AS recent
    FROM ({SALES})
), asked AS (
    SELECT series, sum(recent) / 8 AS weekly, DATE '2024-08-01' + CAST(unnest(range(31)) AS int) AS day
    FROM (FROM sales WHERE day < '2024-08-01')
    GROUP BY series
)
SELECT a.series.branchid, a.series.productid, strftime(a.day, '%Y%m%d') AS dateid,
       (SELECT CAST(coalesce(sum(sold), 0) AS bigint) FROM sales s
        WHERE s.series IS NOT DISTINCT FROM a.series AND s.day = a.day) AS quantity,
       if(weekly = 0, 0, weekly * (SELECT coalesce(sum(recent), 0) FROM sales s WHERE isodow(s.day) = isodow(a.day))
           / (SELECT sum(recent) FROM sales)) AS baseline
FROM asked a
"""
