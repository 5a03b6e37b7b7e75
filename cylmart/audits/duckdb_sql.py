"""DuckDB reference queries that the tests compare audit results against."""

from cylmart.warehouse.duckdb_sql import (
    DIMENSION_MEMBERS,
    SALES,
    SAME_DAY_LOGISTICS,
    union_facts_sql,
)

_SHARED_KEY = (
    "struct_pack(dateid, customerid, areaid, productid, cylindertypeid) AS shared"
)

RECONCILED_FACTS = f"""
WITH sold AS (
    SELECT {_SHARED_KEY}, CAST(sum(quantity) AS bigint) AS quantity, CAST(sum(revenue) AS decimal(28,2)) AS revenue
    FROM ({SALES})
    GROUP BY ALL
), moved AS (
    SELECT {_SHARED_KEY}, CAST(sum(deliveryquantity) AS bigint) AS deliveryquantity,
           CAST(sum(pickupquantity) AS bigint) AS pickupquantity
    FROM ({SAME_DAY_LOGISTICS})
    GROUP BY ALL
)
SELECT unnest(coalesce(s.shared, m.shared)),
       CASE WHEN m.shared IS NULL THEN 'sales_only' WHEN s.shared IS NULL THEN 'logistics_only' ELSE 'both' END
       AS presence,
       quantity, revenue, deliveryquantity, pickupquantity, deliveryquantity / quantity AS samedayshare
FROM sold s FULL JOIN moved m ON s.shared IS NOT DISTINCT FROM m.shared
"""

ORPHAN_KEYS = f"""
WITH checked (facttable, keycolumns) AS (
    VALUES ('sales', ['customerid', 'branchid', 'paymentid', 'areaid', 'productid', 'cylindertypeid']),
           ('inventory', ['productid', 'cylindertypeid']),
           ('logistics', ['customerid', 'areaid', 'productid', 'cylindertypeid', 'driverid'])
), uses AS (
    FROM ({union_facts_sql()}) UNPIVOT INCLUDE NULLS (
        keyvalue FOR keycolumn IN (customerid, branchid, paymentid, areaid, productid, cylindertypeid, driverid)
    )
)
SELECT facttable, keycolumn, keyvalue, count(*) AS factrows, min(dateid) AS firstdateid, max(dateid) AS lastdateid
FROM uses JOIN checked USING (facttable)
ANTI JOIN ({DIMENSION_MEMBERS}) ON dimension || 'id' = keycolumn AND id = keyvalue
WHERE list_contains(keycolumns, keycolumn)
GROUP BY ALL
"""

SALES_COVERAGE = """
SELECT o.branchid,
       CASE WHEN o.orderid IS NULL THEN 'unknown_order' WHEN c.serialno IS NULL THEN 'unknown_serial'
            WHEN b.branchid IS NULL THEN 'unknown_branch' WHEN a.areaid IS NULL THEN 'unknown_area'
            ELSE 'counted' END AS outcome,
       count(*) AS linecount, count(*) - count(price) AS unpricedlines, CAST(sum(price) AS decimal(28,2)) AS amount
FROM oltp_ordercylinder
LEFT JOIN oltp_customerorder o USING (orderid)
LEFT JOIN oltp_cylinder c USING (serialno)
LEFT JOIN oltp_branch b USING (branchid)
LEFT JOIN oltp_area a USING (areaid)
GROUP BY ALL
"""

REUSED_DOCUMENT_NUMBERS = """
SELECT documentreferencenumber, count(DISTINCT orderid) AS ordercount, count(DISTINCT customerid) AS customers,
       count(DISTINCT branchid) AS branches, min(orderid) AS firstorderid, min(orderdate) AS firstdate,
       max(orderdate) AS lastdate, CAST(sum(price) AS decimal(28,2)) AS amount
FROM oltp_customerorder LEFT JOIN oltp_ordercylinder USING (orderid)
GROUP BY ALL
HAVING ordercount > 1
"""

DUPLICATE_CUSTOMERS = """
WITH RECURSIVE keyed AS (
    SELECT customerid, regexp_replace(contactnumber, '[^0-9]', '', 'g') AS digits,
           translate(replace(customername, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM oltp_customer
), links (one, other) AS (
    SELECT a.customerid, b.customerid FROM keyed a JOIN keyed b USING (name) WHERE name <> ''
    UNION
    SELECT a.customerid, b.customerid FROM keyed a JOIN keyed b USING (digits) WHERE length(digits) >= 7
), reached (customerid, member) AS (
    SELECT customerid, customerid FROM keyed
    UNION
    SELECT customerid, other FROM reached JOIN links ON one = member
)
SELECT customerid, customername, min(member) AS groupid, count(*) AS groupsize
FROM reached JOIN oltp_customer USING (customerid)
GROUP BY ALL
"""

PRICE_OUTLIERS = """
WITH lines AS (
    SELECT orderid, serialno, price, productid, cylindertypeid, strftime(orderdate, '%Y-%m') AS month
    FROM oltp_ordercylinder JOIN oltp_customerorder USING (orderid) JOIN oltp_cylinder USING (serialno)
), compared AS (
    SELECT *, quantile_disc(if(price > 0, price, NULL), 0.5) OVER (PARTITION BY productid, cylindertypeid, month)
              AS usualprice
    FROM lines
)
SELECT *, CASE WHEN price IS NULL THEN 'missing' WHEN price <= 0 THEN 'not_positive'
               WHEN CAST(price AS decimal(28,2)) * 2 < usualprice THEN 'low'
               WHEN price > CAST(usualprice AS decimal(28,2)) * 2 THEN 'high' END AS reason
FROM compared
WHERE reason IS NOT NULL
"""
