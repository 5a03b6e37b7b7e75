"""DuckDB reference queries that provide the expected results for the export tests."""

from cylmart.warehouse.duckdb_sql import SAME_DAY_LOGISTICS, union_facts_sql

ORDER_LINES = """
SELECT orderid, logisticsid, orderdate, serialno, price, productid, cylinderstatus, producttype, productcategory,
       customerstatus, customerid, region, province, city, barangay, branchname
FROM oltp_ordercylinder
JOIN oltp_customerorder USING (orderid)
JOIN oltp_cylinder USING (serialno)
JOIN oltp_product USING (productid)
JOIN oltp_customer USING (customerid)
JOIN oltp_area USING (areaid)
JOIN oltp_branch USING (branchid)
"""

AUGUST_ORDER_LINES = (
    f"{ORDER_LINES} WHERE orderdate BETWEEN '2024-08-01' AND '2024-08-31'"
)

DECEMBER_ORDER_LINES = (
    f"{ORDER_LINES} WHERE orderdate BETWEEN '2023-12-01' AND '2023-12-31'"
)

DELIVERIES = "SELECT oltp_logistics.*, restrictionno FROM oltp_logistics JOIN oltp_driver USING (driverid)"

AUGUST_DELIVERIES = (
    f"{DELIVERIES} WHERE deliverydate BETWEEN '2024-08-01' AND '2024-08-31'"
)

EXTRACT_TOTALS = f"""
SELECT 'customer_order' AS extractname, orderdate AS day, 'August_2024' AS period, count(*) AS rowcount,
       count(DISTINCT logisticsid) AS logisticsids, CAST(sum(price) AS decimal(28,2)) AS amount, NULL AS pickups
FROM ({AUGUST_ORDER_LINES})
GROUP BY orderdate
UNION ALL
SELECT 'logistics', deliverydate, 'August_2024', count(*), count(DISTINCT logisticsid), NULL, count(pickupdate)
FROM ({AUGUST_DELIVERIES})
GROUP BY deliverydate
"""

AUGUST_LOGISTICS = f"FROM ({SAME_DAY_LOGISTICS}) WHERE dateid LIKE '202408%'"

BACKFILL_TOTALS = f"""
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(orderdate)), DATE '2024-08-01', INTERVAL 1 MONTH)) AS month
    FROM oltp_customerorder
), exports AS (
    SELECT unnest(['sales', 'inventory', 'logistics']) AS facttable, month FROM months
)
SELECT e.facttable, strftime(month, '%B_%Y') AS period, count(dateid) AS rowcount,
       CAST(coalesce(sum(coalesce(f.quantity, availablequantity, deliveryquantity)), 0) AS bigint) AS quantity,
       CAST(coalesce(sum(f.revenue), 0) AS decimal(28,2)) AS revenue
FROM exports e
LEFT JOIN ({union_facts_sql()}) f ON f.facttable = e.facttable AND left(dateid, 6) = strftime(month, '%Y%m')
GROUP BY ALL
"""
