"""DuckDB reference queries that produce the expected results for the report tests."""

from cylmart.exports.duckdb_sql import AUGUST_LOGISTICS
from cylmart.orders.duckdb_sql import LOANS
from cylmart.warehouse.duckdb_sql import SALES, SALES_KEY, SALES_WITH_PRODUCTS

_AUGUST_SALES = f"FROM ({SALES}) WHERE dateid LIKE '202408%'"
_MONTHLY_SALES = f"SELECT *, date_trunc('month', strptime(dateid, '%Y%m%d')) AS firstday FROM ({SALES})"


def _statistics_sql(source_query: str, *columns: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS columnname, count(x) AS valuecount, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
               quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
               max(x) AS maximum
        FROM (SELECT CAST({name} AS double) AS x FROM ({source_query}))
        """ for name in columns)


def _average_revenue_sql(attribute: str) -> str:
    return f"""
    SELECT {attribute}, avg(revenue) AS avgrevenue,
           CAST(row_number() OVER (ORDER BY avg(revenue) NULLS LAST, {attribute}) AS int) AS position
    FROM ({SALES_WITH_PRODUCTS})
    WHERE {attribute} IS NOT NULL
    GROUP BY {attribute}
    """


REVENUE_STATISTICS = _statistics_sql(SALES_WITH_PRODUCTS, "revenue")
AUGUST_SALES_STATISTICS = _statistics_sql(_AUGUST_SALES, "quantity", "revenue")
AUGUST_LOGISTICS_STATISTICS = _statistics_sql(
    AUGUST_LOGISTICS, "deliveryquantity", "pickupquantity"
)
AVERAGE_REVENUE_BY_TYPE = _average_revenue_sql("producttype")
AVERAGE_REVENUE_BY_CATEGORY = _average_revenue_sql("productcategory")

AUGUST_DAILY_REVENUE = f"""
SELECT dateid, CAST(coalesce(sum(revenue), 0) AS decimal(28,2)) AS revenue,
       CAST(row_number() OVER (ORDER BY dateid DESC) AS int) AS position
FROM ({_AUGUST_SALES})
GROUP BY dateid
"""

AUGUST_SALES_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY {SALES_KEY.replace(",", " NULLS FIRST,")} NULLS FIRST) AS int) AS position, *
FROM ({_AUGUST_SALES})
QUALIFY position <= 5
"""

AREA_ROLLUP = f"""
SELECT CAST(4 - bit_count(grouping(region, province, city, barangay)) AS int) AS depth,
       region, province, city, barangay, CAST(sum(quantity) AS bigint) AS quantity,
       CAST(sum(revenue) AS decimal(28,2)) AS revenue, count(DISTINCT customerid) AS customers
FROM ({SALES}) JOIN oltp_area USING (areaid)
GROUP BY ROLLUP (region, province, city, barangay)
HAVING count(*) > 0
"""

BRANCH_GROWTH = f"""
WITH months AS (
    SELECT branchid, firstday, CAST(sum(quantity) AS bigint) AS quantity,
           CAST(coalesce(sum(revenue), 0) AS decimal(28,2)) AS revenue
    FROM ({_MONTHLY_SALES})
    GROUP BY ALL
)
SELECT m.branchid, strftime(m.firstday, '%Y-%m') AS month, branchname, m.quantity, m.revenue,
       p.revenue AS previousrevenue, (m.revenue - p.revenue) / CAST(nullif(p.revenue, 0) AS double) AS growth,
       CAST(sum(m.revenue) OVER (PARTITION BY m.branchid, year(m.firstday) ORDER BY m.firstday) AS decimal(28,2))
       AS yeartodate
FROM months m
JOIN oltp_branch b ON b.branchid = m.branchid
LEFT JOIN months p ON p.branchid = m.branchid AND p.firstday + INTERVAL 1 MONTH = m.firstday
"""

TOP_CUSTOMERS = f"""
SELECT codename AS salespersonname,
       CAST(row_number() OVER (PARTITION BY codename ORDER BY revenue DESC, customerid) AS int) AS position,
       customerid, customername, revenue,
       revenue / CAST(nullif(sum(revenue) OVER (PARTITION BY codename), 0) AS double) AS share
FROM (SELECT customerid, CAST(sum(revenue) AS decimal(28,2)) AS revenue FROM ({SALES}) GROUP BY ALL)
JOIN oltp_customer USING (customerid)
JOIN oltp_codelist ON listname = 'salesperson' AND codeid = salespersonid
WHERE revenue IS NOT NULL
QUALIFY position <= 5
"""

PAYMENT_MIX = f"""
SELECT *, revenue / CAST(nullif(sum(revenue) OVER (PARTITION BY month), 0) AS double) AS share
FROM (
    SELECT strftime(firstday, '%Y-%m') AS month, p.codename AS paymenttype, customertype,
           CAST(sum(s.quantity) AS bigint) AS quantity, CAST(coalesce(sum(s.revenue), 0) AS decimal(28,2)) AS revenue,
           coalesce(sum(s.quantity * t.cylindervolume), 0) AS volume
    FROM ({_MONTHLY_SALES}) s
    LEFT JOIN oltp_customer USING (customerid)
    LEFT JOIN oltp_codelist p ON p.listname = 'payment' AND p.codeid = paymentid
    LEFT JOIN oltp_codelist t ON t.listname = 'cylindertype' AND t.codeid = cylindertypeid
    GROUP BY ALL
)
"""

DELIVERY_TIMES = """
SELECT driverid, month, drivername, deliveries, sameday, misdated, list_avg(waits) AS meandays,
       waits[(9 * len(waits) + 9) // 10] AS p90days, list_max(waits) AS maxdays
FROM (
    SELECT driverid, strftime(deliverydate, '%Y-%m') AS month, count(*) AS deliveries,
           count(*) FILTER (deliverydate = orderdate) AS sameday,
           count(*) FILTER (deliverydate < orderdate) AS misdated,
           list_sort(list(CAST(deliverydate - orderdate AS int)) FILTER (deliverydate >= orderdate)) AS waits
    FROM oltp_customerorder JOIN oltp_logistics USING (logisticsid)
    WHERE deliverydate IS NOT NULL
    GROUP BY ALL
) LEFT JOIN oltp_driver USING (driverid)
"""

BACKLOG = """
SELECT orderid, branchid, customerid, orderdate, l.logisticsid IS NOT NULL AS haslogistics,
       CAST(DATE '2024-09-19' - orderdate AS int) AS agedays, count(serialno) AS linecount,
       CAST(sum(price) AS decimal(28,2)) AS amount
FROM oltp_customerorder LEFT JOIN oltp_logistics l USING (logisticsid) LEFT JOIN oltp_ordercylinder USING (orderid)
WHERE deliverydate IS NULL
GROUP BY ALL
"""

OUTSTANDING_LOANS = f"""
SELECT customerid, customername, count(*) AS loans, count(DISTINCT serialno) AS cylinders,
       count(*) FILTER (days <= 30) AS upto30, count(*) FILTER (days BETWEEN 31 AND 90) AS upto90,
       count(*) FILTER (days > 90) AS over90, min(deliverydate) AS oldestdelivery
FROM (SELECT *, DATE '2024-09-19' - deliverydate AS days FROM ({LOANS})) LEFT JOIN oltp_customer USING (customerid)
WHERE pickupdate IS NULL
GROUP BY ALL
"""

TURNAROUND = f"""
SELECT productid, cylindertypeid, count(DISTINCT serialno) AS cylinders, count(*) AS loans,
       count(*) FILTER (daysout >= 0) AS returned, avg(daysout) FILTER (daysout >= 0) AS meandaysout,
       count(*) FILTER (daysidle >= 0) AS reissued, avg(daysidle) FILTER (daysidle >= 0) AS meandaysidle
FROM (
    SELECT serialno, pickupdate - deliverydate AS daysout,
           lead(deliverydate) OVER (PARTITION BY serialno ORDER BY deliverydate, orderid) - pickupdate AS daysidle
    FROM ({LOANS})
) JOIN oltp_cylinder USING (serialno)
GROUP BY ALL
"""

DOUBLE_BOOKINGS = f"""
WITH loans AS (
    SELECT *, row_number() OVER (PARTITION BY serialno ORDER BY deliverydate, orderid) AS place FROM ({LOANS})
)
SELECT later.serialno, later.orderid, later.customerid, later.deliverydate, count(*) AS stillout,
       count(*) FILTER (earlier.pickupdate IS NULL) AS neverreturned
FROM loans later JOIN loans earlier ON earlier.serialno = later.serialno AND earlier.place < later.place
WHERE coalesce(earlier.pickupdate > later.deliverydate, true)
GROUP BY ALL
"""

DAILY_INVENTORY = f"""
WITH loans AS ({LOANS}), cylinder_days AS (
    SELECT *, unnest(generate_series(DATE '2023-09-01', DATE '2024-08-31', INTERVAL 1 DAY)) AS day FROM oltp_cylinder
)
SELECT strftime(day, '%Y%m%d') AS dateid, productid, cylindertypeid,
       count(*) FILTER (NOT isout) AS availablequantity, count(*) FILTER (isout) AS unavailablequantity
FROM (
    SELECT *, EXISTS (
        FROM loans l WHERE l.serialno = c.serialno AND deliverydate <= day AND coalesce(pickupdate > day, true)
    ) AS isout
    FROM cylinder_days c
)
GROUP BY ALL
"""

# Exact counts that the active customers report approximates.
ACTIVE_CUSTOMERS = """
SELECT branchid, strftime(orderdate, '%Y-%m') AS month, count(*) AS linecount,
       count(DISTINCT customerid) AS customers, count(DISTINCT serialno) AS cylinders
FROM oltp_ordercylinder JOIN oltp_customerorder USING (orderid)
GROUP BY CUBE (branchid, month)
HAVING count(*) > 0
"""

RETENTION = f"""
WITH sales AS (
    SELECT customerid, firstday, revenue AS earned, min(firstday) OVER (PARTITION BY customerid) AS joined
    FROM ({_MONTHLY_SALES})
), cohorts AS (
    SELECT joined, count(DISTINCT customerid) AS cohortsize,
           unnest(generate_series(joined, (SELECT max(s.firstday) FROM sales s), INTERVAL 1 MONTH)) AS firstday
    FROM sales
    GROUP BY joined
)
SELECT strftime(joined, '%Y-%m') AS cohort, strftime(firstday, '%Y-%m') AS month,
       CAST(date_diff('month', joined, firstday) AS int) AS monthssince, cohortsize,
       count(DISTINCT customerid) AS activecustomers, activecustomers / cohortsize AS retention,
       CAST(coalesce(sum(earned), 0) AS decimal(28,2)) AS revenue
FROM cohorts LEFT JOIN sales USING (joined, firstday)
GROUP BY joined, firstday, cohortsize
"""
