"""DuckDB reference SQL that gives the expected results of the warehouse queries in tests."""

SALES_KEY = "dateid, customerid, branchid, paymentid, areaid, productid, cylindertypeid"

_SOLD_LINES = """
SELECT strftime(orderdate, '%Y%m%d') AS dateid, *
FROM oltp_ordercylinder
JOIN oltp_customerorder USING (orderid)
JOIN oltp_cylinder USING (serialno)
JOIN oltp_branch USING (branchid)
JOIN oltp_area USING (areaid)
"""

SALES = f"""
SELECT {SALES_KEY}, count(*) AS quantity, CAST(sum(price) AS decimal(28,2)) AS revenue
FROM ({_SOLD_LINES})
GROUP BY ALL
"""

INVENTORY = """
SELECT '20240919' AS dateid, productid, cylindertypeid,
       count(*) FILTER (cylinderstatus = 'Available') AS availablequantity,
       count(*) FILTER (cylinderstatus = 'Unavailable') AS unavailablequantity
FROM oltp_cylinder
GROUP BY ALL
"""

SAME_DAY_LOGISTICS = """
SELECT strftime(orderdate, '%Y%m%d') AS dateid, customerid, areaid, productid, cylindertypeid, driverid,
       count(*) FILTER (deliverydate = orderdate) AS deliveryquantity,
       count(*) FILTER (pickupdate = orderdate) AS pickupquantity
FROM oltp_ordercylinder
JOIN oltp_customerorder USING (orderid)
JOIN oltp_cylinder USING (serialno)
JOIN oltp_logistics USING (logisticsid)
JOIN oltp_branch USING (branchid)
GROUP BY ALL
"""


def union_facts_sql(
    sales: str = SALES, inventory: str = INVENTORY, logistics: str = SAME_DAY_LOGISTICS
) -> str:
    """Return SQL that unions the three fact tables, with `facttable` identifying each row's source."""
    return f"""
    SELECT facttable, {SALES_KEY}, driverid, quantity, revenue, availablequantity, unavailablequantity,
           deliveryquantity, pickupquantity
    FROM (
        SELECT 'sales' AS facttable, * FROM ({sales})
        UNION ALL BY NAME SELECT 'inventory' AS facttable, * FROM ({inventory})
        UNION ALL BY NAME SELECT 'logistics' AS facttable, * FROM ({logistics})
    )
    """


SALES_VERSIONS = f"""
SELECT DISTINCT {SALES_KEY}, count(*) OVER so_far AS quantity,
       CAST(sum(price) OVER so_far AS decimal(28,2)) AS revenue, loaddate AS appendedon
FROM ({_SOLD_LINES})
WINDOW so_far AS (PARTITION BY {SALES_KEY} ORDER BY loaddate)
"""

DIMENSION_MEMBERS = """
SELECT 'customer' AS dimension, customerid AS id, customername AS name, customertype, codename AS salespersonname
FROM oltp_customer JOIN oltp_codelist ON listname = 'salesperson' AND codeid = salespersonid
UNION ALL BY NAME
SELECT 'branch' AS dimension, branchid AS id, branchname AS name, branchmanager FROM oltp_branch
UNION ALL BY NAME
SELECT 'product' AS dimension, productid AS id, producttype AS name, productcategory FROM oltp_product
UNION ALL BY NAME
SELECT 'area' AS dimension, areaid AS id, barangay AS name, region, province, city FROM oltp_area
UNION ALL BY NAME
SELECT listname AS dimension, codeid AS id, codename AS name, cylindervolume
FROM oltp_codelist WHERE listname = 'cylindertype'
UNION ALL BY NAME
SELECT listname AS dimension, codeid AS id, codename AS name, codedescription AS paymentdescription
FROM oltp_codelist WHERE listname = 'payment'
UNION ALL BY NAME
SELECT 'driver' AS dimension, driverid AS id, drivername AS name, hiredate, licenseno, restrictionno FROM oltp_driver
"""

CALENDAR = """
SELECT strftime(day, '%Y%m%d') AS dateid, CAST(day AS date) AS calendardate, strftime(day, '%B_%Y') AS period,
       strftime(date_trunc('month', day) - INTERVAL 1 DAY, '%B_%Y') AS exportperiod
FROM (
    SELECT unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY)) AS day
    FROM (SELECT orderdate FROM oltp_customerorder UNION ALL SELECT DATE '2024-09-19')
)
"""

SALES_WITH_PRODUCTS = f"""
SELECT s.*, p.productid AS productid_2, producttype, productcategory
FROM ({SALES}) s JOIN oltp_product p ON p.productid = s.productid
"""

REGIONAL_SALES = f"""
SELECT strftime(orderdate, '%B_%Y') AS period, region, productcategory, customertype, count(*) AS quantity,
       CAST(sum(price) AS decimal(28,2)) AS revenue
FROM ({_SOLD_LINES}) JOIN oltp_product USING (productid) JOIN oltp_customer USING (customerid)
WHERE salespersonid IN (SELECT codeid FROM oltp_codelist WHERE listname = 'salesperson')
GROUP BY ALL
"""

SALES_AS_JSON = f"""
SELECT {SALES_KEY}, CAST(json_array({SALES_KEY}, quantity, CAST(trunc(revenue) AS bigint)) AS varchar) AS item
FROM ({SALES})
"""
