"""DuckDB reference implementations of the order queries, used to compute expected results in tests."""

from cylmart.landing.duckdb_sql import VALIDATED_FILES, ORDER_FORMS


def over(query: str, **table_overrides: str) -> str:
    """Wrap `query` in CTEs that replace each named table with the result of another query."""
    materialized_ctes = ", ".join(
        f"other_{name} AS MATERIALIZED ({sql})" for name, sql in table_overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM other_{name})" for name in table_overrides)
    return f"WITH {materialized_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


def business_date_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) + INTERVAL 8 HOUR AS date)"


_REGISTRATIONS = f"""
SELECT filepath, landedat, form['CustomerName'] AS customername, form['CustomerType'] AS customertype,
       form['CustomerAddress'] AS customeraddress,
       (SELECT min(areaid) FROM oltp_area
        WHERE region = form['AreaRegion'] AND province = form['AreaProvince']
          AND city = form['AreaCity'] AND barangay = form['AreaBarangay']) AS areaid,
       form['ContactNumber'] AS contactnumber, 'Active' AS customerstatus,
       (SELECT min(codeid) FROM oltp_codelist
        WHERE listname = 'salesperson' AND codename = form['SalesPersonName']) AS salespersonid
FROM ({VALIDATED_FILES})
WHERE folder = 'sensitive/Customer' AND status = 'ok'
"""

NEW_CUSTOMERS = f"""
SELECT (SELECT coalesce(max(customerid), 0) FROM oltp_customer) + row_number() OVER (ORDER BY landedat, filepath)
       AS customerid, *
FROM (
    FROM ({_REGISTRATIONS}) ANTI JOIN oltp_customer USING (customername)
    WHERE areaid IS NOT NULL AND salespersonid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customername ORDER BY landedat, filepath) = 1
)
"""

LOADED_CUSTOMERS = f"""
SELECT *, false AS isnew FROM oltp_customer
UNION ALL BY NAME
SELECT * EXCLUDE (filepath, landedat), true AS isnew FROM ({NEW_CUSTOMERS})
"""

NEW_DOCUMENT_REFERENCES = f"""
SELECT form['DocumentReferenceNumber'] AS documentreferencenumber,
       form['DocumentReferenceType'] AS documentreferencetype, filepath
FROM ({VALIDATED_FILES})
WHERE folder = 'landing/Orders' AND documentreferencenumber IS NOT NULL AND documentreferencetype IS NOT NULL
  AND documentreferencenumber NOT IN (SELECT o.documentreferencenumber FROM oltp_customerorder o)
QUALIFY row_number() OVER (PARTITION BY documentreferencenumber ORDER BY landedat, filepath) = 1
"""

_RESOLVED_ORDERS = f"""
WITH submitted AS ({ORDER_FORMS}), customers AS ({LOADED_CUSTOMERS}), strays AS (
    SELECT filepath
    FROM (SELECT filepath, unnest(lines, recursive := true) FROM submitted) ANTI JOIN oltp_cylinder USING (serialno)
)
SELECT *,
       (SELECT min(branchid) FROM oltp_branch b WHERE b.branchname = f.branchname) AS branchid,
       (SELECT min(customerid) FROM customers c WHERE c.customername = f.customername) AS customerid,
       (SELECT min(codeid) FROM oltp_codelist WHERE listname = 'payment' AND codename = f.paymenttype) AS paymentid,
       filepath IN (FROM strays) AS hasstray
FROM submitted f
"""

NEW_ORDERS = f"""
SELECT (SELECT coalesce(max(orderid), 0) FROM oltp_customerorder) + row_number() OVER arrival AS orderid,
       (SELECT coalesce(max(logisticsid), 0) FROM oltp_logistics) + row_number() OVER arrival AS logisticsid, *
FROM (
    FROM ({_RESOLVED_ORDERS})
    ANTI JOIN oltp_customerorder USING (documentreferencenumber, customerid, orderdate, branchid, paymentid)
    WHERE branchid IS NOT NULL AND customerid IS NOT NULL AND paymentid IS NOT NULL AND NOT hasstray
    QUALIFY row_number() OVER (
        PARTITION BY documentreferencenumber, customerid, orderdate, branchid, paymentid ORDER BY landedat, filepath
    ) = 1
)
WINDOW arrival AS (ORDER BY landedat, filepath)
"""

INSERTED_ORDERS = f"""
SELECT orderid, branchid, customerid, documentreferencenumber, orderdate, logisticsid, paymentid, filepath
FROM ({NEW_ORDERS})
"""

INSERTED_LINES = f"SELECT orderid, unnest(lines, recursive := true) FROM ({NEW_ORDERS})"

PENDING_ORDERS = f"""
SELECT o.filepath, o.customername, documentreferencenumber, {business_date_sql("o.landedat")} AS landedday,
       {business_date_sql("c.landedat")} AS loadedday, CAST(loadedday - landedday AS int) AS waitdays
FROM ({NEW_ORDERS}) o JOIN ({NEW_CUSTOMERS}) c USING (customerid)
WHERE waitdays > 0
"""

_REPORTS = f"""
SELECT filepath, landedat, CAST(trim(form['LogisticsID']) AS bigint) AS logisticsid,
       (SELECT min(driverid) FROM oltp_driver WHERE drivername = form['DriverName']) AS driverid,
       CAST(form['DeliveryDate'] AS date) AS deliverydate, CAST(nullif(form['PickUpDate'], '') AS date) AS pickupdate
FROM ({VALIDATED_FILES})
WHERE folder = 'landing/Logistics' AND status = 'ok'
"""

UPDATED_LOGISTICS = f"""
WITH latest AS (
    SELECT * EXCLUDE (filepath, landedat) FROM ({_REPORTS})
    WHERE driverid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY logisticsid ORDER BY landedat DESC, filepath DESC) = 1
)
SELECT *, true AS isupdated FROM latest SEMI JOIN oltp_logistics USING (logisticsid)
UNION ALL BY NAME
SELECT *, false AS isupdated FROM oltp_logistics ANTI JOIN latest USING (logisticsid)
"""

# One row per delivered order and cylinder.
LOANS = """
SELECT DISTINCT serialno, orderid, customerid, branchid, driverid, deliverydate, pickupdate
FROM oltp_ordercylinder JOIN oltp_customerorder USING (orderid) JOIN oltp_logistics USING (logisticsid)
WHERE deliverydate IS NOT NULL
"""

CYLINDER_STATUSES = f"""
WITH loans AS ({LOANS})
SELECT serialno, productid, cylindertypeid,
       CASE WHEN serialno IN (SELECT serialno FROM loans WHERE pickupdate IS NULL) THEN 'Unavailable'
            WHEN serialno IN (SELECT serialno FROM loans) THEN 'Available'
            ELSE c.cylinderstatus END AS cylinderstatus,
       c.cylinderstatus AS previousstatus
FROM oltp_cylinder c
"""

REJECTED_FILES = f"""
WITH refusals AS (
    SELECT filepath, status AS reason FROM ({VALIDATED_FILES}) WHERE status NOT IN ('ok', 'ignored')
    UNION ALL
    SELECT filepath, CASE WHEN areaid IS NULL THEN 'unknown_area'
                          WHEN salespersonid IS NULL THEN 'unknown_salesperson' END
    FROM ({_REGISTRATIONS})
    UNION ALL
    SELECT filepath, CASE WHEN branchid IS NULL THEN 'unknown_branch' WHEN customerid IS NULL THEN 'unknown_customer'
                          WHEN paymentid IS NULL THEN 'unknown_payment' WHEN hasstray THEN 'unknown_serial' END
    FROM ({_RESOLVED_ORDERS})
    UNION ALL
    SELECT filepath, 'unknown_driver' FROM ({_REPORTS}) WHERE driverid IS NULL
)
SELECT filepath, folder, landedat, body, reason
FROM landing_files JOIN refusals USING (filepath)
WHERE reason IS NOT NULL
"""


def after_daily_load(query: str, files_query: str = "FROM landing_files") -> str:
    """Wrap `query` to read the order database as it would be after a daily load of the files in `files_query`."""

    def with_landing_files(sql: str) -> str:
        return over(sql, landing_files=files_query)

    query = over(
        query,
        oltp_cylinder=f"SELECT * EXCLUDE (previousstatus) FROM ({CYLINDER_STATUSES})",
    )
    query = over(
        query,
        oltp_logistics=with_landing_files(
            f"SELECT * EXCLUDE (isupdated) FROM ({UPDATED_LOGISTICS})"
        ),
    )
    query = over(
        query,
        oltp_customer=with_landing_files(
            f"SELECT * EXCLUDE (isnew) FROM ({LOADED_CUSTOMERS})"
        ),
        oltp_customerorder="FROM oltp_customerorder UNION ALL BY NAME SELECT orderid, logisticsid, "
        "documentreferencenumber, customerid, orderdate, branchid, paymentid FROM new_orders",
        oltp_ordercylinder="FROM oltp_ordercylinder UNION ALL BY NAME "
        "SELECT orderid, unnest(lines, recursive := true) FROM new_orders",
        oltp_logistics="FROM oltp_logistics UNION ALL BY NAME SELECT logisticsid FROM new_orders",
    )
    return over(query, new_orders=with_landing_files(NEW_ORDERS))


LOADED_ORDERS = after_daily_load("""
WITH totals AS (
    SELECT orderid, count(*) AS lines, CAST(sum(price) AS decimal(28,2)) AS amount,
           count(*) FILTER (cylinderstatus = 'Unavailable') AS unavailable
    FROM oltp_ordercylinder LEFT JOIN oltp_cylinder USING (serialno)
    GROUP BY ALL
)
SELECT orderid, branchid, customerid, documentreferencenumber, orderdate, paymentid, logisticsid, customername,
       driverid, deliverydate, pickupdate, coalesce(lines, 0) AS linecount, amount,
       coalesce(unavailable, 0) AS unavailablelines, orderid IN (SELECT orderid FROM new_orders) AS isnew
FROM oltp_customerorder
LEFT JOIN totals USING (orderid)
LEFT JOIN oltp_customer USING (customerid)
LEFT JOIN oltp_logistics USING (logisticsid)
""")
