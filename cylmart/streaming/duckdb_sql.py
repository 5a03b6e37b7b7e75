"""DuckDB reference queries that give the expected final output of each stream, for use in tests.

New customer and order IDs assume that all files are present when the stream starts. They are the
only values that depend on micro-batch boundaries.
"""

from cylmart.complaints.duckdb_sql import (
    LOADED_STORE,
    NUMBERED_COMPLAINTS,
    RESOLUTION_FORMS,
)
from cylmart.landing.duckdb_sql import VALIDATED_FILES, ORDER_FORMS
from cylmart.orders.duckdb_sql import (
    CYLINDER_STATUSES,
    LOANS,
    NEW_CUSTOMERS,
    NEW_ORDERS,
    UPDATED_LOGISTICS,
    business_date_sql,
    over,
)

DAILY_FILE_COUNTS = f"""
SELECT {business_date_sql("landedat")} AS landedday, folder, status, count(*) AS files, min(landedat) AS firstlanded,
       max(landedat) AS lastlanded
FROM ({VALIDATED_FILES})
GROUP BY ALL
"""

STREAMED_CUSTOMERS = f"""
SELECT customername, * EXCLUDE (customername, landedat, filepath), filepath FROM ({NEW_CUSTOMERS})
"""

# Streams never assign a new customer an ID that an orphaned order already references.
_WITHOUT_UNKNOWN_CUSTOMERS = """
SELECT o.* REPLACE (c.customerid AS customerid)
FROM oltp_customerorder o LEFT JOIN oltp_customer c ON c.customerid = o.customerid
"""

STREAMED_ORDERS = f"""
SELECT filepath, orderid, logisticsid, branchid, customername, documentreferencenumber, orderdate, paymentid,
       len(lines) AS linecount, CAST(list_sum([line.price FOR line IN lines]) AS decimal(28,2)) AS amount
FROM ({over(NEW_ORDERS, oltp_customerorder=_WITHOUT_UNKNOWN_CUSTOMERS)})
"""

REPORTED_CYLINDERS = over(
    f"""
    SELECT serialno, cylinderstatus, count(orderid) AS openorders
    FROM ({CYLINDER_STATUSES}) LEFT JOIN (FROM ({LOANS}) WHERE pickupdate IS NULL) USING (serialno)
    GROUP BY ALL
    """,
    oltp_logistics=UPDATED_LOGISTICS,
)

STREAMED_COMPLAINTS = f"""
FROM ({LOADED_STORE}) SEMI JOIN (
    SELECT serialno, complaintid FROM ({NUMBERED_COMPLAINTS})
    UNION SELECT serialno, complaintid FROM ({RESOLUTION_FORMS})
) USING (serialno, complaintid)
"""

RESOLUTION_TIMES = f"""
SELECT c.serialno, c.complaintid, f.landedat AS filedat, r.landedat AS resolvedat,
       (epoch_us(r.landedat) - epoch_us(f.landedat)) // 1000000 AS waitseconds, isreplaced
FROM ({NUMBERED_COMPLAINTS}) c
JOIN landing_files f USING (filepath)
LEFT JOIN ({RESOLUTION_FORMS}) r
       ON r.serialno = c.serialno AND r.complaintid = c.complaintid AND r.landedat >= f.landedat
QUALIFY row_number() OVER (PARTITION BY c.filepath ORDER BY r.landedat, r.filepath) = 1
"""

HOURLY_INTAKE = f"""
SELECT to_timestamp(floor(epoch(landedat) / 3600) * 3600) AS hourstart, branchname,
       count(*) FILTER (isoriginal) AS neworders, count(*) FILTER (NOT isoriginal) AS repeats,
       CAST(coalesce(sum(len(lines)) FILTER (isoriginal), 0) AS bigint) AS cylinders,
       CAST(coalesce(sum(total) FILTER (isoriginal), 0) AS decimal(28,2)) AS amount
FROM (
    SELECT *, list_sum([line.price FOR line IN lines]) AS total, 1 = row_number() OVER (
        PARTITION BY branchname, customername, documentreferencenumber, orderdate, paymenttype
        ORDER BY landedat, filepath
    ) AS isoriginal
    FROM ({ORDER_FORMS})
)
GROUP BY ALL
"""

COMPLAINT_TRENDS = f"""
SELECT CAST(complaintdate AS date) + CAST(days AS int) AS lastday, tag, count(*) AS complaints,
       count(DISTINCT serialno) AS cylinders
FROM (
    SELECT *, unnest(range(7)) AS days
    FROM (SELECT serialno, complaintdate, unnest(chiefcomplaints) AS tag FROM ({NUMBERED_COMPLAINTS}))
)
WHERE tag <> ''
GROUP BY ALL
"""
