"""DuckDB reference queries that the tests compare complaint query results against."""

from cylmart.landing.duckdb_sql import VALIDATED_FILES
from cylmart.orders.duckdb_sql import CYLINDER_STATUSES, LOANS, over

STORED_COMPLAINTS = """
SELECT * REPLACE (list_sort(list_distinct(chiefcomplaints)) AS chiefcomplaints) FROM complaint_store
"""

FIRST_CATCH_ALL_COMPLAINT = (
    f"FROM ({STORED_COMPLAINTS}) WHERE serialno = 'X00-000000' AND complaintid = 1"
)

CATCH_ALL_COMMENTS = "SELECT complaintid, maintenancecomments FROM complaint_store WHERE serialno = 'X00-000000'"

NUMBERED_COMPLAINTS = f"""
SELECT filepath, form['ComplaintSerialNo'] AS serialno,
       (SELECT count(*) FROM complaint_store s WHERE s.serialno = form['ComplaintSerialNo'])
           + row_number() OVER (PARTITION BY form['ComplaintSerialNo'] ORDER BY landedat, filepath) AS complaintid,
       form['CustomerComplaintName'] AS customername, split_part(form['ComplaintDateTime'], 'T', 1) AS complaintdate,
       split_part(form['ComplaintDateTime'], 'T', 2) || ':00' AS complainttime,
       form['CustomerComplaintContactNumber'] AS customercontactnumber,
       list_sort(list_distinct(string_split(form['ChiefComplaint'], ', '))) AS chiefcomplaints,
       form['picture'] AS pictures3path, form['ComplaintDetails'] AS customerreviews
FROM ({VALIDATED_FILES})
WHERE folder = 'landing/CustomerComplaint' AND status = 'ok'
"""

RESOLUTION_FORMS = f"""
SELECT filepath, landedat, form['SerialNo'] AS serialno, CAST(trim(form['ComplaintID']) AS bigint) AS complaintid,
       form['ForReplacement'] = 'Yes' AS isreplaced, form['ResComment'] AS maintenancecomments
FROM ({VALIDATED_FILES})
WHERE folder = 'landing/CustomerResolution' AND status = 'ok'
"""

_RESOLVED_STORE = f"""
WITH latest AS (
    FROM ({RESOLUTION_FORMS})
    QUALIFY row_number() OVER (PARTITION BY serialno, complaintid ORDER BY landedat DESC, filepath DESC) = 1
)
SELECT serialno, complaintid, customername, complaintdate, complainttime, customercontactnumber, chiefcomplaints,
       pictures3path, customerreviews, coalesce(r.isreplaced, s.isreplaced) AS isreplaced,
       coalesce(r.maintenancecomments, s.maintenancecomments) AS maintenancecomments,
       CASE WHEN r.serialno IS NULL THEN 'unchanged' WHEN s.serialno IS NULL THEN 'created' ELSE 'updated' END AS action
FROM ({STORED_COMPLAINTS}) s FULL JOIN latest r USING (serialno, complaintid)
"""

MERGED_RESOLUTIONS = f"""
SELECT serialno, complaintid, customername, complaintdate, isreplaced, maintenancecomments, action
FROM ({_RESOLVED_STORE})
"""

LOADED_STORE = over(
    f"SELECT * EXCLUDE (action) FROM ({_RESOLVED_STORE})",
    complaint_store=f"""
    WITH filed AS ({NUMBERED_COMPLAINTS})
    FROM complaint_store ANTI JOIN filed USING (serialno, complaintid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (filepath) FROM filed
    """,
)

_COMPLAINTS_WITH_DATES = """
SELECT *, [tag FOR tag IN list_distinct(chiefcomplaints) IF tag <> ''] AS faults,
       CASE WHEN regexp_full_match(complaintdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND complaintdate >= '0001'
            THEN try_cast(complaintdate AS date) END AS day
FROM complaint_store
"""

TAGS_BY_MONTH = f"""
SELECT strftime(day, '%Y-%m') AS month, tag, count(*) AS complaints, count(DISTINCT serialno) AS cylinders,
       count(isreplaced) AS resolved, count(*) FILTER (isreplaced) AS replaced,
       replaced / nullif(resolved, 0) AS replacedshare
FROM (SELECT *, unnest(if(len(faults) > 0, faults, [NULL])) AS tag FROM ({_COMPLAINTS_WITH_DATES}))
GROUP BY month, tag
"""

RATE_BY_PRODUCT = """
SELECT productid, cylindertypeid, count(*) AS cylinders, CAST(sum(sales) AS bigint) AS soldlines,
       CAST(sum(faults) AS bigint) AS complaints, CAST(sum(swaps) AS bigint) AS replaced,
       count(*) FILTER (faults > 0) AS complainedcylinders, 1000 * complaints / nullif(soldlines, 0) AS perthousand
FROM (
    SELECT *, (SELECT count(*) FROM oltp_ordercylinder l WHERE l.serialno = c.serialno) AS sales,
              (SELECT count(*) FROM complaint_store s WHERE s.serialno = c.serialno) AS faults,
              (SELECT count(*) FROM complaint_store s WHERE s.serialno = c.serialno AND isreplaced) AS swaps
    FROM oltp_cylinder c
)
GROUP BY productid, cylindertypeid
"""

LAST_DELIVERIES = f"""
SELECT c.serialno, complaintid, orderid, customerid, branchid, driverid, deliverydate,
       CAST(day - deliverydate AS int) AS dayssince
FROM ({_COMPLAINTS_WITH_DATES}) c LEFT JOIN ({LOANS}) l ON l.serialno = c.serialno AND deliverydate <= day
QUALIFY row_number() OVER (PARTITION BY c.serialno, complaintid ORDER BY deliverydate DESC, orderid DESC) = 1
"""

OPEN_COMPLAINTS = f"""
SELECT serialno, count(*) AS complaints, count(*) FILTER (isreplaced IS NULL) AS opencomplaints,
       count(*) FILTER (isreplaced) AS replacements, min(complaintid) FILTER (isreplaced IS NULL) AS firstopenid,
       list_sort(list_distinct(flatten(list(coalesce(faults, [])) FILTER (isreplaced IS NULL)))) AS opentags,
       bool_or(c.serialno IS NOT NULL) AS isknown, any_value(cylinderstatus) AS cylinderstatus
FROM ({_COMPLAINTS_WITH_DATES}) LEFT JOIN ({CYLINDER_STATUSES}) c USING (serialno)
GROUP BY serialno
HAVING opencomplaints > 0
"""

COMPLAINTS_AS_JSON = f"""
SELECT serialno, complaintid, CAST(json_merge_patch('{{}}', json_object(
    'SerialNo', serialno, 'ComplaintID', complaintid, 'CustomerName', customername, 'Date', complaintdate,
    'Time', complainttime, 'CustomerContactNumber', customercontactnumber, 'ChiefComplaints', chiefcomplaints,
    'PictureS3Path', pictures3path, 'CustomerReviews', customerreviews, 'IsReplaced', isreplaced,
    'MaintenanceComments', maintenancecomments
)) AS varchar) AS item
FROM ({STORED_COMPLAINTS})
"""
