"""DuckDB reference queries that provide the expected results for the landing tests."""


def _is_integer(text: str) -> str:
    return f"regexp_full_match({text}, ' *[+-]?[0-9]{{1,18}} *')"


def _matches_date_format(text: str, date_format: str) -> str:
    parsed = f"try_strptime({text}, '{date_format}')"
    return f"coalesce(strftime({parsed}, '{date_format}') = {text} AND year({parsed}) BETWEEN 1 AND 9999, false)"


# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_IS_LAX_JSON = r"""regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')"""

# Every file with its validation `status`, its fields as the map `form`, and its raw `prices`.
VALIDATED_FILES = rf"""
WITH required (folder, names) AS (
    VALUES
    ('sensitive/Customer', ['CustomerName', 'CustomerType', 'CustomerAddress', 'AreaRegion', 'AreaProvince',
                            'AreaCity', 'AreaBarangay', 'ContactNumber', 'SalesPersonName']),
    ('landing/Orders', ['BranchName', 'OrderName', 'OrderDate', 'PaymentType', 'DocumentReferenceType',
                        'DocumentReferenceNumber', 'Prices']),
    ('landing/Logistics', ['LogisticsID', 'DriverName', 'DeliveryDate', 'PickUpDate']),
    ('landing/CustomerComplaint', ['ComplaintSerialNo', 'CustomerComplaintName', 'CustomerComplaintContactNumber',
                                   'ComplaintDateTime', 'ChiefComplaint', 'ComplaintDetails', 'picture']),
    ('landing/CustomerResolution', ['ComplaintID', 'SerialNo', 'ForReplacement', 'ResComment'])
), objects AS (
    SELECT filepath, CASE WHEN json_valid(body) AND NOT {_IS_LAX_JSON} THEN body END AS document
    FROM landing_files
    WHERE json_type(document) = 'OBJECT'
), fields AS (
    SELECT filepath, field.key AS name, arg_max_null(field.value, field.id) AS content
    FROM objects, json_each(document) field
    GROUP BY ALL
), forms AS (
    SELECT filepath, map_from_entries(list((name, content ->> '$'))) AS form,
           bool_or(name = 'Prices' AND json_type(content) = 'OBJECT') AS hasprices
    FROM fields
    GROUP BY ALL
), priced AS (
    SELECT filepath, line.key AS serialno, arg_max_null(line.value ->> '$', line.id) AS price
    FROM (FROM fields WHERE name = 'Prices' AND json_type(content) = 'OBJECT'), json_each(content) line
    GROUP BY ALL
), price_lists AS (
    SELECT filepath, list(struct_pack(serialno, price)) AS prices,
           bool_or(regexp_full_match(price, ' *[+-]?[0-9]{{1,15}}(\.[0-9]+)? *') IS NOT true) AS hasbadprice
    FROM priced
    GROUP BY ALL
)
SELECT filepath, folder, landedat, body, form, coalesce(prices, []) AS prices,
    CASE
        WHEN names IS NULL THEN 'ignored'
        WHEN document IS NULL THEN 'malformed'
        WHEN len([name FOR name IN names IF form[name] IS NULL]) > 0 THEN 'missing_field'
        WHEN folder = 'landing/Orders' THEN CASE
            WHEN NOT hasprices THEN 'missing_field'
            WHEN NOT {_matches_date_format("form['OrderDate']", "%Y-%m-%d")} THEN 'bad_date'
            WHEN hasbadprice THEN 'bad_price'
            ELSE 'ok' END
        WHEN folder = 'landing/Logistics' THEN CASE
            WHEN NOT {_is_integer("form['LogisticsID']")} THEN 'bad_id'
            WHEN NOT {_matches_date_format("form['DeliveryDate']", "%Y-%m-%d")} THEN 'bad_date'
            WHEN form['PickUpDate'] <> '' AND NOT {_matches_date_format("form['PickUpDate']", "%Y-%m-%d")} THEN 'bad_date'
            ELSE 'ok' END
        WHEN folder = 'landing/CustomerComplaint' THEN CASE
            WHEN form['ComplaintSerialNo'] = '' THEN 'bad_id'
            WHEN NOT {_matches_date_format("form['ComplaintDateTime']", "%Y-%m-%dT%H:%M")} THEN 'bad_date'
            ELSE 'ok' END
        WHEN folder = 'landing/CustomerResolution' THEN CASE
            WHEN NOT {_is_integer("form['ComplaintID']")} OR form['SerialNo'] = '' THEN 'bad_id'
            ELSE 'ok' END
        ELSE 'ok'
    END AS status
FROM landing_files
LEFT JOIN required USING (folder)
LEFT JOIN objects USING (filepath)
LEFT JOIN forms USING (filepath)
LEFT JOIN price_lists USING (filepath)
"""

FILE_STATUSES = f"SELECT filepath, folder, status FROM ({VALIDATED_FILES})"

# Valid order files with typed columns.
ORDER_FORMS = f"""
SELECT filepath, landedat, form['BranchName'] AS branchname, form['OrderName'] AS customername,
       CAST(form['OrderDate'] AS date) AS orderdate, form['PaymentType'] AS paymenttype,
       form['DocumentReferenceType'] AS documentreferencetype,
       form['DocumentReferenceNumber'] AS documentreferencenumber,
       [{{serialno: line.serialno, price: CAST(trim(line.price) AS decimal(18,2))}} FOR line IN prices] AS lines
FROM ({VALIDATED_FILES})
WHERE folder = 'landing/Orders' AND status = 'ok'
"""

ORDER_FORM_LINES = f"""
SELECT filepath, line.serialno, line.price, branchname, customername AS ordername, orderdate, paymenttype,
       documentreferencetype, documentreferencenumber
FROM (SELECT *, unnest(if(lines = [], [NULL], lines)) AS line FROM ({ORDER_FORMS}))
"""
