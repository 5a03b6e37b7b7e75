"""Table definitions for the order database, the complaint store and the warehouse."""

from dataclasses import replace

from cylmart.sources.tables import Table, shard_by_hash, shard_by_range, shard_by_week

# ---- Submitted files

LANDING_FILES = Table(
    "landing_files",
    "filepath string, folder string, landedat timestamp, body string",
    ("filepath",),
    must_exist=True,
)
PROCESSED_FILES = Table(
    "processed_files",
    "filepath string, folder string, landedat timestamp",
    ("filepath",),
    sharded_by=shard_by_week("landedat"),
)
QUARANTINE = Table(
    "quarantine",
    "filepath string, folder string, landedat timestamp, body string, reason string",
    ("filepath",),
    sharded_by=shard_by_hash("filepath"),
)

# ---- Order database

AREAS = Table(
    "oltp_area",
    "areaid bigint, region string, province string, city string, barangay string",
    ("areaid",),
    must_exist=True,
)
BRANCHES = Table(
    "oltp_branch",
    "branchid bigint, branchname string, branchmanager string, areaid bigint",
    ("branchid",),
    must_exist=True,
)
PRODUCTS = Table(
    "oltp_product",
    "productid bigint, producttype string, productcategory string",
    ("productid",),
    must_exist=True,
)
DRIVERS = Table(
    "oltp_driver",
    "driverid bigint, drivername string, hiredate date, licenseno string, restrictionno int",
    ("driverid",),
    must_exist=True,
)
# Three small lookup lists in one table: 'salesperson', 'payment' and 'cylindertype'.
CODES = Table(
    "oltp_codelist",
    "codeid bigint, listname string, codename string, codedescription string, cylindervolume double",
    ("listname", "codeid"),
    must_exist=True,
)
CUSTOMERS = Table(
    "oltp_customer",
    "customerid bigint, customername string, customertype string, customeraddress string, areaid bigint, "
    "contactnumber string, customerstatus string, salespersonid bigint",
    ("customerid",),
    sharded_by=shard_by_hash("customername"),
    must_exist=True,
)
CYLINDERS = Table(
    "oltp_cylinder",
    "serialno string, productid bigint, cylindertypeid bigint, cylinderstatus string",
    ("serialno",),
    sharded_by=shard_by_hash("serialno"),
    must_exist=True,
)
ORDERS = Table(
    "oltp_customerorder",
    "orderid bigint, branchid bigint, customerid bigint, documentreferencenumber string, orderdate date, "
    "logisticsid bigint, paymentid bigint, loaddate date",
    ("orderid",),
    filed_by="orderdate",
    must_exist=True,
)
# Keyed by order ID, because an order's lines are always replaced together.
ORDER_LINES = Table(
    "oltp_ordercylinder",
    "orderid bigint, serialno string, price decimal(18,2)",
    ("orderid",),
    sharded_by=shard_by_range("orderid"),
    must_exist=True,
)
LOGISTICS = Table(
    "oltp_logistics",
    "logisticsid bigint, driverid bigint, deliverydate date, pickupdate date",
    ("logisticsid",),
    sharded_by=shard_by_range("logisticsid"),
    must_exist=True,
)
DOCUMENT_REFERENCES = Table(
    "oltp_documentreference",
    "documentreferencenumber string, documentreferencetype string, filepath string, landedat timestamp",
    ("documentreferencenumber",),
    sharded_by=shard_by_hash("documentreferencenumber"),
)
# Document numbers of the orders that existed when a stream started. Avoids a full scan of orders in each batch.
INITIAL_DOCUMENT_NUMBERS = replace(
    DOCUMENT_REFERENCES,
    name="starting_numbers",
    schema="documentreferencenumber string",
)
# The latest report for each logistics ID, retained even if that ID does not exist yet.
DELIVERY_REPORTS = Table(
    "delivery_reports",
    "logisticsid bigint, driverid bigint, deliverydate date, pickupdate date, filepath string, landedat timestamp, "
    "loaddate date",
    ("logisticsid",),
    sharded_by=shard_by_range("logisticsid"),
)

ORDER_DATABASE = (
    AREAS,
    BRANCHES,
    PRODUCTS,
    DRIVERS,
    CODES,
    CUSTOMERS,
    CYLINDERS,
    ORDERS,
    ORDER_LINES,
    LOGISTICS,
)

# ---- Complaint store

COMPLAINTS = Table(
    "complaint_store",
    "serialno string, complaintid bigint, customername string, complaintdate string, complainttime string, "
    "customercontactnumber string, chiefcomplaints array<string>, pictures3path string, customerreviews string, "
    "isreplaced boolean, maintenancecomments string",
    ("serialno", "complaintid"),
    sharded_by=shard_by_hash("serialno"),
    must_exist=True,
)

# ---- Warehouse

CUSTOMER_DIMENSION = Table(
    "customerdimension",
    "customerid bigint, customername string, customertype string, salespersonname string",
    ("customerid",),
)
BRANCH_DIMENSION = Table(
    "branchdimension",
    "branchid bigint, branchname string, branchmanager string",
    ("branchid",),
)
PRODUCT_DIMENSION = Table("productdimension", PRODUCTS.schema, ("productid",))
AREA_DIMENSION = Table("areadimension", AREAS.schema, ("areaid",))
DRIVER_DIMENSION = Table("driverdimension", DRIVERS.schema, ("driverid",))
CYLINDER_TYPE_DIMENSION = Table(
    "cylindertypedimension",
    "cylindertypeid bigint, cylindertype string, cylindervolume double",
    ("cylindertypeid",),
)
PAYMENT_DIMENSION = Table(
    "paymentdimension",
    "paymentid bigint, paymenttype string, paymentdescription string",
    ("paymentid",),
)
DATE_DIMENSION = Table(
    "datedimension",
    "dateid string, calendardate date, period string, exportperiod string",
    ("dateid",),
)

SALES_FACT = Table(
    "salesfacttable",
    "dateid string, customerid bigint, branchid bigint, paymentid bigint, areaid bigint, productid bigint, "
    "cylindertypeid bigint, quantity bigint, revenue decimal(28,2)",
    (
        "dateid",
        "customerid",
        "branchid",
        "paymentid",
        "areaid",
        "productid",
        "cylindertypeid",
    ),
    filed_by="dateid",
)
# The sales fact table as rebuilt from history, with the date on which each row was appended.
SALES_VERSIONS = replace(SALES_FACT, schema=f"{SALES_FACT.schema}, appendedon date")
INVENTORY_FACT = Table(
    "inventoryfacttable",
    "dateid string, productid bigint, cylindertypeid bigint, availablequantity bigint, unavailablequantity bigint",
    ("dateid", "productid", "cylindertypeid"),
    filed_by="dateid",
)
LOGISTICS_FACT = Table(
    "logisticsfacttable",
    "dateid string, customerid bigint, areaid bigint, productid bigint, cylindertypeid bigint, driverid bigint, "
    "deliveryquantity bigint, pickupquantity bigint",
    ("dateid", "customerid", "areaid", "productid", "cylindertypeid", "driverid"),
    filed_by="dateid",
)

# Keyed by the short names used in requests and reports.
DIMENSIONS = {
    "customer": CUSTOMER_DIMENSION,
    "branch": BRANCH_DIMENSION,
    "product": PRODUCT_DIMENSION,
    "area": AREA_DIMENSION,
    "driver": DRIVER_DIMENSION,
    "cylindertype": CYLINDER_TYPE_DIMENSION,
    "payment": PAYMENT_DIMENSION,
}
FACTS = {"sales": SALES_FACT, "inventory": INVENTORY_FACT, "logistics": LOGISTICS_FACT}
WAREHOUSE = (*DIMENSIONS.values(), DATE_DIMENSION, *FACTS.values())

STORED_TABLES = (
    PROCESSED_FILES,
    QUARANTINE,
    *ORDER_DATABASE,
    DOCUMENT_REFERENCES,
    DELIVERY_REPORTS,
    COMPLAINTS,
    *WAREHOUSE,
)
