"""Generate a small edge-case business dataset. All data is synthetic, and much is deliberately corrupted.

Values are sampled from low-cardinality sets so that duplicate keys, ties and nulls frequently occur together.
"""

from random import Random

from cylmart.schemas import (
    AREAS,
    BRANCHES,
    CODES,
    COMPLAINTS,
    CUSTOMERS,
    CYLINDERS,
    DRIVERS,
    LANDING_FILES,
    LOGISTICS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
)
from cylmart.sources.tables import Table
from tests.builders import (
    LandingFile,
    complaint,
    complaint_file,
    customer_file,
    delivery_file,
    order_file,
    resolution_file,
)

ORDER_COUNT = 160
# This ID cannot be represented exactly as a double.
HUGE_ID = 2**53 + 1

SERIALS = [
    "X00-000000",
    "x00-000000",
    "A1",
    "a1",
    " A1",
    "B'2",
    'C"3',
    "ñ",
    "￮",
    "😀",
    *map("S{}".format, range(25)),
]
STORED_NAMES = [
    "Old Clinic",
    "old clinic",
    "OldClinic ",
    "Peña, Inc.",
    "PEÑA, INC.",
    " ",
    "",
    "气体行",
    "Solo",
]
NEW_NAMES = ["New Foundry", "new foundry", 'The "Best" Gas', "Ünal\\Sons", "Late Comer"]
DAYS = [
    *(
        "2023-08-20",
        "2023-12-01",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-06-21",
        "2024-07-31",
    ),
    *(
        "2024-08-01",
        "2024-08-15",
        "2024-08-16",
        "2024-08-20",
        "2024-08-31",
        "2024-09-01",
        "2024-10-02",
    ),
]
PRICES = [
    None,
    "0.00",
    "-0.50",
    "-150.50",
    "100.00",
    "100.00",
    "1250.99",
    "99999999999.99",
]
TYPED_PRICES = [
    "100",
    " 12.5 ",
    "+7",
    "-0.005",
    "2.675",
    "0",
    "999999999999999.994",
    80,
    12.25,
]
TAGS = ["Leak", "leak", " Leak", "Odor", "", "😀", "￮"]

STATIC_TABLES = {
    AREAS: [
        (2, "North", "Upland", "Hilltown", "Centre"),
        (1, "North", "Upland", "Hilltown", "Centre"),
        (3, "North", "Upland", None, None),
        (4, None, "Upland", "Hilltown", "Harbour"),
        (5, "North", "Upland", "Hilltown", "Harbour"),
    ],
    BRANCHES: [
        (2, "Main Depot", None, 2),
        (1, "Main Depot", "Manager One", 1),
        (3, "Quay", "Manager Two", 3),
        (4, None, None, 4),
        (5, "Nowhere", None, None),
        (6, "Lost", None, 99),
        (7, "Annex", None, 1),
    ],
    PRODUCTS: [
        (1, "Oxygen", "Medical"),
        (2, "Oxygen", None),
        (3, None, "Medical"),
        (4, "argon", ""),
        (5, "Ne", None),
    ],
    DRIVERS: [
        (2, "Courier Two", None, None, None),
        (1, "Courier Two", "2020-01-01", "L-1", 2),
        (3, None, None, None, 1),
        (HUGE_ID, "Courier One", "1999-12-31", "", 3),
    ],
    CODES: [
        *(
            (code, "salesperson", name, None, None)
            for code, name in enumerate(["Seller One", "Seller One", None], 1)
        ),
        *(
            (code, "payment", name, name, None)
            for code, name in enumerate(["Cash", "Cash", "Card", None], 1)
        ),
        (1, "cylindertype", "Tall", None, 50.5),
        (2, "cylindertype", "Cash", None, None),
        (0, "other", "Seller One", None, 1.0),
    ],
}


class _RandomDataGenerator(Random):
    def one(self, *choices):
        return self.choice(choices)

    def mostly(self, common_values: list, *rare_values):
        return self.choice(rare_values if self.random() < 0.08 else common_values)

    def serial(self) -> str:
        return self.mostly(SERIALS[:1] * 15 + SERIALS, "unknown", "")

    def day(self) -> str:
        return self.mostly(
            DAYS,
            "2023-02-29",
            "2024-9-1",
            " 2024-09-01",
            "2024-09-01\n",
            "0000-01-01",
            "",
        )

    def typed_id(self, max_id: int) -> str | int:
        number = self.randint(1, max_id)
        return self.mostly(
            [str(number), f" 0{number} ", f"+{number}", number],
            f"-{number}",
            "1.0",
            "",
            "١",
            "9" * 19,
        )

    def customer_form(self, name: str, hour: float) -> LandingFile:
        return customer_file(
            name,
            hour,
            CustomerName=self.one(*NEW_NAMES, *STORED_NAMES[:2]),
            CustomerAddress=f"House {name}\nSecond Street",
            AreaBarangay=self.one("Centre", "Harbour", "centre"),
            SalesPersonName=self.mostly(["Seller One"], "Cash", ""),
        )

    def order_form(self, name: str, hour: float) -> LandingFile:
        prices = (
            self.mostly(TYPED_PRICES, "1,000", "", "1e3", ".5", None, [1])
            for _ in range(self.randint(0, 3))
        )
        return order_file(
            name,
            hour,
            BranchName=self.mostly(["Main Depot"], "Quay", "Nowhere", "quay"),
            OrderName=self.mostly([*NEW_NAMES, *STORED_NAMES[:1] * 4], "Stranger", ""),
            OrderDate=self.one("2024-08-15", "2024-08-15", self.day()),
            PaymentType=self.mostly(["Cash"], "Card", "Tall"),
            DocumentReferenceType=self.mostly(
                ["DeliveryReceipt", "SalesInvoice"], None
            ),
            DocumentReferenceNumber=self.mostly(
                ["N/A", "DR-1", "DR-9"], "", 12, True, name
            ),
            Prices=self.mostly(
                [{self.serial(): price for price in prices}], None, [], "{}", 5
            ),
        )

    def delivery_form(self, name: str, hour: float) -> LandingFile:
        return delivery_file(
            name,
            hour,
            LogisticsID=self.one(
                self.typed_id(6),
                self.typed_id(ORDER_COUNT),
                str(ORDER_COUNT + self.randint(1, 40)),
            ),
            DriverName=self.mostly(["Courier One", "Courier Two"], "courier one", None),
            DeliveryDate=self.one("2024-08-15", self.day()),
            PickUpDate=self.one("", self.day()),
        )

    def complaint_form(self, name: str, hour: float) -> LandingFile:
        return complaint_file(
            name,
            hour,
            ComplaintSerialNo=self.one(self.serial(), "A1"),
            ComplaintDateTime=self.day()
            + self.mostly(["T00:00", "T23:59"], "T24:00", " 08:30", "T08:30:00"),
            ChiefComplaint=self.one(", ", ", ", ",").join(
                self.choices(TAGS, k=self.randint(0, 3))
            ),
            ComplaintDetails=self.mostly([f'{name}: "price":1.50 \\'], "Long. " * 5000),
        )

    def resolution_form(self, name: str, hour: float) -> LandingFile:
        return resolution_file(
            name,
            hour,
            ComplaintID=self.typed_id(25),
            SerialNo=self.one(self.serial(), "A1"),
            ForReplacement=self.one("Yes", "No", "yes", True),
            ResComment=name,
        )

    def file(self, index: int) -> LandingFile:
        build_form = self.one(
            self.customer_form,
            *[
                self.order_form,
                self.delivery_form,
                self.complaint_form,
                self.resolution_form,
            ]
            * 2,
        )
        file = build_form(
            f"{self.choice('aBñ￮😀')}{index}",
            self.one(0, 0.5, 23.99, 24, 70, 191.5, 192, 200, 300),
        )
        body = file.body
        first_field = file.body.split(":")[0]
        invalid_bodies = [
            None,
            "",
            "null",
            "{}",
            f"[{body}]",
            body[:-1],
            body * 2,
            f"{body[:-1]},}}",
            f"{body} x",
        ]
        valid_bodies = [
            body,
            body,
            f"\n {body}\r\n",
            f'{first_field}: "overruled", "Extra": [{{}}], {body[1:]}',
        ]
        folder = self.mostly(
            [file.folder], f"{file.folder}/Processed", file.folder.lower()
        )
        return file._replace(
            body=self.mostly(valid_bodies, *invalid_bodies), folder=folder
        )

    def customer(self, customerid: int, name: str) -> tuple:
        contact_number = self.one(
            None,
            "0000-111-2222",
            "(0000) 1112222",
            "123456",
            "12-34-56",
            f"{customerid:07d}",
        )
        status = (
            "Active"
            if customerid == 1
            else self.one("Active", "Active", "active", "Inactive", None)
        )
        customer_type = self.one("Dealer", "dealer", None)
        salesperson = self.one(1, 1, 1, 2, 2, 3, 9, None)
        return (
            customerid,
            name,
            customer_type,
            "1 First Street",
            self.mostly([1, 3, 4], 99, None),
            contact_number,
            status,
            salesperson,
        )

    def order(self, orderid: int) -> tuple:
        return (
            orderid,
            self.one(1, 1, self.randint(1, 8)),
            self.one(1, self.randint(1, len(STORED_NAMES) + 3)),
            self.one("N/A", "n/a", "DR-1", f"DR-{orderid}00"),
            self.one("2024-08-15", self.choice(DAYS)),
            self.mostly([orderid], 1, 2, 9999),
            self.one(1, 1, self.randint(1, 5)),
            self.choice(DAYS),
        )

    def stored_complaint(self, serialno: str, complaintid: int) -> tuple:
        tags = self.mostly([self.choices([*TAGS, None], k=self.randint(0, 3))], None)
        return complaint(
            serialno,
            complaintid,
            self.mostly([self.day()], None),
            tags,
            self.one(None, True, False),
        )


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = _RandomDataGenerator(seed)
    ids = range(1, ORDER_COUNT + 1)
    statuses = ["Available", "Unavailable", "available", "Retired", None]
    complaint_keys = dict.fromkeys(
        (rng.serial(), rng.randint(1, 12)) for _ in range(90)
    )
    return {
        **STATIC_TABLES,
        CUSTOMERS: [
            rng.customer(*pair)
            for pair in enumerate([*STORED_NAMES, *STORED_NAMES[:2]], 1)
        ],
        CYLINDERS: [
            (
                serialno,
                rng.one(1, 1, 2, 3, 4, 9, None),
                rng.one(1, 1, 2, 9, None),
                rng.choice(statuses),
            )
            for serialno in [*SERIALS, "never ordered"]
        ],
        ORDERS: [rng.order(orderid) for orderid in ids],
        ORDER_LINES: [
            (rng.mostly(ids, 5, 9999), rng.serial(), rng.choice(PRICES))
            for _ in range(3 * ORDER_COUNT)
        ],
        LOGISTICS: [
            (
                logisticsid,
                rng.one(1, 2, 3, HUGE_ID, 9, None),
                *rng.choices([*DAYS, *[None, "2024-08-15"] * 3], k=2),
            )
            for logisticsid in ids
        ],
        COMPLAINTS: [rng.stored_complaint(*key) for key in complaint_keys],
        LANDING_FILES: [rng.file(index) for index in range(600)],
    }
