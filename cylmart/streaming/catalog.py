"""Registry of landing-area streams by name, and the tables maintained only by streams."""

from cylmart.schemas import INITIAL_DOCUMENT_NUMBERS
from cylmart.streaming import complaints, cylinders, figures, landing, orders

LANDING_STREAMS = {
    job.name: job
    for job in (
        landing.TRIAGE_STREAM,
        orders.CUSTOMER_STREAM,
        orders.ORDER_STREAM,
        cylinders.CYLINDER_STREAM,
        complaints.COMPLAINT_STREAM,
        complaints.RESOLUTION_TIME_STREAM,
        figures.INTAKE_STREAM,
        figures.TREND_STREAM,
    )
}

STREAM_TABLES = (
    *landing.VALID_FILES.values(),
    landing.DAILY_FILE_COUNTS,
    orders.CUSTOMER_SOURCES,
    orders.ORDER_SOURCES,
    orders.PENDING_ORDERS,
    INITIAL_DOCUMENT_NUMBERS,
    complaints.INITIAL_COMPLAINT_COUNTS,
    cylinders.OPEN_ORDERS,
    complaints.FILED_COMPLAINTS,
    complaints.LATEST_RESOLUTIONS,
    complaints.ALL_RESOLUTIONS,
    complaints.RESOLUTION_TIMES,
    figures.ORIGINAL_ORDERS,
    figures.HOURLY_INTAKE,
    figures.TREND_CYLINDERS,
    figures.COMPLAINT_TRENDS,
)
