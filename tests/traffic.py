"""Helpers for measuring a job's shuffle volume, and test data large enough to make it meaningful."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from cylmart.schemas import CUSTOMERS, CYLINDERS, LOGISTICS, ORDER_LINES, ORDERS
from tests.builders import SAMPLE_TABLES

ORDER_COUNT, LINES_PER_ORDER = 200, 50
LINE_COUNT = ORDER_COUNT * LINES_PER_ORDER
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def generate_high_volume_tables() -> dict:
    """Generate synthetic source tables whose order dates cycle from May through August by order ID.

    Each order line has a distinct grouping key in both fact tables.
    """
    order_dates = {
        order_id: f"2024-0{5 + order_id % 4}-05" for order_id in range(ORDER_COUNT)
    }
    (customer,) = SAMPLE_TABLES[CUSTOMERS]
    return {
        **SAMPLE_TABLES,
        CUSTOMERS: [
            customer,
            *(
                (100 + order_id, f"Clinic {order_id}", *customer[2:])
                for order_id in order_dates
            ),
        ],
        CYLINDERS: [
            *SAMPLE_TABLES[CYLINDERS],
            *((f"S{type_id}", 1, type_id, None) for type_id in range(LINES_PER_ORDER)),
        ],
        ORDERS: [
            (order_id, 1, 100 + order_id, f"N-{order_id}", day, order_id, 1, day)
            for order_id, day in order_dates.items()
        ],
        ORDER_LINES: [
            (order_id, f"S{type_id}", "10.00")
            for order_id in order_dates
            for type_id in range(LINES_PER_ORDER)
        ],
        LOGISTICS: [(order_id, 1, day, day) for order_id, day in order_dates.items()],
    }


def _get_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "1")
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return its total shuffle write record count.

    Automatic broadcast joins are suppressed to simulate large tables.
    """
    return sum(stage.shuffleWriteRecords() for stage in _get_stage_metrics(spark, job))


def get_last_shuffle_metrics(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run the job and return the record count and task count of its last shuffle write.

    Automatic broadcast joins are suppressed to simulate large tables.
    """
    last_stage = max(
        (
            stage
            for stage in _get_stage_metrics(spark, job)
            if stage.shuffleWriteRecords()
        ),
        key=lambda s: s.stageId(),
    )
    return last_stage.shuffleWriteRecords(), last_stage.numTasks()
