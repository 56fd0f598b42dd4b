"""Streaming jobs for online transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from starclean.functions.numbers import percentage
from starclean.plans.transactions.repairs import with_load_delay, with_resolved_date
from starclean.sources.warehouse import Warehouse
from starclean.streaming.arrivals import foreach_batch_sink

LATENESS_BY_DAY = "lateness_by_day"


def lateness_by_day(transactions: DataFrame) -> DataFrame:
    """Compute total rows, late rows and maximum delay per order date, in batch or streaming."""
    delays_df = with_load_delay(with_resolved_date(transactions))
    row_count = count("*")
    late_count = count_if("is_late")
    return delays_df.groupBy("order_date").agg(
        row_count.alias("row_count"),
        late_count.alias("late_rows"),
        percentage(late_count, row_count).alias("late_pct"),
        F.max("load_delay_hours").alias("max_delay_hours"),
    )


def monitor_lateness(transactions: DataFrame, location: str) -> DataStreamWriter:
    """Overwrite the ``lateness_by_day`` table with the latest metrics on each micro-batch.

    There is no watermark because the job has to count late rows. State is limited to one small row
    per calendar day, and overwriting the complete summary is idempotent, so replays are safe.
    """

    def write_summary(warehouse: Warehouse, summary_df: DataFrame, _: int) -> None:
        warehouse.replace({LATENESS_BY_DAY: summary_df})

    sink = foreach_batch_sink(
        lateness_by_day(transactions), location, LATENESS_BY_DAY, write_summary
    )
    return sink.outputMode("complete")
