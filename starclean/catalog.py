"""Every ready-made query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starclean.plans.files import queries as files
from starclean.plans.orders import queries as orders
from starclean.plans.products import queries as products
from starclean.plans.profiling import queries as profiling
from starclean.plans.shop import queries as shop
from starclean.plans.store import queries as store
from starclean.plans.transactions import queries as transactions
from starclean.streaming import queries as streaming

# A function of the session and of the folder that holds the raw tables.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        shop,
        store,
        transactions,
        orders,
        products,
        profiling,
        files,
        streaming,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
