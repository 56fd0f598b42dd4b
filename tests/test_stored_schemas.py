"""Test handling of schema drift between stored tables and their declared schemas."""

import pytest

from starclean.plans.profiling.queries import profile_schema
from starclean.sources.tables import SHOP_ORDERS, WrongSource, read_table
from tests.support import write_rows, write_tables


def test_renamed_column_is_profiled_as_stored_but_fails_schema_validation(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path)
    drifted_schema = {name.replace("email", "e_mail"): "string" for name in SHOP_ORDERS}
    write_rows(tmp_path / "shop_orders.parquet", drifted_schema, [{"e_mail": "given"}])
    profile = (
        profile_schema(spark, data_dir).filter("table_name = 'shop_orders'").collect()
    )
    assert {row.column_name: row.data_type for row in profile} == drifted_schema
    with pytest.raises(WrongSource, match="lacks the columns email"):
        read_table(spark, data_dir, "shop_orders")
