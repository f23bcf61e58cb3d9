"""A strict load stores all tables or none. The rows are made up for this test."""

from __future__ import annotations

import datetime

from tillroll.plans import warehouse
from tillroll.plans.warehouse import STORED_TABLES, load_tables, stored_table


def test_a_rejected_row_in_the_last_table_keeps_all_tables_as_they_were(spark, tmp_path):
    folder = str(tmp_path / "store")
    stamp = (datetime.datetime(2024, 1, 1), "f", 1)

    def classified(customer, referred):
        def rows(table):
            schema = warehouse.keyed_table(spark, folder, table).schema + ", reason string"
            values = {"customers": [(customer, *[None] * 9, *stamp, None)],
                      "sales": [(1, customer, None, None, referred, None, None, 2, None, *stamp, None)]}
            return spark.createDataFrame(values.get(table, []), schema)
        return rows

    def stored():
        return {table: sorted(map(tuple, stored_table(spark, folder, table).collect())) for table in STORED_TABLES}

    assert {r.rows_rejected for r in load_tables(spark, folder, classified(1, 1), strict=True).collect()} == {0}
    before = stored()
    assert len(before["customers"]) == len(before["sales"]) == 1
    refused = {r.table_name: tuple(r)[1:] for r in load_tables(spark, folder, classified(2, 3), strict=True).collect()}
    assert refused["sales"] == (1, 1, 0) and refused["customers"] == (1, 0, 0) and stored() == before
    # A reference to a customer stored earlier is good, and so is one without strictness.
    load_tables(spark, folder, classified(2, 1), strict=True)
    load_tables(spark, folder, classified(3, 9))
    assert [len(stored()[t]) for t in ("customers", "sales")] == [3, 2]
