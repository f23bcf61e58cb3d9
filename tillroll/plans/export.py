"""Export of stored tables into an external relational database.

Rows are written in parallel by the executors into a staging table; the
driver then merges staging into the target inside one transaction (delete
the target rows whose keys are staged, insert the staged rows), so a failed
table leaves its database table unchanged. Connection settings come from
the caller; nothing is stored in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.warehouse import STORED_KEYS, STORED_TABLES, stored_table


def merge_into_database(spark: SparkSession, df: DataFrame, url: str, table: str, keys: list[str],
                        properties: dict[str, str]) -> int:
    """Merge ``df`` into database ``table`` on ``keys``; returns rows written."""
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        if not _exists(conn, table):
            stmt.executeUpdate(f"CREATE TABLE {table} AS SELECT * FROM {staging} WHERE 1 = 0")
        stmt.executeUpdate(f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})")
        written = stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
        return int(written)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in (table, table.upper(), table.lower()):
        rs = meta.getTables(None, None, name, None)
        if rs.next():
            return True
    return False


def export_to_database(spark: SparkSession, warehouse: str, url: str, properties: dict[str, str]) -> DataFrame:
    """Merge each stored table into the database; one row per table with
    the rows written (equal to the stored row count)."""
    rows = []
    for table in STORED_TABLES:
        df = stored_table(spark, warehouse, table)
        rows.append((table, merge_into_database(spark, df, url, table, list(STORED_KEYS[table]), properties)))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")
