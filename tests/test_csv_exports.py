"""Loading a folder of CSV exports. The files hold customers, products and orders made up for these tests."""

from __future__ import annotations

import os

from tillroll.plans import csv_exports, warehouse
from tillroll.sources.tables import read_current


def write(folder, name, text, encoding="utf-8", time=1_700_000_000):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    os.utime(path, (time, time))


def test_exports_are_loaded_by_header(spark, tmp_path):
    folder, store = tmp_path / "exports", str(tmp_path / "store")
    customers = "CustomerKey,Gender,Name,City,State,State Code,Zip Code,Country,Continent,Birthday"
    write(folder, "a/1.csv", f'{customers}\n7,Female,"Ångström, Åsa",Malmö,,,0150,Sweden,Europe,1/2/1990\n'
          "1.5,Male,B,,,,,,,\n,Male,C,,,,,,,\n8,Male,D,,,TOO LONG,,,,\n", "cp1252")
    # Written later, so its rows win, although its name comes first.
    write(folder, "0.csv", "Birthday,CustomerKey,Gender,Name,City,State,State Code,Zip Code,Country,Continent\r\n"
          "x,7,,Åsa,,,,,,\r\n", "utf-8-sig", 1_700_000_100)
    write(folder, "p.csv", "ProductKey,Product Name,Brand,Color,Unit Cost USD,Unit Price USD,SubcategoryKey,"
          'Subcategory,CategoryKey,Category\n1,TV,B,red,$1.00 ,"$1,299.99 ",1,S,1,K\n', "utf-16")
    write(folder, "r.csv", "Date,Currency,Exchange\n2020-01-01,EUR,0.9\n2020-01-02,EUR,about 1\n2020-01-03,EUR,\n")
    write(folder, "s.csv", "Order Number,Line Item,Order Date,Delivery Date,CustomerKey,StoreKey,ProductKey,Quantity,"
          "Currency Code\n1,1,1/1/2020,,7,0,1,2,USD\n1,2,1/1/2020,,8,0,1,2,USD\n1,3,,,,,,99999999999,USD\n1,1,,,7,0,1,3,USD\n")
    write(folder, "stores.csv", "StoreKey,Country,State,Square Meters,Open Date\n")
    write(folder, "other.csv", "a,b\n1,2\n")
    write(folder, "damaged.csv", "Date,Currency,Exchange\n2020-01-05,EUR,0.9\n")
    (folder / ".damaged.csv.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")

    report = {r[0]: tuple(r)[1:] for r in csv_exports.load_csv_exports(spark, str(folder), store).collect()}
    assert report == {"customers": (2, 5, 3, 1), "products": (1, 1, 0, 1), "stores": (1, 0, 0, 0),
                      "exchange_rates": (1, 3, 1, 2), "data_dictionary": (0, 0, 0, 0), "sales": (1, 4, 2, 1)}
    customer = warehouse.stored_table(spark, store, "customers").first()
    assert (customer.customer_key, customer.name, customer.gender, customer.birthday) == (7, "Åsa", None, None)
    assert float(warehouse.stored_table(spark, store, "products").first().unit_price_usd) == 1299.99
    assert warehouse.stored_table(spark, store, "sales").first().quantity == 3

    def rejected(name):
        return sorted(tuple(r) for r in read_current(spark, f"{store}/_quarantine/{name}").select(*columns).collect())

    columns = ["src_file", "src_row", "reason"]
    assert rejected("customers") == [("a/1.csv", 2, "bad_number"), ("a/1.csv", 3, "null_key"),
                                     ("a/1.csv", 4, "text_length")]
    assert rejected("sales") == [("s.csv", 2, "unknown_customer"), ("s.csv", 3, "bad_number")]
    columns = ["file_name", "reason"]
    assert rejected("export_files") == [("damaged.csv", "unreadable"), ("other.csv", "no_known_header")]
