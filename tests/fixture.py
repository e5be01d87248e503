"""The small dirty order fixture: twelve invented rows with known expected results."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import RAW_SCHEMA

# Invented orders for the tests: a bad date (O11), a total with a thousands separator
# (O12), a bad discount and missing keys (O09), a missing payment method and margin (O10),
# a leap day, no 2021 orders, a revenue tie between two products and no Processing order.
ROWS = [
    ("O01", "2019-01-15", "C1", "N1", "East", "Tech", "Laptop", "1", "900", "10", "S1", "Card", "Delivered", "810", "20"),
    ("O02", "2019-03-31", "C2", "N2", "East", "Home", "Lamp", "4", "25", "0", "S2", "Cash", "Pending", "100", "35"),
    ("O03", "2019-04-01", "C1", "N1", "West", "Tech", "Phone", "2", "400", "5", "S1", "Card", "Shipped", "760", "25"),
    ("O04", "2020-02-29", "C3", "N3", "West", "Home", "Chair", "3", "80", "25", "S3", "Wallet", "Returned", "180", "10"),
    ("O05", "2020-11-20", "C1", "N1", "North", "Tech", "Laptop", "2", "950", "20", "S2", "Card", "Delivered", "1520", "12"),
    ("O06", "2020-12-31", "C4", "N4", "North", "Toys", "Kite", "10", "10", "0", "S3", "Cash", "Cancelled", "100", "40"),
    ("O07", "2022-01-01", "C2", "N2", "East", "Toys", "Puzzle", "5", "20", "10", "S1", "Wallet", "Pending", "90", "30"),
    ("O08", "2022-07-04", "C5", "N5", "West", "Tech", "Phone", "1", "500", "0", "S2", "Card", "Delivered", "500", "28"),
    ("O09", "2022-11-25", "", "", "", "Home", "Chair", "2", "100", "oops", "S3", "Card", "Shipped", "200", "22"),
    ("O10", "2022-12-05", "C3", "N3", "North", "Home", "Desk", "1", "300", "15", "S1", "", "Delivered", "255", ""),
    ("O11", "not-a-date", "C6", "N6", "East", "Tech", "Phone", "1", "450", "0", "S2", "Card", "Delivered", "450", "26"),
    ("O12", "2022-06-10", "C7", "N7", "West", "Toys", "Kite", "2", "10", "0", "S3", "Cash", "Pending", "1,200", "38"),
]


def fixture_raw(spark: SparkSession) -> DataFrame:
    landed = datetime.datetime(2023, 1, 1)
    rows = [r + (1, i + 2, landed) for i, r in enumerate(ROWS)]
    return spark.createDataFrame(rows, RAW_SCHEMA)
