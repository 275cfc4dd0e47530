import os

import pytest
from seatlens.sources.landing import parse_usage_landing


def listing(folder):
    """Files in folder, leaving out the checksum files of Hadoop's local file system."""
    return sorted(n for n in os.listdir(folder) if not (n.startswith(".") and n.endswith(".crc")))


def test_usage_landing_parse(spark):
    # Made-up export rows, with a repeated header line and dirty values.
    rows = [
        ("sub_id", "emp_id", "tool_name", "last_login_date", "logins_last_30_days"),
        (" S1 ", "E1", "A", "2025-01-31", " 7 "),
        ("S2", "E1", "A", "31/01/2025", "12abc"),
        ("S3", "NA", "A", "2025-02-30", "4.9"),
        ("S4", "E1", "", "N/A", "1e3"),
        ("S4", "E1", "", "N/A", "1e3"),
    ]
    landing = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in rows[0]))
    got = [tuple(r) for r in parse_usage_landing(landing).collect()]
    import datetime as dt

    assert got == [
        (" S1 ", "E1", "A", dt.date(2025, 1, 31), 7.0),
        ("S2", "E1", "A", None, None),
        ("S3", None, "A", None, 4.9),
        ("S4", "E1", None, None, None),
        ("S4", "E1", None, None, None),
    ]
