import gzip
import os

from tickframe.plans.reference_jobs import load_factor_folder
from tickframe.schemas import QUOTE_FILE_SCHEMA

HEADER = ",".join(QUOTE_FILE_SCHEMA.names).replace("stock_splits", "stock splits")


def test_factor_folder(spark, scratch):
    os.mkdir(f"{scratch}/factors")
    with open(f"{scratch}/factors/a.csv", "w", newline="") as out:
        out.write("A note\r\n\r\n,Mkt-RF,SMB,HML,RF\r\n196801,   -2.00,    1.00,,    0.14\r\n196802,  x\r\n\r\n Annual\r\n1968,1,2,3,4\r\n")
    rows = sorted(load_factor_folder(spark, scratch + "/").collect())
    assert [(r.file_name, r.month.month, r.mkt_rf, r.smb, r.hml, r.rf) for r in rows] == [
        ("factors/a.csv", 1, -0.02, 0.01, None, 0.14),
        ("factors/a.csv", 2, None, None, None, None),
    ]
