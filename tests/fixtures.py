"""Small hand-written inputs covering the awkward cases of each extract and of the feed.

Every row here is made up for the tests: ids, names, e-mail addresses and
quantities are invented.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import FEED_FIELDS

CLIENTS_CSV = """id;name;job;email;account_id
001;Ada;engineer;ada@example.com;A1
002;Ben;;;A2
002;Bea;nurse;bea@example.com;A9
003;Cam;baker;cam@example.com;
"""

PRODUCTS_CSV = """id;ean;brand;description
10;0012345678905;Acme;soap
10;0012345678905;Acme;soap
11;0099999999990;Acme;tea
11;0099999999990;Acme;green tea
"""

STORES_CSV = """id;latlng;opening;closing;type
1;(48.85,2.35);8;20;1
1;(48.85, 2.35);8;20;1
2;(47.21,-1.55);9;19;2
3;(48.9999999,0.5);9;x;1
4;(43.3);8;20;1
5;unknown;8;20;3
6;;8;20;
"""

FEED_FILES = {
    "landing/transactions_2023-11-25_1.csv": """# export header
transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t1;001;2023-11-25;1;5;10;2;1
# mid-file note
t2;002;1999-01-01;1;59;11;1;2
""",
    "landing/transactions_2023-11-25_10.csv": """transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t3;001;oops;10;60;10;x;1
t4;001;2023-11-25;;0;10;1;1
t5;001;2023-11-24;23;0;99;-1;99
""",
    "landing/transactions_2023-11-26_8.csv": """transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t6;404;2023-11-26;8;0;10;1;1
t7;003;2023-11-26;8;1;10;1;1
t8;;2023-11-26;8;2;10;1;1
""",
    "landing/transactions_backup.csv": """transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t9;001;2023-11-25;8;0;10;1;1
""",
    "landing/archive_transactions_2023-11-25_1.csv": """transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t1;001;2023-11-25;1;5;10;2;1
""",
}


def _fields(line: str, width: int) -> list[str | None]:
    parts = line.split(";")[:width]
    return parts + [None] * (width - len(parts))


def extract_lines(spark: SparkSession, text: str) -> DataFrame:
    """An extract's lines as a table: one text column per header field, header excluded."""
    header, *rows = text.strip("\n").split("\n")
    names = header.split(";")
    data = [tuple(_fields(r, len(names))) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} string" for n in names))


def feed_lines(spark: SparkSession, files: dict[str, str] = FEED_FILES) -> DataFrame:
    """Landing files as a line table: file_path, line_no and the eight text fields."""
    data = []
    for path, text in files.items():
        for no, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), 1):
            data.append((path, no, *_fields(line, len(FEED_FIELDS))))
    schema = "file_path string, line_no int, " + ", ".join(f"{c} string" for c in FEED_FIELDS)
    return spark.createDataFrame(data, schema)


def write_files(root: str, files: dict[str, str] = FEED_FILES) -> None:
    for path, text in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as handle:
            handle.write(text)
