import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("ckpt")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root, tmp_path_factory):
    """The tables with nulls and repeated keys.

    Where different copies of a post arrive at the same instant either may
    count, so one of them is left, and SQL and Spark can be compared.
    """
    source, folder = Path(data_root) / "odd", tmp_path_factory.mktemp("odd")
    for table in source.glob("*.parquet"):
        if table.name != "posts.parquet":
            (folder / table.name).symlink_to(table)
    duckdb.sql(
        f"COPY (SELECT DISTINCT ON (post_id, arrival_ts) * FROM '{source}/posts.parquet' ORDER BY ALL) TO '{folder}/posts.parquet'"
    )
    return str(folder)
