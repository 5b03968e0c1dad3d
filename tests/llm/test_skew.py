"""Data skew tests: a third of the rows are identical, and AQE and auto-broadcast are disabled."""

import pytest
from pyspark.sql import functions as F

from farehouse.llm import exact_dedup
from farehouse.llm.simhash import find_near_duplicates
from farehouse.llm.warc import read_warc, write_warc
from farehouse.runtime import stored
from tests.builders import values
from tests.llm.corpora import documents, generate_text

ROWS, TASKS = 1200, 16
DOCS = [
    (None, generate_text(1, 9)) if n % 3 == 0 else (n, generate_text(n, 9))
    for n in range(ROWS)
]


@pytest.fixture
def docs(spark):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield documents(spark, DOCS).repartition(TASKS)
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def assert_not_skewed(df, partition_col) -> None:
    partition_sizes = values(df.groupBy(partition_col).count(), "count")
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 5


def test_block_id_assignment_is_not_skewed(docs, monkeypatch):
    level_dfs = []
    monkeypatch.setattr(
        exact_dedup, "stored", lambda df: level_dfs.append(df) or stored(df)
    )
    exact_dedup.assign_text_ids(docs)
    assert_not_skewed(level_dfs[0].filter("name is not null"), F.spark_partition_id())


def test_component_join_is_not_skewed(docs):
    assert_not_skewed(find_near_duplicates(docs), F.spark_partition_id())


def test_revisit_record_writes_are_not_skewed(spark, docs, tmp_path):
    pages_df = docs.selectExpr("doc_id as page_id", "source as url", "text as html")
    write_warc(pages_df, str(tmp_path / "archives"), revisit_from_bytes=1)
    records_df = stored(read_warc(spark, str(tmp_path / "archives")))
    assert_not_skewed(records_df, "file")
    assert records_df.filter("record_type = 'revisit'").count() == ROWS // 3
