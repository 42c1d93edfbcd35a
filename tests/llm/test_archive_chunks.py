"""Archives of payloads that many tasks read in parts."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from payledger.llm import warc


def test_a_payload_over_many_row_groups_stays_one_record(spark):
    payloads = {k: random.Random(k).randbytes(300_000) for k in range(4)}
    table = spark.createDataFrame(list(payloads.items()), "record_id long, payload binary").withColumn("target_uri", F.lit("http://a"))
    small = {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "0",
             # Far less than the payloads, and more than what is known about them.
             "spark.sql.autoBroadcastJoinThreshold": "100000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        read = warc.read_archives(warc.write_archives(table, chunk_bytes=512)).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    found = defaultdict(bytes)
    for r in sorted(read, key=lambda r: r.chunk_no):
        found[int(r.record_id)] += bytes(r.data)
    assert found == payloads
