"""How tables between steps are stored."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow.llm.frames import stored


def test_long_rows_are_held_a_few_at_a_time(spark):
    text = F.expr("array_join(transform(sequence(1, 60000), n -> sha2(string(id * 60000 + n), 256)), '')")
    rows = spark.range(0, 20, 1, 1).select("id", text.alias("text"))
    kept = stored(rows, "long", long_rows=True)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in kept.inputFiles()]
    groups = [m.row_group(n).num_rows for m in files for n in range(m.num_row_groups)]
    assert sum(groups) == 20 and max(groups) <= 6
    assert kept.exceptAll(rows).isEmpty()
