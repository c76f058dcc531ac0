"""Tests for the memory usage of Python tasks. All texts are synthetic."""

import pyarrow as pa

from meterhouse.llm import tasks
from meterhouse.session import scratch_tables


def make_text_df(spark):
    return spark.range(4000, numPartitions=1).selectExpr(
        "concat(id, repeat(' a', 1000)) AS text"
    )


def test_scratch_tables_limit_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with scratch_tables(spark) as materialize:
        batch_sizes = [
            row.size
            for row in materialize(
                make_text_df(spark).mapInArrow(get_batch_sizes, "size long")
            ).collect()
        ]
    assert sum(batch_sizes) > 8_000_000
    assert max(batch_sizes) < 2_200_000


def test_map_slices_limits_slice_size_and_covers_all_rows(spark):
    slice_counts = tasks.map_slices(
        make_text_df(spark), lambda rows: [[len(rows)]], "rows long"
    ).collect()
    assert sum(row.rows for row in slice_counts) == 4000
    assert max(row.rows for row in slice_counts) < 300
