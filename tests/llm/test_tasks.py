from unittest.mock import Mock

import pyarrow as pa
from pyspark import cloudpickle

from loanhouse.llm.tasks import (
    get_or_build_cached,
    map_batches,
    pieces,
    group_consecutive_rows,
)


def test_batches_split_on_row_boundaries_and_groups_span_batches():
    batch = pa.record_batch(
        {"group": [1, 1, 1, 2, 2], "text": ["a", "b" * 5000, "", "c", "d"]}
    )
    chunks = list(pieces([batch], 600))
    assert list(map(len, chunks)) == [1, 1, 2, 1]
    assert list(group_consecutive_rows(chunks, "group")) == [batch[:3], batch[3:]]


def test_worker_cache_reuses_values_and_evicts_unused_entries(spark):
    def run_task(batch_fn) -> list:
        mock_df = Mock(sparkSession=spark)
        map_batches(mock_df, batch_fn, "value long")
        deserialized_fn = cloudpickle.loads(
            cloudpickle.dumps(mock_df.mapInArrow.call_args.args[0])
        )
        return [batch["value"][0].as_py() for batch in deserialized_fn([])]

    def make_caching_fn(value: int):
        return lambda batches: [[[get_or_build_cached("value", lambda: value)]]]

    assert [
        run_task(fn)
        for fn in (make_caching_fn(1), make_caching_fn(2), list, make_caching_fn(3))
    ] == [[1], [1], [], [3]]
