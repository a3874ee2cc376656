"""Tests for worker memory usage during archive extraction. All archives are synthetic."""

import pyarrow as pa
import pytest

from tests.samples import parse_utc, zipped
from ticketlake.sources.archives import extract_archives


@pytest.mark.parametrize(
    ("files", "size"), [(100, 100_000), (10_000, 0)], ids=["filled", "empty"]
)
def test_archive_members_are_yielded_in_bounded_batches(
    spark, monkeypatch, files, size
):
    content = zipped({f"data/{n}.json": b"x" * size for n in range(files)})
    input_batch = pa.RecordBatch.from_pylist(
        [
            {
                "archive_name": "a.zip",
                "landed_at": parse_utc("2021-01-01"),
                "content": content,
            }
        ]
    )
    archives_df = spark.createDataFrame(pa.table(input_batch))
    captured_funcs = []
    original_map_in_arrow = type(archives_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(archives_df), "mapInArrow", map_in_arrow_spy)
    assert extract_archives(archives_df).filter(f"size_bytes = {size}").count() == files
    output_batches = list(captured_funcs[0](iter([input_batch])))
    assert max(batch.nbytes for batch in output_batches) < 2 * 2**20
    assert max(batch.num_rows for batch in output_batches) < 5000
