"""Test that tables use Zstandard, which also compresses IDs and hash digests."""

import pyarrow.parquet as pq

from mixledger.runtime import materialized


def test_published_and_scratch_tables_are_written_with_zstd(spark, warehouse):
    df = spark.range(0, 10, 1, 1)
    for written_df in (materialized(df), warehouse.publish("audit", "numbers", df)):
        (path,) = written_df.inputFiles()
        metadata = pq.read_metadata(path.removeprefix("file://"))
        assert metadata.row_group(0).column(0).compression == "ZSTD"
