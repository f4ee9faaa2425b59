"""Task memory stays bounded however many files are read from a table. All files are synthetic."""

import tracemalloc

import pytest
from pyspark.sql.functions import col

from meterlink.sources.files import few_files_at_a_time, land_files, scan_files
from meterlink.sources.records import flatten_files
from meterlink.sources.shards import classify_shards, scan_shards
from tests.support.frames import settings

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_COUNT = 160
FILE_BYTES = 250_000


@pytest.fixture
def manifest(spark):
    """Return a manifest with one partition per core and all 40 MB of shards in the first partition."""
    num_partitions = spark.sparkContext.defaultParallelism
    content_expr = (
        f"concat('<Root><R><K>', id, '</K></R>', space({FILE_BYTES}), '</Root>')"
    )
    ids = spark.range(FILE_COUNT * num_partitions, numPartitions=num_partitions).filter(
        col("id") < FILE_COUNT
    )
    return ids.selectExpr(
        "id AS shard_id",
        "'run' AS run_id",
        "'day' AS export_date",
        "concat('EinheitenSolar_', id, '.xml') AS member_path",
        f"binary({content_expr}) AS content",
    )


@pytest.mark.parametrize(
    "read",
    [
        lambda files: scan_shards(classify_shards(files)).shards.filter(
            "load_tag = 'R'"
        ),
        flatten_files,
        lambda files: land_files(files, ["shard_id"], ".xml"),
    ],
    ids=["scan", "flatten", "land"],
)
def test_file_contents_are_sent_to_python_in_small_batches(
    spark, manifest, monkeypatch, tmp_path, read
):
    original_map_in_arrow = type(manifest).mapInArrow

    def record_batch_size(batch):
        (tmp_path / str(batch.nbytes)).touch()
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(manifest), "mapInArrow", map_in_arrow_spy)
    assert read(manifest).count() == FILE_COUNT
    assert (
        max(int(marker_file.name) for marker_file in tmp_path.iterdir())
        < 20 * FILE_BYTES
    )
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None


def test_file_contents_are_copied_from_batch_one_at_a_time(manifest, monkeypatch):
    def read_file_size(file, opener):
        yield [(len(opener.open(file).read()),)]

    batches = manifest.toArrow().combine_chunks().to_batches()
    monkeypatch.setattr(
        type(manifest), "mapInArrow", lambda _, func, schema: func(batches)
    )
    output_batches = scan_files(manifest, read_file_size, "size bigint")
    tracemalloc.start()
    try:
        assert sum(map(len, output_batches)) == FILE_COUNT
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * FILE_BYTES


def test_session_batch_limit_is_preserved(spark, manifest):
    with settings(spark, {BATCH_BYTES_CONF: "1m"}):
        with few_files_at_a_time(manifest):
            assert spark.conf.get(BATCH_BYTES_CONF) == "1m"
        assert spark.conf.get(BATCH_BYTES_CONF) == "1m"
    with pytest.raises(OSError), few_files_at_a_time(manifest):
        raise OSError("made-up failure of a job")
    assert spark.conf.get(BATCH_BYTES_CONF, None) is None
