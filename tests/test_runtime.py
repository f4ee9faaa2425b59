"""Tests for scratch storage and serialization of executor code."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from meterlink.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from meterlink.sources.files import FileOpener
from meterlink.sources.records import TAG_USAGE_EXTRACTOR
from meterlink.sources.xml_stream import StreamingDocument


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(2), "outside")
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "inside")]
        )
        assert scoped_df.count() == 3
        assert set(checkpoint_dir.iterdir()) > initial_paths
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert unscoped_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "any")


def test_executor_code_deserializes_without_package_installed():
    script = "import pickle, sys; sys.modules['meterlink'] = None; pickle.load(sys.stdin.buffer)"
    pickled_code = cloudpickle.dumps(
        [FileOpener, StreamingDocument, TAG_USAGE_EXTRACTOR.read]
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_code, check=True)
