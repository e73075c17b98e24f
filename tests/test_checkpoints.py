"""Tests that rolling checkpointing retains only the latest checkpoint and recovers from cache loss."""

from pathlib import Path
from urllib.parse import urlparse

from tabwright.sources.files import rolling_checkpoint


def test_checkpoint_replaces_previous_and_survives_unpersist(spark):
    state_rdd = spark.sparkContext.parallelize(range(4), 2)
    checkpoint_dirs = []
    with rolling_checkpoint(spark) as checkpoint:
        for _ in range(3):
            state_rdd = checkpoint(state_rdd.map(lambda x: x + 10)).unpersist(
                blocking=True
            )
            checkpoint_dirs.append(Path(urlparse(state_rdd.getCheckpointFile()).path))
            assert [
                path for path in checkpoint_dirs if path.exists()
            ] == checkpoint_dirs[-1:]
        assert state_rdd.collect() == [30, 31, 32, 33]
    assert not checkpoint_dirs[-1].exists()
