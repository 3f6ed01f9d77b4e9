from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from civicframe.workspace import materialize, get_shared_folder, temporary_copy
from tests.support.compare import assert_rows_equal


def session(master, **conf):
    """Build a minimal SparkSession stub, since a real session cannot change its master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(
            session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master))


def test_local_session_reuses_default_shared_folder():
    local_session = session("local[2]")
    assert get_shared_folder(local_session) == get_shared_folder(local_session)


def test_materialized_table_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(2))
    assert_rows_equal(materialized_df, [(0,), (1,)])
    assert all(
        get_shared_folder(spark) in path for path in materialized_df.inputFiles()
    )


def test_temporary_copy_cleans_up_only_its_own_folder(spark):
    source_df = materialize(spark.range(1))
    with temporary_copy(source_df) as copy_df:
        folder = Path(urlparse(copy_df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists()
    assert_rows_equal(source_df, [(0,)])
