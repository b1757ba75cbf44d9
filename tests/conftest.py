import tempfile

import pytest

from speechlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        cores=8,
        shuffle_partitions=8,
        app="speechlens-tests",
        checkpoint_dir=tempfile.mkdtemp(prefix="speechlens-tests-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
