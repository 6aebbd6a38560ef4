import os

import pytest

from ripplekit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", shuffle_partitions=8)
    # Small chunks so the ordered per-key scans cross chunk boundaries in tests.
    session.conf.set("spark.ripplekit.scan.rowsPerChunk", "150")
    # One file a micro-batch, so streams over several files meet late rows.
    session.conf.set("spark.ripplekit.stream.maxFilesPerBatch", "1")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
