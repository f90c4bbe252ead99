import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from panelhac.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="panelhac-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
