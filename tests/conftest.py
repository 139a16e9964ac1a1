import os
import tempfile

import pytest

from pitlane.session import local_session


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster, so they name their own checkpoint folder.
    checkpoints = tempfile.mkdtemp(prefix="pitlane-tests-")
    session = local_session(cores=4, app_name="pitlane-tests", extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
