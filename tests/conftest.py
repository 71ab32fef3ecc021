import os
import tempfile

import pytest

from webtrace.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", app_name="webtrace-tests", shuffle_partitions=4,
                    extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="webtrace-test-ckpt-")})
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def rows(df, *cols):
    """Sorted list of tuples of the given columns (all columns when none given)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)
