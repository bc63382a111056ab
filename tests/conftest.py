import os
import threading

import pytest

from tests.rough_data import write_dirty_tables
from tests.support import LARGE_INPUT_SETTINGS, local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def losing_the_executor(spark):
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(1):
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
