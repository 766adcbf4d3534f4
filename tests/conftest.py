import os
import uuid
from pathlib import Path

import pytest

from meterlake.session import CHECKPOINT_SETTING, get_or_create_session
from meterlake.sources.lake import Lake
from tests.made_up import EdgeCaseDataset

# The tests run thousands of tiny jobs, whose runtime is dominated by codegen and file listing.
LOW_OVERHEAD_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    return get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
            **LOW_OVERHEAD_SETTINGS,
        },
    )


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset folders by name: two sample sizes, missing data, edge cases and no trips."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(samples_dir / "sf0.001"),
        "sample": str(samples_dir / "sf0.01"),
        "holes": str(samples_dir / "odd"),
        "odd": EdgeCaseDataset(tmp_path_factory.mktemp("odd"), size=600).write(),
        "empty": EdgeCaseDataset(tmp_path_factory.mktemp("empty"), size=0).write(),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens this test's lake under new namespaces to simulate a restart."""

    def open_lake(**options) -> Lake:
        return Lake(
            spark,
            str(tmp_path / "lake"),
            prefix=f"t{uuid.uuid4().hex[:12]}_",
            **options,
        )

    return open_lake


@pytest.fixture
def lake(reopen) -> Lake:
    return reopen()
