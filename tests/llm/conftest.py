from random import Random

import pytest

from tests.settings import NO_BROADCAST_CONF


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture(params=["small plans", "large plans"])
def any_plan(request, configure) -> None:
    """Run the test with default settings, then without broadcast joins or partition coalescing."""
    if request.param == "large plans":
        configure(
            {
                **NO_BROADCAST_CONF,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
