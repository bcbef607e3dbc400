import pytest

from playmart.llm.corpus import BROADCAST_KEYS_SETTING
from playmart.session import settings


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the query plans used for a large corpus."""
    threshold_settings = [
        BROADCAST_KEYS_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
    ]
    with settings(spark, dict.fromkeys(threshold_settings, "-1")):
        yield
