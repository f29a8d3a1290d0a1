import pytest

from gridmorrow.llm import frames


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with the default join settings, then with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
