import pytest

from lotledger.llm import joins


@pytest.fixture
def shuffled_joins(no_broadcast, monkeypatch):
    """Force shuffle joins, as if the derived tables were too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
