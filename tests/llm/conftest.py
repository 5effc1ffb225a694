import pytest

from strainline.llm import joins


@pytest.fixture(autouse=True)
def small_hot_keys(monkeypatch):
    """Lower the hot-key threshold to 12 rows so that the tests exercise the salted joins."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 12)
