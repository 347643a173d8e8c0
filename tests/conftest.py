from __future__ import annotations

import pytest

from tablefeed import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a session with eight task slots on every machine, since some tests check how work is distributed."""
    session = build_session(
        "local[8]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "audited folder")
