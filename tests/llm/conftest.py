from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.1"))
