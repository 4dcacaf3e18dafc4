from __future__ import annotations

import pytest

from dugout.session import shared_dir


@pytest.fixture(autouse=True)
def shared(spark):
    """Intermediate tables need the shared folder."""
    return shared_dir(spark)
