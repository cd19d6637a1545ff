"""Where the test tables are."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """A folder of warehouse tables under ``$TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
