"""Fixtures that force the corpus operators to use their large-data code paths."""

from collections.abc import Iterator

import pytest

from starledger.llm.frames import BROADCAST_BYTES_SETTING
from starledger.session import default_settings


@pytest.fixture
def tiny_broadcasts(spark, as_if_huge) -> Iterator[None]:
    """Lower the broadcast size limit so that only a few entries of any model or key list fit."""
    with default_settings(spark, {BROADCAST_BYTES_SETTING: "20"}):
        yield


@pytest.fixture(params=["broadcast", "joined"])
def either_size(request) -> None:
    """Run a test once with the default settings and once with :func:`tiny_broadcasts`."""
    if request.param == "joined":
        request.getfixturevalue("tiny_broadcasts")
