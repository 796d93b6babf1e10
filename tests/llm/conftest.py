"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from sheetmill.operators import relational
from tests.support.spark import settings


@pytest.fixture(scope="session")
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
