"""Shared fixtures for loading the tokenizer, forcing salted joins and capturing query plans."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

from meterhouse.functions import frames
from meterhouse.llm import skew
from meterhouse.llm.byte_level import resolve_tokenizer_path
from meterhouse.llm.queries import BPE_FILE


@pytest.fixture(scope="session")
def bpe_path():
    return resolve_tokenizer_path(BPE_FILE)


@pytest.fixture(scope="session")
def library(bpe_path):
    return Tokenizer.from_file(bpe_path)


@pytest.fixture
def narrow_lanes(monkeypatch):
    """Force salted joins on small tables: disable broadcasts and use 20 rows per salt bucket."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "LANE_ROWS", 20)


@pytest.fixture
def plans_of(monkeypatch, capsys):
    """Return a function that captures the plans of a job's intermediate writes and result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    def capture_plans(job):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        job().explain()
        return capsys.readouterr().out

    return capture_plans
