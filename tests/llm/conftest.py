import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_folder(tmp_path):
    """Provide a function that writes DataFrames as Parquet tables and returns their folder."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return write_tables
