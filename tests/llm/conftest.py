import os

import pytest
import tokenizers

from pitwall.llm.tokenizer import DEFAULT_FILE, Tokenizer
from tests.support.sessions import CLUSTER_SCALE_SETTINGS, create_isolated_session


@pytest.fixture(scope="session")
def cluster(spark):
    """A Spark session with small-data optimizations disabled."""
    return create_isolated_session(
        spark,
        CLUSTER_SCALE_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"},
    )


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """A reference encoder that returns token ids directly from the ``tokenizers`` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
