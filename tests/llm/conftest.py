import os

import pytest
from hypothesis import HealthCheck, settings
from tokenizers import Tokenizer

from salescope.llm.queries import load_bpe_codec
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Property tests check correctness, so disable timing checks to avoid flakiness on busy machines.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def codec():
    return load_bpe_codec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
