import pytest

from cylmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from cylmart.llm.tokenizing import get_tokenizer_path


@pytest.fixture(params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def any_tokenizer(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture
def tokenizer() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture
def small_batches(configure):
    """Use small Arrow batches, so that groups and running counts cross batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
