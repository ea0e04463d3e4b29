import pytest
import tiktoken

from orderloom.llm.queries import read_documents
from orderloom.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()


@pytest.fixture(scope="session")
def vocabulary(spark, ranks):
    return Vocabulary(spark, ranks)


@pytest.fixture(scope="session")
def tokens_of(ranks):
    """Reference tokenizer that returns tiktoken's token IDs for a full text."""
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def sample_docs(spark, sample):
    return read_documents(spark, sample)
