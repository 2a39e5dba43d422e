import pytest
import tiktoken

from tallyhouse.llm.bpe import SPLIT_PATTERN
from tallyhouse.llm.queries import ENCODING_RANKS
from tallyhouse.llm.vocabularies import read_ranks, tokenizer_file
from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_rows():
    return corpora.make_edge_case_docs()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    return corpora.documents(spark, awkward_rows)


@pytest.fixture(scope="session")
def ranks_file():
    return tokenizer_file(ENCODING_RANKS)


@pytest.fixture(scope="session")
def library_encoder(ranks_file):
    ranks = read_ranks(ranks_file)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
