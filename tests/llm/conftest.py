import os
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoptrail.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm.corpus import corpus_table


@pytest.fixture
def documents(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    return partial(corpus_table, spark, "documents")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)
    )
