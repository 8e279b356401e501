import os

import pytest

from tests.llm.samples import DOCUMENTS, document_rows, odd_texts


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents, one row repeated and one without an id."""
    texts = odd_texts()
    return spark.createDataFrame(document_rows([*texts, texts[0], (None, "no id")]), DOCUMENTS)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
