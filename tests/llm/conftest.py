import os

import pytest


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture()
def docs(spark):
    """Builds a documents table with clashing extra columns."""
    return lambda rows: spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, id int, row string")
