from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from swimshed.llm import starter_examples
from swimshed.llm.personal_data import fit_span_model
from swimshed.llm.tokens import load_tokenizer
from swimshed.llm.urls import fit_url_model


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(Path(data_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def span_model(spark):
    return fit_span_model(starter_examples.generate_personal_data_examples(spark))


@pytest.fixture(scope="session")
def url_model(spark):
    return fit_url_model(starter_examples.generate_url_examples(spark))


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
