import base64
import os
from pathlib import Path

import duckdb
import pytest
import tiktoken

from shutterkeep.llm.bpe import RANK_FILE, load_vocabulary
from shutterkeep.llm.vocabulary import SPLIT_PATTERN
from tests.support import assert_same_rows


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def true_ids():
    """Return a function that encodes text into reference token IDs using tiktoken."""
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture
def assert_matches_sql(spark, sample_dir):
    """Assert that a query's output on the sample tables matches its reference SQL in DuckDB."""

    def assert_matches(query, sql):
        data_dir = sample_dir("0.01")
        with duckdb.connect() as connection:
            for name in ("documents", "embeddings"):
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
                )
            expected = connection.sql(sql).to_arrow_table()
        assert expected.num_rows > 0
        assert_same_rows(query(spark, data_dir).toArrow(), expected)

    return assert_matches
