"""Test that operators that write their own files produce complete results when tasks fail and are retried."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import pyarrow.parquet as pq
from pyspark import TaskContext
from tokenizers import Tokenizer

from formcast.llm import jobs
from formcast.llm.token_counts import count_tokens
from formcast.llm.token_store import TokenStore, write_token_store
from formcast.llm.tokenizing import TokenizerFile
from formcast.session import build_session
from tests.llm.corpus import make_corpus

ROWS = [(doc_id, f"ba ke {doc_id % 30} li") for doc_id in range(40)]


def count_and_store_with_dying_workers(folder):
    """Write a token store and count tokens with an encoder that crashes on each task's first attempt.

    Must run in a separate process because the shared Spark session does not retry tasks.
    """

    class CrashingTokenizer(TokenizerFile):
        def encoder(self):
            return (
                TokenizerFile.encoder(self)
                if TaskContext.get().attemptNumber()
                else lambda texts: os._exit(1)
            )

    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    with build_session("local[2, 4]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs = make_corpus(spark, ROWS)
        tokenizer = CrashingTokenizer.read(jobs.TRAINING_TOKENIZER)
        write_token_store(docs, tokenizer, f"{folder}/store")
        return dict(
            count_tokens(docs, tokenizer, f"{folder}/cache")
            .select("doc_id", "n_tokens")
            .collect()
        )


def test_worker_crash_during_write_causes_no_data_loss_or_duplicates(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        counts = pool.submit(count_and_store_with_dying_workers, str(tmp_path)).result()

    tokenizer = Tokenizer.from_buffer(
        TokenizerFile.read(jobs.TRAINING_TOKENIZER).content
    )
    expected = {
        key: tokenizer.encode(text, add_special_tokens=False).ids for key, text in ROWS
    }
    assert counts == {key: len(ids) for key, ids in expected.items()}
    assert pq.read_table(tmp_path / "cache").num_rows == len({text for _, text in ROWS})

    store = TokenStore(f"{tmp_path}/store")
    shards = store.manifest["shards"]
    assert len(list((tmp_path / "store" / "ids").glob("*.bin"))) > len(shards)
    assert sum(shard["n_docs"] for shard in shards) == len(ROWS)
    assert {key: store.get(key).tolist() for key in expected} == expected
