"""Token files read back what was written. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripyard.llm import token_files
from tripyard.llm.encoders import tokenizer_path

PATH = "word_bpe_49k.json"


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 70_001])
def test_blocks_decode_to_their_ids(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 700).astype(np.uint32)
    frequencies = token_files.scaled_frequencies(np.bincount(ids, minlength=700))
    assert frequencies.sum() == ((1 << token_files.SCALE) if n else 0)
    coder = token_files.RangeCoder(frequencies)
    coded = coder.encode(ids)
    assert (coder.decode(coded, n) == ids).all() and (n < 5000 or len(coded) < 1.6 * n)


def test_one_token_alone_can_be_coded():
    coder = token_files.RangeCoder(token_files.scaled_frequencies(np.array([0, 9])))
    assert (coder.decode(coder.encode(np.ones(9, np.uint32)), 9) == 1).all()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["one", "two", "Three,", "vier", "é"], k=rng.randint(0, 90))) for _ in range(300)]
    numbers = rng.sample(range(-1000, 1000), 300)
    return [*zip(numbers, texts, ["x"] * 300, strict=True), (5000, None, "x"), (5001, "", "x"), (5002, "long " * 9000, "x"), (7000, "same", "x"), (7000, "same", "x"), (7000, "other text", "x"), (None, "no number", "x")]


def test_files_hold_every_document_in_order(spark, scratch, rows, monkeypatch):
    monkeypatch.setattr(token_files, "PAGE_IDS", 2000)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    path = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), tokenizer_path(PATH), path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda row: row.start)
    model = Tokenizer.from_file(tokenizer_path(PATH))
    expected = [(doc_id, (*model.encode(text or "", add_special_tokens=False).ids, token_files.END_ID)) for doc_id, text, _ in rows]
    assert sorted([(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in found], key=str) == sorted(expected, key=str)
    assert [row.start for row in found] == np.cumsum([0, *(row.n_tokens for row in found)])[:-1].tolist()
    ids = [row.doc_id for row in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_damaged_blocks_are_noticed(spark, scratch, rows):
    path = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame(rows[:50], "doc_id long, text string, ids string"), tokenizer_path(PATH), path)
    pages = spark.read.parquet(f"{path}/pages")
    damaged = pages.withColumn("checkpoints", pages.checkpoints[0].withField("crc32", pages.checkpoints[0].crc32 + 1)).selectExpr("* except (checkpoints)", "array(checkpoints) as checkpoints")
    damaged.write.parquet(f"{scratch}/damaged/pages")
    spark.read.parquet(f"{path}/frequencies").write.parquet(f"{scratch}/damaged/frequencies")
    with pytest.raises(Exception, match="is damaged"):
        token_files.read_token_files(spark, f"{scratch}/damaged").collect()


def test_an_empty_table_gives_no_documents(spark, scratch):
    path = os.path.join(scratch, "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(PATH), path)
    assert token_files.read_token_files(spark, path).count() == 0
