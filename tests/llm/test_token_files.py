"""Token files against the plain tokenizer and the Parquet files' own metadata."""

import glob
import os
import random
from array import array
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardlake.llm import token_files
from cardlake.llm.token_files import ByteTokenizer, document_tokens, read_token_files, write_token_files
from cardlake.session import run_dir


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    plain, coder = Tokenizer.from_file(tokenizer), ByteTokenizer(tokenizer)
    parts = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r", "\x1c", "\x85", " ", " ", "the", "The", "été", "Ño", "ß", "日本", "é", "ª",
             "it's", "'", "'s", "...", ",", "(", "12", "3.5", "<|endoftext|>", "<|", "😀", "�", "\x00", "᠎"]
    draw = random.Random(5)
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(0, 14)))
        assert coder.ids(text) == array("I", plain.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_files_give_back_every_document_in_order(spark, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    texts = {7: "Seven words stand here in this text.", 3: None, 5: "", 1: "long text " * 60_000, 2: "two\nlines", 9: "two\nlines"}
    rows = [(i, t, "x", 0) for i, t in texts.items()] + [(None, "No id.", "x", 0), (2, "again", "x", 0), (2, "again", "x", 0)]
    path = f"{run_dir(spark, 'test')}/tokens"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, copy string, offset int").repartition(1), path, tokenizer)
    stored = read_token_files(spark, path).orderBy("start").collect()
    assert [r.id for r in stored] == [None, 1, 2, 2, 2, 3, 5, 7, 9]
    at = 0
    for r in stored:
        assert (r.start, r.n_tokens, r.ids[-1]) == (at, len(r.ids), token_files.END)
        at += r.n_tokens
    for i, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert ids in [r.ids[:-1] for r in stored if r.id == i]


def test_empty_table(spark, tokenizer):
    path = f"{run_dir(spark, 'test')}/tokens"
    write_token_files(spark.createDataFrame([], "doc_id string, text string"), path, tokenizer)
    assert read_token_files(spark, path).collect() == []


def test_columns_are_encoded_apart_and_pages_indexed(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_GROUP_BYTES", 200_000)
    path = f"{run_dir(spark, 'test')}/tokens"
    documents = spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('word', id % 700, ' '), 60) AS text")
    write_token_files(documents.repartition(1), path, tokenizer)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(path.removeprefix("file:") + "/*.parquet")]
    assert sum(f.num_row_groups for f in files) > len(files)
    for f in files:
        columns = {(c := f.row_group(0).column(i)).path_in_schema.split(".")[0]: c for i in range(f.num_columns)}
        assert "RLE_DICTIONARY" in columns["ids"].encodings
        assert "DELTA_BINARY_PACKED" in columns["id"].encodings
        assert all(c.has_offset_index for c in columns.values()) and columns["id"].has_column_index
    few = read_token_files(spark, path).where("id BETWEEN 100 AND 102").select("id", "n_tokens")
    plan = few._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id,100)" in plan and "ids:array" not in plan.split("== Physical Plan ==")[1].split("ReadSchema")[1].split("\n")[0]
    assert few.count() == 3


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_checksums_equal_those_of_the_plain_tokenizer(spark, data_root, tokenizer, scale):
    plain = Tokenizer.from_file(tokenizer)
    found = document_tokens(spark, f"{data_root}/{scale}").orderBy("start").collect()
    documents = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
    assert [r.doc_id for r in found] == sorted(d.doc_id for d in documents)
    expected = []
    for d in documents:
        ids = [*plain.encode(d.text or "", add_special_tokens=False).ids, token_files.END]
        expected.append((d.doc_id, len(ids), crc32(array("I", ids).tobytes())))
    assert sorted((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == sorted(expected)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
