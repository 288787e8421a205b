"""Test token file contents against whole-text tokenization and verify the Parquet layout."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frostline.llm.token_files import TokenFileLayout, TokenFiles, token_files
from frostline.llm.tokenizer import Encoder
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import write_corpus, documents, edge_case_texts, random_text

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,!'1aZé \u0085　\x1c東",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tools_for(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), Encoder(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    )


def reference_token_ids(text, name=BYTE_LEVEL):
    return [*tools_for(name)[0].encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(name, texts):
    ids, counts = tools_for(name)[1].encode(pa.array(texts).cast(pa.binary()), 2)
    expected = [reference_token_ids(text, name) for text in texts]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_job_reports_token_offsets_and_checksums(spark, tmp_path):
    texts = [(i * 37 % 101, random_text(i, i)) for i in range(101)] + edge_case_texts()[
        :6
    ]
    expected, start = [], 0
    for doc_id, text in sorted(texts):
        ids = reference_token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_same_rows(token_files(spark, write_corpus(tmp_path, texts)), expected)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_and_layout(spark, tmp_path, encoding, stored_as):
    texts = [(i, random_text(i, 300)) for i in range(400)] + edge_case_texts()
    layout = TokenFileLayout(
        encoding, row_group_bytes=40_000, page_bytes=8_000, page_rows=8
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = TokenFiles.write(
            documents(spark, texts),
            tmp_path / "t",
            get_tokenizer_path(BYTE_LEVEL),
            2,
            layout,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    rows = sorted(collect_tuples(files.documents), key=lambda row: row[1])
    assert_same_rows(
        [(row[0], row[3]) for row in rows],
        [(i, reference_token_ids(text)) for i, text in texts],
    )
    assert [row[1] for row in rows] == np.cumsum(
        [0] + [row[2] for row in rows[:-1]]
    ).tolist()
    sort_keys = [(row[0] is None, row[0] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys) and files.manifest.count() > 1

    footers = [
        pq.read_metadata(path) for path in (tmp_path / "t" / "shards").glob("*.parquet")
    ]
    assert max(footer.num_row_groups for footer in footers) > 1
    for row_group in (footer.row_group(0) for footer in footers):
        assert (
            stored_as in row_group.column(4).encodings
            and row_group.column(4).has_offset_index
        )
        assert row_group.column(0).has_column_index
    counts = files.documents.filter("doc_id = 7").select("start", "n_tokens")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(doc_id,7)" in plan
        and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_job_handles_empty_table(spark, tmp_path):
    assert token_files(spark, write_corpus(tmp_path, [])).isEmpty()
