"""Test that a document larger than a task's input batch size is processed in full."""

import pytest

from frostline.llm.packing import pack_documents
from frostline.llm.pii import personal_data
from frostline.llm.quality import PASSAGE_WORDS, quality_scores
from frostline.llm.repetition import repetition_rules
from frostline.llm.simhash import simhash_groups
from frostline.llm.token_files import token_files
from tests.helpers import assert_same_rows
from tests.llm.corpora import write_corpus, documents, random_text, split_words
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_token_files import reference_token_ids

# Over 6 MiB, ending with a synthetic email address.
LONG_TEXT = (random_text(1, 50_000) + "\n") * 21 + "write to bob@example.com"
TEXTS = [(1, "one before it"), (2, LONG_TEXT), (3, "and one after")]
WORD_COUNT = len(split_words(LONG_TEXT))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    assert len(LONG_TEXT.encode()) > 6 << 20
    return write_corpus(tmp_path_factory.mktemp("long"), TEXTS)


def test_every_passage_is_scored(spark, folder):
    result_df = quality_scores(spark, folder).select("doc_id", "n_passages")
    assert_same_rows(result_df, [(1, 1), (2, -(-WORD_COUNT // PASSAGE_WORDS)), (3, 1)])


def test_detects_long_range_repetition(spark, folder):
    result_df = repetition_rules(spark, folder).select(
        "doc_id", "n_words", "n_repeat_words"
    )
    assert_same_rows(result_df, [(1, 3, 0), (2, WORD_COUNT, WORD_COUNT - 3), (3, 3, 0)])


def test_all_tokens_are_written(spark, folder):
    result_df = token_files(spark, folder).select("doc_id", "n_tokens")
    assert_same_rows(
        result_df, [(doc_id, len(reference_token_ids(text))) for doc_id, text in TEXTS]
    )


def test_fingerprint_includes_all_shingles(spark, folder):
    result_df = simhash_groups(spark, folder).select("doc_id", "fingerprint")
    assert_same_rows(
        result_df,
        [(doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in TEXTS],
    )


def test_all_chunks_are_packed(spark):
    chunks_df = (
        pack_documents(documents(spark, TEXTS)).filter("doc_id = 2").orderBy("piece")
    )
    assert "".join(row.text for row in chunks_df.collect()) == LONG_TEXT


def test_detects_pii_at_end_of_document(spark, folder):
    result_df = (
        personal_data(spark, folder)
        .filter("n_email = 1")
        .selectExpr("substring_index(spans, ',', -1)")
    )
    assert_same_rows(result_df, [(f"email:{len(LONG_TEXT) - 15}:{len(LONG_TEXT)}",)])
