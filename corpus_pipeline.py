"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its output is
written as Parquet to the cluster's shared directory and read back by the next stage, so losing an
executor recomputes at most part of one stage. All stages but the last preserve the input columns.

Every stage processes very long texts without truncation and returns empty output for empty input.
Extra columns pass through the first four stages regardless of name and are ignored by the last.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.corpus import read_table
from frostline.llm.mixing import mix_sources
from frostline.llm.packing import Vocabulary, pack_shards
from frostline.llm.pii import redact_corpus
from frostline.llm.quality import fit_quality_model
from frostline.llm.simhash import drop_near_duplicates
from frostline.sources.scratch import releasing_shuffles, temporary_tables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same prediction. If there are no
    labels, all documents are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` for changed texts.

    No rows are dropped, and null text stays null.
    """
    nested_docs = docs.select("text", F.struct("*").alias("row"))
    redacted = redact_corpus(nested_docs)
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col("row.text")
        updates["n_chars"] = F.when(is_changed, length).otherwise(F.col("row.n_chars"))
    return redacted.select(
        *(updates.get(c, F.col("row")[c]).alias(c) for c in docs.columns)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times to match the target source weights.

    Each output shard is one partition, and therefore one file, with its rows in shuffled order. A
    null source is treated as a separate source, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs).documents


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 2,048 token ids, one row per chunk with its ``doc_id``.

    Each shard of the mix is packed independently, and copies of a text never share a sequence.
    Token ids come from ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. End token id 2 is appended to
    each document, so a null or empty text takes one token. Duplicate rows are all packed.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_shards(docs, vocabulary=Vocabulary(tokenizer_file, end_id=2))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. Empty input produces empty output.

    Intermediate tables are deleted; only the final stage's output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with releasing_shuffles(spark), temporary_tables() as materialize_result:
        for name, stage in upstream_stages:
            with temporary_tables() as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir), name)
        return materialize_result(final_stage(spark, docs, sf_dir), final_name)
