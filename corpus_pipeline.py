"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels. All stages except the last return documents and preserve every input column, regardless of
its name. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.llm import queries
from earnspan.llm.frames import stored
from earnspan.llm.grading import fit_grade_model, filter_by_grade
from earnspan.llm.mixing import build_mixed_corpus
from earnspan.llm.packing import tokenize_and_chunk, pack_chunks
from earnspan.llm.similarity import drop_near_duplicates
from earnspan.llm.toxicity import drop_toxic, learn_slurs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the ordinal classifier predicts are well formed.

    The probability threshold is 0.5, inclusive. Texts that are null or have no words are dropped.
    Nulls in other columns are ignored, and duplicate rows get the same result. If there are no
    labels, all remaining rows are kept.
    """
    model = fit_grade_model(
        docs, queries.labels_to_ratings(queries.read_table(spark, sf_dir, "labels"))
    )
    return filter_by_grade(docs, model, queries.WELL_FORMED)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the grammar rules flag as toxic.

    A score of 0.5 or higher is toxic. Null and empty texts are kept. Nulls in other columns are
    ignored, and duplicate rows get the same result. If there are no labels, only the built-in
    terms are used.
    """
    labels = queries.read_table(spark, sf_dir, "labels").filter(~queries.is_held_out())
    return drop_toxic(docs, learn_slurs(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on five-word shingle similarity.

    The similarity threshold is 80%, inclusive. The smallest id is kept, with null ids ordered last.
    Duplicate rows are kept once. Texts that are null or have no words never match other texts, so
    they are kept for each id.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Texts that are null or have no words are dropped. A null source is treated as a separate source,
    and null ids are sampled like any other id. Duplicate rows tie and are sampled together.
    """
    return build_mixed_corpus(docs, queries.SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and pack the chunks of token ids into 1,024-token sequences.

    A null or empty text produces only the end-of-text token. Duplicate rows and rows with nulls in
    other columns are packed normally. Chunks of equal length are distributed by hash.
    """
    packed = pack_chunks(tokenize_and_chunk(docs, queries.default_tokenizer_path()))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        *queries.PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
