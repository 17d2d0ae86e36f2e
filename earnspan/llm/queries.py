"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.llm.grading import fit_grade_model, grade_documents
from earnspan.llm.licenses import scan_licenses
from earnspan.llm.mixing import mix_sources
from earnspan.llm.neighbours import find_nearest_neighbours
from earnspan.llm.packing import tokenize_and_chunk, pack_chunks
from earnspan.llm.quality_rules import apply_quality_rules
from earnspan.llm.sharding import shard_documents
from earnspan.llm.similarity import find_similarity_groups
from earnspan.llm.toxicity import learn_slurs, score_toxicity
from earnspan.llm.wrappers import extract_main_text

SOURCE_WEIGHTS = (5, 2, 1)
JUNK, WELL_FORMED, EXEMPLARY = range(3)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map quality and toxicity labels to a grade: junk, well formed but toxic, or exemplary."""
    well_formed_grade = F.when(F.col("toxic") == 1, WELL_FORMED).otherwise(EXEMPLARY)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, well_formed_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def is_held_out() -> Column:
    """Flag the 20% of documents whose toxicity labels are held out for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return fold.eqNullSafe(0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using wrapper induction."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_template_blocks")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and probability of being at least well formed."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_grade_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, WELL_FORMED)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    checksummed_chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_chunks(checksummed_chunks).select(*PIECE_COLUMNS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using abusive terms learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    slurs = learn_slurs(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, slurs).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by cosine similarity for each ``vec_id`` divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample per document, cycling through source weights 5, 2 and 1."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and perplexity metrics and a pass/fail flag."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), 3, 0.9
    ).drop("text_hash")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size."""
    return shard_documents(read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
