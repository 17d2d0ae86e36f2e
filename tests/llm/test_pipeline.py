"""Tests for the pipeline from documents to packed sequences, using the sample corpus."""

from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from earnspan.llm.queries import toxicity_scores
from tests.llm.corpus import documents, make_edge_case_rows

# Expected output row counts by stage and edge-case doc_id. The mix stage is tested separately.
EXPECTED_EDGE_CASE_COUNTS = {
    "quality_classifier": {9003: 1, 9004: 3, None: 1},
    "toxicity": {9000: 1, 9001: 1, 9002: 1, 9003: 1, 9004: 3, None: 2},
    "near_duplicates": {9000: 1, 9001: 1, 9002: 1, 9003: 1, 9004: 2, None: 2},
    "packing": {9000: 1, 9001: 1, 9002: 1, 9003: 1, 9004: 3, None: 2},
}


def test_each_stage_transforms_previous_stage_output(spark, sample_data):
    sample_dir, inputs = sample_data / "sf0.01", []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            inputs.append(docs.toPandas())
            return stage(session, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    with patch.object(corpus_pipeline, "STAGES", stages):
        chunks = corpus_pipeline.run(spark, str(sample_dir)).toPandas()
    raw, quality_filtered, toxicity_filtered, deduplicated, mixed = inputs
    labels = pq.read_table(sample_dir / "labels.parquet").to_pandas()

    def retention_rate(docs, condition):
        return labels.query(condition).doc_id.isin(docs.doc_id).mean()

    assert all(list(docs.columns) == list(raw.columns) for docs in inputs)
    assert all(
        set(after.doc_id) < set(before.doc_id)
        for before, after in zip(inputs, inputs[1:])
    )
    assert retention_rate(quality_filtered, "quality == 0") < 0.1
    assert retention_rate(toxicity_filtered, "toxic == 1") < 0.15
    assert retention_rate(toxicity_filtered, "quality == 1 and toxic == 0") > 0.97
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) > 0.9 * toxicity_filtered.text.nunique()
    )
    assert Counter(chunks.query("start == 0").doc_id) == Counter(mixed.doc_id)
    assert chunks.groupby("sequence_id").length.sum().max() == 1024
    assert (chunks.ids.map(len) == 4 * chunks.length).all()


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_COUNTS)
def test_stage_retains_expected_edge_case_rows(spark, sample_data, name):
    docs = documents(spark, make_edge_case_rows())
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, str(sample_data / "sf0.001")
    )
    if name == "packing":
        result = result.where("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert (
        Counter(row.doc_id for row in result.select("doc_id").collect())
        == EXPECTED_EDGE_CASE_COUNTS[name]
    )


def test_mix_drops_blank_rows_and_samples_duplicates_together(spark):
    docs = documents(spark, [*make_edge_case_rows(), (1, "of no source", None, None)])
    mixed_df = corpus_pipeline.mix(spark, docs, "")
    row_counts = Counter(tuple(row[:4]) for row in mixed_df.collect())
    assert mixed_df.dtypes == docs.dtypes and all(
        text.strip() for _, text, _, _ in row_counts
    )
    assert row_counts[1, "of no source", None, None] == 3 and row_counts[
        make_edge_case_rows()[4]
    ] in (0, 2)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, sample_data, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, documents(spark, []), str(sample_data / "sf0.001")).collect() == []
    )


def test_toxicity_predictions_match_held_out_labels(spark, sample_data):
    sample_dir = sample_data / "sf0.1"
    scores = toxicity_scores(spark, str(sample_dir)).where("held_out").toPandas()
    labelled_scores = scores.merge(
        pq.read_table(sample_dir / "labels.parquet").to_pandas(), on="doc_id"
    )
    assert labelled_scores.query("toxic == 1").predicted.mean() > 0.85
    assert labelled_scores.query("toxic == 0").predicted.mean() < 0.02
