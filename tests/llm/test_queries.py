"""Tests comparing corpus queries on the sample tables with brute-force SQL and held-out labels."""

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from earnspan.llm import queries, sql
from earnspan.llm.__main__ import main
from earnspan.llm.grading import fit_grade_model, grade_documents
from tests.support import assert_same_rows

FULL_REFERENCE_SQL = {
    "embedding_neighbours": sql.EMBEDDING_NEIGHBOURS,
    "near_duplicate_groups": sql.NEAR_DUPLICATE_GROUPS,
}
PARTIAL_REFERENCE_SQL = {
    "license_scan": sql.LICENSE_NAMES,
    "quality_verdicts": sql.QUALITY_COUNTS,
    "source_mix": sql.SOURCE_SIZES,
}


@pytest.mark.parametrize("name", FULL_REFERENCE_SQL | PARTIAL_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_data, name):
    sample_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            (FULL_REFERENCE_SQL | PARTIAL_REFERENCE_SQL)[name]
        ).to_arrow_table()
    actual = getattr(queries, name)(spark, str(sample_dir))
    assert expected.num_rows > 0
    assert_same_rows(
        actual if name in FULL_REFERENCE_SQL else actual.select(*expected.column_names),
        expected,
    )


def test_cli_writes_output_and_refuses_to_overwrite(spark, sample_data, tmp_path):
    sample_dir = str(sample_data / "sf0.001")
    output_path = str(tmp_path / "texts")
    main(["page_texts", sample_dir, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["license_scan", sample_dir, output_path])
    assert_same_rows(
        spark.read.parquet(output_path), queries.page_texts(spark, sample_dir)
    )


def test_quality_predictions_match_held_out_labels(spark, sample_data):
    sample_dir = str(sample_data / "sf0.1")
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_grade_model(
        docs, queries.labels_to_ratings(labels.filter(~queries.is_held_out()))
    )
    graded_df = grade_documents(
        docs.filter(queries.is_held_out()), model, queries.WELL_FORMED
    )
    retention_df = (
        graded_df.join(labels, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    retention_rates = dict(retention_df.collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
