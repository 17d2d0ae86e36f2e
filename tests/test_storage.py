"""Test warehouse tables, scratch storage and CSV exports."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from earnspan.plans.ingest import load_csv_exports
from earnspan.session import session_settings
from earnspan.sources.csv_files import export_csv, read_csv
from earnspan.sources.files import Location
from earnspan.sources.schemas import BILLING_TABLES, COLUMNS
from earnspan.sources.scratch import materialized, create_scratch_folder
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    rows_of,
    crash_before_commit,
    write_sources,
)


def ids(table) -> list[int | None]:
    return [value for (value,) in rows_of(table.read())]


class TestTable:
    def test_replace_preserves_snapshot_for_existing_readers(self, spark, warehouse):
        table = warehouse["numbers"]
        table.replace(spark.range(3), origin="first")
        snapshot_df = table.read()
        table.replace(spark.range(5, 7))
        assert (ids(table), snapshot_df.count(), table.note("origin")) == (
            [5, 6],
            3,
            None,
        )

    def test_table_does_not_exist_until_committed(self, spark, warehouse):
        table = warehouse["numbers"]
        with crash_before_commit(table):
            table.replace(spark.range(3))
        assert list(Path(table.location).rglob("*.parquet")) and not table.exists()
        with pytest.raises(FileNotFoundError):
            table.read()

    def test_failed_multi_table_write_leaves_all_tables_unchanged(
        self, spark, warehouse
    ):
        warehouse.replace_all({"a": spark.range(1), "b": spark.range(2)})
        failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        with pytest.raises(Exception, match="is not true"):
            warehouse.replace_all({"a": spark.range(9), "b": failing_df})
        assert (ids(warehouse["a"]), ids(warehouse["b"])) == ([0], [0, 1])

    def test_replace_where_keeps_unmatched_rows_without_rewriting_files(
        self, spark, warehouse
    ):
        table = warehouse["numbers"]
        table.replace(spark.range(6).selectExpr("nullif(id, 0) AS id"))
        original_files = set(table.read().inputFiles())
        for _ in range(2):
            table.replace_where("id BETWEEN 2 AND 4", spark.range(4, 9))
        assert ids(table) == [None, 1, 4, 5]
        assert original_files <= set(table.read().inputFiles())

    def test_upsert_rewrites_only_affected_buckets(self, spark, warehouse):
        table = warehouse.bucketed("numbers", "id")
        table.replace(spark.range(200))
        original_files = set(table.read().inputFiles())
        table.upsert(spark.range(7, 8), lambda df: df.distinct())
        assert ids(warehouse["numbers"]) == list(range(200))
        assert (
            len(original_files),
            len(original_files - set(table.read().inputFiles())),
        ) == (16, 1)

    def test_compaction_preserves_rows_and_commit_metadata(self, spark, warehouse):
        table = warehouse["numbers"]
        for batch_id in range(3):
            table.append(spark.range(batch_id, batch_id + 1), batch=batch_id)
        table.compact()
        assert (ids(table), table.note("batch")) == ([0, 1, 2], 2)
        (file,) = table.read().inputFiles()
        unused_folders = table.unused_folders()
        assert len(unused_folders) == 3 and not any(
            folder in file for folder in unused_folders
        )

    def test_append_rejects_schema_mismatch(self, spark, warehouse):
        warehouse["numbers"].append(spark.range(1))
        with pytest.raises(ValueError, match="holds struct<id:bigint>"):
            warehouse["numbers"].append(spark.range(1).selectExpr("string(id) AS id"))

    def test_commit_file_is_never_overwritten(self, spark, tmp_path):
        commit_file = Location(spark, str(tmp_path / "record.json"))
        commit_file.create_text("first")
        with pytest.raises(FileExistsError):
            commit_file.create_text("second")
        assert commit_file.read_text() == "first"


class TestScratch:
    def test_uses_session_checkpoint_dir(self, spark):
        scratch_dir = create_scratch_folder(spark, "test")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_dir.startswith(checkpoint_dir)

    def test_raises_on_cluster_without_checkpoint_dir(self):
        mock_spark = Mock()
        mock_spark.conf.get.return_value = (
            mock_spark.sparkContext.getCheckpointDir.return_value
        ) = None
        mock_spark.sparkContext.master = "yarn"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            create_scratch_folder(mock_spark, "test")

    def test_deletes_files_on_context_exit(self, spark):
        with materialized(spark.range(3), "test") as df:
            file = Path(df.inputFiles()[0].removeprefix("file://"))
            assert file.exists()
        assert not file.exists()


class TestCsv:
    @pytest.fixture
    def exports(self, tmp_path) -> Path:
        """Write a single-row CSV export for each table and return the directory."""
        for table, columns in COLUMNS.items():
            lines = [",".join(columns), ",".join("x" * len(columns))]
            (tmp_path / f"{table}.csv").write_bytes("\r\n".join([*lines, ""]).encode())
        return tmp_path

    def test_round_trip_preserves_all_but_empty_strings(
        self, spark, messy, tmp_path, warehouse
    ):
        # Synthetic names that exercise CSV edge cases.
        names = ["\r", "\n", "a\r", '"', '""', '\\"', ",", " ", "\t", "\ufeffa", "a,\0"]
        names.append("x" * 50_000)
        tables = {
            **messy,
            "schools": [dict.fromkeys(COLUMNS["schools"], name) for name in names],
        }
        export_csv(
            spark, write_sources(tmp_path / "data", **tables), str(tmp_path / "csv")
        )
        loaded_tables = load_csv_exports(str(tmp_path / "csv"), warehouse)
        for table in BILLING_TABLES:
            expected = [
                {column: value or None for column, value in row.items()}
                for row in tables[table]
            ]
            assert_same_rows(loaded_tables[table], make_arrow_table(table, expected))
        (file,) = (tmp_path / "csv" / "products").glob("*.csv")
        assert file.read_bytes().startswith(
            b"product_id,product_name,billing_frequency\r\n"
        )

    @pytest.mark.parametrize(
        "text",
        [
            "",
            'school_id,school_name,use_case\na,"b,c\n',
            "school_id,use_case,school_name\na,b,c\n",
            "School_Id,school_name,use_case\na,b,c\n",
            "school_id,school_name\n",
            "school_id,school_name,use_case\na,b\n",
            "school_id,school_name,use_case\na,b,c,d\n",
        ],
    )
    def test_rejects_file_with_schema_mismatch(self, exports, warehouse, text):
        (exports / "schools.csv").write_text(text)
        with pytest.raises(Exception, match="schools.csv"):
            load_csv_exports(str(exports), warehouse)
        assert not any(
            warehouse.section("sources")[table].exists() for table in BILLING_TABLES
        )

    def test_file_without_multiline_fields_is_splittable(self, spark, exports):
        lines = [",".join(COLUMNS["schools"]), *[f'{n},"a,b",' for n in range(2000)]]
        (exports / "schools.csv").write_text("\n".join(lines))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            schools_df = read_csv(spark, str(exports), "schools")
            rows = rows_of(
                schools_df.select(F.spark_partition_id(), "school_name", "use_case")
            )
        assert len(rows) == 2000 and rows[0] == (0, "a,b", None) and rows[-1][0] > 2

    def test_multiline_fields_are_preserved_byte_for_byte(self, spark, tmp_path):
        values = ("x\ny", "x\r\ny", '"\n\n')
        csv_bytes = (
            b"school_id,school_name,use_case\r\n"
            + b'"x\ny","x\r\ny","""\n\n"\r\n' * 900
        )
        (tmp_path / "schools.csv").write_bytes(csv_bytes)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            assert rows_of(read_csv(spark, str(tmp_path), "schools")) == [values] * 900

        schools = [dict(zip(COLUMNS["schools"], values, strict=True))] * 900
        export_csv(
            spark,
            write_sources(tmp_path / "data", schools=schools),
            str(tmp_path / "csv"),
        )
        (file,) = (tmp_path / "csv" / "schools").glob("*.csv")
        assert file.read_bytes() == csv_bytes

    def test_reload_overwrites_tables(self, exports, warehouse):
        load_csv_exports(str(exports), warehouse)
        assert rows_of(load_csv_exports(str(exports), warehouse)["schools"]) == [
            ("x", "x", "x")
        ]


def test_session_settings_restores_original_values(spark):
    keys = ["spark.sql.caseSensitive", "spark.sql.shuffle.partitions"]
    original_values = [spark.conf.get(key) for key in keys]
    with session_settings(spark, dict(zip(keys, ["true", "3"], strict=True))):
        assert [spark.conf.get(key) for key in keys] == ["true", "3"]
    assert [spark.conf.get(key) for key in keys] == original_values
