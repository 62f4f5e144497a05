"""Tests for reading warehouses and writing tables."""

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows
from tests.rows import at, make_patient, table, make_visit, write_warehouse
from tests.settings import power_cut, session_settings
from wardline import Database, TableStore, Warehouse
from wardline.quality.queries import warehouse_schema_check
from wardline.sources import scratch
from wardline.sources.files import Location
from wardline.sources.literals import create_literal_df
from wardline.sources.merged import BucketedUpsertTable, range_bucket_expr
from wardline.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from wardline.sources.statements import (
    run_query,
    run_query_file,
    run_query_files,
    run_script,
    run_and_store_script,
)


class TestSchemas:
    def test_columns_are_matched_case_insensitively_cast_and_reordered(self, spark):
        input_schema = "SEX_CD string, extra int, birth_date date, Patient_Num int"
        df = conform_to_schema(
            table(spark, input_schema, [("F", 0, date(1970, 1, 1), 1)]),
            "patient_dimension",
        )
        assert df.schema == SCHEMAS["patient_dimension"]
        assert_same_rows(df, [make_patient()])

    def test_schema_error_reports_table_name_and_all_mismatches(self, spark):
        df = table(spark, "patient_num double, birth_date string", [])
        error_pattern = "patient_num is double.*birth_date is string.*sex_cd is missing"
        with pytest.raises(SchemaError, match=f"patient_dimension.*{error_pattern}"):
            conform_to_schema(df, "patient_dimension")

    def test_empty_tables_are_profiled_with_zeros(self, spark, empty_folder):
        profile = warehouse_schema_check(spark, empty_folder).collect()
        assert [row[2:] for row in profile] == [(0, 0, 0, 0)] * 29


class TestWarehouse:
    def test_qualified_name_prefers_schema_folder(self, spark, tmp_path):
        write_warehouse(tmp_path, patient_dimension=[make_patient(1)])
        write_warehouse(tmp_path / "north", patient_dimension=[make_patient(2)])
        warehouse = Warehouse.in_folder(spark, tmp_path)
        assert_same_rows(warehouse.table("North.Patient_Dimension"), [make_patient(2)])
        assert_same_rows(warehouse.table("clinic.patient_dimension"), [make_patient(1)])

    def test_unknown_and_missing_tables_raise_with_table_name(self, spark, tmp_path):
        with pytest.raises(SchemaError, match="unknown table invoices"):
            Warehouse.in_folder(spark, tmp_path).table("invoices")
        with pytest.raises(SchemaError, match="visit_dimension is not in"):
            Warehouse.in_folder(spark, tmp_path).table("visit_dimension")

    def test_reads_tables_from_catalog(self, spark):
        table(spark, "visit_dimension", [make_visit()]).createGlobalTempView(
            "visit_dimension"
        )
        try:
            assert_same_rows(
                Warehouse.in_catalog(spark, "global_temp").visits, [make_visit()]
            )
            visits_df = Warehouse.in_catalog(spark).table("global_temp.visit_dimension")
            assert_same_rows(visits_df, [make_visit()])
        finally:
            spark.catalog.dropGlobalTempView("visit_dimension")

    def test_literal_df_fills_missing_values_with_null(self, spark):
        df = create_literal_df(spark, [{"a": 1.5}, {"b": "x", "a": None}])
        assert df.dtypes == [("a", "double"), ("b", "string")]
        assert_same_rows(df, [(1.5, None), (None, "x")])


class TestStatements:
    @pytest.fixture
    def tables(self, spark, tmp_path):
        starts = ["2022-03-27", "2022-03-27 02:30", "2022-03-27 03:15"]
        visits = [
            make_visit(encounter_num, start=start)
            for encounter_num, start in enumerate(starts)
        ]
        return Warehouse.in_folder(
            spark, write_warehouse(tmp_path, visit_dimension=visits)
        )

    def test_dates_and_times_are_bound_as_wall_clock_values(self, tables, tmp_path):
        sql_file = tmp_path / "until.sql"
        sql_file.write_text(
            "SELECT encounter_num FROM VISIT_DIMENSION WHERE start_date <= :end;\n"
        )
        assert_same_rows(
            run_query_file(tables, sql_file, end=date(2022, 3, 27)), [(0,)]
        )
        assert_same_rows(
            run_query_file(tables, sql_file, end=at("2022-03-27 02:30")), [(0,), (1,)]
        )

    def test_query_files_can_reference_earlier_results(self, tables, tmp_path):
        queries = {
            "Early.sql": "SELECT * FROM visit_dimension WHERE start_date <= :end",
            "per-site.sql": "SELECT location_cd, count(*) FROM early GROUP BY ALL",
        }
        for name, sql in queries.items():
            (tmp_path / name).write_text(sql)
        sql_files = [tmp_path / name for name in queries]
        results = run_query_files(tables, sql_files, end=at("2022-03-27 03:00"))
        assert list(results) == ["early", "per-site"]
        assert_same_rows(results["per-site"], [("ED01", 2)])

    @pytest.mark.parametrize(
        "sql",
        [
            "SELECT count(visit_dimension.start_date) FROM Clinic.Visit_Dimension; -- all; it's 3",
            "SELECT count(clinic.visit_dimension.start_date) FROM `clinic`.`visit_dimension`",
            "/* a.patient_mapping; */ SELECT count(*) FROM clinic.visit_dimension v"
            " JOIN visit_dimension w USING (encounter_num) WHERE length('a.model_nodes;') = 14;;",
        ],
    )
    def test_query_file_from_uri_supports_qualified_names_and_comments(
        self, tables, tmp_path, sql
    ):
        (tmp_path / "count.sql").write_text(sql)
        assert run_query_file(tables, (tmp_path / "count.sql").as_uri()).first() == (3,)

    def test_same_table_name_resolves_separately_per_schema(self, spark, tmp_path):
        write_warehouse(tmp_path, patient_dimension=[make_patient(1)])
        write_warehouse(tmp_path / "north", patient_dimension=[make_patient(2)])
        sql = "TABLE north.patient_dimension UNION ALL TABLE patient_dimension"
        result = run_query(Warehouse.in_folder(spark, tmp_path), sql)
        assert_same_rows(result, [make_patient(1), make_patient(2)])

    def test_qualified_name_does_not_bypass_table_override(self, tables):
        restricted = tables.replacing(visit_dimension=tables.visits.limit(1))
        assert run_query(
            restricted, "SELECT count(*) FROM clinic.visit_dimension"
        ).first() == (1,)

    def test_script_replaces_tables_from_previous_run(self, tables, store):
        script = """-- two tables
            CREATE TEMP TABLE Early AS SELECT * FROM clinic.visit_dimension
            WHERE start_date <= :end;
            create table /* as yet empty */ nobody as (SELECT * FROM early WHERE false); -- done"""
        for _ in range(2):
            stored_tables = run_and_store_script(
                tables, script, store, end=at("2022-03-27 03:00")
            )
        assert {name: df.count() for name, df in stored_tables.items()} == {
            "early": 2,
            "nobody": 0,
        }
        assert list(
            run_and_store_script(tables, "CREATE VIEW one AS SELECT 1 AS n", store)
        ) == ["one"]
        assert store.read("early").isEmpty()
        with pytest.raises(ValueError, match="not: DROP TABLE one"):
            run_script(tables, "CREATE VIEW one AS SELECT 1; DROP TABLE one")

    def test_parameter_binding_prevents_sql_injection(self, tables):
        sql = "SELECT count(*) FROM visit_dimension WHERE location_cd = :site -- any {site}"
        assert run_query(tables, sql, site="x' OR '1' = '1").first() == (0,)

    def test_query_preserves_aliases_and_order_and_drops_temp_views(
        self, spark, tables
    ):
        sql = "WITH v AS (SELECT encounter_num AS n FROM visit_dimension) FROM v ORDER BY n DESC"
        assert run_query(tables, sql).collect() == [(2,), (1,), (0,)]
        assert not spark.catalog.tableExists("visit_dimension")


class TestDatabase:
    @pytest.fixture
    def database(self, spark, odd_warehouse):
        """Create an embedded Derby database in the test JVM with the edge case visits and facts."""
        disable_log_property = (
            "derby.stream.error.method",
            "java.io.Writer.nullWriter",
        )
        spark._jvm.java.lang.System.setProperty(*disable_log_property)
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        odd_warehouse.visits.write.jdbc(url, "clinic.visit_dimension")
        odd_warehouse.facts.write.jdbc(url, "observation_fact")
        odd_warehouse.consent_register.write.jdbc(url, "optinout_patients")
        odd_warehouse.patients.limit(0).write.jdbc(url, "patient_dimension")
        return Database(url, rows_per_task=10, max_tasks=8)

    def test_outlier_keys_do_not_skew_partitions(self, spark, database):
        for source, max_partitions in (
            (database, 8),
            (replace(database, max_tasks=3), 3),
        ):
            df = source.read_table(spark, "clinic.visit_dimension")
            partition_sizes = df.groupBy(spark_partition_id()).count().collect()
            assert max_partitions - 1 <= len(partition_sizes) <= max_partitions
            assert (
                max(size for _, size in partition_sizes)
                <= 2 * df.count() / max_partitions
            )

    def test_query_is_pushed_down_to_database(self, spark, database):
        sql = 'SELECT MAX("encounter_num") AS n FROM clinic.visit_dimension;'
        assert database.query(spark, sql).first() == (2**63 - 1,)
        with pytest.raises(ValueError, match="not a table name"):
            database.read_table(spark, "x; DROP TABLE y.visit_dimension")

    def test_reads_connection_settings_from_environment(self):
        # These are dummy credentials for the test.
        env = {"DB_HOST": "db.invalid", "DB_PORT": "5432", "DB_USER": "reader"}
        with pytest.raises(ValueError, match="DB_PASSWORD, DB_SCHEMA"):
            Database.from_environment(env)
        env |= {"DB_PASSWORD": "p@ss", "DB_SCHEMA": "a b"}
        database = Database.from_environment(env)
        assert database.url == "jdbc:postgresql://db.invalid:5432/a%20b"
        assert database.properties["password"] == "p@ss"
        assert "p@ss" not in repr(database)


class TestStore:
    @pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
    def test_each_file_format_round_trips(self, odd_warehouse, tmp_path, file_format):
        store = TableStore(odd_warehouse.spark, tmp_path, file_format)
        assert_same_rows(store.write("facts", odd_warehouse.facts), odd_warehouse.facts)

    def test_does_not_overwrite_unmanaged_files(self, spark, tmp_path):
        notes_file = tmp_path / "scores" / "notes.txt"
        notes_file.parent.mkdir()
        notes_file.write_text("keep")
        with pytest.raises(FileExistsError):
            TableStore(spark, tmp_path).write("scores", spark.range(1))
        for name in ("", ".", "new/.."):
            with pytest.raises(ValueError, match="not a table name"):
                TableStore(spark, tmp_path).write(name, spark.range(1))
        assert notes_file.read_text() == "keep"

    def test_recover_completes_interrupted_rewrite(self, spark, store):
        store.write("numbers", spark.range(5))
        with power_cut("numbers", emptying=True):
            store.rewrite("numbers", store.read("numbers").filter("id > 2"))
        assert store.read("numbers").isEmpty()
        store.recover("numbers")
        assert_same_rows(store.read("numbers"), [(3,), (4,)])

    def test_recover_does_not_apply_stale_rewrite_to_newer_table(self, spark, store):
        store.write("numbers", spark.range(5))
        with power_cut("numbers"):
            store.rewrite("numbers", store.read("numbers"))
        store.write("numbers", spark.range(1))
        store.recover("numbers")
        assert_same_rows(store.read("numbers"), [(0,)])


class TestMergedTable:
    @pytest.fixture
    def totals(self, spark, store):
        schema = self.batch(spark).schema
        bucket_expr = range_bucket_expr("k", span=10)
        return BucketedUpsertTable(
            store,
            "totals",
            schema,
            ["k"],
            {"n": "sum"},
            ["n * 2 AS twice"],
            bucket_expr,
        )

    @staticmethod
    def batch(spark, *rows):
        return table(spark, "k long, n long", rows)

    def test_merge_is_idempotent_across_failures_and_retries(self, spark, totals):
        assert totals.read().columns == ["k", "n", "twice"]
        for batch_id, rows in (("a", [(1, 1), (-15, 1)]), ("b", [(1, 10), (2, 10)])):
            with power_cut("totals"):
                totals.merge(self.batch(spark, *rows), batch_id)
            totals.merge(self.batch(spark, *rows), batch_id)
            totals.merge(self.batch(spark, *rows), batch_id)
        totals.merge(self.batch(spark), "empty")
        assert_same_rows(totals.read(), [(1, 11, 22), (2, 10, 20), (-15, 1, 2)])

    def test_merge_rejects_mismatched_table_layout(self, spark, totals):
        totals.merge(self.batch(spark, (1, 1)), "a")
        with pytest.raises(ValueError, match="other columns or buckets"):
            replace(totals, bucket=range_bucket_expr("k", span=5)).merge(
                self.batch(spark), "b"
            )

    def test_merge_rewrites_only_affected_buckets(self, spark, store, totals):
        def list_files(bucket):
            return set(Path(store.path("totals"), f"bucket={bucket}").glob("*.parquet"))

        totals.merge(self.batch(spark, (1, 1), (11, 1)), "a")
        bucket_0_files = list_files(0)
        bucket_1_files = list_files(1)
        totals.merge(self.batch(spark, (12, 1)), "b")
        assert list_files(0) == bucket_0_files != set()
        assert list_files(1) != bucket_1_files


class TestScratch:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark, tmp_path):
        with session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with session_settings(
                spark, {scratch.CHECKPOINT_DIR_CONFIG_KEY: str(tmp_path)}
            ):
                materialized_df = scratch.materialize(spark.range(3), "numbers")
        assert materialized_df.count() == 3
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())

    def test_only_materialized_tables_can_be_deleted(self, spark, odd_warehouse):
        materialized_df = scratch.materialize(spark.range(3), "numbers")
        file = Location(spark, materialized_df.inputFiles()[0])
        scratch.delete_materialized(materialized_df)
        assert not file.exists()
        with pytest.raises(KeyError):
            scratch.delete_materialized(odd_warehouse.visits)

    def test_cluster_does_not_fall_back_to_local_dir(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(
                SimpleNamespace(conf={}, sparkContext=spark_context)
            )
