"""Test that the corpus jobs match their reference SQL and can be run by name from the CLI."""

import duckdb
import pyarrow.parquet as pq

from tests.support.tables import assert_same_rows
from turnout.cli import main
from turnout.llm import jobs
from turnout.llm.specifications import REPEATED_LINE_REMOVAL_SQL, WARC_RECORDS_SQL


def run_reference_sql(input_dir: str, sql: str):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def test_line_removal_matches_reference_sql(spark, sample_corpus):
    result_df = jobs.repeated_line_removal(spark, sample_corpus)
    assert_same_rows(
        result_df, run_reference_sql(sample_corpus, REPEATED_LINE_REMOVAL_SQL)
    )


def test_warc_export_cli_matches_reference_sql(spark, sample_corpus, tmp_path):
    output_args = ["--output", f"{tmp_path}/archives", "--save", f"{tmp_path}/records"]
    main(["warc_export", sample_corpus, *output_args], modules=[jobs])
    assert list(tmp_path.glob("archives/*.warc.gz"))
    assert_same_rows(
        pq.read_table(tmp_path / "records"),
        run_reference_sql(sample_corpus, WARC_RECORDS_SQL),
    )
