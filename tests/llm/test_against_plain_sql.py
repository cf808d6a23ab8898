"""Compare queries that can be expressed in SQL against their reference SQL."""

import duckdb
import pytest

from gridtally.llm.queries import (
    boilerplate_line_removal,
    url_verdicts,
    warc_round_trip,
)
from gridtally.plain_sql import get_plain_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("query", [boilerplate_line_removal, warc_round_trip])
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_plain_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, medium_dir), expected)


def test_every_page_gets_one_verdict(spark, medium_dir):
    rows = url_verdicts(spark, medium_dir).collect()
    pages = (
        duckdb.read_parquet(f"{medium_dir}/pages.parquet")
        .select("page_id, url")
        .fetchall()
    )
    assert sorted(row.page_id for row in rows) == sorted(id for id, _ in pages)
    assert all(f"://{row.host}{row.path}" in dict(pages)[row.page_id] for row in rows)
    assert {row.verdict for row in rows} == {"allow", "block"}
