"""Line removal over a shared table, against SQL."""

from collections import Counter

import duckdb

from cardlake.llm import lines


def test_shared_lines_match_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    assert Counter(map(tuple, lines.shared_lines_removed(spark, folder).collect())) == Counter(con.execute(lines.SHARED_LINES_REMOVED_SQL).fetchall())
