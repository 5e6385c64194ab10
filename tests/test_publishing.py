"""Published tables answer by name, and publishing moves a name to new content."""

from snaprank.plans import publishing, series
from tests.conftest import data_root


def test_names_answer_in_sql(spark):
    first = publishing.publish_tables(spark, data_root("sf0.001")).collect()
    assert {r.table_name for r in first} == set(publishing.PUBLISHED)
    assert all(r.description.strip() and r.row_count for r in first)
    assert publishing.publish_tables(spark, data_root("sf0.001")).collect() == first
    publishing.publish_tables(spark, data_root("odd"))
    stored = spark.sql("SELECT * FROM silver.weather_daily")
    want = series.weather_daily(spark, data_root("odd"))
    assert stored.columns == want.columns
    assert stored.exceptAll(want).isEmpty() and want.exceptAll(stored).isEmpty()
