"""Each model with a DuckDB statement must return exactly what the statement returns."""

import os

import pytest

from tests.oracle import SQL_DIR, compare, sql_names
from vendra import queries as q

ORDERED = {"monthly_sales_growth", "monthly_revenue_profit"}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_sql(spark, data_dir, name, sample):
    root = os.path.join(data_dir, sample)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), sample)
    if not os.path.isdir(root):
        pytest.skip(f"no {sample} tables")
    df = getattr(q, name)(spark, root)
    if "loaded_at" in df.columns:
        df = df.drop("loaded_at")
    problems = compare(df, (SQL_DIR / f"{name}.sql").read_text(), root, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)
