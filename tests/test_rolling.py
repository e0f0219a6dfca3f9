import datetime as dt

from vendra.operators.rolling import rolling_distinct


def test_windows_count_everyone_once(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(days=n)
    rows = [(1, day(-3)), (1, day(0)), (1, day(0)), (1, day(2)), (2, day(-1)), (3, day(-40)), (4, day(9)), (None, day(1)), (5, None)]
    df = spark.createDataFrame(rows, "who bigint, at date")
    count = lambda d: rolling_distinct(d, "who", "at", {"one": 1, "three": 3}, "2024-03-01", "2024-03-06")
    got = [tuple(r) for r in count(df).orderBy("day").collect()]
    # Customer 2's visit of the day before still counts on the first two days.
    assert got == [(day(0), 1, 2), (day(1), 0, 2), (day(2), 1, 1), (day(3), 0, 1), (day(4), 0, 1), (day(5), 0, 0)]
    assert [tuple(r)[1:] for r in count(df.limit(0)).collect()] == [(0, 0)] * 6
