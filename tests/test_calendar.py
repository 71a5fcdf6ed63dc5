import datetime as dt

from layerwise.operators.calendar import date_spine, dim_date, dim_month, dim_year


def test_calendar_sizes(spark):
    assert dim_date(spark, as_of=dt.date(2025, 1, 10)).count() == 5844
    assert dim_month(spark, as_of=dt.date(2025, 1, 10)).count() == 192
    assert dim_year(spark, as_of=dt.date(2025, 1, 10)).count() == 16


def test_date_spine_excludes_end(spark):
    days = [r[0] for r in date_spine(spark, "day", dt.date(2024, 2, 27), dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29)]
    assert date_spine(spark, "month", dt.date(2024, 1, 1), dt.date(2024, 1, 1)).count() == 0


def test_dim_date_attributes(spark):
    row = dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 7), as_of=dt.date(2024, 1, 7)).where("date = '2024-01-07'").first()
    assert row["day_of_week"] == 0 and row["day_name"] == "Sunday" and row["is_weekend"] and row["is_current_date"]
    y = {r["year"]: r["is_leap_year"] for r in dim_year(spark, dt.date(1900, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert y[2024] and not y[1900] and y[2000]
