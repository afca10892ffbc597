"""Production beside weather, over small daily tables made up for the tests."""

import datetime as dt

from gustline.operators import production

SCHEMA = "city string, date date, produced long, temperature_c double, humidity_pct double, pressure_hpa double"


def test_no_coefficient_where_nothing_changes(spark):
    day = lambda n: dt.date(2024, 4, 1 + n)
    rows = [("A", day(n), 5, float(n), 50.0, None) for n in range(4)] + [("B", day(n), n, -2.0 * n, 50.0, 1000.0) for n in range(4)]
    got = {(r.city, r.variable): (r.days, r.correlation) for r in production.correlations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert abs(got.pop(("B", "temperature_c"))[1] + 1) < 1e-12
    assert got == {(city, v): (4, None) for city, v in
                   (("A", "temperature_c"), ("A", "humidity_pct"), ("B", "humidity_pct"), ("B", "pressure_hpa"))}
