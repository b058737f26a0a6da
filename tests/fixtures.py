"""Hand-sized inputs for the semantic rules, built as small DataFrames."""

from __future__ import annotations

import datetime as dt

from barmart import schemas as S

D0 = dt.date(2024, 1, 1)


def day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def staged(spark, rows):
    """rows: (instrument_id, trade_date, close, volume); open, high and low equal the close."""
    data = [(i, d, c, c, c, c, v) for i, d, c, v in rows]
    return spark.createDataFrame(data, S.STAGED_BARS_SCHEMA)


def instruments(spark, pairs, exchange="MOEX", currency="RUB", created=dt.datetime(2024, 1, 1)):
    return spark.createDataFrame([(i, t, exchange, currency, created) for i, t in pairs], S.INSTRUMENTS_SCHEMA)


# an ordinary series across a year end and a calendar gap.
F1 = [
    (1, dt.date(2023, 12, 28), 100.0, 1000),
    (1, dt.date(2023, 12, 29), 110.0, 2000),
    (1, dt.date(2024, 1, 3), 99.0, 3000),
    (1, dt.date(2024, 1, 4), 99.0, 0),
    (1, dt.date(2024, 1, 5), 121.0, 4000),
]

# NULL, zero, negative and threshold values, one instrument each.
F2_IDS = {"NUL": 10, "ZER": 11, "ZF": 12, "NEG": 13, "THR": 14, "ONE": 15}
F2 = [
    (10, day(1), None, None), (10, day(2), 10.0, 100), (10, day(3), None, None), (10, day(4), 12.0, 300),
    (10, day(5), 15.0, 200),
    (11, day(1), 10.0, 0), (11, day(2), 0.0, 0), (11, day(3), 5.0, 30),
    (12, day(1), 0.0, 10), (12, day(2), 5.0, 10),
    (13, day(1), -2.0, 10), (13, day(2), -4.0, 10), (13, day(3), 2.0, 10),
    (14, day(1), 100.0, 10), (14, day(2), 102.0, 10),
    (15, day(1), 7.0, 5),
]

# a 60-row ramp, close = 100 + i and volume = 10 * i.
F3 = [(20, day(i), 100.0 + i, 10 * i) for i in range(1, 61)]
