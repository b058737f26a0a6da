import json
import math
import os

from barmart.sources import read_candles


def test_candles_from_json_folders_and_csv(spark, scratch):
    os.makedirs(f"{scratch}/json/ticker=AAA")
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/json/ticker=AAA/part.json", "w") as f:
        # A record with a missing price column and an extra field.
        f.write(json.dumps({"run_id": 1, "begin": "2024-01-03 00:00:00", "open": 1.5, "close": 2.0,
                            "extra": "x", "fetched_at": "2024-01-04T10:00:00Z"}) + "\n")
    with open(f"{scratch}/csv/part.csv", "w") as f:
        f.write("run_id,ticker,begin,end,open,close,high,low,value,volume,fetched_at\n"
                "1,BBB,2024-01-03 00:00:00,2024-01-03 23:59:59,1,2,3,0.5,10,100,2024-01-04 10:00:00\n")
    j = read_candles(spark, f"{scratch}/json", "json").collect()
    assert len(j) == 1 and j[0]["ticker"] == "AAA" and j[0]["high"] is None and j[0]["close"] == 2.0
    c = read_candles(spark, f"{scratch}/csv", "csv").collect()
    assert [(r["ticker"], r["volume"], r["low"]) for r in c] == [("BBB", 100, 0.5)]
    assert read_candles(spark, f"{scratch}/csv", "csv").columns == [
        "run_id", "ticker", "begin", "open", "high", "low", "close", "volume", "fetched_at"]
    full = read_candles(spark, f"{scratch}/csv", "csv", keep_all=True)
    assert "value" in full.columns and "end" in full.columns


def test_reading_twice_gives_the_same_rows(spark, data_dir):
    path = f"{data_dir}/sf0.001/candles.parquet"

    def rows():
        # NaN prices stay NaN here; compare them by name since NaN != NaN.
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in read_candles(spark, path).collect()), key=str)

    assert rows() == rows()
