"""The feed monitor gives one result for any arrival order, and resumes where it stopped."""

import datetime as dt
import random

from barmart import schemas as S
from barmart.streaming import monitor


def made_up(seed=2):
    rng, rows = random.Random(seed), []
    for k in range(300):
        fetched = dt.datetime(2024, 3, 1, 10) + dt.timedelta(minutes=rng.randrange(300))
        day = f"2024-0{rng.choice([2, 3])}-01"
        price = rng.choice([1.0, 2.0, None, float("nan")])
        rows.append((k % 7, "AAA", f"{day} 00:00:00", f"{day} 23:59:59", price, 1.0, 2.0, 1.0, 5.0, rng.choice([1, None]), fetched))
    # Made-up twins: one NULL in different columns, and copies.
    twin = list(rows[0])
    twin[4], twin[5] = None, 1.0
    other = list(twin)
    other[4], other[5] = 1.0, None
    rows += [tuple(twin), tuple(other), *rows[:40]]
    rng.shuffle(rows)
    return rows


def expected(rows):
    hours = {}
    for r in rows:
        hours.setdefault(r[-1].replace(minute=0), []).append(tuple("nan" if x != x else x for x in r))
    out = {}
    for hour, found in hours.items():
        seen = set(found)
        out[hour] = (len(seen), len(found) - len(seen), sum(r[2][:10] < r[-1].date().isoformat() for r in seen),
                     sum(any(x in (None, "nan") for x in (*r[4:8], r[9])) for r in seen), dt.date.fromisoformat(min(r[2][:10] for r in seen)))
    return out


def run(spark, root, delay="30 days"):
    monitor.start_feed_monitor(spark, f"{root}/in/*", f"{root}/out", f"{root}/progress", delay, max_files_per_trigger=1).awaitTermination()
    return {r.hour: tuple(r)[1:] for r in monitor.feed_report(spark, f"{root}/out").collect()}


def test_batches_and_restarts_do_not_matter(spark, scratch):
    rows = made_up()
    for k, part in enumerate((rows[:150], rows[150:])):
        spark.createDataFrame(part, S.CANDLE_SCHEMA).coalesce(2).write.parquet(f"{scratch}/in/{k}")
        assert run(spark, scratch) == expected(rows[: 150 * (k + 1)] if k == 0 else rows)


def test_hours_beyond_the_delay_are_closed(spark, scratch):
    rows = [r for r in made_up() if r[-1].hour == 10]
    later = [(*rows[0][:-1], dt.datetime(2024, 3, 2, 10))]
    for k, part in enumerate((rows[:5], later, rows[5:])):
        spark.createDataFrame(part, S.CANDLE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        got = run(spark, scratch, "2 hours")
    assert got == expected(rows[:5] + later)
