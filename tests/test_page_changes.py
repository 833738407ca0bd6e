"""Versions and status changes of pages that are scraped many times within an hour and across hours."""

import datetime as dt
import random

from rollcall.plans import pages


def _scrapes(seed: int) -> list[tuple]:
    """Scrapes made up for this test: four pages, few states, several rows at one time."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    return [
        ("DC Comics", page, start + dt.timedelta(minutes=10 * rng.randrange(60)), rng.randrange(2), "Name", None, rng.choice("ab") if rng.random() < 0.9 else None, 1)
        for page in range(4)
        for _ in range(60)
    ]


def _by_page(rows):
    """The scrapes that count, in order of time, by page."""
    settled = {}
    for _, page, time, batch, _, _, alive, _ in rows:
        settled[page, time] = max(settled.get((page, time), (-1,)), (batch, alive is not None, alive or ""))
    found = {}
    for (page, time), (_, known, alive) in sorted(settled.items()):
        found.setdefault(page, []).append((time, alive if known else None))
    return found


def test_changes_equal_those_found_row_by_row(spark):
    for seed in range(3):
        rows = _scrapes(seed)
        schema = "publisher string, page_id long, extracted_at timestamp, batch int, name string, align string, alive string, appearances long"
        scrapes = spark.createDataFrame(rows, schema)
        versions, changes = set(), set()
        for page, seen in _by_page(rows).items():
            starts = [s for i, s in enumerate(seen) if i == 0 or s[1] != seen[i - 1][1]]
            versions |= {(page, s[1], s[0], n[0]) for s, n in zip(starts, [*starts[1:], (None,)])}
            known = [s for s in seen if s[1] is not None]
            changes |= {(page, s[0], b[1], s[1]) for b, s in zip(known, known[1:]) if s[1] != b[1]}
        history = pages.page_history(scrapes).select("page_id", "alive", "valid_from", "valid_to").collect()
        assert len(history) == len(versions) and {tuple(r) for r in history} == versions
        status = pages.status_changes(scrapes).select("page_id", "changed_at", "alive_before", "alive").collect()
        assert len(status) == len(changes) and {tuple(r) for r in status} == changes


def test_scrapes_are_shuffled_twice(spark, scratch_dir):
    columns = ["id % 9 page_id", "timestamp_seconds(id * 999) extracted_at", "'x' name", "'x' align", "'x' alive", "id appearances"]
    spark.range(99).selectExpr("'DC Comics' publisher", "0 batch", *columns).write.parquet(f"{scratch_dir}/scrapes")
    scrapes = spark.read.parquet(f"{scratch_dir}/scrapes")
    for found in (pages.page_history(scrapes), pages.status_changes(scrapes)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2 and plan.count("FileScan") == 1
