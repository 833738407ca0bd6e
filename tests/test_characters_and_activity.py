"""Similar characters, frequent sets of powers, recent activity and name reviews."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.plans import activity, jobs, pages
from rollcall.plans.entities import similar_characters
from rollcall.plans.models import frequent_power_sets


def _powers(mentions):
    held = defaultdict(set)
    for r in mentions.collect():
        held[r["name"].lower()].add(r["superpower"])
    return held


def _check_similar(held, rows, k=5):
    """Every reported pair is true; returns the reported and the true sums per rank."""
    reported, true, listed = Counter(), Counter(), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["name"], r["rank"])):
        a, b = held[r["name"]], held[r["similar_name"]]
        assert r["similarity"] == pytest.approx(len(a & b) / len(a | b)) and a & b and r["name"] != r["similar_name"]
        listed[r["name"]].append(r)
        reported[r["rank"]] += r["similarity"]
    for own in listed.values():
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and len({r["similar_name"] for r in own}) == len(own)
        assert all(x["similarity"] >= y["similarity"] for x, y in zip(own, own[1:]))
    for name, a in held.items():
        nearest = sorted((len(a & b) / len(a | b) for other, b in held.items() if other != name), reverse=True)[:k]
        true.update({i: s for i, s in enumerate(nearest, 1) if s})
    return reported, true


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_characters_are_nearly_the_nearest(spark, request, which):
    folder = request.getfixturevalue(which)
    held = _powers(jobs.character_power_mentions(spark, folder))
    reported, true = _check_similar(held, jobs.similar_characters(spark, folder).collect())
    assert all(reported[rank] >= 0.95 * true[rank] for rank in range(1, 6))


def test_a_power_and_a_set_that_most_hold(spark):
    # Made-up names: all hold one power, and a third hold nothing else.
    held = {f"n{i}": {"all"} | ({f"p{i % 40}", f"q{i % 13}"} if i % 3 else set()) for i in range(3000)}
    rows = [(name, p) for name, own in held.items() for p in own] + [("N1", "all"), ("alone", "own"), (None, "all")]
    found = similar_characters(spark.createDataFrame(rows, "name string, superpower string")).collect()
    reported, true = _check_similar(held | {"alone": {"own"}}, found)
    assert all(reported[rank] >= 0.95 * true[rank] for rank in range(1, 6)) and not any(r["name"] == "alone" for r in found)


def test_frequent_sets_match_a_count_of_all_subsets(spark):
    # Made-up powers; exactly a tenth of the thirty characters hold the rarest reported set.
    held = {f"n{i}": {"a", *("b" * (i % 2)), *("c" * (i % 3 > 0)), *("de" * (i < 3)), *("f" * (i < 2))} for i in range(30)}
    rows = [(name.upper() if i % 2 else name, p) for name, own in held.items() for i, p in enumerate(own)] * 2
    counts = Counter(s for own in held.values() for n in range(3, 7) for s in combinations(sorted(own), n))
    found = frequent_power_sets(spark.createDataFrame(rows, "name string, superpower string")).collect()
    assert {tuple(r["powers"]): r["n_characters"] for r in found} == {s: n for s, n in counts.items() if n >= 3}


def test_recent_characters_stay_within_the_error_in_any_order(spark, sf001, scratch_dir):
    scrapes = jobs._all_scrapes(spark, sf001).withColumn("day", F.to_date("extracted_at")).withColumn("key", F.lower(F.substring_index("name", " (", 1)))
    seen = defaultdict(set)
    for r in scrapes.select("publisher", "day", "key").distinct().collect():
        seen[r["publisher"], r["day"]].add(r["key"])
    n_scrapes = {(r["publisher"], r["day"]): r["count"] for r in scrapes.groupBy("publisher", "day").count().collect()}
    parts = {n: scrapes.where(F.pmod("page_id", F.lit(3)) == n) for n in (2, 0, 1)}
    for number, rows in [*parts.items(), (0, parts[0])]:
        activity.add_summaries(scratch_dir, {number: rows})
    for rows in (activity.recently_scraped_characters(spark, scratch_dir).collect(), jobs.recently_scraped_characters(spark, sf001).collect()):
        assert {(r["publisher"], r["day"]): r["n_scrapes"] for r in rows} == n_scrapes
        for r in rows:
            week = [own for (publisher, day), own in seen.items() if publisher == r["publisher"] and 0 <= (r["day"] - day).days < 7]
            true = len(set().union(*week))
            assert abs(r["n_characters"] - true) <= max(2, 0.05 * true)


def test_contested_names_go_to_the_review_table(spark, sf001, scratch_dir):
    jobs.correct_wiki_names(spark, sf001, f"{scratch_dir}/review")
    review = spark.read.parquet(f"{scratch_dir}/review")
    assert review.columns == ["publisher", "name_key", "candidates"] and review.where("size(candidates) < 2").isEmpty()


def test_daily_state_takes_the_last_batch_of_the_last_scrape_in_one_step(spark, capsys):
    rows = spark.sql(
        "SELECT 'DC Comics' publisher, 1L page_id, timestamp'2024-03-01 08:00:00Z' extracted_at, 0 batch, 'Living Characters' alive, 9L appearances"
        " UNION ALL SELECT 'DC Comics', 1L, timestamp'2024-03-01 09:00:00Z', 0, 'Living Characters', 7L"
        " UNION ALL SELECT 'DC Comics', 1L, timestamp'2024-03-01 09:00:00Z', 1, 'Deceased Characters', 5L"
        " UNION ALL SELECT 'DC Comics', 1L, NULL, 2, 'Living Characters', 3L"
    )
    out = pages.wiki_state_by_day(rows)
    assert [tuple(r)[2:] for r in out.collect()] == [(1, 0, 1, 5)]
    out.explain()
    # Scrapes are never grouped by their time, which would sort nearly all rows once more.
    assert "page_id#" in (plan := capsys.readouterr().out)
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "extracted_at" in line]
