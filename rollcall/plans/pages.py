"""Reports over wiki pages: their latest state, their history, and the characters they describe.

A page is scraped again and again, so one page can hold a large share of all rows. Latest
states are partial aggregates. The history looks at neighbouring scrapes within hours first and
then across hours, so that no task has to sort all scrapes of one page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.names import name_key

PAGE = ("publisher", "page_id")
VERSION_COLUMNS = ("name", "align", "alive", "appearances")


def latest_state(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``(publisher, page_id, *columns)`` of each page's latest scrape."""
    latest = F.max(F.struct("extracted_at", *columns)).alias("latest")
    return rows.groupBy(*PAGE).agg(latest).select(*PAGE, *[F.col(f"latest.{c}").alias(c) for c in columns])


def debuts_per_year(wiki: DataFrame) -> DataFrame:
    """Pages per publisher, year of first appearance and sex, with their share of the
    publisher's year and the running total of the sex. Unknown years have no running total."""
    groups = latest_state(wiki, ("year", "sex")).groupBy("publisher", "year", "sex").agg(F.count(F.lit(1)).alias("n_pages"))
    same_year = Window.partitionBy("publisher", "year")
    so_far = Window.partitionBy("publisher", "sex").orderBy(F.asc_nulls_last("year")).rowsBetween(Window.unboundedPreceding, 0)
    return groups.select(
        "publisher",
        "year",
        "sex",
        "n_pages",
        (F.col("n_pages") / F.sum("n_pages").over(same_year)).alias("share"),
        F.when(F.col("year").isNotNull(), F.sum("n_pages").over(so_far)).alias("running_total"),
    )


def _described(column: str) -> Column:
    """A description as sources share it: ``Blue Eyes`` and ``blue`` are equal, ``-`` is unknown."""
    text = F.regexp_replace(F.lower(column), r" (characters|eyes|hair)\z", "")
    return F.when(~text.isin("-", "na"), text)


def character_master(characters: DataFrame, wiki: DataFrame) -> DataFrame:
    """One record per publisher and case-folded base name, from the catalogue and the latest
    state of every wiki page.

    Each description is the value that most records give; ties go to the value that sorts
    first. ``mode`` is combined before the shuffle, so a name on many pages costs each task
    one row.
    """
    pages = latest_state(wiki, ("name", "align", "sex", "eye", "hair"))
    kinds = (
        (characters, ("alignment", "gender", "eye_color", "hair_color"), 0),
        (pages, ("align", "sex", "eye", "hair"), 1),
    )
    names = ("alignment", "sex", "eye", "hair")
    parts = [
        rows.select(
            "publisher",
            name_key("name").alias("name_key"),
            *[_described(c).alias(n) for c, n in zip(columns, names, strict=True)],
            F.lit(is_page).alias("is_page"),
        )
        for rows, columns, is_page in kinds
    ]
    records = parts[0].unionByName(parts[1]).where("publisher is not null and name_key is not null")
    return records.groupBy("publisher", "name_key").agg(
        *[F.mode(n, True).alias(n) for n in names],
        F.sum(1 - F.col("is_page")).alias("n_catalogue"),
        F.sum("is_page").alias("n_pages"),
    )


def _settled_scrapes(scrapes: DataFrame, *columns: str) -> DataFrame:
    """``(publisher, page_id, hour, extracted_at, *columns)``: one row per page and time.

    Of several rows at one time, the one of the highest ``batch`` counts.
    """
    time = F.struct("extracted_at")
    at_once = Window.partitionBy(*PAGE, "hour").orderBy("extracted_at", "batch", *columns)
    rows = scrapes.select(*PAGE, F.date_trunc("hour", "extracted_at").alias("hour"), "extracted_at", "batch", *columns)
    return rows.withColumn("next", F.lead(time).over(at_once)).where(~F.col("next").eqNullSafe(time)).drop("next", "batch")


def _changes(rows: DataFrame, state: str) -> DataFrame:
    """The settled scrapes at which a page's ``state``, which is never NULL, is new, with the state
    ``before`` (NULL for the page's first scrape) and the time ``until`` the next change.

    Changes are sought within each hour first. Only the first two and the last of an hour can
    have neighbours in other hours that matter, so the others stay apart from their page's rows.
    """
    in_hour = Window.partitionBy(*PAGE, "hour").orderBy("extracted_at")
    rows = rows.withColumn("before", F.lag(state).over(in_hour)).where(~F.col(state).eqNullSafe(F.col("before")))
    place, until = F.row_number().over(in_hour), F.lead("extracted_at").over(in_hour)
    rows = rows.withColumns({"place": place, "until": until})
    inner = F.when((F.col("place") > 2) & F.col("until").isNotNull(), F.col("hour"))
    in_page = Window.partitionBy(*PAGE, "inner").orderBy("extracted_at")
    before = F.when(F.col("place") == 1, F.lag(state).over(in_page)).otherwise(F.col("before"))
    rows = rows.withColumn("inner", inner).withColumn("before", before).where(~F.col(state).eqNullSafe(F.col("before")))
    return rows.withColumn("until", F.coalesce("until", F.lead("extracted_at").over(in_page))).drop("hour", "place", "inner")


def page_history(scrapes: DataFrame) -> DataFrame:
    """Every version of each page with the time it was valid, from ``scrapes`` with the columns
    of a wiki table, ``publisher`` and ``batch``.

    A version is an unbroken run of scrapes with equal name, alignment, status and appearances.
    Of several rows of a page at one time, the one of the highest ``batch`` counts. The last
    version of a page has no ``valid_to``.
    """
    states = scrapes.select(*PAGE, "extracted_at", "batch", F.struct(*VERSION_COLUMNS).alias("state"))
    versions = _changes(_settled_scrapes(states, "state"), "state")
    return versions.select(*PAGE, "state.*", F.col("extracted_at").alias("valid_from"), F.col("until").alias("valid_to"))


CUBE = ("publisher", "align", "alive", "year")


def appearances_cube(wiki: DataFrame) -> DataFrame:
    """Pages and appearances by every subset of publisher, alignment, status and year of debut.

    ``grouped_by`` names the columns of a row's subset; the others are NULL. Pages are counted by
    all four columns first, so only those counts are repeated for the sixteen subsets.
    """
    latest = latest_state(wiki, ("align", "alive", "year", "appearances"))
    cells = latest.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n_pages"), F.sum("appearances").alias("appearances"))
    totals = cells.cube(*CUBE).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("grouped_by"),
        F.sum("n_pages").alias("n_pages"),
        F.sum("appearances").alias("appearances"),
    )
    return totals.select("grouped_by", *CUBE, "n_pages", "appearances")


def wiki_state_by_day(scrapes: DataFrame) -> DataFrame:
    """Pages, their status and their appearances as they stood at the end of each UTC day.

    A page changes the totals only on days on which it was scraped, by the difference to its
    state before. Those differences are added up per day and then over the days, so no page is
    repeated for days without news, and late scrapes count by their own time.
    """
    day = F.expr("date_from_unix_date(cast(floor(unix_seconds(extracted_at) / 86400) as int))").alias("day")
    # The latest time comes first; of its rows, the one of the highest batch counts.
    latest = F.max(F.struct("extracted_at", "batch", "alive", "appearances"))
    daily = scrapes.where("extracted_at is not null").groupBy(*PAGE, day).agg(latest.alias("last"))
    daily = daily.select(*PAGE, "day", F.struct("last.alive", "last.appearances").alias("now"))
    before = F.lag("now").over(Window.partitionBy(*PAGE).orderBy("day"))

    def measures(s: str) -> dict[str, Column]:
        return {
            "n_pages": F.col(s).isNotNull(),
            "n_living": F.col(f"{s}.alive") == "Living Characters",
            "n_deceased": F.col(f"{s}.alive") == "Deceased Characters",
            "appearances": F.col(f"{s}.appearances"),
            "n_known": F.col(f"{s}.appearances").isNotNull(),
        }

    now, then = measures("now"), measures("before")
    change = [F.sum(F.coalesce(now[m].cast("bigint"), F.lit(0)) - F.coalesce(then[m].cast("bigint"), F.lit(0))).alias(m) for m in now]
    changes = daily.withColumn("before", before).groupBy("publisher", "day").agg(*change)
    days = changes.groupBy("publisher").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    so_far = Window.partitionBy("publisher").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(changes, ["publisher", "day"], "left").select("publisher", "day", *[F.sum(m).over(so_far).alias(m) for m in now])
    return totals.withColumn("appearances", F.when(F.col("n_known") > 0, F.col("appearances"))).drop("n_known")


def status_changes(scrapes: DataFrame) -> DataFrame:
    """Scrapes whose ``alive`` differs from that of the page's scrape just before, which gives
    ``alive_before``. Scrapes without a status are passed over."""
    rows = _settled_scrapes(scrapes, "alive", "name").where("alive is not null")
    changes = _changes(rows, "alive").where("before is not null")
    return changes.select(*PAGE, F.col("extracted_at").alias("changed_at"), "name", F.col("before").alias("alive_before"), "alive")
