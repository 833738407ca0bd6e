"""Exact string-similarity links without comparing all pairs.

- Edit distance exactly one, by single-deletion variants: two equal-length strings differ
  in one position i exactly when deleting position i from both gives the same text, and
  a string is one insertion away from another exactly when one of its deletions equals
  it. Both are equi-joins on generated keys.
- Trigram-set Jaccard similarity, by prefix filtering (Chaudhuri et al. 2006; Vernica et
  al. 2010): order trigrams by rarity; two sets with Jaccard >= t must share a token among
  the first |x| - ceil(t|x|) + 1 of each, so candidates come from an equi-join on those
  prefix tokens; joining on several tokens at once from slightly longer prefixes (Wang, Li
  and Feng 2012) splits the groups of frequent tokens. The positional filter of PPJoin (Xiao
  et al. 2008) then drops token matches that leave too few tokens for the required
  overlap, and every remaining candidate is verified exactly.

Keys and candidates outnumber the texts they come from many times over, which Spark's
size estimates don't see. Their joins ask for a sort-merge join, so that neither side is ever
collected to be broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.tables import shared_work_root


def deletion_variants(names: DataFrame, col: str = "name") -> DataFrame:
    """``(name, pos, variant)``: the text with code point ``pos`` (1-based) removed."""
    n = F.col(col)
    length = F.char_length(n)
    positions = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    exploded = names.select(n.alias("name"), F.explode(positions).alias("pos"))
    variant = F.concat(
        F.expr("substring(name, 1, pos - 1)"), F.expr("substring(name, pos + 1)")
    )
    return exploded.select("name", "pos", variant.alias("variant"))


def edit_distance_one_links(names: DataFrame, col: str = "name") -> tuple[DataFrame, DataFrame]:
    """Links between distinct names at edit distance exactly one.

    Returns ``(direct, hubs)``: ``direct(src, dst)`` pairs one insertion apart, and
    ``hubs(name, hub)`` memberships where all names sharing a hub are one substitution
    apart from each other. Connecting through hubs keeps a large substitution class
    (e.g. one name with every letter in one position) linear in its size.
    """
    distinct = names.select(F.col(col).alias("name")).where(F.col("name").isNotNull()).distinct()
    variants = deletion_variants(distinct)
    direct = variants.join(distinct.select(F.col("name").alias("shorter")), F.col("variant") == F.col("shorter")).select(
        F.col("name").alias("src"), F.col("shorter").alias("dst")
    ).distinct()
    hub_key = F.concat_ws(":", F.col("pos").cast("string"), F.col("variant"))
    keyed = variants.select("name", hub_key.alias("hub"))
    shared = keyed.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("hub")
    hubs = keyed.join(shared, "hub", "left_semi")
    return direct, hubs


def trigrams(c) -> F.Column:
    """Distinct substrings of three consecutive code points (empty for shorter text)."""
    n = F.col(c) if isinstance(c, str) else c
    length = F.char_length(n)
    starts = F.when(length >= 3, F.sequence(F.lit(1), length - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(n, i, 3)))


def _ratio(threshold: float) -> tuple[int, int]:
    t = Fraction(threshold).limit_denominator(1000)
    return t.numerator, t.denominator


def _token_sets(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``(id, *keys, g, len)``: each row's distinct trigrams; rows without any are dropped.

    The sets feed the token frequencies, the prefixes and the verification, so they are
    checkpointed to the shared folder once instead of recomputing their inputs three times.
    """
    shared_work_root(df.sparkSession)
    sets = df.select("id", *keys, trigrams(text).alias("g")).where(F.size("g") > 0).withColumn("len", F.size("g"))
    return sets.checkpoint(eager=True)


def _in_rarity_order(sets: DataFrame, freq: DataFrame, keys: list[str]) -> DataFrame:
    """``(*keys, id, len, tokens)``: each set's tokens, the rarest first (document frequency, then
    text). One array per set, bounded by its text."""
    tokens = sets.select("id", *keys, "len", F.explode("g").alias("tok"))
    ordered = (
        tokens.join(freq, "tok")
        .groupBy("id", *keys, "len")
        .agg(F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("__ordered"))
    )
    return ordered.select(*keys, "id", "len", F.transform("__ordered", lambda e: e["tok"]).alias("tokens"))


def _overlap_needed(both: Column, num: int, den: int) -> Column:
    """``ceil(t * both / (1 + t))``: the overlap that two sets of together ``both`` tokens need for
    Jaccard >= t."""
    return F.floor((both * num + (num + den - 1)) / (num + den)).cast("int")


# So many common tokens are sought at once where few tokens may differ.
MANY = 4
# Beyond so many differing tokens, choosing MANY of a prefix gives too many keys.
FEW_DIFFERENCES = 6


def _tokens_at_once(both: Column, num: int, den: int) -> Column:
    """How many common tokens make a key for two sets of together ``both`` tokens."""
    need = _overlap_needed(both, num, den)
    return F.when(need < 2, 1).when((need >= MANY) & (both - 2 * need <= FEW_DIFFERENCES), MANY).otherwise(2)


def _subsets(tokens: Column, size: int) -> Column:
    """Every choice of ``size`` of the tokens, as (hash of the tokens, position of the last)."""
    n = F.size(tokens)

    def choose(chosen: list[Column], after: Column, left: int) -> Column:
        places = F.sequence(after + 1, n - (left - 1))
        if left == 1:
            return F.transform(places, lambda i: F.struct(F.xxhash64(*chosen, F.get(tokens, i - 1)).alias("key"), i.alias("last")))
        return F.flatten(F.transform(places, lambda i: choose([*chosen, F.get(tokens, i - 1)], i, left - 1)))

    return choose([], F.lit(0), size)


def _candidates(lo: DataFrame, ro: DataFrame, keys: list[str], num: int, den: int) -> DataFrame:
    """Distinct ``(left_id, right_id)`` pairs that can reach Jaccard >= ``num / den``.

    With tokens in one global order, the first ``l`` common tokens of a pair needing an
    overlap of at least ``l`` lie in both sides' first ``len - ceil(t * len) + l`` tokens
    (Wang, Li and Feng 2012). Pairs are therefore found by an equi-join on ``l`` tokens of
    those prefixes. The sizes of the two sets decide on ``l``: four where few tokens may
    differ, so that few sets share a key however common its tokens are, else two, and one
    for the very short sets that need only one common token. Positional filter: all common
    tokens after the joined ones lie after its last position on both sides, so a row
    whose remaining tokens cannot reach the needed overlap is dropped. The row of a true
    pair's first common tokens always passes, so no pair is lost; tokens are compared by
    their hash, which can only add candidates.
    """
    la, lb, pa, pb = (F.col(c) for c in ("la", "lb", "pa", "pb"))
    lengths_fit = (lb * den >= la * num) & (la * den >= lb * num)
    least = F.floor((F.col("len") * num + (den - 1)) / den).cast("int")
    partners = F.sequence(least, F.floor(F.col("len") * den / num).cast("int"))

    def keyed(ordered: DataFrame, size: int, side: str, length: str, position: str) -> DataFrame:
        prefix = ordered.where(F.exists(partners, lambda m: _tokens_at_once(F.col("len") + m, num, den) == size)).select(
            *keys, "id", "len", F.slice("tokens", 1, F.col("len") - least + size).alias("prefix")
        )
        chosen = prefix.where(F.size("prefix") >= size).select(*keys, "id", "len", F.explode(_subsets(F.col("prefix"), size)).alias("p"))
        return chosen.select("p.key", *keys, F.col("id").alias(side), F.col("len").alias(length), F.col("p.last").alias(position))

    def sharing(size: int) -> DataFrame:
        left, right = keyed(lo, size, "left_id", "la", "pa"), keyed(ro, size, "right_id", "lb", "pb")
        enough = F.least(la - pa, lb - pb) + size >= _overlap_needed(la + lb, num, den)
        found = left.join(right.hint("merge"), ["key", *keys]).where(lengths_fit & enough)
        return found.where(_tokens_at_once(la + lb, num, den) == size).select("left_id", "right_id")

    return sharing(1).unionByName(sharing(2)).unionByName(sharing(MANY)).distinct()


def _verified(cand: DataFrame, ls: DataFrame, rs: DataFrame, num: int, den: int) -> DataFrame:
    """Exact Jaccard of each candidate pair, kept when at least ``num / den``."""
    ga = ls.select(F.col("id").alias("left_id"), F.col("g").alias("ga")).hint("merge")
    gb = rs.select(F.col("id").alias("right_id"), F.col("g").alias("gb")).hint("merge")
    sized = cand.join(ga, "left_id").join(gb, "right_id").select(
        "left_id",
        "right_id",
        F.size(F.array_intersect("ga", "gb")).alias("i"),
        F.size(F.array_union("ga", "gb")).alias("u"),
    )
    return sized.where(F.col("i") * den >= F.col("u") * num).select(
        "left_id", "right_id", (F.col("i") / F.col("u")).cast("double").alias("similarity")
    )


def jaccard_self_join(names: DataFrame, threshold: float = 0.8, col: str = "name") -> DataFrame:
    """All pairs a < b of distinct names whose trigram sets have Jaccard >= ``threshold``.

    Output: ``name_a, name_b, similarity``. Exact: prefix and positional filtering lose no
    pair and every candidate is verified with integer arithmetic.
    """
    num, den = _ratio(threshold)
    distinct = names.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    sets = _token_sets(distinct, "id", [])
    freq = sets.select(F.explode("g").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ordered = _in_rarity_order(sets, freq, [])
    cand = _candidates(ordered, ordered, [], num, den).where(F.col("left_id") < F.col("right_id"))
    return _verified(cand, sets, sets, num, den).select(
        F.col("left_id").alias("name_a"), F.col("right_id").alias("name_b"), "similarity"
    )


def jaccard_join(
    left: DataFrame, right: DataFrame, threshold: float, text: str = "text", block: str | None = None
) -> DataFrame:
    """All (left row, right row) pairs whose ``text`` trigram sets have Jaccard >= threshold,
    within equal non-NULL ``block`` values when given. Each side needs an ``id`` column;
    output ``left_id, right_id, similarity``. Exact, by prefix and positional filtering
    and verification; the block is part of the candidate join key, so pairs across blocks
    are never formed."""
    num, den = _ratio(threshold)
    keys = [block] if block else []
    ls, rs = _token_sets(left, text, keys), _token_sets(right, text, keys)
    freq = (
        ls.select(F.explode("g").alias("tok"))
        .unionByName(rs.select(F.explode("g").alias("tok")))
        .groupBy("tok")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    cand = _candidates(_in_rarity_order(ls, freq, keys), _in_rarity_order(rs, freq, keys), keys, num, den)
    return _verified(cand, ls, rs, num, den)
