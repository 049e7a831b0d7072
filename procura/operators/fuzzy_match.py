"""Exact best-match join of new BOM rows against past BOM rows.

The score of a new row ``n`` and a past row ``p`` is::

    0.4 * A(desc_n, desc_p) + 0.3 * B(spec_n, spec_p) + 0.2 * [cat equal] + 0.1 * [unit equal]

with ``A`` and ``B`` character similarity ratios ``2 * matched / total``.
The best past row has the highest score at 9 decimal places, ties going to
the smallest ``(source_file, row_no)``.  The answer is exact; nothing is
sampled or capped.  Rows are reduced to distinct value tuples first, and past
tuples fall into groups of equal specification, category and unit.  Groups are
visited best first:

1. ``best_rest`` finds, for each new specification, category and unit, the
   highest score ``q1`` that these terms alone can give, the group that gives
   it, and the highest score ``q2`` of all other groups.
2. In that first group, the description with the most characters in common is
   scored.  This gives a lower bound ``LB``; an identical description
   anywhere gives another.
3. Others in the first group are scored only if their characters allow
   ``q1 + 0.4 * A >= LB``, and a description of any other group only if they
   allow ``q2 + 0.4 * A >= LB``.  Most rows need no other group at all.
4. The latter are found without comparing all descriptions: matched characters
   never exceed the common character multiset, so ``A >= tau`` needs an overlap
   of at least ``tau * |x| / (2 - tau)`` characters.  With characters made
   distinct by their occurrence number and ordered rarest first, any such
   pair shares a token within the first ``|x| - overlap + 1`` tokens of the
   new description (prefix filtering), which is an equi-join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.ranking import best_per_key
from procura.session import saved

W_DESC, W_SPEC, W_CAT, W_UNIT = 0.4, 0.3, 0.2, 0.1
EPS = 1e-9


def char_tokens(c: Column) -> Column:
    """The characters of a string, each tagged with its occurrence number ('a#1', 'a#2', ...)."""
    chars = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit("(?s)."), 0)
    return F.transform(chars, lambda ch, i: F.concat(
        ch, F.lit("\u0001"), F.size(F.filter(F.slice(chars, 1, i + 1), lambda d: d == ch)).cast("string")))


def _rank9(c: Column) -> Column:
    return F.round(c, 9)


def _dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` over all shuffle partitions: comparing texts takes long for their few bytes, by which partitions would be merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _pair_scores(pairs: DataFrame, left: str, right: str, kernel: Callable) -> DataFrame:
    """``left, right, sim`` for distinct pairs, written once, since several steps read it and the kernel runs in Python."""
    distinct = _dealt(pairs.select(left, right).distinct(), left, right)
    return saved(distinct.withColumn("sim", kernel(F.col(left), F.col(right))), "pair-scores")


def _overlap(tx: str, ty: str) -> Column:
    """The highest ratio that two descriptions can reach, from the characters they have in common."""
    total = F.size(tx) + F.size(ty)
    return F.when(total > 0, F.lit(2.0) * F.size(F.array_intersect(tx, ty)) / total).otherwise(F.lit(1.0))


def best_rest(rests: DataFrame, past: DataFrame, spec_sim: DataFrame) -> DataFrame:
    """``rk, q1, q2, star``: the best past tuple by specification, category and unit, and a bound for other groups.

    ``rests`` has ``rk, s, c, u``.  Past tuples are counted once per combination of terms that can agree
    (all three, two, one or none), so a new row meets one row per similar specification and combination,
    never all rows of a category.  ``star`` is a struct of the tuple's ``key, y, t, pc, pu``.
    """
    star = F.min(F.struct("key", "y", "t", "pc", "pu")).alias("star")
    similar = rests.join(spec_sim.where(F.col("b") > 0), "s").select("rk", "c", "u", "t", "b")
    entries = None
    for keys, gain in ((("pc", "pu"), W_CAT + W_UNIT), (("pc",), W_CAT), (("pu",), W_UNIT), ((), 0.0)):
        for left, spec in ((similar, ("t",)), (rests.withColumn("b", F.lit(0.0)), ())):
            firsts = past.groupBy(*[F.col(k).alias(f"k_{k}") for k in (*spec, *keys)]).agg(star)
            on = [F.col({"t": "t", "pc": "c", "pu": "u"}[k]) == F.col(f"k_{k}") for k in (*spec, *keys)]
            joined = left.join(firsts, on) if on else left.crossJoin(F.broadcast(firsts))
            one = joined.select("rk", (F.lit(W_SPEC) * F.col("b") + F.lit(gain)).alias("q"), "star",
                                F.lit(len(spec) + len(keys) == 3).alias("whole"))
            entries = one if entries is None else entries.unionByName(one)
    entries = saved(entries, "rest-scores")
    first = best_per_key(entries, ["rk"], [_rank9(F.col("q")).desc(), F.col("star.key").asc(), F.col("whole").desc()])
    first = first.select("rk", F.col("q").alias("q1"), F.col("star").alias("first_star"), F.col("whole").alias("first_whole"))
    # Only where all three terms agree does an entry hold a single group; it is the one that is visited first.
    other = (entries.join(first, "rk")
             .where(~(F.col("whole") & F.col("first_whole") & (F.col("star") == F.col("first_star"))))
             .groupBy("rk").agg(F.max("q").alias("q2")))
    return first.join(other, "rk", "left").select("rk", "q1", F.col("first_star").alias("star"),
                                                  F.coalesce("q2", F.lit(0.0)).alias("q2"))


def best_matches(new: DataFrame, past: DataFrame, kernel: Callable) -> DataFrame:
    """Best past tuple for each distinct new tuple.

    ``new`` has columns ``x`` (description form), ``s`` (spec form), ``c``,
    ``u``.  ``past`` has ``y``, ``t``, ``c``, ``u`` and ``key``, a struct
    whose first fields order rows (``source_file``, ``row_no``).  Returns
    ``nk`` (the struct of ``x, s, c, u``), ``score`` and ``key``, with a
    null key when the best score is 0.  Tuples are joined on struct keys,
    which treat null fields as equal.
    """
    # Numbers given before the tuples are written stay the same afterwards; they are cheaper to join on than structs.
    nt = saved(new.select("x", "s", "c", "u").distinct().withColumn("nk", F.monotonically_increasing_id())
               .withColumn("rk", F.xxhash64(F.struct("s", "c", "u"), F.isnull("s"), F.isnull("c"), F.isnull("u"))), "new-tuples")
    pt = saved(past.groupBy("y", "t", F.col("c").alias("pc"), F.col("u").alias("pu")).agg(F.min("key").alias("key")),
               "past-tuples")

    # Spec similarity for pairs sharing a character, or equal (two empty specs score 1).
    ns = nt.select("s").where(F.col("s").isNotNull()).distinct()
    ps = pt.select("t").where(F.col("t").isNotNull()).distinct()
    ns_chars = ns.select("s", F.explode(F.array_distinct(F.regexp_extract_all("s", F.lit("(?s)."), 0))).alias("ch"))
    ps_chars = ps.select("t", F.explode(F.array_distinct(F.regexp_extract_all("t", F.lit("(?s)."), 0))).alias("ch"))
    spec_pairs = (ns_chars.join(ps_chars, "ch").select("s", "t")
                  .unionByName(ns.join(ps, ns["s"] == ps["t"]).select("s", "t")))
    spec_sim = _pair_scores(spec_pairs, "s", "t", kernel).withColumnRenamed("sim", "b")

    def score_of(df: DataFrame, a: Column) -> DataFrame:
        j = df.join(spec_sim, ["s", "t"], "left")
        cat = F.coalesce(F.col("c") == F.col("pc"), F.lit(False)).cast("double")
        unit = F.coalesce(F.col("u") == F.col("pu"), F.lit(False)).cast("double")
        score = ((F.lit(W_DESC) * a + F.lit(W_SPEC) * F.coalesce(F.col("b"), F.lit(0.0)))
                 + F.lit(W_CAT) * cat) + F.lit(W_UNIT) * unit
        return j.withColumn("score", score)

    rest = best_rest(nt.select("rk", "s", "c", "u").distinct(), pt, spec_sim)
    xs = nt.select("x").where(F.col("x").isNotNull()).distinct().withColumn("tx", F.array_distinct(char_tokens(F.col("x"))))
    ys = saved(pt.select("y").where(F.col("y").isNotNull()).distinct()
               .withColumn("ty", F.array_distinct(char_tokens(F.col("y")))), "past-descriptions")

    # The first group of each new tuple, with the highest ratio each description there can reach.
    group = F.struct(F.col("star.t").alias("t"), F.col("star.pc").alias("pc"), F.col("star.pu").alias("pu"))
    in_group = saved(_dealt(nt.join(rest, "rk").where(F.col("x").isNotNull()), "nk").withColumn("g", group)
                     .join(pt.where(F.col("y").isNotNull()).select(F.struct("t", "pc", "pu").alias("g"), "y", "key"), "g")
                     .join(xs, "x").join(ys, "y").select("nk", "x", "s", "c", "u", "q1", "g.*", "y", "key",
                                                         _overlap("tx", "ty").alias("most")), "first-groups")
    seeds = best_per_key(in_group.select("nk", "x", "y", "most"), ["nk"], [F.col("most").desc(), "y"])
    seed_sim = _pair_scores(seeds, "x", "y", kernel)
    seeded = seeds.join(seed_sim, ["x", "y"]).select("nk", F.col("sim").alias("a_seed"))

    # Identical descriptions: A = 1.
    equal = score_of(nt.join(pt, nt["x"] == pt["y"]), F.lit(1.0))
    lb_equal = equal.groupBy("nk").agg(F.max("score").alias("lb_eq"))
    lb = F.greatest(F.col("q1") + F.lit(W_DESC) * F.coalesce("a_seed", F.lit(0.0)), F.coalesce("lb_eq", F.lit(0.0)))
    bounds = saved(nt.join(rest, "rk").join(seeded, "nk", "left").join(lb_equal, "nk", "left").withColumn("lb", lb)
                   .withColumn("tau_first", (F.col("lb") - F.col("q1") - F.lit(EPS)) / F.lit(W_DESC))
                   .withColumn("tau", (F.col("lb") - F.col("q2") - F.lit(EPS)) / F.lit(W_DESC)), "score-bounds")

    # Prefix-filtered candidates of other groups, probed once per distinct new
    # description with the loosest bound of its tuples.  When only identical
    # strings could win, the identical-description set above already has them.
    ptok = ys.select("y", F.explode("ty").alias("tok"))
    tok_rank = ptok.groupBy("tok").agg(F.count(F.lit(1)).alias("n")).select(
        "tok", F.struct(F.col("n"), F.col("tok")).alias("rk_tok"))
    per_x = (bounds.where(F.col("x").isNotNull() & (F.length("x") > 0))
             .groupBy("x").agg(F.min("tau").alias("tau"))
             .where(F.col("tau") < F.lit(1.0 - 1e-6)).join(xs, "x"))
    nlen = F.length("x")
    overlap = F.when(F.col("tau") > 0,
                     F.greatest(F.lit(1), F.ceil(F.col("tau") * nlen / (F.lit(2.0) - F.col("tau")) - F.lit(EPS))))\
        .otherwise(F.lit(1))
    probes = (per_x.select("x", (nlen - overlap + 1).alias("prefix_len"), F.explode("tx").alias("tok"))
              .join(tok_rank, "tok")
              .withColumn("pos", F.row_number().over(Window.partitionBy("x").orderBy("rk_tok")))
              .where(F.col("pos") <= F.col("prefix_len")))
    cand = (_dealt(probes.join(ptok, "tok").select("x", "y").distinct(), "x", "y")
            .join(per_x.select("x", "tau", "tx"), "x").join(ys, "y")
            .where(_overlap("tx", "ty") >= F.col("tau")).select("x", "y"))

    first_cand = in_group.join(bounds.select("nk", "tau_first"), "nk").where(F.col("most") >= F.col("tau_first"))
    star = bounds.where(F.col("star.y").isNotNull() & F.col("x").isNotNull()).select("x", F.col("star.y").alias("y"))
    pairs = cand.unionByName(first_cand.select("x", "y")).unionByName(star)
    known = seed_sim.select("x", "y")
    desc_sim = (_pair_scores(pairs.join(known, ["x", "y"], "left_anti"), "x", "y", kernel).unionByName(seed_sim)
                .withColumnRenamed("sim", "a"))

    # Keep, per new tuple, only descriptions that can still reach its bound,
    # then expand them to the past tuples carrying them.
    keep = ["nk", "s", "c", "u", "t", "pc", "pu", "key", "a"]
    via_prefix = (_dealt(bounds.where(F.col("tau") <= 1), "nk").select("nk", "x", "s", "c", "u", "tau").join(desc_sim, "x")
                  .where(F.col("a") >= F.col("tau")).join(pt, "y"))
    via_first = first_cand.join(desc_sim, ["x", "y"])
    via_star = bounds.select("nk", "x", "s", "c", "u", "star.*").join(desc_sim, ["x", "y"], "left")
    candidates = (via_prefix.select(*keep).unionByName(via_first.select(*keep)).unionByName(via_star.select(*keep))
                  .unionByName(equal.select("nk", "s", "c", "u", "t", "pc", "pu", "key", F.lit(1.0).alias("a"))))
    scored = score_of(candidates, F.coalesce(F.col("a"), F.lit(0.0))).join(bounds.select("nk", "lb"), "nk")
    best = best_per_key(scored.where(F.col("score") >= F.col("lb") - F.lit(EPS)), ["nk"], [_rank9(F.col("score")).desc(), F.col("key").asc()])
    best = best.select("nk", "score", F.when(_rank9(F.col("score")) > 0, F.col("key")).alias("key"))
    return nt.join(best, "nk", "left").select(
        F.struct("x", "s", "c", "u").alias("nk"), F.coalesce(F.col("score"), F.lit(0.0)).alias("score"), "key")
