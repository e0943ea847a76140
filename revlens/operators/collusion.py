"""Groups of reviewers who keep giving the same ratings to the same businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.graph import connected_components
from revlens.session import materialize

POPULAR = 512  # givers of one rating; above, its business is popular


def agreeing_reviewers(reviews: DataFrame, min_businesses: int = 3) -> DataFrame:
    """(a, b), a < b: reviewers who gave equal ratings to at least ``min_businesses`` businesses.

    Where at most ``POPULAR`` reviewers gave a business any one rating, all who agree are paired,
    and their pairs counted. Popular businesses would pair nearly everyone with everyone. There are
    few of them, so every reviewer carries a list of theirs, and two lists are compared when their
    owners meet elsewhere, or when both hold the same two popular ratings.
    """
    spark = reviews.sparkSession
    usable = F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull() & ~F.isnan("stars")
    given = materialize(reviews.where(usable).groupBy("user_id", "business_id")
                        .agg(F.array_sort(F.collect_set((F.col("stars") + F.lit(0.0)).cast("string"))).alias("given"))
                        .withColumn("stars", F.explode("given")))
    givers = given.groupBy("business_id", "stars").agg(F.count("*").alias("givers"))
    givers = materialize(givers.withColumn("most", F.max("givers").over(Window.partitionBy("business_id"))).where("givers > 1"))
    # The number of a popular rating has that of its business in its upper half; the most popular come last.
    order = ["most", "business_id"]
    popular = (givers.where(F.col("most") > POPULAR)
               .select("business_id", "stars", (F.shiftleft(F.rank().over(Window.orderBy(*order)).cast("long"), 32)
                                                + F.row_number().over(Window.orderBy(*order, "stars"))).alias("popular")))
    shared = materialize(given.join(givers.select("business_id", "stars"), ["business_id", "stars"])
                         .join(F.broadcast(popular), ["business_id", "stars"], "left"))
    members = materialize(shared.groupBy("user_id").agg(F.count("*").alias("n"), F.array_sort(F.collect_list("popular")).alias("known"))
                          .where(F.col("n") >= min_businesses)
                          .select("user_id", F.monotonically_increasing_id().alias("member"), "known"))

    def paired(rows: DataFrame, on: list[str], *columns: str) -> DataFrame:
        """Rows with equal ``on`` in pairs; a fixed number of parts, as a part makes many more pairs than it has rows."""
        rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *on)
        a, b = (rows.select(*on, *(F.col(c).alias(f"{c}_{side}") for c in ("member", "known", *columns))) for side in "ab")
        return a.join(b, on).where("member_a < member_b")

    both = F.array_intersect("known_a", "known_b")
    agreed = F.when((F.size("known_a") > 0) & (F.size("known_b") > 0),
                    F.size(F.array_distinct(F.transform(both, lambda x: F.shiftright(x, 32))))).otherwise(0)
    # Two who share several ratings of one business are paired there once, by the lowest.
    once = ((F.size("given_a") == 1) | (F.size("given_b") == 1)
            | (F.array_min(F.array_intersect("given_a", "given_b")) == F.col("stars")))
    elsewhere = (paired(shared.where("popular is null").join(members, "user_id"), ["business_id", "stars"], "given").where(once)
                 .select("member_a", "member_b", agreed.alias("agreed"))
                 .groupBy("member_a", "member_b").agg((F.count("*") + F.first("agreed")).alias("agreed")))
    # The first two popular ratings that two reviewers share, which the other shared ones follow.
    lead = min(min_businesses, 2)
    known = members.where(F.size("known") >= min_businesses).select("member", "known", F.posexplode("known").alias("at", "first"))
    rest = F.slice("known", F.col("at") + 2, F.greatest(F.size("known") - F.col("at") - 1 - (min_businesses - lead), F.lit(0)))
    known = known.withColumn("second", F.explode(rest) if lead == 2 else F.lit(0).cast("long"))
    leads = (F.get(both, 0) == F.col("first")) & ((F.get(both, 1) == F.col("second")) if lead == 2 else F.lit(True))
    popular_only = paired(known, ["first", "second"]).where(leads).select("member_a", "member_b", agreed.alias("agreed"))
    found = elsewhere.union(popular_only).where(F.col("agreed") >= min_businesses).select("member_a", "member_b").distinct()
    names = [members.select(F.col("member").alias(f"member_{side}"), F.col("user_id").alias(side)) for side in "ab"]
    return (found.join(names[0], "member_a").join(names[1], "member_b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def densely_linked(links: DataFrame, min_links: int) -> DataFrame:
    """The (src, dst) of ``links`` that remain when members with fewer than ``min_links`` are removed until none is left.

    ``links`` holds every link once per direction. Each round removes all such members at once.
    """
    links = materialize(links)
    left = links.count()
    while left:
        linked = links.groupBy("src").agg(F.count("*").alias("n")).where(F.col("n") >= min_links).select("src")
        kept = materialize(links.join(linked, "src", "left_semi").join(linked.withColumnRenamed("src", "dst"), "dst", "left_semi")
                           .select("src", "dst"))
        before, left = left, kept.count()
        links = kept
        if left == before:
            break
    return links


def colluding_reviewer_groups(reviews: DataFrame, min_businesses: int = 3, min_links: int = 3) -> DataFrame:
    """(user_id, group_id, group_size, links) of reviewers who agree suspiciously often.

    Reviewers are linked by ``agreeing_reviewers``. Suspects are the largest set in which each
    is linked to at least ``min_links`` others; linked suspects form a group, named for its
    smallest user_id. Ratings that are null or NaN, and rows without a user or business, do
    not count, and repeated rows count once.
    """
    pairs = materialize(agreeing_reviewers(reviews, min_businesses).select(F.col("a").alias("src"), F.col("b").alias("dst")))
    links = densely_linked(pairs.union(pairs.select("dst", "src")), min_links)
    suspects = materialize(links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("links")))
    groups = materialize(connected_components(suspects.select("id"), links))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return (groups.join(sizes, "component").join(suspects, "id")
            .select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "group_size", "links"))
