"""Rows that belong together though their keys differ: mistyped ids, linked clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import shared_dir


def _shortened(ids: DataFrame, name: str) -> DataFrame:
    """Each id (kind, ``name``) whole (``at`` 0) and without its first, second, ... character."""
    text = F.col(name)
    each = ids.select("kind", name, F.explode(F.sequence(F.lit(0), F.length(text))).alias("at"))
    rest = F.concat(F.substr(text, F.lit(1), F.col("at") - 1), F.substr(text, F.col("at") + 1))
    return each.withColumn("rest", F.when(F.col("at") == 0, text).otherwise(rest))


def suggest_ids(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Known ids that unknown ones were probably meant to be, of the same kind.

    ``unknown`` has (kind, unknown_id), ``known`` has (kind, known_id), both distinct. The
    reason is ``padding`` if only outer spaces and leading zeros differ, else
    ``one_character`` if one was inserted, deleted or replaced. Ids meet by what is left
    when a character is taken out, so no two lists are compared in full.
    """

    def unpadded(name: str):
        return F.ltrim(F.trim(F.col(name)), F.lit("0"))

    bare = unknown.withColumn("bare", unpadded("unknown_id")).where("bare <> ''")
    padded = bare.join(known.withColumn("bare", unpadded("known_id")), ["kind", "bare"])
    one, two = _shortened(unknown, "unknown_id"), _shortened(known, "known_id").withColumnRenamed("at", "at_known")
    similar = one.join(two, ["kind", "rest"]).where("at = at_known OR at = 0 OR at_known = 0")
    similar = similar.where(F.levenshtein("unknown_id", "known_id") == 1)
    pair = ["kind", "unknown_id", "known_id"]
    found = padded.select(*pair, F.lit("padding").alias("reason")).unionAll(
        similar.select(*pair, F.lit("one_character"))
    )
    return found.groupBy(*pair).agg(F.max("reason").alias("reason"))


def linked_groups(members: DataFrame) -> DataFrame:
    """Groups of ids that share a key, directly or through others, from (id, key) rows.

    Returns (id, group_id), the smallest id of each group. Ids point to a smaller id
    that they are linked with. Each pass points all neighbours of an id to the smallest
    one among them, so chains shorten by a factor and few passes are needed.
    """
    shared_dir(members.sparkSession)
    lowest = members.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("b"))
    links = members.join(lowest, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    links, state = links.checkpoint(), None
    while True:
        # All neighbours of an id point to the smallest of them, first the larger ones, then the rest.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _pointed(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = _pointed(links)
        links = near.select("b", "low").unionAll(near.select("a", "low")).toDF("a", "b")
        links = links.where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    ids = members.select("id").distinct().join(links.withColumnRenamed("a", "id"), "id", "left")
    return ids.select("id", F.coalesce("b", "id").alias("group_id"))


def _pointed(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``low``, the smallest of ``a`` and all that it is linked with."""
    lows = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.join(lows, "a")


def client_groups(clients: DataFrame) -> DataFrame:
    """Client ids that belong together through shared accounts or e-mail addresses.

    E-mails count in lower case, with `` at `` as ``@`` and without outer spaces; empty
    values link nobody. Returns for each distinct id its group, named by the smallest id,
    and the group's ids and accounts.
    """
    email = F.trim(F.replace(F.lower("email"), F.lit(" at "), F.lit("@")))
    keys = F.array(
        F.concat(F.lit("account "), F.nullif("account_id", F.lit(""))),
        F.concat(F.lit("email "), F.nullif(email, F.lit(""))),
    )
    groups = linked_groups(clients.select("id", F.explode(keys).alias("key"))).checkpoint()
    owned = clients.select("id", F.nullif("account_id", F.lit("")).alias("account_id")).distinct()
    sizes = groups.join(owned, "id").groupBy("group_id").agg(
        F.count_distinct("id").alias("clients"), F.count_distinct("account_id").alias("accounts")
    )
    return groups.join(sizes, "group_id").select("id", "group_id", "clients", "accounts")
