"""Logged chats as training texts, without the snapshots of unfinished ones.

Chat logs often hold a conversation again after every turn.  Rolling hashes of
the turns so far name every beginning of a conversation; one whose whole hash
is the beginning of a longer one is a snapshot and goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rendered_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text`` of every conversation that no longer one begins with.

    Of equal conversations the smallest ``conv_id`` stays.  Null roles and texts
    count as empty, repeated rows as one turn; rows without ``conv_id`` are left out.
    What looks like the start of a marker in a role or text, ``<|``, gets a
    backslash before its bar (one more, if it has some), so that no text can pass
    for a turn of its own.
    """
    blank = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", blank("role"), blank("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    following = lambda seen, t: F.concat(seen, F.array(F.sha2(F.concat_ws(
        "\n", F.coalesce(F.element_at(seen, -1), F.lit("")), F.length(t["role"]), t["role"], t["text"]), 256)))
    hashed = whole.withColumn("hashes", F.aggregate("turns", F.array(F.lit("")), following)).withColumn("last", F.element_at("hashes", -1))
    begun = hashed.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("last")).distinct()
    first = hashed.groupBy("last").agg(F.min("conv_id").alias("conv_id"))
    kept = first.join(begun, "last", "left_anti").select("conv_id")
    plain = lambda value: F.regexp_replace(value, r"<(\\*)\|", r"<$1\\|")
    text = F.array_join(F.transform("turns", lambda t: F.concat(F.lit("<|"), plain(t["role"]), F.lit("|>\n"), plain(t["text"]), F.lit("\n"))), "")
    return whole.join(kept, "conv_id", "left_semi").select("conv_id", F.size("turns").cast("long").alias("n_turns"), text.alias("text"))
