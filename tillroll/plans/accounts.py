"""Customer accounts that belong together: shared contact details or cards, and probable
second accounts of one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.integrity import union_all
from tillroll.operators.linking import linked_groups
from tillroll.session import materialize

#: Most edits between the names of one person's accounts.
EDITS = 2


def _email(column: str = "email_address") -> Column:
    return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))


def linked_customers(users: DataFrame, orders: DataFrame) -> DataFrame:
    """The group of every account. Accounts are in one group if they share an email address,
    a phone number or a payment card, directly or through other accounts.

    Everything that can be shared is linked to its smallest account only, so a card that
    very many accounts use gives one link for each of them.
    """
    accounts = users.where(F.col("user_uuid").isNotNull()).select("user_uuid").distinct()
    cards = orders.select("user_uuid", F.col("card_number").cast("string").alias("value")).distinct() \
        .join(accounts, "user_uuid", "left_semi")
    held = {"email": users.select("user_uuid", _email().alias("value")),
            "phone": users.select("user_uuid", F.col("phone_number").alias("value")), "card": cards}
    shared = union_all(rows.withColumn("kind", F.lit(kind)) for kind, rows in held.items()) \
        .where(F.col("user_uuid").isNotNull() & F.col("value").rlike(r"\S"))
    firsts = shared.groupBy("kind", "value").agg(
        F.min("user_uuid").alias("b"), F.max("user_uuid").alias("_last")).where("b < _last").drop("_last")
    links = shared.join(firsts, ["kind", "value"]).select(F.col("user_uuid").alias("a"), "b")
    grouped = accounts.join(linked_groups(links).withColumnRenamed("member", "user_uuid"), "user_uuid", "left") \
        .select("user_uuid", F.coalesce("first", "user_uuid").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(sizes, "group_id").select("user_uuid", "group_id", "accounts")


def _third(length: str, part: str, shift: str = "0") -> str:
    """SQL for the place and text of one third of a name of ``length`` characters."""
    start, end = f"{part} * {length} div 3", f"({part} + 1) * {length} div 3"
    return f"substring(name, cast({start} + {shift} + 1 as int), cast({end} - {start} as int))"


def _near_names(names: DataFrame) -> DataFrame:
    """Pairs of numbered names with the same ``shared`` value that may be two edits apart.

    Two edits leave one third of the shorter name whole: the first one where it was, the
    second with one edit at most on either side, or the last one as far from the end as
    before. So names only meet where such a third is found in the other name.
    """
    sized = names.withColumn("length", F.length("name"))
    thirds = sized.select("id", F.explode(F.expr(
        f"transform(sequence(0, 2), i -> xxhash64(shared, length, i, {_third('length', 'i')}))")).alias("key"))
    # Every place where a third of a name that is as long or up to two characters shorter may be.
    places = F.expr(f"""array_distinct(flatten(transform(sequence(greatest(0, length - {EDITS}), length), n ->
        flatten(transform(sequence(0, 2), i -> transform(
            filter(sequence(-i, i), d -> abs(length - n - d) <= {EDITS} - i and i * n div 3 + d >= 0 and (i + 1) * n div 3 + d <= length),
            d -> xxhash64(shared, n, i, {_third('n', 'i', 'd')})))))))""")
    other = sized.select(F.col("id").alias("other_id"), F.explode(places).alias("key"))
    # Names of one length find each other from both sides.
    # Spark takes the many places for as small as the names, and would send all to each task.
    return thirds.hint("merge").join(other, "key").select(
        F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id")).distinct()


def possible_duplicate_customers(users: DataFrame) -> DataFrame:
    """Pairs of accounts with the same birth date or email address, and names at most two
    edits apart.

    Names are only compared where a third of one is found in the other, and not with all
    others of the same birth date. Names that many accounts share are compared once.
    """
    name = F.lower(F.concat("first_name", F.lit(" "), "last_name"))
    people = users.select("index", "user_uuid", name.alias("name"), F.explode(F.array(
        F.concat(F.lit("born "), F.col("date_of_birth").cast("string")),
        F.when(_email().rlike(r"\S"), F.concat(F.lit("email "), _email())))).alias("shared")) \
        .where("name is not null and shared is not null")
    several = people.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    people = materialize(people.join(several.hint("merge"), "shared", "left_semi"), "people")
    names = materialize(people.select("shared", "name").distinct().withColumn("id", F.monotonically_increasing_id()), "names")
    near = materialize(_near_names(names), "near")
    others = names.select(F.col("id").alias("other_id"), F.col("shared").alias("other_shared"), F.col("name").alias("other_name"))
    compared = near.join(names, "id").join(others, "other_id").where("shared = other_shared") \
        .withColumn("edits", F.levenshtein("name", "other_name", EDITS)).where("edits >= 0")
    one = people.select("shared", "name", F.col("index").alias("i"), F.col("user_uuid").alias("u"))
    two = people.select("shared", F.col("name").alias("other_name"), F.col("index").alias("j"), F.col("user_uuid").alias("v"))
    pairs = compared.select("shared", "name", "other_name", "edits") \
        .join(one, ["shared", "name"]).join(two, ["shared", "other_name"]) \
        .where("u != v and (name != other_name or i < j)")
    ordered = F.col("i") < F.col("j")
    return pairs.select(
        F.least("i", "j").alias("index_a"), F.greatest("i", "j").alias("index_b"),
        F.when(ordered, F.col("u")).otherwise(F.col("v")).alias("user_uuid_a"),
        F.when(ordered, F.col("v")).otherwise(F.col("u")).alias("user_uuid_b"), "edits").distinct()
