"""People behind customer ids and records: repeated names, records of one person, and watchlists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.names import digits, folded, full_name
from ledgerframe.plans.broadcast import bounded_broadcast
from ledgerframe.plans.components import connected_members
from ledgerframe.plans.storage import checkpoint, fresh_dir, shuffles_removed_after_use, write_table

# An email or phone number in more records than this is a placeholder, not a person's own.
MAX_SHARED_CONTACT = 100
# Names match when they differ by at most one edit for each so many characters.
CHARACTERS_PER_EDIT = 8


def name_duplicates(customers: DataFrame) -> DataFrame:
    """Names that at least two customer ids carry, in the form in which they are compared."""
    named = customers.select("customer_id", folded(F.col("forename")).alias("forename"), folded(F.col("surname")).alias("surname"))
    ids = named.where("forename IS NOT NULL AND surname IS NOT NULL").groupBy("forename", "surname").agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids")
    )
    return ids.where(F.size("customer_ids") > 1)


def _own_contact(records: DataFrame, contact: str, most: int) -> DataFrame:
    """``records`` with ``contact`` null where more than ``most`` records carry it."""
    shared = records.where(F.col(contact).isNotNull()).groupBy(contact).count().where(F.col("count") > most)
    shared = bounded_broadcast(shared.select(contact, F.lit(True).alias("shared")))
    return records.join(shared, contact, "left").withColumn(contact, F.when(F.col("shared").isNull(), F.col(contact))).drop("shared")


def resolved_persons(records: DataFrame, max_shared: int = MAX_SHARED_CONTACT) -> DataFrame:
    """One document per person, from records that share a customer id or two of name, birth date, email and phone.

    Each record belongs to one group for its customer id and one for each pair of
    items that it has; records in one group are one person, also through a chain.
    The items are taken from the person's latest record that has them.
    """
    compared = records.select(
        "*", full_name(F.col("forename"), F.col("surname")).alias("c_name"), folded(F.col("email")).alias("c_email"), digits(F.col("phone")).alias("c_phone")
    )
    for contact in ("c_email", "c_phone"):
        compared = _own_contact(compared, contact, max_shared)
    compared = checkpoint(compared)
    items = [F.col("c_name"), F.col("birth_date").cast("string"), F.col("c_email"), F.col("c_phone")]

    def group(kind: str, first: Column, second: Column) -> Column:
        """A text that only equal values of one kind share; null when a value is missing."""
        return F.concat(F.lit(kind), F.length(first).cast("string"), F.lit(":"), first, second)

    groups = [group("id", F.col("customer_id"), F.lit(""))] + [group(f"{i}{j}-", items[i], items[j]) for i in range(4) for j in range(i + 1, 4)]
    membership = compared.select("record_id", F.explode(F.array_compact(F.array(*groups))).alias("grp"))
    labels = connected_members(membership, "record_id", "grp")
    placed = compared.join(labels, "record_id", "left").withColumn("person_id", F.coalesce("label", "record_id"))

    def latest(compared_item: str, *fields: str) -> Column:
        return F.max(F.when(F.col(compared_item).isNotNull(), F.struct("updated_at", "record_id", *fields)))

    persons = placed.groupBy("person_id").agg(
        F.sort_array(F.collect_set("record_id")).alias("record_ids"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
        latest("c_name", "forename", "surname").alias("name"),
        latest("birth_date", "birth_date").alias("birth"),
        latest("c_email", "email").alias("mail"),
        latest("c_phone", "phone").alias("call"),
    )
    return persons.select("person_id", "record_ids", "customer_ids", "name.forename", "name.surname", "birth.birth_date", "mail.email", "call.phone")


def listed_names(watchlist: DataFrame) -> DataFrame:
    """``entry_id, listed_name``: each name of a watchlist once per entry, as compared."""
    names = watchlist.select("entry_id", F.explode("names").alias("n")).select("entry_id", folded(F.col("n")).alias("listed_name"))
    return names.where("listed_name IS NOT NULL").distinct()


def _spans_of_days(longest: int) -> tuple[str, str]:
    """Expressions for two lists of spans of 2**k days, counted from day 0, of a stay of at most ``longest`` days.

    The first are the fewest spans that make up the stay, the second all spans
    around its first day. Two stays share a day exactly if one begins within the
    other, that is, if a span of the first list of one is in the second of the other.
    """
    top = longest.bit_length()
    # Level by level, a span stands out at either end where the next larger one would begin before or end after the stay.
    span = "named_struct('level', k, 'place', {place})"
    low, high = "-shiftright(-CAST(from_date AS BIGINT), k)", "shiftright(CAST(to_date AS BIGINT) + 1, k)"
    days = f"""filter(flatten(transform(sequence(0, {top}), k -> array(
        IF({low} < {high} AND ({low} & 1) = 1, {span.format(place=low)}, NULL),
        IF({low} < {high} AND ({high} & 1) = 1, {span.format(place=f"{high} - 1")}, NULL)))), s -> s IS NOT NULL)"""
    start = f"transform(sequence(0, {top}), k -> {span.format(place='shiftright(CAST(from_date AS BIGINT), k)')})"
    return days, start


def watchlist_exposure(customers: DataFrame, watchlist: DataFrame, accounts: DataFrame, stays: DataFrame) -> DataFrame:
    """How many links separate each customer from a listed one, and which listed one is nearest.

    Customers are linked by a common account, or by stays at one address that share
    a day. Links are never listed as pairs: a customer reached in one step leaves the
    id of its nearest listed customer at its accounts and spans of days, where
    others find the smallest one. Only stays are stored; their spans are listed anew in
    each step, for the customers just reached and for those still to be reached at
    the same addresses. The number of steps is that of the longest chain.
    """
    spark = customers.sparkSession
    names = listed_names(watchlist).select(F.col("listed_name").alias("name")).distinct()
    named = customers.select("customer_id", full_name(F.col("forename"), F.col("surname")).alias("name"))
    owned = accounts.where("customer_id IS NOT NULL AND account_id IS NOT NULL").select(
        "customer_id", F.lit("account").alias("kind"), F.col("account_id").alias("at"), F.lit(None).cast("int").alias("from_date"), F.lit(None).cast("int").alias("to_date")
    )
    lived = stays.where("to_date >= from_date AND customer_id IS NOT NULL AND address_id IS NOT NULL").select(
        "customer_id", F.lit("address").alias("kind"), F.col("address_id").alias("at"), "from_date", "to_date"
    )
    with shuffles_removed_after_use(spark):
        ties = write_table(owned.union(lived).distinct(), fresh_dir(spark, "watchlist_ties"))
        longest = ties.agg(F.max(F.col("to_date").cast("long") - F.col("from_date") + 1)).first()[0] or 1
        days, start = _spans_of_days(longest)

        def points(of: DataFrame, days_as: str, start_as: str, *keep: str) -> DataFrame:
            """A row for each place where the customers of ``of`` can be found: an account, or a span at an address."""
            whole = "array(named_struct('part', 'account', 'level', 0, 'place', 0L))"
            spans = f"""concat(transform({days}, s -> named_struct('part', '{days_as}', 'level', s.level, 'place', s.place)),
                transform({start}, s -> named_struct('part', '{start_as}', 'level', s.level, 'place', s.place)))"""
            return of.select(*keep, "at", F.explode(F.expr(f"IF(kind = 'account', {whole}, {spans})")).alias("p")).select(*keep, "at", "p.*")

        point = ["at", "part", "level", "place"]
        listed = named.join(names, "name", "left_semi").select("customer_id").distinct()
        newest = checkpoint(listed.select("customer_id", F.lit(0).alias("steps"), F.col("customer_id").alias("nearest_listed")))
        reached = newest
        steps = 0
        while not newest.isEmpty():
            steps += 1
            from_here = ties.join(newest, "customer_id")
            left = points(from_here, "days", "start", "nearest_listed").groupBy(*point).agg(F.min("nearest_listed").alias("nearest_listed"))
            near = ties.join(from_here.select("kind", "at").distinct(), ["kind", "at"], "left_semi").join(reached, "customer_id", "left_anti")
            found = points(near, "start", "days", "customer_id").join(left, point).groupBy("customer_id").agg(F.min("nearest_listed").alias("nearest_listed"))
            newest = checkpoint(found.select("customer_id", F.lit(steps).alias("steps"), "nearest_listed"))
            reached = reached.union(newest)
    return reached


def watchlist_matches(customers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Customers whose name equals or closely resembles a listed one, with the fewest edits between them.

    A listed name is cut into one part more than the edits that a match may have, so
    that at least one part stands unchanged in any name that matches. Such
    parts are joined first, at the places where they can stand; only names that share
    one are compared in full.
    """
    entries = checkpoint(listed_names(watchlist))
    forename, surname = F.col("forename"), F.col("surname")
    called = customers.select("customer_id", F.explode(F.array_compact(F.array(full_name(forename, surname), full_name(surname, forename)))).alias("name")).distinct()
    per = CHARACTERS_PER_EDIT
    listed = entries.select("listed_name").distinct().withColumn("m", F.length("listed_name"))
    names = called.select("name").distinct().withColumn("n", F.length("name"))
    # The edits allowed depend on the longer name: at most m / 7 for a listed name of length m.
    part = f"""transform(sequence(0, edits), i -> named_struct('i', i,
        'part', substring(listed_name, i * m div (edits + 1) + 1, (i + 1) * m div (edits + 1) - i * m div (edits + 1))))"""
    parts = listed.withColumn("edits", F.explode(F.expr(f"sequence(m div {per}, m div {per - 1})"))).select("listed_name", "m", "edits", F.explode(F.expr(part)).alias("p")).select("listed_name", "m", "edits", "p.*")
    lengths = bounded_broadcast(listed.select("m").distinct())
    near = names.withColumn("m", F.explode(F.expr(f"sequence(n - n div {per}, n + n div {per - 1})"))).join(lengths, "m")
    near = near.withColumn("edits", F.expr(f"greatest(m, n) div {per}")).where("abs(m - n) <= edits")
    placed = near.withColumn("i", F.explode(F.expr("sequence(0, edits)"))).selectExpr(
        "name", "m", "n", "edits", "i", "i * m div (edits + 1) AS begin", "(i + 1) * m div (edits + 1) - i * m div (edits + 1) AS size"
    )
    # An unchanged part i has at most i edits before it and edits - i after it.
    first = "greatest(0, begin - i, begin + n - m - (edits - i))"
    last = "least(n - size, begin + i, begin + n - m + (edits - i))"
    found = placed.where(f"{first} <= {last}").withColumn("at", F.explode(F.expr(f"sequence({first}, {last})"))).selectExpr(
        "name", "m", "edits", "i", "substring(name, CAST(at AS INT) + 1, CAST(size AS INT)) AS part"
    )
    pairs = found.join(parts, ["m", "edits", "i", "part"]).select("name", "listed_name").distinct()
    pairs = pairs.withColumn("edits", F.levenshtein("name", "listed_name")).where(F.col("edits") * per <= F.greatest(F.length("name"), F.length("listed_name")))
    best = called.join(pairs, "name").join(entries, "listed_name").groupBy("customer_id", "entry_id").agg(F.min(F.struct("edits", "listed_name")).alias("b"))
    return best.select("customer_id", "entry_id", "b.edits", "b.listed_name")
