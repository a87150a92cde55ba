"""Document fingerprints by I-Match: hashes of the terms that tell documents apart.

The lexicon holds the terms within a band of inverse document frequency. A
document's lexicon terms are sorted and hashed, once for the whole lexicon and
once for each of several random parts of it. An edit leaves the parts alone
that none of its terms belong to, so edited copies still agree on some hashes.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kingside.llm.tables import stored

#: Shares of the documents that a lexicon term occurs in, least and most. The least share bounds the
#: lexicon's size by the mean number of terms in a document over it, however large the corpus is.
LEAST_SHARE, MOST_SHARE = 0.001, 0.05
#: Random parts of the lexicon for each of the rates 1/2, 1/4, ... 1/1024; short texts tell by the large ones, long texts by the small.
PARTS_PER_RATE, RATES = 3, 10
PARTS = 1 + PARTS_PER_RATE * RATES
HASH_DIGITS = 4
#: Documents that are put in order together.
RUN_ROWS = 2000
#: Runs in all, at most; beyond that they get longer. One row for each is broadcast.
MOST_RUNS = 100_000
#: What an edit does to a term: only the text has it, both texts do, or only the edited copy.
LOST, KEPT, GAINED = 0, 1, 2


def terms(text: Column) -> Column:
    """Distinct lower-case terms between blanks, tabs and line breaks, in the order they come."""
    spaced = F.replace(F.replace(F.lower(text), F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    return F.array_remove(F.array_distinct(F.split(spaced, " ")), "")


def build_lexicon(docs: DataFrame) -> DataFrame:
    """(term, hash, parts) of the terms in the band; bit k of ``parts`` tells if part k holds the term.

    The empty term is there too, without a hash, so that documents of no known term aren't lost in joins.
    """
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    n = docs.count()
    chosen = counts.where(F.col("count").between(LEAST_SHARE * n, max(1, MOST_SHARE * n))).select("term", F.xxhash64("term").alias("hash"))
    bits = [
        F.when(F.xxhash64("term", F.lit(k)).bitwiseAND((2 << ((k - 1) // PARTS_PER_RATE)) - 1) == 0, 1 << k).otherwise(0)
        for k in range(1, PARTS)
    ]
    known = chosen.withColumn("parts", sum(bits, F.lit(1)).cast("long"))
    return known.unionByName(docs.sparkSession.sql("select '' as term, cast(null as bigint) as hash, 0L as parts"))


def fingerprint(ordered: Column, text_hash: Column) -> Column:
    """PARTS hashes of HASH_DIGITS hexadecimal digits, from a sorted array of (hash, parts); dots where a part has no term.

    A text without any lexicon term has the hash of the text itself in the first place.
    """
    digits = lambda number: F.right(F.lpad(F.hex(number), HASH_DIGITS, "0"), F.lit(HASH_DIGITS))
    none = "." * HASH_DIGITS
    part = lambda k: F.filter(ordered, lambda t: F.getbit(t["parts"], k) == 1)
    hashes = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: F.xxhash64(part(k)))
    no_term = F.xxhash64(F.lit([]).cast("array<struct<hash:bigint,parts:bigint>>"))
    known = F.array_join(F.transform(hashes, lambda h: F.when(h == no_term, none).otherwise(digits(h))), "")
    return F.when(F.size(ordered) == 0, F.concat(digits(text_hash), F.lit(none * (PARTS - 1)))).otherwise(known)


def likeness(a: Column, b: Column) -> Column:
    """Share of the parts with equal hashes, of those where either fingerprint has one; 1 for equal fingerprints."""
    pieces = F.sequence(F.lit(0), F.lit(PARTS - 1))
    piece = lambda c, k: F.substring(c, k * HASH_DIGITS + 1, F.lit(HASH_DIGITS))
    used = F.filter(pieces, lambda k: (piece(a, k) != "." * HASH_DIGITS) | (piece(b, k) != "." * HASH_DIGITS))
    return F.size(F.filter(used, lambda k: piece(a, k) == piece(b, k))) / F.size(used)


def in_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``run``, ``guest`` and ``last``, such that each document's successor stands in its own run.

    Runs are ranges of doc_id of about RUN_ROWS documents. The first document
    of each also comes as a guest to the run before it, and the very first one
    to the last run, where it stands at the end.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * RUN_ROWS // max(n, 1), -(-((high or 0) - (low or 0) + 1) // MOST_RUNS))
    run = F.floor((F.col("doc_id") - (low or 0)) / width)
    heads = docs.groupBy(run.alias("run")).agg(F.min("doc_id").alias("head"))
    order = Window.orderBy("run")
    final = F.last("run").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("head", F.coalesce(F.lag("run").over(order), final).alias("host"), F.lag("run").over(order).isNull().alias("wraps"))
    own = F.struct(run.alias("run"), F.lit(False).alias("guest"), F.lit(False).alias("last"))
    visit = F.struct(F.col("host").alias("run"), F.lit(True).alias("guest"), F.col("wraps").alias("last"))
    placed = docs.join(F.broadcast(heads), F.col("doc_id") == F.col("head"), "left")
    return placed.select(*docs.columns, F.inline(F.when(F.col("head").isNull(), F.array(own)).otherwise(F.array(own, visit))))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited copy, with their likeness and that to the next document.

    The copy's last quarter is replaced by as much of the start of the next
    document by doc_id (the first follows the last). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    NULL texts count as empty; rows without a doc_id are left out; rows that
    repeat a doc_id follow each other. Equal texts have equal fingerprints.
    """
    rows = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = stored(build_lexicon(rows), "lexicon")
    order = Window.partitionBy("run").orderBy("last", "doc_id", "guest")
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    start = F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), quarter)
    both = in_runs(rows).select("run", "guest", "last", "doc_id", "text", F.concat(F.substring("text", F.lit(1), n - quarter), start).alias("edited"))
    lost, kept, gained = F.array_except("own", "changed"), F.array_intersect("own", "changed"), F.array_except("changed", "own")
    facts = both.withColumns({"own": terms(F.col("text")), "changed": terms(F.col("edited"))}).select(
        "run",
        F.monotonically_increasing_id().alias("row"),
        F.struct("last", "doc_id", "guest", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("text").alias("text_hash"), F.xxhash64("edited").alias("edited_hash")).alias("facts"),
        F.size(lost).alias("n_lost"),
        F.size("own").alias("n_own"),
        F.concat(lost, kept, gained, F.array(F.lit(""))).alias("terms"),
    )
    # Runs stay together from here on: the lexicon is broadcast, and grouping and the second window need no shuffle.
    # What is known of a document travels with its empty term alone, and a term of both texts is looked up and held once.
    place = F.col("place")
    fate = F.when(place < F.col("n_lost"), LOST).when(place < F.col("n_own"), KEPT).otherwise(GAINED)
    exploded = facts.select("run", "row", "facts", "n_lost", "n_own", F.posexplode("terms").alias("place", "term"))
    found = exploded.select("run", "row", "term", F.when(F.col("term") == "", F.col("facts")).alias("facts"), fate.alias("fate")).join(F.broadcast(lexicon), "term")
    known = lambda kind: F.collect_list(F.when((F.col("fate") == kind) & F.col("hash").isNotNull(), F.struct("hash", "parts")))
    gathered = (
        found.groupBy("run", "row")
        .agg(F.first("facts", ignorenulls=True).alias("facts"), known(LOST).alias("lost"), known(KEPT).alias("kept"), known(GAINED).alias("gained"))
        .select("run", "facts", F.sort_array(F.concat("lost", "kept")).alias("own_terms"), F.sort_array(F.concat("kept", "gained")).alias("edited_terms"))
    )
    prints = gathered.select(
        "run", "facts.*", fingerprint(F.col("own_terms"), F.col("facts.text_hash")).alias("fingerprint"), fingerprint(F.col("edited_terms"), F.col("facts.edited_hash")).alias("edited_fingerprint")
    )
    following = prints.withColumn("next", F.lead("fingerprint").over(order)).where("not guest")
    near = lambda other: likeness(F.col("fingerprint"), F.coalesce(other, "fingerprint"))
    return following.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near("edited_fingerprint").alias("near_edited"), near("next").alias("near_next"))
