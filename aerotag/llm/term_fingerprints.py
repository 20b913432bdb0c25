"""I-Match fingerprints of texts from terms of middling document frequency.

Terms that are neither in most documents nor in hardly any make the lexicon. It
is split at random into subsets; each subset's terms in a text, distinct and
sorted, are hashed. Texts are alike as far as their subsets agree. The number of
subsets follows the number of terms, so that each holds about one term of a
text and one changed term spoils one of many. Two more subsets hold half of the
lexicon each: by them, texts whose terms in the lexicon differ at all have different fingerprints.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotag.llm.tables import whole_text

# Shares of documents that a term of the lexicon must and may be in: inverse document
# frequencies of 2.3 to 6.9. The lower share bounds the lexicon whatever the size of
# the corpus: at most a thousand times the distinct terms of an average text.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
# A term in fewer documents than this is too rare in a small corpus as well.
LEAST_DOCUMENTS = 3
# The lexicon travels as one bit for each value of a term's hash modulo this number.
BUCKETS = 1 << 19
# Subsets that are hashed at each of two levels.
SUBSETS = 24
# Marks the subsets of half of the lexicon. Texts that differ only in them are alike by this.
HALF, NEARLY_EQUAL = "+", 0.99


def terms(text: Column) -> Column:
    """Distinct words of letters and digits, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def lexicon(texts: DataFrame, documents: int, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> list[int]:
    """Bits, 64 to a number, of the hash buckets of terms whose share of all documents lies in the band."""
    found = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy(F.xxhash64("term").alias("term")).count()
    band = found.where(F.col("count").between(max(LEAST_DOCUMENTS, least * documents), max(LEAST_DOCUMENTS, most * documents)))
    flags = np.zeros(BUCKETS, np.uint8)
    flags[band.select(F.pmod("term", F.lit(BUCKETS)).alias("bucket")).distinct().toPandas()["bucket"].to_numpy()] = 1
    return np.packbits(flags, bitorder="little").view(np.int64).tolist()


def fingerprint(text: Column, band: Column) -> Column:
    """Hashes of the subsets that hold terms of ``text``, separated by spaces.

    Each begins with a letter for its level and the subset's number. A text without
    terms in the band is known by all its terms, one without terms by nothing: "".
    """
    hashed = F.transform(terms(text), lambda w: F.xxhash64(w))
    bucket = lambda t: F.pmod(t, F.lit(BUCKETS)).cast("int")
    in_band = lambda t: F.getbit(F.get(band, F.shiftright(bucket(t), 6)), bucket(t).bitwiseAND(63)) == 1

    def level(all_terms: Column, n: Column) -> Column:
        subset = lambda t: F.pmod(t, F.call_function("shiftleft", F.lit(1).cast("long"), n))
        drawn = F.filter(all_terms, lambda t: subset(t) < SUBSETS)
        drawn = F.array_sort(F.transform(drawn, lambda t: F.struct(subset(t).alias("k"), t.alias("t"))))
        number = F.sequence(F.lit(0), F.lit(SUBSETS - 1))
        own = lambda terms, k: F.filter(terms, lambda t: t["k"] == k)
        name = lambda k, some: F.when(F.size(some) > 0, F.concat(F.chr(n + 97), F.lpad(k.cast("string"), 2, "0"), F.substring(F.lower(F.hex(F.xxhash64(some))), 1, 8)))
        return F.array_compact(F.flatten(F.transform(F.array(drawn), lambda terms: F.transform(number, lambda k: name(k, own(terms, k))))))

    both = F.transform(F.array(hashed), lambda every: F.struct(every.alias("all"), F.filter(every, in_band).alias("known")))
    chosen = F.transform(both, lambda s: F.when(F.size(s["known"]) > 0, s["known"]).otherwise(s["all"]))
    sized = F.transform(chosen, lambda t: F.struct(t.alias("terms"), F.round(F.log2(F.greatest(F.size(t), F.lit(1)))).cast("int").alias("n")))
    half_of = lambda terms, k: F.filter(terms, lambda t: F.shiftright(t, 40).bitwiseAND(1) == k)
    half_name = lambda terms, k: F.concat(F.lit(f"{HALF}{k}"), F.lower(F.hex(F.xxhash64(F.array_sort(half_of(terms, k))))))
    halves = lambda terms: F.when(F.size(terms) > 0, F.array(half_name(terms, 0), half_name(terms, 1))).otherwise(F.array())
    made = F.transform(sized, lambda t: F.concat(level(t["terms"], t["n"]), level(t["terms"], t["n"] + 1), halves(t["terms"])))
    return F.array_join(F.element_at(made, 1), " ")


def likeness(a: Column, b: Column) -> Column:
    """0 to 1: how many of the subsets that hold terms of either text have equal hashes.

    Only levels that both fingerprints have count, and not the two halves of the lexicon;
    equal fingerprints are alike by 1, others by less.
    """
    first = lambda prints, n: F.transform(prints, lambda x: F.substring(x, 1, n))
    # One-element arrays bind a value once for all the places that use it.
    sides = F.array(F.struct(F.split(a, " ").alias("a"), F.split(b, " ").alias("b")))
    known = F.transform(sides, lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"), F.array_remove(F.array_intersect(first(s["a"], 1), first(s["b"], 1)), HALF).alias("levels")))
    of_level = lambda s, side: F.filter(s[side], lambda x: F.array_contains(s["levels"], F.substring(x, 1, 1))).alias(side)
    alike = F.transform(F.transform(known, lambda s: F.struct(of_level(s, "a"), of_level(s, "b"))), lambda s: F.size(F.array_intersect(s["a"], s["b"])) / F.greatest(F.size(F.array_union(first(s["a"], 3), first(s["b"], 3))), F.lit(1)))
    return F.when(a == b, 1.0).otherwise(F.least(F.element_at(alike, 1), F.lit(NEARLY_EQUAL)))


def with_next(texts: DataFrame, *names: str) -> DataFrame:
    """``texts`` with next_<name>: those columns of the next larger doc_id; the last row gets the first's.

    Ranges of ids are ordered apart from each other. The first document of each
    range is copied to the end of the range before.
    """
    rows = texts.count()
    ranges = 1 + int(rows**0.5 / 5)
    splits = texts.select(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5])).first()[0] or []
    splits = F.array(*(F.lit(s) for s in sorted(set(splits)))).cast("array<bigint>")
    ranged = texts.withColumn("range", F.size(F.filter(splits, lambda s: s <= F.col("doc_id"))))
    firsts = sorted(ranged.groupBy("range").agg(F.min("doc_id")).collect())  # a row for each range
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    before = texts.sparkSession.createDataFrame(before, "doc_id long, before int")
    place = lambda name, copy: F.struct(F.col(name).alias("range"), F.lit(copy).alias("copy"))
    places = F.when(F.col("before").isNull(), F.array(place("range", 0))).otherwise(F.array(place("range", 0), place("before", 1)))
    copied = ranged.join(F.broadcast(before), "doc_id", "left").select(*texts.columns, F.explode(places).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.copy", "doc_id", names[0])
    following = copied.withColumns({f"next_{name}": F.lead(name).over(order) for name in names})
    return following.where("at.copy = 0").drop("at")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of an edited version and of the next document, and how alike they are.

    The edited version ends in the beginning of the next document (by doc_id; the
    first follows the last) instead of its own last quarter. Returns doc_id, n_chars
    (code points), edited, fingerprint, edited_fingerprint, near_edited and
    near_next. A null text counts as empty; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    band = texts.sparkSession.createDataFrame([(0, lexicon(texts, texts.count()))], "one int, band array<bigint>")
    lookup = lambda rows: rows.withColumn("one", F.lit(0)).join(F.broadcast(band), "one").drop("one")  # BUCKETS bits
    prints = lookup(texts).select("doc_id", "text", fingerprint(F.col("text"), F.col("band")).alias("fingerprint"))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - cut), F.col("next_text").substr(F.lit(1), cut))
    rows = with_next(prints, "text", "fingerprint").withColumn("edited", edited)
    rows = lookup(rows).withColumn("edited_fingerprint", fingerprint(F.col("edited"), F.col("band")))
    near = lambda other: likeness(F.col("fingerprint"), F.col(other))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
        near("edited_fingerprint").alias("near_edited"), near("next_fingerprint").alias("near_next"),
    )
