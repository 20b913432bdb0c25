"""Format-preserving pseudonyms for personal numbers and dates in texts.

Each value is permuted within its own format by a keyed Feistel network, so the
same value gets the same pseudonym in every document and two values never share
one. Numbers are replaced only if they are valid for their kind, and stay valid:
cards by their check digit, social security numbers by their parts, dates of 1900-2099
by the calendar. Other long numbers, such as order numbers and timestamps, stay as they are. Everything runs as Spark SQL
expressions; the key never appears in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Days from 1900-01-01 to 2099-12-31: 17 * 4297.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 17, 4297
# Social security and taxpayer numbers: 001 to 999 without 666, then 01 to 99 and 0001 to 9999.
AREAS, GROUPS, SERIALS = 998, 99, 9999

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d([./])[01]\d\1(?:19|20)\d\d)(?![\d/-]|\.\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
NUMBER = r"(?<![\p{L}\d.,-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\p{L}\d]|[.,-]\d)"
SECRET = r"(?<![\p{L}\d])(?=[a-f]{0,31}\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![\p{L}\d])"
ANY = "|".join([EMAIL, ADDRESS, DATE, PHONE, NUMBER, SECRET])


def _noise(key: str, turn: Column, other: Column) -> Column:
    """Hexadecimal digits that depend on the key, the round and the half that stays."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)


def _number(digits: Column, first: Column | int, length: int) -> Column:
    return F.conv(F.substring(digits, first, length) if isinstance(first, int) else digits.substr(first, F.lit(length)), 16, 10).cast("long")


def _shifted(text: Column, noise: Column, letters: int) -> Column:
    """Each digit moved on among digits and each ASCII letter among letters of its case, by the noise."""

    def moved(c: Column, i: Column) -> Column:
        by = _number(noise, F.pmod(i * 4, F.lit(60)) + 1, 4)
        within = lambda low, size: F.chr(F.pmod(F.ascii(c) - low + by, F.lit(size)) + low)
        return F.when(c.between("0", "9"), within(48, 10)).when(c.between("a", "z"), within(97, letters)).when(c.between("A", "Z"), within(65, letters)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permuted_text(text: Column, key: str, letters: int = 26) -> Column:
    """``text`` permuted among texts of its format: digits stay digits, letters letters, all else stays.

    ``letters``: 6 for hexadecimal text. One character alone stays linked by its format only.
    """
    half = (F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("a"), text.substr(half + 1, F.length(text)).alias("b"))
    turn = lambda s, i: F.struct(s["b"].alias("a"), _shifted(s["a"], _noise(key, i, F.concat(s["b"], F.lit("/"), F.length(s["a"]))), letters).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(number: Column, high: int, low: int, key: str) -> Column:
    """``number`` (0 to high * low - 1) permuted within that range."""
    start = F.struct(F.floor(number / low).cast("long").alias("a"), F.pmod(number, F.lit(low)).cast("long").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        a = F.pmod(s["a"] + _number(_noise(key, i, s["b"]), 1, 12), F.lit(high))
        return F.struct(a.alias("a"), F.pmod(s["b"] + _number(_noise(key, -i, a), 1, 12), F.lit(low)).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def check_remainder(number: Column) -> Column:
    """The Luhn sum of the digits in ``number``, modulo 10: 0 for valid card numbers."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    twice = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.transform(digits, lambda c, i: twice(F.ascii(c) - 48, i)), F.lit(0), lambda s, d: s + d) % 10


def _social_security(value: Column, key: str) -> Column:
    """Another number of the kind 078-05-1120, or null if ``value`` is not a valid one."""
    area, group, serial = (value.substr(first, length).cast("long") for first, length in ((1, 3), (5, 2), (8, 4)))
    place = ((area - F.when(area > 666, 2).otherwise(1)) * GROUPS + group - 1) * SERIALS + serial - 1
    moved = permuted_number(place, AREAS, GROUPS * SERIALS, key)
    parts = lambda n: F.format_string("%03d-%02d-%04d", *(x.cast("long") for x in (
        F.floor(n / (GROUPS * SERIALS)) + F.when(n >= 665 * GROUPS * SERIALS, 2).otherwise(1), F.floor(n / SERIALS) % GROUPS + 1, n % SERIALS + 1)))
    # The array holds the number once, so that it is not worked out again for each part.
    return F.when((area > 0) & (area != 666) & (group > 0) & (serial > 0), F.transform(F.array(moved), parts)[0])


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of ``value``, or null if it only looks like a personal value."""
    name = F.substring_index(value, "@", 1)
    email = F.concat(permuted_text(name, key), value.substr(F.length(name) + 1, F.length(value)))

    octets = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    address = permuted_number(octets, 1 << 16, 1 << 16, key)
    address = F.concat_ws(".", *(F.pmod(F.shiftright(address, n), F.lit(256)).cast("string") for n in (24, 16, 8, 0)))

    mark = F.when(value.contains("/"), "dd/MM/yyyy").when(value.contains("."), "dd.MM.yyyy").otherwise("yyyy-MM-dd")
    day = F.try_to_timestamp(value, mark).cast("date")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_number(F.datediff(day, F.lit(FIRST_DAY)), DAY_HIGH, DAY_LOW, key).cast("int"))
    in_format = lambda f: F.date_format(moved, f)
    date = F.when(value.contains("/"), in_format("dd/MM/yyyy")).when(value.contains("."), in_format("dd.MM.yyyy")).otherwise(in_format("yyyy-MM-dd"))

    country = F.regexp_extract(value, r"^\+\d{1,3}[ .-]?", 0)
    phone = F.concat(country, permuted_text(value.substr(F.length(country) + 1, F.length(value)), key))

    most = permuted_text(value.substr(F.lit(1), F.length(value) - 1), key)
    card = F.concat(most, F.pmod(-check_remainder(F.concat(most, F.lit("0"))), F.lit(10)).cast("string"))
    card = F.when(check_remainder(value) == 0, card)

    return (
        F.when(value.contains("@"), email).when(value.startswith("+"), phone).when(value.rlike(r"^[\d.]{7,15}$") & value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), address)
        .when(value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})$"), date).when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _social_security(value, key))
        .when(value.rlike(r"^[\d -]+$") & (F.length(value) < 24), card).otherwise(permuted_text(value, key, 6))
    )


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by pseudonyms of the same format.

    Values: e-mail names, international phone numbers, IPv4 addresses, dates,
    card and social security numbers, hexadecimal secrets. All columns stay;
    ``replaced`` (how many values were replaced) is added, in place of a column of
    that name. Null and empty texts stay as they are.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    row = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string").alias("text"))
    found = row.withColumn("found", F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    new = F.transform("found", lambda v: _pseudonym(v, key))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get("new", i), F.get("found", i), F.lit("")))), "")
    done = found.withColumn("new", F.when(F.size("found") > 0, new))
    done = done.select("row", F.when(F.col("new").isNotNull(), joined).otherwise(F.col("text")).alias("text"), F.coalesce(F.size(F.array_compact("new")), F.lit(0)).alias("replaced"))
    return done.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in columns), "replaced")
