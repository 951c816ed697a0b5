"""Format-preserving pseudonyms for personal data.

A keyed Feistel network permutes the digits of a number, the day of a date
or the characters of a mailbox name within their own format: a valid card
number becomes another valid card number, a date another date.  It is a
permutation, so equal values stay equal across documents and different ones
stay different.  All work is done by Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

#: Mailbox names have 64 characters at most and domains 127 parts; without
#: these bounds a long unbroken text would be searched anew from each letter.
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._+-]{0,63}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+"
#: Year first or last, with one separator throughout.
DATE = "(?:" + "|".join(
    rf"(?<!\d)(?<!\d\.)(?:\d{{4}}{s}\d\d{s}\d\d|\d\d?{s}\d\d?{s}\d{{4}})(?!\.?\d)" for s in ("-", "/", r"\.")) + ")"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
#: Card and account numbers, social security numbers, and phone numbers: with
#: a country code in any grouping, without one in the common groupings.
NUMBER = (r"(?<!\d)(?:\+(?:[ ./()-]{0,3}\d){8,15}|\d{10,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}"
          r"|\d{3}-\d\d-\d{4}|(?:\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
          r"|\(?0\d{1,4}\)?[ /-]\d{3,4}[ -]?\d{3,4}|0\d(?:[ .-]\d\d){4})(?!\d)")
PERSONAL = "|".join((EMAIL, DATE, ADDRESS, NUMBER))
ROUNDS = 8
#: Days of the Gregorian cycle from 1700-01-01 to 2099-12-31, as a product.
DAYS = (189, 773)


_luhn = lambda digits: F.call_function("luhn_check", digits)


def _rounds(left: Column, right: Column, width: Column, height: Column, key: str, kind: str) -> Column:
    """Permute the pairs of a ``width`` x ``height`` grid of whole numbers."""
    def noise(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), width, height, i, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, (s["l"] + noise(i, s["r"]) % width) % width).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise((s["r"] + noise(i, s["l"]) % height) % height).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute(text: Column, base: int, key: str, kind: str) -> Column:
    """Another text of the same length over the first ``base`` of 0-9a-z.

    Takes up to 20 digits in base 10 and up to 20 characters in base 36.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half
    number = lambda part: F.coalesce(F.conv(part, base, 10).cast("long"), F.lit(0))
    size = lambda n: F.round(F.pow(F.lit(float(base)), n)).cast("long")
    moved = _rounds(number(F.substr(text, F.lit(1), half)), number(F.substr(text, half + 1, rest)), size(half), size(rest), key, kind)
    write = lambda value, n: F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), n, F.lit("0"))
    # The pair is bound once: a column used twice would run its rounds twice.
    return F.transform(F.array(moved), lambda m: F.concat(
        F.when(half > 0, write(m["l"], half)).otherwise(F.lit("")), write(m["r"], rest)))[0]


def pseudonym_number(value: Column, key: str) -> Column:
    """Permute the digits and leave all other characters in place.

    A number with a valid Luhn check digit gets a valid one again.
    """
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    card = (F.length(digits) >= 13) & _luhn(digits)
    valid = F.transform(F.array(permute(body, 10, key, "card")), lambda b: F.concat(b, F.filter(
        F.array(*map(F.lit, "0123456789")), lambda d: _luhn(F.concat(b, d)))[0]))[0]
    new = F.array(F.when(card, valid).otherwise(permute(digits, 10, key, "number")))
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))
    return F.transform(new, lambda n: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substr(n, place(i), F.lit(1))).otherwise(c)), ""))[0]


def pseudonym_date(value: Column, key: str) -> Column:
    """Another day between 1700 and 2099 in the same format; texts that are no such day stay.

    With slashes the month comes before the day, else the day before the
    month, unless only the other order makes a day.  Such a text becomes one
    that can be read in that order only, so different texts stay different.
    """
    first, (width, height) = F.lit("1700-01-01").cast("date"), DAYS
    sign, parts = F.regexp_extract(value, "[-./]", 0), F.split(value, "[-./]")
    a, b, c = (parts[i] for i in range(3))
    leading, slash = F.length(a) == 4, sign == "/"
    number = lambda y, m, d: F.date_diff(F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd"), first)
    usual = F.when(leading, number(a, b, c)).when(slash, number(c, a, b)).otherwise(number(c, b, a))
    other = F.when(~leading, F.when(slash, number(c, b, a)).otherwise(number(c, a, b)))

    def move(day: Column) -> Column:
        return F.transform(F.array(_rounds(F.floor(day / height), day % height, F.lit(width), F.lit(height), key, "date")),
                           lambda m: (m["l"] * height + m["r"]).cast("int"))[0]

    def write(day: Column, swapped: bool) -> Column:
        date = F.date_add(first, day)
        part = lambda x: F.when((F.length(a) == 1) | (F.length(b) == 1), x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0"))
        y, m, d = F.year(date).cast("string"), part(F.month(date)), part(F.day(date))
        month_first = ~slash if swapped else slash
        return F.when(leading, F.concat(y, sign, m, sign, d)).when(month_first, F.concat(m, sign, d, sign, y)).otherwise(F.concat(d, sign, m, sign, y))

    inside = lambda day: (day >= 0) & (day < width * height)
    # Two days in five are early ones; 64 steps in a row never meet only those.
    late = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(64)), move(day), lambda x, _: F.when(
        F.day(F.date_add(first, x)) > 12, x).otherwise(move(x)))
    once = lambda day, use: F.transform(F.array(day), use)[0]
    return (F.when(inside(usual), once(move(usual), lambda x: write(x, False)))
            .when(usual.isNull() & inside(other), once(late(other), lambda x: write(x, True))).otherwise(value))


def pseudonym_address(value: Column, key: str) -> Column:
    """Another network address of four numbers from 0 to 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    side = F.lit(65_536)
    return F.transform(F.array(_rounds(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], side, side, key, "address")),
                       lambda m: F.concat_ws(".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256))[0]


def pseudonym_email(value: Column, key: str) -> Column:
    """Another mailbox of the same shape in the same domain; case is lost."""
    parts = F.regexp_extract_all(F.lower(F.substring_index(value, "@", 1)), F.lit("[a-z0-9]{1,20}|[^a-z0-9]"), F.lit(0))
    name = F.array_join(F.transform(parts, lambda p: F.when(p.rlike("^[a-z0-9]"), permute(p, 36, key, "email")).otherwise(p)), "")
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``n_pseudonyms``.

    Covers mail and network addresses, dates with a year of four digits, and
    card, account, phone and social security numbers.  Other text stays as it is; null stays null
    with a count of 0.  Rows are independent, so repeated rows agree.
    """
    new = lambda m: (F.when(m.contains("@"), pseudonym_email(m, key)).when(m.rlike(f"^{DATE}$"), pseudonym_date(m, key))
                     .when(m.rlike(f"^{ADDRESS}$"), pseudonym_address(m, key)).otherwise(pseudonym_number(m, key)))
    found = docs.withColumn("_found", F.when(
        F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))))
    # Text between matches, joined again with a pseudonym after each part.
    parts = F.transform(F.split("text", PERSONAL, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get("_new", i), F.lit(""))))
    found = found.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", new)))
    return found.withColumn("text", F.when(F.size("_found") > 0, F.array_join(parts, "")).otherwise(F.col("text"))).withColumn(
        "n_pseudonyms", F.greatest(F.coalesce(F.size("_found"), F.lit(0)), F.lit(0)).cast("long")).drop("_found", "_new")


def document_pseudonyms(spark: SparkSession, sf_dir: str, key: str = "cairn") -> DataFrame:
    """Every document with its personal data under pseudonyms.

    ``key`` keeps the pseudonyms secret; production runs pass their own.
    """
    return pseudonymise(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), key)
