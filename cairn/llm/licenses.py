"""License notices found by ordered signature rules.

A keyword test, made from the rules, lets most texts pass untouched.  On the
others every rule whose own keyword the text has is tried, and all its
matches count.  Rules are ordered from specific to general; a match inside
another rule's match is dropped, so that "GNU Lesser General Public License"
is not also reported as the plain one.  All work is done by Spark's own
column functions.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same in raw text, which has capitals.
PARTING = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

#: Phrases whose places are counted, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: label, keyword that every match has, pattern over lower-case words, versions.
#: A rule for each version comes before the one without.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e(?: agpl)?", "1 3"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "1 3"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e(?: lgpl)?", "2.1 3"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e(?: lgpl)?", "2"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2 2.1 3"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e(?: gfdl)?", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", "1.1 1.2 1.3"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e(?: gpl)?", "1 2 3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1 2 3"),
    ("cc-by-nc-nd", " cc ", r"cc by nc nd", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", " cc ", r"cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", " cc ", r"cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", " cc ", r"cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", " cc ", r"cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", " cc ", r"cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "commercial", r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "commercial", r"attribution non ?commercial share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "commercial", r"attribution non ?commercial", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "attribution", r"attribution no ?deriv(?:ative)?s?(?: works)?", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "attribution", r"attribution share ?alike", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", "creative", r"creative commons attribution", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "cc0", r"cc0", "1.0"),
    ("cc0", "zero", r"creative commons zero", "1.0"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("apache", "apache", r"apache", "2.0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e(?: mpl)?", "1.0 1.1 2.0"),
    ("mpl", " mpl ", r"mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e(?: epl)?", "1.0 2.0"),
    ("epl", " epl ", r"epl", "1.0 2.0"),
    ("eupl", "european", r"european union public licen[cs]e(?: eupl)?", "1.0 1.1 1.2"),
    ("eupl", "eupl", r"eupl", "1.0 1.1 1.2"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e(?: cddl)?", "1.0 1.1"),
    ("cddl", "cddl", r"cddl", "1.0 1.1"),
    ("artistic", "artistic", r"artistic licen[cs]e", "1.0 2.0"),
    ("academic-free", "academic", r"academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("open-software", "open", r"open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("boost", "boost", r"boost software licen[cs]e", "1.0"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("psf", "python", r"python software foundation licen[cs]e", "2"),
    ("php", "php", r"php licen[cs]e", "3.0 3.01"),
    ("zope", "zope", r"zope public licen[cs]e", "1.1 2.0 2.1"),
    ("lppl", "latex", r"latex project public licen[cs]e", "1.0 1.2 1.3"),
    ("cecill", "cecill", r"cecill(?: licen[cs]e)?", "1.0 1.1 2.0 2.1"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e", ""),
    ("cpl", "common", r"common public licen[cs]e", "1.0"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", "1.0"),
    ("odc-by", "commons", r"open data commons attribution licen[cs]e", "1.0"),
    ("pddl", "dedication", r"public domain dedication and licen[cs]e", "1.0"),
    ("bsd-4", "bsd", r"(?:4|four) clause bsd|bsd (?:4|four) clause", ""),
    ("bsd-3", "bsd", r"(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd", ""),
    ("bsd-2", "bsd", r"(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd licen[cs]e", ""),
    ("bsd-0", "bsd", r"(?:0|zero) clause bsd|bsd zero clause|0bsd", ""),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", ""),
    ("bsd-3", "redistribution", r"redistribution and use in source and binary forms", ""),
    ("mit", "mit", r"(?:the )?mit(?: x11)? licen[cs]e", ""),
    ("mit", "mit", r"spdx licen[cs]e identifier mit", ""),
    ("mit", "charge", r"permission is hereby granted free of charge to any person obtaining a copy", ""),
    ("isc", "isc", r"isc licen[cs]e", ""),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", ""),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ""),
    ("unlicense", "unlicen", r"(?:the )?unlicen[cs]e", ""),
    ("wtfpl", "wtfpl", r"wtfpl", "2"),
    ("openssl", "openssl", r"openssl licen[cs]e", ""),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", ""),
    ("sspl", "server", r"server side public licen[cs]e", "1"),
    ("busl", "business", r"business source licen[cs]e", "1.1"),
    ("elastic", "elastic", r"elastic licen[cs]e", "2.0"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain|public domain dedication", ""),
    ("reserved", "reserved", r"all rights reserved", ""),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d", ""),
    ("proprietary", "proprietary", r"proprietary and confidential|proprietary licen[cs]e", ""),
    ("permission-required", "permission", r"without (?:the )?(?:prior |express |written ){1,3}permission", ""),
    ("other-license", "licen", r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the |an? )?[^ ]+ licen[cs]e", ""),
)

def rules() -> list[tuple[str, str, str, float]]:
    """``(label, keyword, pattern, confidence)`` of every rule, in order."""
    out = []
    for label, keyword, pattern, versions in FAMILIES:
        for version in sorted(versions.split(), key=lambda v: (-len(v), v)):
            number = version.removesuffix(".0").replace(".", " ")
            out.append((f"{label}-{version}", keyword, rf"(?<![^ ])(?:{pattern}) (?:licen[cs]e )?(?:v|version )?{number}(?: 0)?(?: or (?:any )?later(?: version)?)?(?![^ ])", 1.0))
        out.append((label, keyword, rf"(?<![^ ])(?:{pattern})(?![^ ])", 0.8))
    return out


def clues() -> list[str]:
    """Parts of words of which every match of a rule has one.

    That is "licen" if the pattern can't do without it, else the keyword.
    """
    found = {"licen"}
    for _, keyword, pattern, _ in FAMILIES:
        needed = re.sub(r"\(\?:[^()]*\)\?", "", pattern)
        found |= set() if all("licen" in p for p in re.sub(r"\(\?:[^()]*\)", "", needed).split("|")) else {keyword}
    return sorted(found)


def gate() -> str:
    """Pattern of the clues in raw text, where any ASCII punctuation parts words."""
    return "(?i)" + "|".join(f"(?<![^{PARTING}]){c.strip()}(?![^{PARTING}])" if c != c.strip() else c for c in clues())


def _matches(text: Column) -> Column:
    """Labels and best confidence of the matches that no other match makes needless."""
    listed = [dict(rank=i, label=a, keyword=k, pattern=p, confidence=c) for i, (a, k, p, c) in enumerate(rules())]
    last = len(listed) - 1  # any license by name: yields to all that it overlaps
    table = F.from_json(F.lit(json.dumps(listed)),
                        "array<struct<rank:int,label:string,keyword:string,pattern:string,confidence:double>>")

    def places(r: Column) -> Column:
        """Every match of a rule: text between matches and matches themselves add up to its start."""
        gaps = F.transform(F.split(text, r["pattern"], -1), F.length)
        hits = F.transform(F.regexp_extract_all(text, r["pattern"], F.lit(0)), F.length)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,before:int,rank:int,label:string,confidence:double>>").alias("found"))

        def add(state: Column, pair: Column) -> Column:
            begin = state["at"] + pair["gap"]
            match = F.struct(begin.alias("start"), (-begin - pair["hit"]).alias("before"), r["rank"].alias("rank"),
                             r["label"].alias("label"), r["confidence"].alias("confidence"))
            return F.struct((begin + pair["hit"]).alias("at"), F.when(
                pair["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(match))).alias("found"))

        return F.aggregate(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), start, add, lambda s: s["found"])

    tried = F.filter(table, lambda r: F.contains(text, r["keyword"]) & F.call_function("rlike", text, r["pattern"]))
    # By start, then the longest first, then the most specific: a match lies
    # in an earlier one exactly if it ends no later than all before it reach.
    ordered = F.array_sort(F.flatten(F.transform(tried, places)))
    none = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("open"), F.array().cast("array<string>").alias("labels"),
                    F.lit(0.0).alias("best"))
    general = listed[last]

    def sweep(s: Column, m: Column) -> Column:
        end, other = -m["before"], m["rank"] == last
        # ``open`` is the end of a general match that nothing has overlapped yet.
        settled = (s["open"] > 0) & (m["start"] >= s["open"])
        new = ~other & (end > s["reach"])
        added = F.concat(F.when(settled, F.array(F.lit(general["label"]))).otherwise(F.array().cast("array<string>")),
                         F.when(new, F.array(m["label"])).otherwise(F.array().cast("array<string>")))
        return F.struct(
            F.when(other, s["reach"]).otherwise(F.greatest(s["reach"], end)).alias("reach"),
            F.when(other & (m["start"] >= s["reach"]), end).otherwise(F.lit(0)).alias("open"),
            F.array_union(s["labels"], added).alias("labels"),
            F.greatest(s["best"], F.when(settled, F.lit(general["confidence"])), F.when(new, m["confidence"])).alias("best"))

    def finish(s: Column) -> Column:
        rest = s["open"] > 0
        return F.struct(F.when(rest, F.array_union(s["labels"], F.array(F.lit(general["label"])))).otherwise(s["labels"]).alias("labels"),
                        F.when(rest, F.greatest(s["best"], F.lit(general["confidence"]))).otherwise(s["best"]).alias("best"))

    return F.aggregate(ordered, none, sweep, finish)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Phrase places and license labels of each row.

    Adds ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (where the first and last of them start, words from 0, else
    null), ``base_labels``, ``labels`` (those of the rules too; both distinct,
    sorted and comma-joined) and ``score``, the best rule's confidence.  Null
    and empty texts have no words, empty labels and score 0.
    """
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), GAP, " "), F.lit(" "))
    clue = reduce(Column.__or__, [F.contains("_lower", F.lit(c.strip())) for c in clues()])
    framed = F.concat(F.lit(" "), F.coalesce("_lower", F.lit("")), F.lit(" "))
    gated = docs.withColumn("_lower", F.lower("text")).withColumn(
        "_n", (F.size(F.split(framed, GAP)) - 2).cast("long")).withColumn(
        "_text", F.when(clue, F.when(F.col("text").rlike(gate()), F.regexp_replace(spaced, " +", " "))))
    any_phrase = "|".join(p for p, _ in PHRASES)
    words_in = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) - 1
    before = lambda how: F.regexp_extract("_text", f"(?s)^(.*{how} )(?:{any_phrase}) ", 1)
    counts = [F.coalesce(F.regexp_count("_text", F.lit(f"(?<= ){p}(?= )")), F.lit(0)) for p, _ in PHRASES]
    found = gated.withColumn("_counts", F.array(*counts)).withColumn(
        "_first", before("?")).withColumn("_last", before("")).withColumn(
        "_matches", F.when(F.col("_text").isNotNull(), _matches(F.col("_text"))))
    base = F.filter(F.array(*[F.when(F.col("_counts")[i] > 0, F.lit(label)) for i, (_, label) in enumerate(PHRASES)]),
                    lambda x: x.isNotNull())
    total = F.aggregate("_counts", F.lit(0), lambda a, b: a + b)
    rule_labels = F.coalesce(F.col("_matches")["labels"], F.array().cast("array<string>"))
    best = F.coalesce(F.col("_matches")["best"], F.lit(0.0)).cast("double")
    out = {
        "n_words": F.col("_n"), "n_base": total.cast("long"),
        "first_word": F.when(total > 0, words_in(F.col("_first"))).cast("long"),
        "last_word": F.when(total > 0, words_in(F.col("_last"))).cast("long"),
        "base_labels": F.array_join(F.array_sort(base), ","),
        "labels": F.array_join(F.array_sort(F.array_distinct(F.concat(base, rule_labels))), ","),
        "score": F.greatest(best, F.when(total > 0, 0.8).otherwise(0.0)),
    }
    return found.select(*[c for c in docs.columns if c not in out], *[c.alias(n) for n, c in out.items()])


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents", ["doc_id", "text"])).drop("text")
