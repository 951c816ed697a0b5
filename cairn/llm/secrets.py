"""Secrets in text: known forms, and strings that no dictionary explains.

Three patterns find assignments, access keys and long hexadecimal runs.
Other strings near a sensitive word are judged by compression: zstandard,
primed with code words and identifiers, packs the surrounding text with and
without the candidate.  An identifier costs few extra bytes, a random string
nearly its full entropy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

#: kind, pattern, group that must have the least length, that length, and
#: words of which a text needs one to match (none: always tried)
KNOWN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6, ("password", "passwd", "secret", "token", "api")),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24, ()),
)
KINDS = ("assign", "access", "hex", "novel")

CONTEXT = ("passphrase", "pwd", "private", "credential", "auth", "bearer", "session", "signature", "signing",
           "client_id", "access", "account", "secret", "token", "key")
#: A sensitive word that ends at most 24 characters before a candidate, in its line.
NEAR = 24
SENSITIVE = re.compile("(?:" + "|".join(CONTEXT) + rf")[^\n]{{0,{NEAR}}}\Z", re.IGNORECASE | re.ASCII)
#: Runs without a break, and the names and values that equals signs part in them.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
PART = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
#: Names before a value, in one case and without digits.
NAME = re.compile(r"(?:[a-z_-]+|[A-Z_-]+)=+(?=[A-Za-z0-9+/_-])")

#: Words and endings of identifiers, and fragments of code and configuration.
DICTIONARY = """
abstract account action address admin allow amount application archive array assert async attribute author available
await backend backup balance base batch begin binary block boolean bucket buffer build button byte cache calendar
callback cancel capacity catalog category certificate channel character check child class client cluster collection
column command comment commit common company compile component compress config configuration connect connection
constant container content context control controller convert cookie copy count counter country create credential
current customer data database date debug declare decode default define delete deploy description destination device
dictionary directory disable display document domain download driver dynamic element email empty enable encode
encrypt endpoint engine entity entry enumerate environment error event example exception execute expire export
external factory false feature field file filter final finish flag float folder format forward frame function
gateway generate get global graph group handle handler hash header height help hidden history host identifier image
implement import include index info initial input insert instance integer interface internal invalid invoice item
iterator job json kernel key label language layout length level library limit line link list listener load local
location lock logger login long lookup machine main manager map master match maximum member memory merge message
metadata method middleware minimum mode model module monitor name namespace network node notification null number
object offset operation option order origin output override owner package page parameter parent parse partition
password path pattern payment permission phone pipeline platform plugin pointer policy pool port position prefix
previous primary print priority private process processor producer product profile project property protected
protocol provider proxy public publish query queue random range read record redirect reference refresh region
register release remote remove render replace replica report repository request require reset resource response
result retry return role root route router runtime sample schedule schema scope script search secret section
secure security select sequence serial server service session setting shared signature size snapshot socket sort
source start state static status storage store stream string structure subject submit subscription suffix summary
switch symbol sync system table tag target task template temporary test text thread time timeout timestamp title
token topic total trace transaction transfer transform trigger true type undefined unique unit unknown update upload
user username utility valid validate value variable vector verify version view virtual visible volume warning
watch web weight width window worker workspace write zone
getElementById setAttribute toString valueOf __init__ self.assertEqual public static void System.out.println
process.env.NODE_ENV os.environ.get("https://www.example.com/api/v1/") Content-Type: application/json
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
""".strip()

AROUND = 160
#: Extra compressed bytes for each character from which a candidate is novel.
NOVELTY = 0.85
_packers: list[zstandard.ZstdCompressor] = []


def novelty(before: str, candidate: str, after: str) -> float:
    """Compressed bytes that the candidate adds to its surroundings, for each character."""
    if not _packers:
        primed = zstandard.ZstdCompressionDict(DICTIONARY.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        _packers.append(zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False))
    size = lambda text: len(_packers[0].compress(text.encode()))
    return (size(before + candidate + after) - size(before + after)) / max(1, len(candidate))


def find_secrets(text: str | None, threshold: float = NOVELTY) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind.

    Positions count code points.  Matches of one kind don't overlap, those of
    different kinds may; a ``novel`` string never overlaps a known form.
    """
    text = text or ""
    spans = []
    lower = text.lower()
    for kind, pattern, group, least, words in KNOWN:
        for m in pattern.finditer(text) if not words or any(w in lower for w in words) else ():
            if m.end(group) - m.start(group) >= least:
                spans.append((m.start(), m.end(), kind))
    if not any(w in lower for w in CONTEXT):
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    known = sorted((s, e) for s, e, _ in spans)
    at = reach = 0

    def novel(start: int, end: int) -> bool:
        nonlocal at, reach
        while at < len(known) and known[at][0] < end:
            reach, at = max(reach, known[at][1]), at + 1
        word = text[start:end]
        if start < reach or word.isalpha() and (word.islower() or word.isupper()) or len({*word}) < 8:
            return False
        if not SENSITIVE.search(text[max(0, start - NEAR - max(map(len, CONTEXT))) : start]):
            return False
        return novelty(text[max(0, start - AROUND) : start], word, text[end : end + AROUND]) >= threshold

    for run in RUN.finditer(text):
        # A value alone, or else the whole run, whose parts may be too short.
        parts = [p.span() for p in PART.finditer(text, *run.span())]
        found = [p for p in parts if not NAME.match(text, p[0]) and novel(*p)]
        if not found and run.span() not in parts and novel(*run.span()):
            found = [run.span()]
        spans += [(*p, "novel") for p in found]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, threshold: float = NOVELTY) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(start, end, kind)``, for each row.

    Null and empty texts have no spans.  Repeated rows are scanned each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py(), threshold)] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def redact_secrets(docs: DataFrame, mask: str = "[secret]", threshold: float = NOVELTY) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mask``.

    Overlapping spans are masked as one.  Texts without secrets, null ones
    included, stay as they are.
    """

    @F.pandas_udf("string")
    def clean(texts):
        def one(text):
            parts, at = [], 0
            for start, end, _ in find_secrets(text, threshold):
                if start >= at:
                    parts += [text[at:start], mask]
                at = max(at, end)
            return "".join(parts) + text[at:] if parts else text

        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, and all spans as text."""
    found = scan_secrets(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("novel"))
