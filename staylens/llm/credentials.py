"""Secrets in texts, with weak candidates confirmed by the parts that belong with them.

Assigned secrets, access keys and long hexadecimal strings are reported as they
stand.  Other parts of a credential are too common alone: an account name, an
endpoint, or a token-like string.  They are reported only where complementary
parts lie within one scope of each other, found by a sorted interval join.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 12
# Kinds in their order of report, with the pattern of each.
STRONG = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}

# What makes up a credential, in the order in which a place in the text is tried.  A URL is one part with all
# that it holds, and a token has digits, capitals and small letters, unlike a long word.
PARTS = {
    "endpoint": r"""(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x20\x09-\x0D"'<>]{3,}[A-Za-z0-9/=_-]""",
    "identifier": r"""(?i:client_?id|account_?id|access_?key_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "assign": ASSIGN.replace("-]+)", f"-]{{{MIN_ASSIGNED},}})"),
    "access": STRONG["access"],
    "token": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "hex": STRONG["hex"],
}
# What confirms each weak kind.  A plain hexadecimal string beside an address is often a commit or a checksum.
COMPLEMENTS = {
    "identifier": ["assign", "token", "hex"],
    "token": ["identifier", "access", "endpoint"],
    "endpoint": ["assign", "token"],
}
# Every pair of complements has one of these, so a text without them has no links.
ANCHORS = "|".join(PARTS[kind] for kind in ("endpoint", "identifier", "access"))
# Characters within which parts count as one credential.
SCOPE = 200


def _matches(text: Column, scan: int, pattern: str, kind, needs: str | None = None) -> Column:
    """All leftmost matches of a pattern, with the characters before each since the last one; ``kind`` names a match or is null.

    Only texts that hold ``needs`` (by default the pattern itself) are read for places.
    """
    ahead = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    pairs = F.arrays_zip(ahead.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.transform(F.filter(pairs, lambda x: x["match"].isNotNull()), lambda x, place: F.struct(
        F.lit(scan).alias("scan"), place.alias("place"), x["gap"].alias("gap"), F.length(x["match"]).alias("length"),
        kind(x["match"]).alias("kind")))
    none = F.array().cast("array<struct<scan:int,place:int,gap:int,length:int,kind:string>>")
    return F.when(text.rlike(needs or pattern), found).otherwise(none)


def _part_kind(match: Column) -> Column:
    return F.coalesce(*(F.when(match.rlike(f"^(?:{pattern})"), kind) for kind, pattern in PARTS.items()))


def nearest_complements(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``distance``: characters from each weak part to the nearest one that confirms it, null without any.

    ``parts`` holds start, end and kind; those with the same ``keys`` do not overlap.  They are sorted
    once each way, and every part looks back at the last complement.
    """
    def look_back(order: Column, near: str, kinds: list[str]) -> Column:
        over = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last(F.when(F.col("kind").isin(kinds), F.col(near)), ignorenulls=True).over(over)

    distances = [
        F.when(F.col("kind") == kind, F.least(
            F.col("start") - look_back(F.col("start"), "end", others),
            look_back(F.col("start").desc(), "start", others) - F.col("end")))
        for kind, others in COMPLEMENTS.items()
    ]
    return parts.withColumn("distance", F.coalesce(*distances))


def _joined(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Secrets of every whole text, one row per input row.

    Returns doc_id, n_assign, n_access, n_hex, strong (``kind:start:end`` of these,
    comma-joined by start, then kind) and spans (the same with confirmed weak parts).
    Null and empty texts have none; repeated rows and null ids are judged one by
    one; other columns are left out.  Time grows with the length of a text and its matches, however many.
    """
    text = F.coalesce("text", F.lit(""))
    scans = [_matches(text, i, pattern, lambda m, kind=kind: F.lit(kind)) for i, (kind, pattern) in enumerate(STRONG.items())]
    scans[0] = _matches(text, 0, ASSIGN, lambda m: F.when(F.length(F.regexp_extract(m, ASSIGN, 1)) >= MIN_ASSIGNED, "assign"))
    scans.append(_matches(text, len(STRONG), "|".join(PARTS.values()), _part_kind, ANCHORS))
    # Row numbers are stored with the rows, so every later step sees the same ones.
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*scans).alias("found")))

    # All that follows stays where one shuffle by row puts it.
    found = rows.select("row", F.inline("found")).repartition("row")
    so_far = Window.partitionBy("row", "scan").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    found = found.withColumn("start", F.col("end") - F.col("length")).where("kind is not null")
    found = nearest_complements(found, ["row", "scan"])
    strong = F.col("scan") < len(STRONG)
    rank = F.array_position(F.array(*map(F.lit, [*STRONG, *COMPLEMENTS])), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    linked = ~strong & (F.col("distance") <= scope)
    per_row = found.where(strong | linked).groupBy("row").agg(
        *(F.count_if(strong & (F.col("kind") == k)).alias(f"n_{k}") for k in STRONG),
        _joined(F.collect_list(F.when(strong, span))).alias("strong"), _joined(F.collect_list(span)).alias("spans"))
    return rows.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("strong", "spans")))


def credential_digests(docs: DataFrame) -> DataFrame:
    """``find_credentials`` with a SHA-256 digest, base_sha256, in place of the list of strong finds."""
    found = find_credentials(docs)
    return found.select("doc_id", *(f"n_{k}" for k in STRONG), F.sha2("strong", 256).alias("base_sha256"), "spans")
