"""Record matching by shared evidence keys, without all-pairs joins.

Each kind of evidence is a key computed on both sides (a normalised
company name, a web domain), or several of them together. The candidate
side is first reduced per key to its number of records and one record id,
so every probe row joins at most one row per key and no key ever expands
into pairs. A key that several candidates hold counts for less; the keys
of combined evidence tell its holders apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmframe.operators.lookup import dealt_out

# Legal-form and grouping words dropped when comparing company names.
COMPANY_SUFFIXES = ["inc", "llc", "ltd", "ltda", "co", "corp", "plc", "gmbh", "ag", "ab", "sa", "s a", "kk", "k k",
                    "bv", "nv", "oy", "as", "spa", "srl", "group", "holdings", "holding", "labs"]


def company_key(name: Column) -> Column:
    """Comparable company name: lower-cased, punctuation folded to spaces,
    trailing legal-form words removed, white space collapsed."""
    s = F.lower(name)
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    suffix = "|".join(sorted(COMPANY_SUFFIXES, key=len, reverse=True))
    s = F.trim(F.regexp_replace(s, rf"((^|\s)({suffix}))+$", ""))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def web_domain(url: Column) -> Column:
    """Host of a web address without scheme, ``www.`` and port, lower-cased."""
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/:?#]+)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host == "", F.lit(None).cast("string")).otherwise(host)


def email_domain(email: Column) -> Column:
    d = F.lower(F.trim(F.substring_index(email, "@", -1)))
    return F.when(F.instr(email, "@") > 0, d)


def match_by_evidence(probes: DataFrame, probe_id: str, candidates: DataFrame, cand_id: str,
                      evidence: Sequence[tuple[str, Column, Column, float]],
                      probe_cols: Sequence[str] = (), cand_cols: Sequence[str] = (),
                      together: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Best candidate of each probe row.

    ``evidence`` lists ``(name, probe key, candidate key, weight)``. A probe
    matches a candidate on a kind of evidence when their keys are equal.
    If several candidates hold the key, the one with the smallest id stands
    for them and the weight is divided by their number. Every two kinds of
    evidence also count together, as one key with the sum of their weights,
    or only those pairs of kinds that ``together`` names. A kind of weight 0
    counts in pairs alone. A candidate may have several rows, one for each
    of its keys.
    The best candidate has the largest total weight (ties: smaller
    candidate id). Output: ``probe_id``,
    ``probe_cols``, ``match_id``, ``cand_cols``, ``score`` and ``evidence``
    (names of the kinds that agreed).

    Each side is scanned once into (kind, key) rows carrying the requested
    columns; candidate keys are reduced to one row per (kind, key) before a
    single join.
    """
    single = [(name, probe.cast("string"), cand.cast("string"), weight) for name, probe, cand, weight in evidence]
    pairs = [(a, b) for a, b in combinations(single, 2) if together is None or {(a[0], b[0]), (b[0], a[0])} & set(together)]
    evidence = [e for e in single if e[3]] + [(f"{a[0]}+{b[0]}", F.concat(a[1], F.lit("\x1f"), b[1]), F.concat(a[2], F.lit("\x1f"), b[2]), a[3] + b[3])
                                              for a, b in pairs]

    def keyed(df: DataFrame, id_col: str, pick, carry: Sequence[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(e[0]).alias("kind"), pick(e).cast("string").alias("key"))
                            for e in evidence])
        return (df.select(F.col(id_col).alias("_id"), *carry, F.explode(entries).alias("_e"))
                .select("_id", *carry, "_e.kind", "_e.key").where(F.col("key").isNotNull()))

    cand = (keyed(candidates, cand_id, lambda e: e[2], cand_cols).groupBy("kind", "key")
            .agg(F.countDistinct("_id").alias("_n"), F.min("_id").alias("match_id"),
                 *[F.min_by(c, "_id").alias(c) for c in cand_cols]))
    probe = keyed(probes, probe_id, lambda e: e[1], probe_cols)
    weight = F.lit(0.0)
    for name, _, _, w in evidence:
        weight = F.when(F.col("kind") == name, F.lit(float(w))).otherwise(weight)
    carried = list(probe_cols) + list(cand_cols)
    hits = probe.join(dealt_out(cand), ["kind", "key"]).select(F.col("_id").alias("_pid"), "match_id", "kind",
                                                       (weight / F.col("_n")).alias("w"), *carried)
    per_pair = (hits.groupBy("_pid", "match_id")
                .agg(F.sum("w").alias("score"), F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.split("kind", r"\+"))))).alias("evidence"),
                     *[F.min(c).alias(c) for c in carried]))
    picked = F.struct("match_id", "score", "evidence", *carried)
    best = per_pair.groupBy("_pid").agg(
        F.min_by(picked, F.struct(F.negative("score"), F.col("match_id"))).alias("_b"))
    return best.select(F.col("_pid").alias(probe_id), *[F.col("_b").getField(c).alias(c) for c in probe_cols],
                       "_b.match_id", *[F.col("_b").getField(c).alias(c) for c in cand_cols],
                       "_b.score", "_b.evidence")
