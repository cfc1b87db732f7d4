"""Secrets in texts, judged by who else holds them.

A value that many owners hold, or that a few hold in very many repositories,
is an example copied from documentation; one that a single owner holds looks
live, however often that owner has copied it. Patterns find candidates, their hashes
are counted over the whole corpus by distinct repositories and owners, and
the counts decide. Values themselves are never written, only their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.shared import stored, table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# What each kind's pattern finds, the group that holds the secret, and the least length of that group.
KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    "mixed": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24),
}
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 100


def _candidates(text: Column, found: Column, pattern: str, group: int) -> Column:
    """For each match: the characters since the last match, its length, the secret's length, hash and mixture."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def describe(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.length(value).alias("secret_length"),
            F.sha2(value, 256).alias("secret"),
            mixed.alias("mixed"),
        )

    return F.when(F.size(found) > 0, F.zip_with(gaps, found, describe))


def find_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> tuple[DataFrame, DataFrame]:
    """The documents with a row number, and the secrets found in them.

    Findings have ``row``, ``kind``, ``start`` and ``end`` (in characters,
    end exclusive), the secret's hash, in how many ``repositories`` and with
    how many ``owners`` it occurs, and ``verdict``: ``example`` with at least
    ``example_owners`` owners, or with several owners and at least
    ``example_repositories`` repositories, else ``live``. Keyword, access-key and hex
    matches are always listed; other long mixed strings only when live. A
    null text has no findings; a null owner counts as one owner; repeated
    rows are searched one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        text.alias("text"),
    )
    matches = {
        kind: F.when(F.contains("text", F.lit("AKIA")), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        if kind == "access"
        else F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        for kind, (pattern, _, _) in KINDS.items()
    }
    rows = rows.withColumns({f"found_{kind}": found for kind, found in matches.items()})
    found = [_candidates(F.col("text"), F.col(f"found_{kind}"), p, g).alias(kind) for kind, (p, g, _) in KINDS.items()]
    scanned = stored(rows.select("row", "doc_id", "owner", "repository", *found), "secret-candidates")

    each = None
    for order, (kind, (_, _, least)) in enumerate(KINDS.items()):
        part = scanned.where(F.col(kind).isNotNull()).select(
            "row", "owner", "repository", F.lit(kind).alias("kind"), F.lit(order).alias("order"), F.lit(least).alias("least"), F.posexplode(kind)
        )
        each = part if each is None else each.unionByName(part)
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("col.gap") + F.col("col.length")).over(so_far)
    spans = each.select("*", end.alias("end")).where(
        (F.col("col.secret_length") >= F.col("least")) & (F.col("kind").isin(*BASE_KINDS) | F.col("col.mixed"))
    )
    spans = stored(
        spans.select(
            "row", "owner", "repository", "kind", "order", (F.col("end") - F.col("col.length")).alias("start"), "end", F.col("col.secret").alias("secret")
        ),
        "secret-spans",
    )
    held = spans.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("_one"))
    held = held.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    held = held.groupBy("secret").agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    copied = (F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("repositories") >= example_repositories))
    verdict = F.when(copied, F.lit("example")).otherwise(F.lit("live"))
    judged = spans.join(held, "secret").withColumn("verdict", verdict)
    judged = judged.where(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live"))
    return scanned.select("row", "doc_id"), judged


def secret_summary(docs: DataFrame, **options) -> DataFrame:
    """Per document the numbers of secrets, their spans in order, and how many look live."""
    rows, found = find_secrets(docs, **options)
    name = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    span = F.struct("start", "order", name.alias("name"))
    base = F.col("kind").isin(*BASE_KINDS)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s["name"]), ",")

    by_row = found.groupBy("row").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        joined(F.collect_list(F.when(base, span))).alias("base"),
        joined(F.collect_list(span)).alias("spans"),
        F.count_if(F.col("verdict") == "live").alias("n_live"),
        F.count_if(F.col("verdict") == "example").alias("n_example"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_assign", "n_access", "n_hex")]
    return rows.join(by_row, "row", "left").select(
        "doc_id",
        *counts,
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_live", "n_example")],
    )


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, a source being an owner and a document a repository of its own."""
    return secret_summary(table(spark, folder, "documents"))
