"""Credentials in documents, told apart by how many repositories and owners share them.

Patterns find candidates. A value that many repositories or several owners hold
is an example copied from a manual; one that few hold, and that looks random, is
likely live, also where a document was copied to another owner. The frequency is taken over the whole corpus by the hash of each value.
Everything runs as DataFrame operations: a text is split at the matches of a
pattern, and running sums over the pieces' lengths give their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casualty.sources.tables import materialize

#: Kinds in order: pattern, SQL test of a match ``m``, and the group that holds the secret.
BASE = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
#: Well-known forms of service tokens, private keys and passwords within URLs; reported only where they look live.
FORMS = {
    "issued": (r"(gh[oprsu]_[A-Za-z0-9]{30,}|sk_live_[A-Za-z0-9]{16,}|xox[abprs]-[A-Za-z0-9-]{16,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,})", 20),
    "key": (r"^-----BEGIN\x20(?:[A-Z0-9]+\x20){0,3}PRIVATE\x20KEY(?:\x20BLOCK)?-----([\s\S]{40,}?)-----END\x20(?:[A-Z0-9]+\x20){0,3}PRIVATE\x20KEY(?:\x20BLOCK)?-----", 40),
    "url": (r"://[A-Za-z0-9._-]++:([A-Za-z0-9+/_.=!$%^&*-]{8,}+)@", 8),
}
KINDS = (*BASE, *FORMS)
#: Forms that are sought only where one can begin, so that headers without an end cost one search of what follows each.
BEGINNINGS = {"key": r"(?=-----BEGIN\x20)"}
#: What hints that a text may hold a match at all, so that most texts are searched once.
HINT = r"AKIA|[0-9a-f]{24}|(?i:passw(?:or)?d|secret|token|api_?key)|gh[oprsu]_|sk_live_|xox[abprs]-|AIza|eyJ|PRIVATE\x20KEY|://[^\x20/@:]++:"


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _pieces(kind: str, text: str, pattern: str) -> str:
    """SQL for three arrays: the lengths of the text before each match, the matches' lengths, and their secrets.

    A form with a known beginning has an entry for each of them; where none follows, its length is 0.
    """
    if kind not in BEGINNINGS:
        matches = [f"regexp_extract_all({text}, {_quoted(pattern)}, {group})" for group in (0, 1)]
        gaps = f"transform(split({text}, {_quoted(pattern)}, -1), x -> length(x))"
        return f"{gaps} AS gaps, transform({matches[0]}, x -> length(x)) AS lengths, {matches[1]} AS secrets"
    parts = f"split({text}, {_quoted(BEGINNINGS[kind])}, -1)"
    match, secret = (f"regexp_extract(x, {_quoted(pattern)}, {group})" for group in (0, 1))
    gaps = f"concat(array(0), transform({parts}, x -> length(x) - length({match})))"
    return f"{gaps} AS gaps, transform({parts}, x -> length({match})) AS lengths, transform({parts}, x -> {secret}) AS secrets"


def candidates(documents: DataFrame, *, text: str = "text", repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Add ``row``, ``repository``, ``owner`` and ``pieces``: per kind, the text between matches and the matches."""
    pieces = [
        f"struct('{kind}' AS kind, {number} AS kind_number, {least} AS least, {_pieces(kind, f'`{text}`', pattern)})"
        for number, (kind, (pattern, least)) in enumerate({**BASE, **FORMS}.items())
    ]
    found = f"CASE WHEN `{text}` RLIKE {_quoted(HINT)} THEN filter(array({', '.join(pieces)}), x -> exists(x.lengths, n -> n > 0)) END"
    return documents.withColumns({
        "row": F.monotonically_increasing_id(),
        "repository": F.col(repository).cast("string"),
        "owner": F.col(owner).cast("string"),
        "pieces": F.expr(found),
    })


def looks_random(secret: Column) -> Column:
    """Letters and digits mixed, enough different characters, and no word that marks an example."""
    return (
        secret.rlike("[A-Za-z]") & secret.rlike("[0-9]")
        & (F.size(F.array_distinct(F.split(secret, ""))) >= 8)
        & ~F.lower(secret).rlike("example|sample|changeme|placeholder|dummy|xxxx|0123456|abcdef")
    )


def find_secrets(
    documents: DataFrame, *, text: str = "text", repository: str = "doc_id", owner: str = "source",
    most_repositories: int = 10, most_owners: int = 3,
) -> DataFrame:
    """Add ``spans`` to each document, by start and then kind.

    A span has kind, start and end (code points, end exclusive), base (found
    by the base patterns), repositories and owners (distinct ones that hold
    the same value), and live: it looks random, and no more than
    ``most_repositories`` repositories and ``most_owners`` owners have it. Spans of other forms are kept only if live.
    Null and empty texts have none. A null owner or repository counts as one.
    Columns named as the added and working ones are replaced.
    """
    kept = [c for c in documents.columns if c not in (text, "row", "repository", "owner", "pieces", "spans")]
    found = materialize(candidates(documents, text=text, repository=repository, owner=owner).select(*kept, "row", "repository", "owner", "pieces"), "secret-candidates")
    kinds = found.where(F.size("pieces") > 0).select("row", "repository", "owner", F.explode("pieces").alias("p"))
    hits = kinds.select(
        "row", "repository", "owner", "p.kind", "p.kind_number", "p.least",
        F.posexplode(F.expr(
            "zip_with(zip_with(slice(p.gaps, 1, size(p.lengths)), p.lengths, (g, n) -> struct(g AS gap, n AS length)), p.secrets, "
            "(x, s) -> struct(x.gap AS gap, x.length AS length, s AS secret))"
        )).alias("place", "m"),
    )
    so_far = Window.partitionBy("row", "kind_number").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = hits.withColumn("end", F.sum(F.expr("CAST(m.gap + m.length AS BIGINT)")).over(so_far)).where(F.length("m.secret") >= F.col("least"))
    spans = materialize(
        placed.select(
            "row", "repository", "owner", "kind", "kind_number", (F.col("end") - F.col("m.length")).alias("start"), "end",
            F.sha2(F.col("m.secret").cast("binary"), 256).alias("value"), looks_random(F.col("m.secret")).alias("random"),
        ),
        "secret-spans",
    )
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    shared = spans.groupBy("value").agg(F.count_distinct(named("repository")).alias("repositories"), F.count_distinct(named("owner")).alias("owners"))
    judged = spans.join(shared, "value").withColumn("live", F.col("random") & (F.col("repositories") <= most_repositories) & (F.col("owners") <= most_owners))
    base = F.col("kind_number") < len(BASE)
    listed = F.sort_array(F.collect_list(F.struct("start", "kind_number", "end", "kind", base.alias("base"), "repositories", "owners", "live")))
    by_row = judged.where(base | F.col("live")).groupBy("row").agg(listed.alias("found")).withColumnRenamed("row", "of")
    slim = "transform(coalesce(found, array()), s -> struct(s.kind, s.start, s.end, s.base, s.repositories, s.owners, s.live))"
    return found.join(by_row, F.col("row") == F.col("of"), "left").select(*kept, F.expr(slim).alias("spans"))
