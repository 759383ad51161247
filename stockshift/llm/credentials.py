"""Secrets in texts, with multipart credentials linked by position.

Strong patterns (password assignments, access identifiers, long hex strings) are
reported wherever they stand.  Weak candidates (an account name, an opaque token,
a service address) say little alone.  They are reported only if a complementary
part lies within ``reach`` characters: a secret next to an identifier or an
endpoint.  Parts that overlap are one piece of text and do not complement each other.
Everything here is DataFrame expressions and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from stockshift.llm.tables import is_document, saved, text_key


PIECE = 4096


class Part(NamedTuple):
    kind: str
    pattern: str
    group: int  # group whose length counts
    least: int  # shorter matches are dropped
    role: str
    strong: bool


# Paths and hyphenated words: words and numbers between separators, up to the end of the run.
_WORD = r"(?:[0-9]++[A-Za-z]{0,3}+|[A-Z]*+[a-z]*+(?:[A-Z][a-z]++)*+[0-9]*+)"
_WORDS = rf"{_WORD}(?:[+/_-]++{_WORD})++(?![A-Za-z0-9+/_-])"

PARTS = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret", True),
    Part("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", True),
    Part("hex", r"[0-9a-f]{24,}", 0, 24, "secret", True),
    Part("account", r"""(?i)\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 0, "identifier", False),
    Part("opaque", rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])(?!{_WORDS})[A-Za-z0-9+/_-]{{32,}}", 0, 32, "secret", False),
    Part("endpoint", r"""\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""", 0, 0, "endpoint", False),
)


def find_parts(docs: DataFrame) -> DataFrame:
    """Every strong or weak part: doc_id, text_key, rank, kind, role, strong, start, end.

    Matches of one kind are the leftmost that do not overlap.  Offsets count code
    points; ``end`` is exclusive.  They are running sums over the pieces between
    matches and the matches themselves.  Rows that repeat both id and text count once.
    """
    def pieces(rank: int, part: Part) -> Column:
        pattern = F.lit(part.pattern)
        whole = F.regexp_extract_all("text", pattern, F.lit(0))
        counted = F.regexp_extract_all("text", pattern, F.lit(part.group)) if part.group else whole
        # Put side by side first: what a lambda takes from outside is computed again for each match.
        cut = F.arrays_zip(whole, counted, F.split("text", part.pattern, -1)).cast("array<struct<whole:string,counted:string,gap:string>>")
        rows = F.transform(cut, lambda m, i: F.struct(
            F.lit(rank).alias("rank"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
            F.length(m["whole"]).alias("size"), F.length(m["counted"]).alias("counted")))
        return F.when(F.col("text").rlike(part.pattern), F.filter(rows, lambda m: m["size"].isNotNull()))

    found = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(F.array(*[
        pieces(i, p) for i, p in enumerate(PARTS)])).alias("kind_rows"))
    rows = found.filter("kind_rows is not null").select("doc_id", "text_key", F.explode("kind_rows").alias("m")).select("doc_id", "text_key", "m.*")
    once = rows.dropDuplicates(["doc_id", "text_key", "rank", "nth"])
    upto = Window.partitionBy("doc_id", "text_key", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = once.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto)).withColumn("start", F.col("end") - F.col("size"))
    of = lambda field: F.element_at(F.array(*[F.lit(getattr(p, field)) for p in PARTS]), F.col("rank") + 1).alias(field)
    least = F.element_at(F.array(*[F.lit(p.least) for p in PARTS]), F.col("rank") + 1)
    return placed.filter(F.col("counted") >= least).select("doc_id", "text_key", "rank", of("kind"), of("role"), of("strong"), "start", "end")


def linked_parts(parts: DataFrame, reach: int = 300) -> DataFrame:
    """Strong parts, and the weak ones with a complementary part within ``reach`` characters.

    The two must not overlap.  A secret inside an address belongs to that address, so it
    complements identifiers but no other address: pages full of links with long ids stay
    clean.  Each part looks for the last partner that ends before it and the first that
    begins after it, in two passes over the document's starts and ends.  So a text full
    of candidates makes no pairs.
    """
    secret, identifier, endpoint = (F.col("role") == role for role in ("secret", "identifier", "endpoint"))
    document, upto = Window.partitionBy("doc_id", "text_key"), (Window.unboundedPreceding, 0)
    address_end = F.max(F.when(endpoint, F.col("end"))).over(document.orderBy("start").rangeBetween(*upto))
    edges = (parts.withColumn("inside", secret & F.coalesce(address_end > F.col("start"), F.lit(False)))
             .withColumn("opens", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("at", F.when(F.col("opens"), F.col("start")).otherwise(F.col("end"))))
    inside, opens = F.col("inside"), F.col("opens")
    partners = ((identifier, secret), (endpoint, secret & ~inside), (secret & inside, identifier), (secret & ~inside, ~secret))
    before, after = (document.orderBy(at).rangeBetween(*upto) for at in (F.asc("at"), F.desc("at")))
    last = F.coalesce(*[F.when(asks, F.max(F.when(partner & ~opens, F.col("start"))).over(before)) for asks, partner in partners])
    following = F.coalesce(*[F.when(asks, F.min(F.when(partner & opens, F.col("start"))).over(after)) for asks, partner in partners])
    placed = edges.withColumn("apart", F.when(opens, F.col("start") - last).otherwise(following - F.col("start")))
    linked = placed.filter(~F.col("strong") & (F.col("apart") <= reach)).select(*parts.columns).distinct()
    return parts.filter("strong").unionByName(linked)


def _reported(docs: DataFrame, reach: int) -> DataFrame:
    return linked_parts(saved(find_parts(docs), "credential-parts"), reach)


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """One row per document that holds a secret: doc_id, text_key, spans.

    ``spans`` is an array of (start, rank, kind, strong, end), by start and then kind.
    Missing and empty texts hold none.
    """
    return _reported(docs, reach).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "strong", "end"))).alias("spans"))


def _masked(piece: Column, cuts: Column, mask: str) -> Column:
    """``piece`` without the characters of ``cuts`` (begin, end, opens), and with a mask where one opens."""
    place = lambda begin, end: F.substring(piece, begin + 1, end - begin)
    done = F.aggregate(
        cuts, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda so_far, c: F.struct(F.concat(so_far["text"], place(so_far["at"], c["begin"]), F.when(c["opens"], mask).otherwise("")).alias("text"), c["end"].alias("at")),
        lambda so_far: F.concat(so_far["text"], place(so_far["at"], F.length(piece))))
    return F.coalesce(done, piece)


def redact(docs: DataFrame, mask: str = "[SECRET]", reach: int = 300) -> DataFrame:
    """``docs`` with every reported span replaced by ``mask``; rows, other columns and clean texts stay.

    Overlapping spans become one mask.  Texts with secrets are cut into pieces of
    ``PIECE`` characters, so the time grows with their length and not with its square.
    """
    key, cut = ["doc_id", "text_key"], ["begin", "end", "opens"]
    earlier = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = _reported(docs, reach).withColumn("hidden", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    bare = spans.select(*key, F.greatest("start", "hidden").alias("start"), "end", (F.col("start") >= F.col("hidden")).alias("opens")).filter("start < end")
    parts = bare.withColumn("piece", F.explode(F.sequence(F.floor(F.col("start") / PIECE), F.floor((F.col("end") - 1) / PIECE))))
    base = F.col("piece") * PIECE
    parts = parts.select(*key, "piece", F.greatest(F.col("start") - base, F.lit(0)).cast("int").alias("begin"),
                         F.least(F.col("end") - base, F.lit(PIECE)).cast("int").alias("end"), (F.col("opens") & (F.col("start") >= base)).alias("opens"))
    cuts = saved(parts.groupBy(*key, "piece").agg(F.array_sort(F.collect_list(F.struct(*cut))).alias("cuts")), "credential-cuts")

    touched = cuts.select(*key).distinct()
    texts = docs.join(touched, is_document(docs, touched)).select(touched["doc_id"], touched["text_key"], docs["text"]).dropDuplicates(key)
    pieces = texts.select(*key, F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("piece", "text"))
    marks = cuts.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), F.col("piece").alias("in_piece"), "cuts")
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text")) & (F.col("piece") == F.col("in_piece"))
    done = pieces.join(marks, same, "left").select(*key, F.struct("piece", _masked(F.col("text"), F.col("cuts"), mask).alias("text")).alias("p"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda p: p["text"]), "")
    new = saved(done.groupBy(*key).agg(whole.alias("new")), "redacted-texts")
    return docs.join(new, is_document(docs, new), "left").select(*[F.coalesce(new["new"], docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns])
