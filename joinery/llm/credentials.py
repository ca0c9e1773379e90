"""Find secrets in texts, linking the parts of a credential that stand near each other.

Strong forms (an assigned password or token, an access key, a long hexadecimal string) are reported
wherever they stand.  Weak ones (a user or client id, an opaque string, a service address) are common in
clean text, so they count only where a complementary part lies within the same scope: something
secret next to an identifier or address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.llm.rows import free_name, numbered
from joinery.llm.spans import matches, positions

# Capitals, small letters and digits, and no part of a web address or file name.
_MIXED = r"(?<![A-Za-z0-9+/=_.-])(?!//)(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
#: Kind, role in a credential, whether strong, least length of the first group, and pattern.
KINDS = (
    ("assign", "secret", True, 8,
     r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "public", True, 16, r"(AKIA[A-Z0-9]+)"),
    ("hex", "secret", True, 32, r"([0-9a-f]{32,})"),
    ("id", "public", False, 3,
     r"""(?i:(?:access|account|client|user)[_-]?(?:id|name|key_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)"""),
    ("opaque", "secret", False, 40, _MIXED + r"([A-Za-z0-9+/]{40,}={0,2})(?!\.?[A-Za-z0-9+/=_-])"),
    ("endpoint", "public", False, 8, r"""\b((?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+)"""),
)
#: Parts at most so many characters apart belong to one scope.
SCOPE = 200


def _of(value: int, kind: Column) -> Column:
    return F.create_map(*[F.lit(x) for k in KINDS for x in (k[0], k[value])])[kind]


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Per document its id, the hash of its text, and ``spans``: structs of start, rank, kind and end.

    Positions count code points, the end is exclusive, and spans are in order of start and then of kind
    (rank is the kind's place in ``KINDS``).  Matches of one kind don't overlap.  A null text has no spans.
    """
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = F.array_compact(F.array(*[F.when(F.col("text").rlike(pattern), F.struct(
        F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"))) for kind, _, _, _, pattern in KINDS]))
    rows = cut(text.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
                           matches("text", rules, F.length).alias("found")))
    parts = positions(rows).where(F.col("inner") >= _of(3, F.col("kind"))).select(
        "row", "kind", "start", "end", _of(1, F.col("kind")).alias("role"), _of(2, F.col("kind")).alias("strong"))
    parts = cut(parts)
    found = parts.where("strong").select("row", "kind", "start", "end").unionByName(_linked(parts, scope))
    rank = F.array_position(F.array(*[F.lit(k[0]) for k in KINDS]), F.col("kind")).cast("int")
    spans = found.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    return rows.join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce(
        "spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complementary one in scope.

    Secret and public parts are joined by the stretches of ``scope`` characters that they touch; a
    stretch can hold only so many parts, so the join stays in proportion to the parts.
    """
    def side(role: str, name: str, reach: int) -> DataFrame:
        first, last = F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach
        return parts.where(F.col("role") == role).select(
            "row", F.struct("kind", "start", "end", "strong").alias(name),
            F.explode(F.sequence(F.floor(first / scope), F.floor(last / scope))).alias("stretch"))

    apart = F.greatest(F.col("a.start") - F.col("b.end"), F.col("b.start") - F.col("a.end"))
    near = apart.between(0, scope)  # a part within its partner says nothing new
    pairs = side("secret", "a", scope).join(side("public", "b", 0), ["row", "stretch"]).where(near)
    return pairs.select("row", F.explode(F.array("a", "b")).alias("x")).where("NOT x.strong").select(
        "row", "x.kind", "x.start", "x.end").distinct()


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark`` and ``n_chars`` brought up to date.

    All other columns and documents stay as they are.
    """
    rows, number = numbered(documents)
    spans = free_name(rows, "spans")
    # Stored first, so that Spark knows how few they are and needn't shuffle the texts.
    found = cut(find_secrets(rows.select(F.col(number).alias("doc_id"), "text")).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(number), F.col("spans").alias(spans)))
    joined = rows.join(found, number, "left")

    def replace(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), replace,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    hit = F.col(spans).isNotNull()
    joined = joined.withColumn("text", F.when(hit, clean).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(hit, F.length("text").cast(
            documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return joined.select(*documents.columns)
