"""Secret scanning with a ledger of contents already seen.

Every version of every text is addressed by its hash. The ledger remembers which hashes were scanned
under which version of the rules, so a run scans each new content once, however many paths hold it,
and joins the findings back to all of them.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.walks import collect_in_order
from eventlens.session import run_folder

FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


class SecretRule(NamedTuple):
    kind: str
    pattern: str
    literals: tuple[str, ...] = ()
    """A match holds at least one of these, which is cheaper to test first."""
    group: int = 0
    least: int = 1
    """A match counts if this group has at least so many characters."""


_BETWEEN = r"(?:[^A-Za-z0-9\\-]|-(?!----)|\\+[nrt]?)*+"
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    "(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)*+"
    rf"(?:{_BETWEEN}[A-Za-z0-9+/]++=*+(?=[\x20\t\"'`,;)]*+(?:[\r\n\\<]|\z)))?+)")
"""A key from its first line through its last. Where the last line is missing, the key ends with the
base64 that follows, also if its lines are quoted, indented or joined by a written-out ``\\n``."""

RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               (":", "="), 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY, ("-----BEGIN ",)),
    SecretRule("code_host_token", "gh[opsur]_[A-Za-z0-9]{36,}", ("gho_", "ghp_", "ghs_", "ghu_", "ghr_")),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", ("eyJ",)),
]
BASE_KINDS = ("assign", "access", "hex")


def rules_version(rules: list[SecretRule]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule in code points, from the texts matched and the texts between them."""
    pattern = F.lit(rule.pattern)
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
                         F.split(text, rule.pattern).alias("gap"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.coalesce(F.length(pair["part"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    possible = text.rlike(rule.pattern)
    if rule.literals:
        holds = F.lit(False)
        for literal in rule.literals:
            holds = holds | F.contains(text, F.lit(literal))
        possible = holds & possible
    return F.when(possible, collect_in_order(pairs, step, FINDINGS)).otherwise(
        F.array().cast(FINDINGS))


def find_secrets(text: Column, rules: list[SecretRule] = RULES) -> Column:
    """All findings of a text, by start and then by the order of the rules."""
    return F.sort_array(F.concat(*[_spans(text, rule, rank) for rank, rule in enumerate(rules)]))


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text has that of the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(documents: DataFrame, ledger: str, text: str = "text",
                   rules: list[SecretRule] = RULES) -> DataFrame:
    """Scan contents the ledger lacks under these rules, and return the ledger's rows for them.

    ``ledger`` is a folder on shared storage, created on first use and only ever appended to. It
    holds ``blob_id, rules, findings``. Changed rules have another version, so they scan again. If
    two runs scan the same content at once, both rows are equal and readers take one.
    """
    spark, version = documents.sparkSession, rules_version(rules)
    blobs = documents.select(blob_id(F.col(text)).alias("blob_id"), F.coalesce(F.col(text), F.lit("")).alias("blob"))
    try:
        known = spark.read.parquet(ledger).where(F.col("rules") == version)
        blobs = blobs.join(known.select("blob_id"), "blob_id", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (blobs.dropDuplicates(["blob_id"])
     .select("blob_id", F.lit(version).alias("rules"), find_secrets(F.col("blob"), rules).alias("findings"))
     .write.mode("append").parquet(ledger))
    return spark.read.parquet(ledger).where(F.col("rules") == version).select("blob_id", "findings")


def with_secrets(documents: DataFrame, ledger: str, text: str = "text", keep_text: bool = True,
                 rules: list[SecretRule] = RULES) -> DataFrame:
    """Add ``findings`` (start, end, kind; code points, end exclusive) to every document.

    Equal texts get equal findings from one scan. Null and empty texts, and texts without a
    secret, get an empty list. A column already named ``findings`` is replaced.
    """
    found = (scan_new_blobs(documents, ledger, text, rules).where(F.size("findings") > 0)
             .dropDuplicates(["blob_id"]).withColumnRenamed("blob_id", "__blob"))
    keep = [c for c in documents.columns if c.lower() != "findings" and (keep_text or c != text)]
    addressed = documents.select(*[F.col(f"`{c}`") for c in keep], blob_id(F.col(text)).alias("__id"))
    joined = addressed.join(found, F.col("__id") == F.col("__blob"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in keep],
                         F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def redact(text: Column, findings: Column) -> Column:
    """Replace each finding by its kind in angle brackets; overlapping findings share the first's."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    walked = F.aggregate(findings, start, lambda done, f: F.when(f["start"] >= done["at"], F.struct(
        F.concat(done["out"], F.substring(text, done["at"] + 1, f["start"] - done["at"]),
                 F.lit("<"), f["kind"], F.lit(">")).alias("out"), f["end"].alias("at")))
        .otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], f["end"]).alias("at"))))
    return F.when(F.size(findings) == 0, text).otherwise(
        F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text))))


def redact_secrets(documents: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """All rows and columns, with the secrets in their texts replaced by their kinds."""
    found = scan_new_blobs(documents, ledger, text).where(F.size("findings") > 0).dropDuplicates(["blob_id"])
    found = found.select(F.col("blob_id").alias("__blob"), F.col("findings").alias("__findings"))
    joined = documents.join(found, blob_id(F.col(text)) == F.col("__blob"), "left")
    clean = F.coalesce(redact(F.col(text), F.col("__findings")), F.col(text))
    return joined.select(*[clean.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, counted by kind and listed with their places.

    Without a ``ledger`` folder from earlier runs, all contents are scanned into a new one.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, ledger or run_folder(spark, "secret-ledger"), keep_text=False)

    def of_kinds(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(spans_text(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), spans_text(F.col("findings")).alias("spans"))
