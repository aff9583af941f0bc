"""Secret scans over all historical versions of files, each content scanned once.

Every version is addressed by the SHA-256 of its text, its blob. A ledger on
shared storage notes which rules have already read which blobs and what they
found there. A scan reads only the blobs that a rule, in its present wording,
has not read yet, adds the result to the ledger and joins the findings back to
every path that holds the blob. A later scan of the same history costs one hash
per version; a changed rule reads everything again, the other rules nothing.

All work is done by Spark's own functions. Copies are merged before texts are
shuffled, so a text that makes up a third of all versions sends one row per task.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.shared import saved, table
from tarmac.sources.sinks import job_folder


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with any part of the rule, so that changed rules read all texts again."""
        return f"{self.kind}:{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


#: Values given to a name, cloud access keys and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Private key blocks, cut-off ones too, and logins within addresses.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"),
    Rule("url_login", r"://[^\s/:@]{1,256}:[^\s/@]{1,256}@"),
)

LEDGER = "blob binary, rules array<string>, found array<struct<start:int, end:int, kind:string, version:string>>"

#: So many unread blobs, of 32 bytes each, are sent to all tasks to leave read texts out of the shuffle.
FEW_BLOBS = 200_000


def _hits(rule: Rule) -> Column:
    """Each match of ``rule``: the characters before it since the last one, its own and its group's."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    sizes = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda match, group: F.struct(F.char_length(match).alias("match"), F.char_length(group).alias("group")),
    )
    spaced = F.zip_with(sizes, F.split(text, pattern, -1), lambda size, gap: F.struct(
        F.lit(rule.version).alias("version"), F.char_length(gap).alias("gap"), size["match"].alias("match"), size["group"].alias("group"),
    ))
    # What follows the last match is a gap too.
    numbered = F.transform(F.filter(spaced, lambda hit: hit["match"].isNotNull()), lambda hit, i: F.struct(i.alias("i"), hit.alias("hit")))
    return F.when(F.array_contains("todo", rule.version) & text.rlike(rule.pattern), numbered)


def scan_texts(unread: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blob, text, todo``, where ``todo`` lists the rule versions to apply.

    Places are counted in code points; ``end`` is exclusive.
    """
    none = F.array().cast("array<struct<i:int, hit:struct<version:string, gap:int, match:int, group:int>>>")
    hits = unread.select(
        "blob", "todo", F.explode_outer(F.flatten(F.array(*(F.coalesce(_hits(rule), none) for rule in rules)))).alias("at")
    ).select("blob", "todo", "at.i", "at.hit.*")
    # One blob's rows already lie together, so neither step below shuffles.
    so_far = Window.partitionBy("blob", "version").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("match")).over(so_far).cast("int")
    least = F.create_map(*(F.lit(x) for rule in rules for x in (rule.version, rule.least)))
    placed = hits.withColumn("end", end).withColumn("finding", F.when(
        F.col("group") >= least[F.col("version")],
        F.struct(
            (F.col("end") - F.col("match")).alias("start"), "end",
            F.substring_index("version", ":", 1).alias("kind"), "version",
        ),
    ))
    return placed.groupBy("blob").agg(F.first("todo").alias("rules"), F.collect_list("finding").alias("found"))


def update_ledger(texts: DataFrame, addressed: DataFrame, ledger_path: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, add it there, and return the whole ledger.

    ``texts`` has ``blob, text`` and ``addressed`` the blobs alone. Ledger rows
    are complete by themselves, so a scan that was stopped goes on where it was.
    """
    spark = texts.sparkSession
    spark.range(0).selectExpr(*(
        f"cast(null as {kind}) as {name}" for name, kind in (field.split(" ", 1) for field in LEDGER.split(", ", 2))
    )).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    read = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("read"))
    now = F.array(*(F.lit(rule.version) for rule in rules))
    todo = saved(
        addressed.select("blob").distinct().join(read, "blob", "left")
        .select("blob", F.array_except(now, F.coalesce("read", F.array().cast("array<string>"))).alias("todo"))
        .where(F.size("todo") > 0)
    )
    left = todo.count()
    if left:
        if left <= FEW_BLOBS:
            texts = texts.join(F.broadcast(todo.select("blob")), "blob", "left_semi")
        once = texts.groupBy("blob").agg(F.first("text").alias("text"))
        scan_texts(once.join(todo, "blob"), rules).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER).parquet(ledger_path)


def scan_history(
    versions: DataFrame, ledger_path: str, keys: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """Findings in every version: ``keys`` and ``found``, a list of ``start, end, kind``.

    ``versions`` has one row per historical version of a file: a ``text``, and
    ``keys`` that say where it stood (a path and a commit, or a document's id).
    Findings are sorted by start, then by the order of ``rules``. Returns one row
    per input row, repeated rows and null keys too; a null text counts as empty,
    and other columns are ignored. An empty table gives an empty result.
    """
    texts = versions.select(*keys, F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    addressed = saved(texts.select(*(F.col(key).alias(f"key{i}") for i, key in enumerate(keys)), "blob"))
    ledger = update_ledger(texts.select("blob", "text"), addressed, ledger_path, rules)
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)))
    findings = (
        ledger.where(F.size("found") > 0).select("blob", F.explode("found").alias("f"))
        .where(F.col("f.version").isin([rule.version for rule in rules]))
        .groupBy("blob").agg(F.array_sort(F.collect_set(
            F.struct("f.start", order[F.col("f.version")].alias("rule"), "f.end", "f.kind")
        )).alias("found"))
    )
    found = F.transform("found", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind")))
    nothing = F.array().cast("array<struct<start:int, end:int, kind:string>>")
    return addressed.join(findings, "blob", "left").select(
        *(F.col(f"key{i}").alias(key) for i, key in enumerate(keys)), F.coalesce(found, nothing).alias("found")
    )


def secret_digests(found: DataFrame) -> DataFrame:
    """Count each document's findings by base kind and write all of them as ``kind:start:end``."""
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind in base),
        F.sha2(written(F.filter("found", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, whose ledger lies in the job's output folder."""
    ledger = f"{job_folder(spark, 'secret_ledger', tables_dir)}/blobs"
    return secret_digests(scan_history(table(spark, tables_dir, "documents"), ledger))
