"""Finding secrets in texts, with a ledger of what has been scanned.

Every version of a text is addressed by the SHA-256 hash of its content. The ledger notes
which rules, in which version, have read which content, so a later run reads only
content or rules that are new, and copies are read once. Findings are then joined
back to every id that has that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.sources.intermediate import folder_exists, materialize, read_table
from roomledger.workspace import new_run_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``measured`` has at least ``least`` characters.

    ``hint`` is a quick pattern that every text with such a match contains. A changed rule
    needs a new ``version``.
    """

    kind: str
    pattern: str
    hint: str
    measured: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""

BASE_RULES = (
    Rule("assign", _ASSIGNED + "+)", _ASSIGNED + "{12,})", measured=2, least=12),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{14}", least=18),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}"),
)
# A private key from its first to its last line; only the first line if the last one is missing.
_KEY_EDGE = "[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BLOCK = f"-----BEGIN {_KEY_EDGE}(?:[^-]*+(?:-{{1,4}}[^-]++){{0,200}}+-----END {_KEY_EDGE})?"
# Two or more full lines of base64 and the rest of a line after them: a key whose first or last line is
# missing. Other data in this form, such as certificates, cannot be told apart and is found too.
_FULL_LINE, _BREAK = "[A-Za-z0-9+/]{60,76}", r"[\x20\t\r]*\n[\x20\t]*"
_KEY_BODY = (
    f"(?<![A-Za-z0-9+/]){_FULL_LINE}(?:{_BREAK}{_FULL_LINE}(?![A-Za-z0-9+/])){{1,400}}"
    f"(?:={{1,2}}|{_BREAK}(?:[A-Za-z0-9+/]{{16,59}}={{0,2}}|[A-Za-z0-9+/]{{1,15}}={{1,2}})(?![^\\s]))?"
)
# Formats that can be told by their form: private keys, code-hosting and chat tokens, signed web tokens.
FORMAT_RULES = (
    Rule("private_key", _KEY_BLOCK, "PRIVATE KEY", version=2),
    Rule("key_body", _KEY_BODY, f"[A-Za-z0-9+/]{{60}}{_BREAK}[A-Za-z0-9+/]{{60}}"),
    Rule("host_token", "gh[opsur]_[A-Za-z0-9]{36,}", "gh[opsur]_[A-Za-z0-9]{36}"),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", "eyJ"),
)
RULES = BASE_RULES + FORMAT_RULES


def _lengths(strings: Column) -> Column:
    return F.transform(strings, F.char_length)


def _matches(rule: Rule) -> Column:
    """All matches of a rule in ``text``: lengths of the gaps before them, of the matches, and of the measured group."""
    pattern = F.lit(rule.pattern)
    found = F.struct(
        F.lit(rule.key).alias("rule"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.least).alias("least"),
        F.arrays_zip(
            _lengths(F.split("text", rule.pattern, -1)).alias("gap"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("size"),
            _lengths(F.regexp_extract_all("text", pattern, F.lit(rule.measured))).alias("measured"),
        ).alias("parts"),
    )
    return F.when(F.array_contains("todo", rule.key) & F.col("text").rlike(rule.hint), found)


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (blob, rule, kind, start, end) in a table of (blob, text, todo); todo lists the keys of the rules to apply.

    Positions count characters from 0; the end is exclusive. Matches of one rule do not overlap.
    """
    found = texts.select("blob", F.explode(F.array_compact(F.array(*map(_matches, rules)))).alias("f"))
    parts = found.select("blob", "f.rule", "f.kind", "f.least", F.posexplode("f.parts").alias("at", "part")).where("part.size is not null")
    parts = parts.dropDuplicates(["blob", "rule", "at"])  # content may be given twice
    so_far = Window.partitionBy("blob", "kind").orderBy("at")
    return (
        parts.withColumn("end", F.sum(F.expr("part.gap + part.size")).over(so_far))
        .where("part.measured >= least")
        .select("blob", "rule", "kind", F.expr("end - part.size").alias("start"), "end")
    )


def scan_versions(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, spans) per document; spans is an array of (start, kind, end) in the order of starts, then rules.

    ``ledger`` is a folder that runs share. Only content that a rule has not yet read is
    scanned. Null texts count as empty; ids may repeat, such as a path with many versions.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    addressed = materialize(texts.select("id", F.unhex(F.sha2("text", 256)).alias("blob")), "blobs")
    todo = addressed.groupBy("blob").agg(F.min("id").alias("id")).withColumn("todo", F.array(*(F.lit(r.key) for r in rules)))
    if folder_exists(spark, f"{ledger}/scans"):
        scans = spark.read.parquet(f"{ledger}/scans").groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("done"))
        todo = todo.join(scans, "blob", "left").withColumn("todo", F.array_except("todo", F.coalesce("done", F.array().cast("array<string>")))).where("size(todo) > 0")
    todo = materialize(todo.select("id", "blob", "todo"), "unseen")
    same = F.unhex(F.sha2("text", 256)) == F.col("blob")  # an id may have several versions
    unseen = texts.join(todo, "id").where(same).select("blob", "text", "todo")
    find_secrets(unseen, rules).distinct().write.mode("append").parquet(f"{ledger}/findings")
    todo.select("blob", F.col("todo").alias("rules")).write.mode("append").parquet(f"{ledger}/scans")

    order = F.create_map(*(x for n, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(n))))
    findings = spark.read.schema("blob binary, rule string, kind string, start bigint, end bigint").parquet(f"{ledger}/findings")
    # Older ledgers have no rule in their findings; all rules were in version 1 then.
    findings = findings.where(F.coalesce("rule", F.concat("kind", F.lit("@1"))).isin([r.key for r in rules])).drop("rule").distinct()
    spans = findings.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", order[F.col("kind")].alias("rule"), "kind", "end"))).alias("spans"))
    spans = spans.select("blob", F.expr("transform(spans, s -> struct(s.start, s.kind, s.end))").alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")
    return addressed.join(spans, "blob", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def redact(text: str = "text", spans: str = "spans", mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of each span; spans inside others are covered by these."""
    return F.expr(f"""
        aggregate(
          reverse(filter({spans}, s -> not exists({spans}, o -> o != s and o.start <= s.start and o.end >= s.end and (o.end - o.start > s.end - s.start or o.kind < s.kind)))),
          struct({text} as text, cast(char_length({text}) as bigint) as edge),
          (a, s) -> struct(
            concat(substring(a.text, 1, cast(s.start as int)), '{mark}', substring(a.text, cast(least(s.end, a.edge) as int) + 1)) as text,
            s.start as edge),
          a -> a.text)
    """)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts, a digest of the base findings, and all findings."""
    found = scan_versions(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "secret-ledger"))
    base = [r.kind for r in BASE_RULES]
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in base]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base_spans = "filter(spans, s -> s.kind in ('" + "', '".join(base) + "'))"
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format(base_spans)), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
